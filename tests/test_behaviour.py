"""Visits, baskets and customer versions against plain computations over the same rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from helpers import logs, orders
from tidewater import jobs
from tidewater.plans import behaviour
from tidewater.plans.silver import typed_access_logs
from tidewater.sources import tables


def test_visits_end_after_thirty_minutes_without_a_view(spark):
    views = logs(
        spark,
        {"date": "6/1/2017 23:50", "product": " Trail Tent "},
        {"date": "6/1/2017 23:50", "product": "TRAIL TENT"},
        {"date": "6/2/2017 0:20", "product": "Mug"},
        {"date": "6/2/2017 0:51"},
        {"date": "6/2/2017 0:51", "ip": "a.2"},
        {"ip": None},
        {"date": "2/30/2017 10:00"},
    )
    found = {(r.ip, str(r.visit_start), str(r.visit_end), r.views, r.products) for r in behaviour.visitor_sessions(views).collect()}
    assert found == {
        ("10.0.0.1", "2017-06-01 23:50:00", "2017-06-02 00:20:00", 3, 2),
        ("10.0.0.1", "2017-06-02 00:51:00", "2017-06-02 00:51:00", 1, 1),
        ("a.2", "2017-06-02 00:51:00", "2017-06-02 00:51:00", 1, 1),
    }


def test_visits_equal_a_plain_scan_of_each_address(spark, small):
    by_ip = defaultdict(list)
    for r in typed_access_logs(tables.access_logs(spark, small)).collect():
        if r.ip is not None and r.event_timestamp is not None:
            by_ip[r.ip].append((r.event_timestamp, r["_tw_name_key"]))
    expected = set()
    for ip, seen in by_ip.items():
        seen.sort()
        visit = seen[:1]
        for view in [*seen[1:], None]:
            if view is None or view[0] - visit[-1][0] > dt.timedelta(minutes=30):
                expected.add((ip, visit[0][0], visit[-1][0], len(visit), len({p for _, p in visit})))
                visit = []
            visit.append(view)
    assert {tuple(r) for r in jobs.visitor_sessions(spark, small).collect()} == expected


def test_pairs_equal_a_plain_count_of_baskets(spark, small):
    baskets = defaultdict(set)
    for r in tables.order_lines(spark, small).select("order_id", "product_name").collect():
        baskets[r.order_id.strip(" ")].add(r.product_name.strip(" ").lower())
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = jobs.products_bought_together(spark, small).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == dict(pairs) and len(found) == len(pairs)
    for r in found:
        assert (r.orders_a, r.orders_b) == (single[r.product_a], single[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * len(baskets) / (r.orders_a * r.orders_b))


def test_customer_versions_follow_each_other(spark):
    lines = orders(
        spark,
        {"order_date": "1/1/2017 9:00"},
        {"order_date": "1/1/2017 9:00"},
        {"order_date": "1/3/2017 9:00", "customer_zipcode": None},
        {"order_date": "1/3/2017 9:00", "customer_zipcode": "99999"},
        {"order_date": "1/4/2017 9:00", "customer_zipcode": None},
        {"order_date": "1/9/2017 9:00"},
        {"order_date": None, "customer_city": "Lima"},
        {"customer_id": None},
    )
    found = behaviour.customer_history(lines).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.customer_zipcode, r.is_current) for r in found] == [
        ("2017-01-01", "2017-01-02", "00725", False),
        ("2017-01-03", "2017-01-08", None, False),
        ("2017-01-09", "None", "00725", True),
    ]


def test_sales_by_month_hold_every_line_and_skip_other_months(spark, small):
    by_month, fact = jobs.fact_sales_partitioned(spark, small), jobs.fact_sales(spark, small)
    values = [c for c in fact.columns if c not in ("sales_id", "dwh_create_date")]
    assert by_month.columns == [*fact.columns, "order_month"]
    assert by_month.count() == fact.count()
    assert by_month.select(values).exceptAll(fact.select(values)).isEmpty()
    assert by_month.where("order_month IS NULL").count() == fact.where("order_date_key IS NULL").count()
    march = by_month.where("order_month = 201703")
    assert march.count() == fact.where("order_date_key DIV 100 = 201703").count()
    assert all("order_month=201703" in f for f in march.select("_metadata.file_path").distinct().toPandas()["file_path"])


def test_views_before_orders_equal_brute_force(spark):
    rng = random.Random(3)

    def moment():
        return dt.datetime(2017, 6, 1) + dt.timedelta(minutes=30 * rng.randrange(900))

    def text(t):
        return f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}"

    seen = [(rng.choice(["tent", "rope"]), moment()) for _ in range(300)]
    bought = [(str(i), rng.choice(["tent", "rope", "axe"]), moment()) for i in range(60)]
    lines = [{"order_item_id": i, "product_name": p.title() + " ", "order_date": text(t)} for i, p, t in bought]
    views = [{"product": p.upper(), "date": text(t)} for p, t in seen] + [{"date": None}]
    found = behaviour.views_before_order(orders(spark, *lines, lines[0], {"order_date": "none"}), logs(spark, *views), days=2)
    wanted = set()
    for i, product, t in bought:
        own = [v for p, v in seen if p == product and t - dt.timedelta(days=2) <= v < t]
        wanted.add((i, t, len(own), max(own, default=None)))
    assert {tuple(r) for r in found.collect()} == wanted


def test_sales_stay_where_the_customer_lived(spark):
    moved = [
        {"order_date": "1/1/2016", "customer_city": "A", "sales": "10"}, {"order_date": "5/1/2016", "customer_city": "B", "sales": "20"},
        {"order_date": "5/1/2016", "customer_city": "C", "sales": "1"}, {"order_date": "6/1/2017", "customer_city": "A", "sales": "x"},
        {"order_date": None, "sales": "5"}, {"order_date": "7/1/2017", "customer_id": "?", "sales": "7"},
    ]
    found = behaviour.sales_by_address_at_order_time(orders(spark, *moved, moved[0]))
    rows = {(r.order_year, r.customer_city): (r.lines, r.orders, None if r.revenue is None else float(r.revenue)) for r in found.collect()}
    # On the day with two cities the one that sorts first counts for both lines.
    assert rows == {(2016, "A"): (2, 1, 20), (2016, "B"): (2, 1, 21), (2017, "A"): (1, 1, None), (None, None): (1, 1, 5), (2017, None): (1, 1, 7)}
