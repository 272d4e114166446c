"""Comparisons of deliveries, and names a few letters apart.  All values are made up for the tests."""

import random

from helpers import logs, orders
from tidewater import schemas
from tidewater.plans import deliveries


def as_rows(df):
    return {tuple(r) for r in df.select(*schemas.ORDER_COLUMNS).collect()}


def test_changes_lead_from_one_delivery_to_the_next(spark):
    earlier = orders(
        spark, {}, {}, {"order_item_id": "2"}, {"order_item_id": "3", "market": None}, {"order_item_id": "4", "order_zipcode": None, "order_state": "7"},
        {"order_item_id": "5"},
    )
    later = orders(
        spark, {}, {"order_item_id": "3", "market": "", "type": "debit "}, {"order_item_id": "4", "order_zipcode": "7", "order_state": None},
        {"order_item_id": "5"}, {"order_item_id": "5"}, {"order_item_id": "6"}, {"order_item_id": "6"},
    )
    found = deliveries.order_line_changes(earlier, later)
    assert {r.order_item_id: (r.change, r.changed_columns) for r in found.collect()} == {
        "2": ("removed", None), "3": ("changed", ["type", "market"]), "4": ("changed", ["order_state", "order_zipcode"]), "6": ("added", None),
    }
    gone = {r.order_item_id for r in found.where("change <> 'added'").collect()}
    kept = {row for row in as_rows(earlier) if row[schemas.ORDER_COLUMNS.index("order_item_id")] not in gone}
    assert kept | as_rows(found.where("change <> 'removed'")) == as_rows(later)
    assert deliveries.order_line_changes(later, later).collect() == []
    back = {r.order_item_id: r.change for r in deliveries.order_line_changes(later, earlier).collect()}
    assert back == {"2": "added", "3": "changed", "4": "changed", "6": "removed"}


def test_lines_without_a_change_are_left_out_before_they_are_moved(spark):
    lines = orders(spark, *[{"order_item_id": str(i)} for i in range(300)])
    hashes = deliveries._fingerprints(lines.where("order_item_id < 9"))
    left = {int(r.order_item_id) for r in deliveries._marked(lines.withColumn("hash", deliveries._fingerprint(lines)), hashes).collect()}
    assert left >= set(range(9)) and len(left) < 20


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_name_within_two_edits_is_missed(spark):
    rng = random.Random(6)
    names = {"".join(rng.choice("abé🙂") for _ in range(rng.randrange(0, 9))) for _ in range(60)}
    names |= {"trail tent no 12", "trail tent no 34", "trial tent no 12", "a longer trail tent no 12"}
    sold = rng.sample(sorted(names), len(names) // 2)
    viewed = sorted(names - set(sold)) + sold[:3]
    found = deliveries.near_matching_products(
        orders(spark, *[{"product_name": f" {n.upper()}", "order_item_id": str(i)} for i, n in enumerate([*sold, *sold[:5]])]),
        logs(spark, *[{"product": n} for n in viewed for _ in range(len(n) + 1)]),
    )
    wanted = {(v, s, edits(v, s), len(v) + 1) for v in viewed for s in sold if v not in sold and edits(v, s) <= 2}
    assert {tuple(r) for r in found.collect()} == wanted and len(wanted) > 50
