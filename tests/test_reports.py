"""Dashboard reports against brute-force computations over the collected gold rows."""

from decimal import Decimal

import pandas as pd
import pytest

from tidewater.jobs import _Silver
from tidewater.plans import reports


@pytest.fixture(scope="module")
def gold(spark, small):
    g = _Silver(spark, small).gold()
    for name in ["dim_customers", "dim_products", "dim_dates", "fact_sales", "fact_access_logs"]:
        setattr(g, name, getattr(g, name).cache())
    return g


@pytest.fixture(scope="module")
def sales(gold):
    return gold.fact_sales.toPandas()


def _money(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else Decimal(v).quantize(Decimal("0.01"))


def test_headline_kpis(gold, sales):
    r = reports.headline_kpis(gold).first()
    assert r.revenue == sum(v for v in sales.sales_amount if v is not None)
    assert r.orders == sales.order_number.dropna().nunique()
    assert r.customers == sales.customer_key.dropna().nunique()
    assert r.catalog_products == gold.dim_products.where("is_in_catalog").count()


def test_product_views_vs_sales_totals(gold, sales):
    rows = reports.product_views_vs_sales(gold).collect()
    assert len(rows) == gold.dim_products.count()
    assert sum(r.views for r in rows) == gold.fact_access_logs.where("product_key IS NOT NULL").count()
    assert sum(r.revenue or 0 for r in rows) == sum(v for v in sales[sales.product_key.notna()].sales_amount if v is not None)


def test_kpi_slices_grouping_ids(gold, sales):
    rows = reports.kpi_slices(gold).collect()
    total = [r for r in rows if r.grouping_id == 15]
    assert len(total) == 1 and total[0].orders == sales.order_number.dropna().nunique()
    by_market = {r.market: r.revenue for r in rows if r.grouping_id == 7}
    expected = sales.groupby("market", dropna=False).sales_amount.apply(lambda s: sum(v for v in s if v is not None))
    assert {k: v for k, v in by_market.items()} == {(None if pd.isna(k) else k): v for k, v in expected.items()}


def test_orders_of_one_slice_are_added_up_before_subtotals_repeat_them(spark):
    rows = [("EU", n, Decimal(1), Decimal(2)) for n in range(100)] + [("EU", 500, Decimal(1), None), ("Asia", 500, None, None), ("EU", None, Decimal(1), None)]
    per_order = spark.createDataFrame(rows, "market string, order_number int, _revenue decimal(28,2), _profit decimal(28,2)")
    by_slice = reports._by_slice(per_order, ["market"]).cache()
    assert by_slice.count() == 3
    totals = by_slice.rollup("market").agg(*reports._slice_measures()).collect()
    assert {tuple(r) for r in totals} == {("EU", 102, 200, 101), ("Asia", None, None, 1), (None, 102, 200, 101)}


def test_kpi_matrix_rows_add_up(gold, sales):
    s = sales.assign(year=sales.order_date_key // 10000)
    s = s[s.year.isin([2015, 2016, 2017, 2018])]
    for r in reports.kpi_matrix(gold).collect():
        cells = [c for c in (r.revenue_2015, r.revenue_2016, r.revenue_2017, r.revenue_2018) if c is not None]
        part = s[s.market == r.market] if r.market is not None else s[s.market.isna()]
        assert sum(cells) == sum(v for v in part.sales_amount if v is not None)


def test_executive_trend_growth(gold):
    rows = {r.year: r for r in reports.executive_trend(gold).collect()}
    for y, r in rows.items():
        prev = rows.get(y - 1)
        if prev is None or not prev.revenue:
            assert r.revenue_growth is None
        else:
            assert abs(r.revenue_growth - float((r.revenue - prev.revenue) / prev.revenue)) < 1e-9


def test_geo_summary_levels(gold, sales):
    rows = reports.geo_summary(gold).collect()
    assert {r.level for r in rows} == {0, 1, 2, 3}
    total = [r for r in rows if r.level == 3][0]
    assert total.orders == sales.order_number.dropna().nunique()
    assert sum(r.revenue or 0 for r in rows if r.level == 2) == total.revenue


def test_top_products_order_and_limit(gold, sales):
    rows = reports.top_products(gold, k=2).collect()
    dims = gold.dim_products.toPandas().set_index("product_key")
    s = sales[sales.product_key.notna() & sales.sales_amount.notna()]
    rev = s.groupby("product_key").sales_amount.apply(lambda v: sum(v))
    ranked = []
    for pk, v in rev.items():
        ranked.append((dims.loc[pk, "department_name"], -v, dims.loc[pk, "product_name"], pk))
    expected = {}
    for dept, negv, name, pk in sorted(ranked, key=lambda t: (str(t[0]), t[1], t[2], t[3])):
        expected.setdefault(dept, [])
        if len(expected[dept]) < 2:
            expected[dept].append(int(pk))
    got = {}
    for r in sorted(rows, key=lambda r: (str(r.department_name), r.rank)):
        got.setdefault(r.department_name, []).append(r.product_key)
    assert got == expected


def test_shipping_and_segments(gold, sales):
    for r in reports.shipping_performance(gold).collect():
        part = sales[sales.shipping_mode == r.shipping_mode]
        assert r.lines == len(part) and r.late_lines == int(part.late_delivery_risk.eq(True).sum())
    seg = reports.customer_segments(gold).collect()
    assert sum(r.revenue or 0 for r in seg) == sum(v for v in sales.sales_amount if v is not None)


def test_approx_distinct_visitors_within_bounds(gold):
    exact = gold.fact_access_logs.toPandas()
    truth = exact.groupby(["product_key", "date_key"], dropna=False).ip.nunique()
    for r in reports.approx_distinct_visitors(gold).collect():
        key = (r.product_key if r.product_key is not None else float("nan"), r.date_key if r.date_key is not None else float("nan"))
        n = truth.get(key)
        if n is None:
            continue
        assert abs(r.visitors_est - n) <= max(1, 0.05 * n)


def test_visitors_of_many_small_groups_take_little_memory(gold):
    # Such an aggregate keeps a few groups in memory, each with a sketch as large as what it has seen.
    plan = reports.approx_distinct_visitors(gold)._jdf.queryExecution().sparkPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_order_value_quantiles_within_rank_tolerance(gold, sales):
    s = sales[sales.order_number.notna() & sales.item_total.notna()]
    values = s.groupby(["market", "order_number"], dropna=False).item_total.apply(lambda v: sum(v)).reset_index()
    for r in reports.order_value_quantiles(gold).collect():
        v = sorted(float(x) for x in (values[values.market == r.market] if r.market else values[values.market.isna()]).item_total)
        assert r.orders == len(v)
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            import math

            exact_rank = math.ceil(p * len(v))
            est_rank = sum(1 for x in v if x <= est)
            assert abs(est_rank - exact_rank) <= max(1, 0.01 * len(v)) or abs(est - v[exact_rank - 1]) <= 0.05 * abs(v[exact_rank - 1])
