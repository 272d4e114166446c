"""Dashboard reports over the gold layer.

Measures used throughout: revenue is the sum of ``sales_amount`` (as loaded,
before discount), profit the sum of ``profit_per_order``, orders the number of
distinct non-NULL ``order_number``.  Sums skip NULLs and are NULL when nothing
is left.

Scale notes
-----------
* Facts are aggregated before they meet a dimension, never joined row by row
  with each other: joining the page-view fact to the sales fact on product would
  fan out to billions of rows.
* Where a distinct order count must survive roll-ups (cube, rollup, segments,
  categories), the fact is first reduced to one row per order and grouping
  value; the roll-up then works on that much smaller set.
* A cube or rollup repeats its input for every subtotal.  Orders that lie in one
  slice are therefore added up per slice first; only the few others are repeated
  one by one (:func:`_by_slice`).
* Dimensions are broadcast only behind a row-count check
  (:func:`tidewater.operators.joins.lookup_join`); the calendar is bounded by
  its configured range.
* Approximate measures use Spark's mergeable sketches (HyperLogLog and
  Greenwald-Khanna quantile summaries), which combine map-side, so a market or
  product holding a third of all rows costs no single hot task.  The HyperLogLog
  sketches grow with what they have seen, so many small groups take little memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small, lookup_join
from tidewater.plans.gold import Gold

MONEY_SUM = "decimal(28,2)"


def _revenue(col: str = "sales_amount") -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _orders(col: str = "order_number") -> Column:
    return F.count_distinct(col)


def _year(key: str = "order_date_key") -> Column:
    return F.expr(f"{key} div 10000").cast("int")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


# ---------------------------------------------------------------------------
# Home
# ---------------------------------------------------------------------------
def headline_kpis(gold: Gold) -> DataFrame:
    """One row: revenue, profit, orders, customers (distinct on the fact) and catalog products."""
    facts = gold.fact_sales.agg(
        _revenue().alias("revenue"),
        _revenue("profit_per_order").alias("profit"),
        _orders().alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    ).withColumn("_one", F.lit(1))
    catalog = gold.dim_products.agg(F.count_if(F.col("is_in_catalog")).alias("catalog_products")).withColumn(
        "_one", F.lit(1)
    )
    return facts.join(catalog, "_one").select("revenue", "profit", "orders", "customers", "catalog_products")


def product_views_vs_sales(gold: Gold) -> DataFrame:
    """Views beside units, revenue and orders for every product; each fact is aggregated first."""
    views = (
        gold.fact_access_logs.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    sales = (
        gold.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            _revenue().alias("revenue"),
            _orders().alias("orders"),
            F.lit(True).alias("_has_lines"),
        )
    )
    dim = gold.dim_products.select("product_key", "product_name", "is_in_catalog")
    joined = dim.join(views, "product_key", "left").join(sales, "product_key", "left")
    no_lines = F.col("_has_lines").isNull()
    return joined.select(
        "product_key",
        "product_name",
        "is_in_catalog",
        F.coalesce("views", F.lit(0).cast("long")).alias("views"),
        F.when(no_lines, F.lit(0).cast("long")).otherwise(F.col("units")).alias("units"),
        F.when(no_lines, F.lit(0).cast(MONEY_SUM)).otherwise(F.col("revenue")).alias("revenue"),
        F.when(no_lines, F.lit(0).cast("long")).otherwise(F.col("orders")).alias("orders"),
    )


# ---------------------------------------------------------------------------
# Slicers and matrix
# ---------------------------------------------------------------------------
def _sales_with_segment(gold: Gold, grain: list[Column | str]) -> DataFrame:
    """Sales reduced to one row per grain value and order, with the customer's segment attached."""
    per_order = gold.fact_sales.groupBy(*grain, "customer_key", "order_number").agg(
        F.sum("sales_amount").alias("_revenue"), F.sum("profit_per_order").alias("_profit")
    )
    segments = gold.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_segment")
    return lookup_join(per_order, segments, F.col("customer_key"), "_ck", "left")


def _by_slice(per_order: DataFrame, slices: list[str]) -> DataFrame:
    """Revenue, profit and orders per slice, ready to be rolled up with :func:`_slice_measures`.

    An order with a single row in ``per_order`` counts once in its slice and in each subtotal over it, so such orders
    are plain numbers that add up.  An order with several rows keeps a row of its own per slice, with its number in
    ``_shared``, as a subtotal over these slices must count it once.
    """
    shared = (
        per_order.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(F.col("order_number").alias("_shared"))
    )
    marked = per_order.join(shared, F.col("order_number") == F.col("_shared"), "left")
    return marked.groupBy(*slices, "_shared").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_profit").alias("_profit"),
        F.count_if(F.col("order_number").isNotNull() & F.col("_shared").isNull()).alias("_single"),
    )


def _slice_measures() -> list[Column]:
    return [
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("_profit").cast(MONEY_SUM).alias("profit"),
        (F.sum("_single") + F.count_distinct("_shared")).alias("orders"),
    ]


def kpi_slices(gold: Gold) -> DataFrame:
    """Revenue, profit and orders for every subset of (market, year, segment, shipping mode).

    ``grouping_id`` has bit 8 for market, 4 year, 2 segment and 1 shipping mode
    set when that column is rolled up, so NULL values and subtotals stay apart.
    """
    slices = ["market", "year", "customer_segment", "shipping_mode"]
    base = _sales_with_segment(gold, ["market", _year().alias("year"), "shipping_mode"])
    return (
        _by_slice(base, slices)
        .cube(*slices)
        .agg(F.grouping_id().cast("int").alias("grouping_id"), *_slice_measures())
        .select(*slices, "grouping_id", "revenue", "profit", "orders")
    )


def kpi_matrix(gold: Gold, years: tuple[int, ...] = (2015, 2016, 2017, 2018)) -> DataFrame:
    """Revenue with one row per market and one column per order year (listed years only)."""
    lines = gold.fact_sales.select("market", _year().alias("year"), "sales_amount").where(
        F.col("year").isin(*years)
    )
    pivoted = lines.groupBy("market").pivot("year", list(years)).agg(_revenue())
    return pivoted.select("market", *[F.col(str(y)).cast(MONEY_SUM).alias(f"revenue_{y}") for y in years])


# ---------------------------------------------------------------------------
# Executive and financial
# ---------------------------------------------------------------------------
def executive_trend(gold: Gold) -> DataFrame:
    """Revenue, profit and orders per order year, with growth against the previous calendar year."""
    yearly = (
        gold.fact_sales.where(F.col("order_date_key").isNotNull())
        .groupBy(_year().alias("year"))
        .agg(_revenue().alias("revenue"), _revenue("profit_per_order").alias("profit"), _orders().alias("orders"))
    )
    # Each year's revenue also goes to the next year, where grouping puts it beside that year's own.
    measures = ["revenue", "profit", "orders"]
    own = F.struct("year", *measures, F.lit(None).cast(yearly.schema["revenue"].dataType).alias("_prev"))
    ahead = F.struct(
        (F.col("year") + 1).alias("year"),
        *(F.lit(None).cast(yearly.schema[m].dataType).alias(m) for m in measures),
        F.col("revenue").alias("_prev"),
    )
    joined = (
        yearly.select(F.inline(F.array(own, ahead)))
        .groupBy("year")
        .agg(*(F.max(c).alias(c) for c in [*measures, "_prev"]))
        .where("orders IS NOT NULL")
    )
    return joined.select(
        "year",
        "revenue",
        "profit",
        "orders",
        _ratio(F.col("revenue") - F.col("_prev"), F.col("_prev")).alias("revenue_growth"),
    )


def financial_summary(gold: Gold) -> DataFrame:
    """Monthly gross sales, discounts, net sales, profit and margin (profit over net)."""
    monthly = (
        gold.fact_sales.where(F.col("order_date_key").isNotNull())
        .groupBy(
            _year().alias("year"),
            F.expr("(order_date_key div 100) % 100").cast("int").alias("month"),
        )
        .agg(
            _revenue().alias("gross"),
            _revenue("discount_amount").alias("discount"),
            _revenue("item_total").alias("net"),
            _revenue("profit_per_order").alias("profit"),
        )
    )
    return monthly.withColumn("margin", _ratio(F.col("profit"), F.col("net")))


# ---------------------------------------------------------------------------
# Sales, customers, digital, operations, products, geography
# ---------------------------------------------------------------------------
def sales_by_category(gold: Gold) -> DataFrame:
    """Revenue, units, lines and orders per product department and category."""
    per_order = gold.fact_sales.groupBy("product_key", "order_number").agg(
        F.sum("sales_amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )
    names = gold.dim_products.select(F.col("product_key").alias("_pk"), "department_name", "category_name")
    named = lookup_join(per_order, names, F.col("product_key"), "_pk", "left")
    return named.groupBy("department_name", "category_name").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_lines").cast("long").alias("lines"),
        _orders().alias("orders"),
    )


def customer_segments(gold: Gold) -> DataFrame:
    """Customers, orders, revenue and average order value per customer segment."""
    base = _sales_with_segment(gold, [])
    seg = base.groupBy("customer_segment").agg(
        F.count_distinct("customer_key").alias("customers"),
        _orders().alias("orders"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return seg.withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))


def digital_traffic(gold: Gold) -> DataFrame:
    """Page views and distinct visitor addresses by calendar weekday and logged hour."""
    dates = broadcast_if_small(gold.dim_dates.select("date_key", "day_of_week"))
    views = gold.fact_access_logs.select("date_key", "hour", "ip").join(dates, "date_key")
    return views.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("ip").alias("distinct_ips")
    )


def shipping_performance(gold: Gold) -> DataFrame:
    """Late-delivery rate and real against scheduled shipping days per shipping mode."""
    return (
        gold.fact_sales.groupBy("shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(F.col("late_delivery_risk"), F.lit(False))).alias("late_lines"),
            F.avg("days_for_shipping_real").alias("avg_real_days"),
            F.avg("days_for_shipping_scheduled").alias("avg_scheduled_days"),
        )
        .select(
            "shipping_mode",
            "lines",
            "late_lines",
            _ratio(F.col("late_lines"), F.col("lines")).alias("late_rate"),
            "avg_real_days",
            "avg_scheduled_days",
        )
    )


def top_products(gold: Gold, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each department.

    Revenue is aggregated per product first, so the ranking window sees one row
    per product; Spark's window group limit keeps only the top ``k`` per
    department before the window's shuffle.
    """
    revenue = (
        gold.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_revenue().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    names = gold.dim_products.select(F.col("product_key").alias("_pk"), "product_name", "department_name")
    named = lookup_join(revenue, names, F.col("product_key"), "_pk", "left")
    ranking = Window.partitionBy("department_name").orderBy(
        F.col("revenue").desc(), F.col("product_name").asc_nulls_first(), F.col("product_key").asc()
    )
    return (
        named.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("department_name", F.col("rank").cast("int").alias("rank"), "product_key", "product_name", "revenue")
    )


def geo_summary(gold: Gold) -> DataFrame:
    """Revenue, profit and orders by market, region and country with subtotals and a grand total.

    ``level`` counts the rolled-up columns (0 country, 1 region, 2 market, 3 total).
    """
    per_order = gold.fact_sales.groupBy("market", "order_region", "order_country", "order_number").agg(
        F.sum("sales_amount").alias("_revenue"), F.sum("profit_per_order").alias("_profit")
    )
    slices = ["market", "order_region", "order_country"]
    return (
        _by_slice(per_order, slices)
        .rollup(*slices)
        .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"), *_slice_measures())
        .select("level", *slices, "revenue", "profit", "orders")
    )


# ---------------------------------------------------------------------------
# Approximate measures
# ---------------------------------------------------------------------------
def approx_distinct_visitors(gold: Gold, relative_sd: float = 0.01) -> DataFrame:
    """Exact views and an estimate of distinct visitor addresses per product and day."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))  # as a power of 2
    address = F.when(F.col("ip").isNotNull(), F.xxhash64("ip"))  # a sketch passes over empty texts, but not over their hash
    return gold.fact_access_logs.groupBy("product_key", "date_key").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg(address, registers)).cast("double").alias("visitors_est"),
    )


def order_value_quantiles(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order value per market.

    An order's value is the sum of ``item_total`` over its lines in the market.
    """
    values = (
        gold.fact_sales.where(F.col("order_number").isNotNull() & F.col("item_total").isNotNull())
        .groupBy("market", "order_number")
        .agg(F.sum("item_total").alias("_value"))
    )
    q = values.groupBy("market").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "market",
        "orders",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


REPORTS = {
    "headline_kpis": headline_kpis,
    "product_views_vs_sales": product_views_vs_sales,
    "kpi_slices": kpi_slices,
    "kpi_matrix": kpi_matrix,
    "executive_trend": executive_trend,
    "financial_summary": financial_summary,
    "sales_by_category": sales_by_category,
    "customer_segments": customer_segments,
    "digital_traffic": digital_traffic,
    "shipping_performance": shipping_performance,
    "top_products": top_products,
    "geo_summary": geo_summary,
    "approx_distinct_visitors": approx_distinct_visitors,
    "order_value_quantiles": order_value_quantiles,
}
