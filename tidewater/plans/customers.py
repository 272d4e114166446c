"""How loyal and how valuable customers are: returning customers by first month, and scores for marketing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import reference_text as t
from tidewater.plans.silver import as_typed_orders

SCORES = 5
VALUES_PER_BUCKET = 100_000


def customer_retention(orders: DataFrame) -> DataFrame:
    """For the customers who first ordered in a month, how many ordered again in each later month, and for how much.

    Lines without a customer or an order day are left out.  Orders are first added up by customer and month, so the
    search for first months holds no more than a customer's months.
    """
    months = (
        as_typed_orders(orders)
        .where("customer_id IS NOT NULL AND order_date_key IS NOT NULL")
        .groupBy("customer_id", F.floor(F.col("order_date_key") / 100).cast("int").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    )

    def number(month: str) -> Column:
        return F.floor(F.col(month) / 100) * 12 + F.col(month) % 100

    active = months.groupBy("first_month", (number("month") - number("first_month")).cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    won = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first_month"))
    return active.select("first_month", "months_later", won.alias("cohort_customers"), "customers", "revenue")


def _least_values(values: DataFrame) -> DataFrame:
    """The least ``value`` of each ``measure`` that earns each ``score``.

    A score tells how large a share of all rows has a lower value.  Values are counted in buckets of
    VALUES_PER_BUCKET whole numbers, which bounds what a window holds, and the few buckets are then added up in order.
    """
    before = Window.unboundedPreceding, -1
    counts = (
        values.groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.col("value") / VALUES_PER_BUCKET))
    )
    of_measure = Window.partitionBy("measure")
    buckets = (
        counts.groupBy("measure", "bucket")
        .agg(F.sum("n").alias("held"))
        .select(
            "measure", "bucket", F.sum("held").over(of_measure).alias("all"),
            F.coalesce(F.sum("held").over(of_measure.orderBy("bucket").rowsBetween(*before)), F.lit(0)).alias("lower"),
        )
    )
    in_bucket = Window.partitionBy("measure", "bucket").orderBy("value").rowsBetween(*before)
    lower = F.col("lower") + F.coalesce(F.sum("n").over(in_bucket), F.lit(0))
    return (
        counts.join(buckets, ["measure", "bucket"])
        .select("measure", "value", (1 + F.floor(SCORES * lower / F.col("all"))).cast("int").alias("score"))
        .groupBy("measure", "score")
        .agg(F.min("value").alias("value"))
    )


def customer_value_scores(orders: DataFrame) -> DataFrame:
    """Every customer's last order, number of orders and revenue, each with a score from 1 to 5, 5 being the best.

    Lines without a customer or an order day are left out.  Equal values have equal scores.
    """
    key = F.col("order_date_key")
    day = F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
    customers = (
        as_typed_orders(orders)
        .where("customer_id IS NOT NULL AND order_date_key IS NOT NULL")
        .groupBy("customer_id", "order_id")  # a large customer's lines are added up by order first
        .agg(F.max(day).alias("last_order"), F.sum("sales_amount").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.max("last_order").alias("last_order"), F.count("order_id").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )
    whole = {
        "recency_score": F.unix_date("last_order").cast("long"),
        "frequency_score": F.col("orders"),
        "revenue_score": (F.col("revenue") * 100).cast("long"),
    }
    values = customers.select(F.explode(F.create_map(*(x for k, v in whole.items() for x in (F.lit(k), v)))).alias("measure", "value"))
    least = _least_values(values).collect()  # at most one row for each measure and score

    def score(measure: str) -> Column:
        reached = [F.when(whole[measure] >= r.value, r.score) for r in least if r.measure == measure]
        return F.greatest(F.lit(1), F.lit(1), *reached).alias(measure)

    return customers.select("*", *map(score, whole))


_DAY = t.wallclock("order_date")
_LINES = f"""SELECT {t.integer('customer_id')} AS customer_id, {t.integer('order_id')} AS order_id,
           CAST({_DAY} AS DATE) AS day, {t.money('sales')} AS sales_amount
    FROM order_lines WHERE {t.integer('customer_id')} IS NOT NULL AND {_DAY} IS NOT NULL"""

CUSTOMER_RETENTION_SQL = f"""WITH
lines AS ({_LINES}),
won AS (SELECT customer_id, date_trunc('month', min(day)) AS won FROM lines GROUP BY 1),
sizes AS (SELECT won, count(*) AS n FROM won GROUP BY 1)
SELECT CAST(strftime(won, '%Y%m') AS INTEGER), CAST(date_diff('month', won, day) AS INTEGER), any_value(n),
       count(DISTINCT customer_id), sum(sales_amount)
FROM lines JOIN won USING (customer_id) JOIN sizes USING (won) GROUP BY 1, 2"""

_SCORE = "CAST(1 + (5 * (rank() OVER (ORDER BY {0}) - 1)) // count(*) OVER () AS INTEGER)"
CUSTOMER_VALUE_SCORES_SQL = f"""WITH
customers AS (
    SELECT customer_id, max(day) AS last_order, count(DISTINCT order_id) AS orders, coalesce(sum(sales_amount), 0) AS revenue
    FROM ({_LINES}) GROUP BY 1
)
SELECT *, {_SCORE.format('last_order')}, {_SCORE.format('orders')}, {_SCORE.format('revenue')} FROM customers"""
