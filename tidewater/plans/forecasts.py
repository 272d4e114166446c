"""Forecasts from the order history: demand for purchasing, late deliveries for customer service.

Both learn from lines ordered before a start day only, by grouped sums that combine before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import date_key, name_key, parse_flag, parse_int, parse_wallclock, trim_spaces

MONTHS_AHEAD = 3
# A month counts for half as much as one that is so many months younger.
HALF_LIFE_MONTHS = 12
# Weight of what similar products sell, in months of a product's own history.
POOLED_MONTHS = 1.0
# Weight of an average month against one year's figure for a calendar month.
AVERAGE_YEARS = 2.0

# Line details known at order time, from the most to the least telling.
LATENESS_DETAILS = ["order_status", "shipping_mode", "market"]
# Weight of a group's rate in each of its parts, in lines.
GROUP_LINES = 200


# Sums of such numbers do not depend on the order of the rows, as those of doubles do in their last digits.
_EXACT = "decimal(38,12)"


def _total(c: Column) -> Column:
    return F.sum(c.cast(_EXACT)).cast("double")


def demand_forecast(orders: DataFrame, start: int = 201711) -> DataFrame:
    """Units of every product in each of the three months from ``start`` (yyyymm) on.

    A forecast is the product's recent monthly level times the season of its department.  Months
    without a sale count as zero from a product's first sale on.  The level leans on the department's
    average product when a history is short, and a season on the average month when years are few.
    Lines ordered from ``start`` on change nothing.
    """
    first_ahead = start // 100 * 12 + start % 100 - 1
    day = parse_wallclock("order_date")
    units = (
        orders.select(
            name_key("product_name").alias("product"),
            F.lower(trim_spaces("department_name")).alias("department"),
            (F.year(day) * 12 + F.month(day) - 1).alias("m"),
            parse_int("order_item_quantity").alias("quantity"),
        )
        .where((F.col("m") < first_ahead) & F.col("quantity").isNotNull())
        .groupBy("product", "m")
        .agg(F.min("department").alias("department"), F.sum("quantity").alias("units"))
    )
    history = units.groupBy("product").agg(
        F.coalesce(F.min("department"), F.lit("")).alias("department"), F.min("m").alias("since")
    )
    # One row for each product and month of its history: at most a few hundred for a product.
    months = (
        history.select("product", "department", F.explode(F.sequence("since", F.lit(first_ahead - 1))).alias("m"))
        .join(units.select("product", "m", "units"), ["product", "m"], "left")
        .withColumn("units", F.coalesce("units", F.lit(0)))
        .withColumn("season", F.col("m") % 12)
    )
    by_season = months.groupBy("department", "season").agg(
        F.avg("units").alias("average"), F.count_distinct("m").alias("years")
    )
    usual = F.avg(F.col("average").cast(_EXACT)).over(Window.partitionBy("department")).cast("double")  # twelve rows for each department
    season = (F.col("average") * F.col("years") + usual * AVERAGE_YEARS) / (usual * (F.col("years") + AVERAGE_YEARS))
    seasons = by_season.select("department", "season", F.coalesce(season, F.lit(1.0)).alias("factor"))
    weight = F.pow(F.lit(0.5), (first_ahead - F.col("m")) / HALF_LIFE_MONTHS)
    levels = (
        months.join(seasons, ["department", "season"])
        .groupBy("product", "department")
        .agg(_total(weight * F.col("units")).alias("sold"), _total(weight * F.col("factor")).alias("expected"))
    )
    alike = levels.groupBy("department").agg((_total(F.col("sold")) / _total(F.col("expected"))).alias("alike"))
    level = (F.col("sold") + F.col("alike") * POOLED_MONTHS) / (F.col("expected") + POOLED_MONTHS)
    ahead = F.explode(F.sequence(F.lit(first_ahead), F.lit(first_ahead + MONTHS_AHEAD - 1)))
    month = (F.floor(F.col("m") / 12) * 100 + F.col("m") % 12 + 1).cast("int")
    return (
        levels.join(alike, "department")
        .select("product", "department", level.alias("level"), ahead.alias("m"))
        .withColumn("season", F.col("m") % 12)
        .join(seasons, ["department", "season"], "left")
        .select(
            "product", month.alias("month"),
            F.greatest(F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)), F.lit(0.0)).alias("units_forecast"),
        )
    )


def late_delivery_forecast(orders: DataFrame, start: dt.date = dt.date(2017, 7, 1)) -> DataFrame:
    """How likely each line ordered from ``start`` on is to arrive late.

    The share of late lines is taken from the lines ordered before, first of all of them, then by order
    status, then by shipping mode within a status, then by market.  Each share leans on that of the group
    around it, so small groups stay close to it and unseen ones equal it.  Nothing that is known only after an
    order ships is read of the scored lines.
    """
    day = date_key(parse_wallclock("order_date"))
    first = start.year * 10000 + start.month * 100 + start.day
    details = [F.coalesce(F.lower(trim_spaces(c)), F.lit("")).alias(c) for c in LATENESS_DETAILS]
    lines = orders.select("order_item_id", day.alias("day"), parse_flag("late_delivery_risk").alias("late"), *details)
    counts = (
        lines.where((F.col("day") < first) & F.col("late").isNotNull())
        .groupBy(*LATENESS_DETAILS)
        .agg(F.count("*").alias("n"), F.count_if("late").alias("late"))
    )
    # Copies of a line are alike; of others with the same id, the details that sort first count.
    scored = lines.where(F.col("day") >= first).groupBy("order_item_id").agg(F.min(F.struct(*LATENESS_DETAILS)).alias("details"))
    scored = scored.select("order_item_id", "details.*")

    share = counts.agg(F.coalesce(F.sum("late") / F.sum("n"), F.lit(0.5)).alias("share"))
    scored = scored.withColumn("share", share.scalar())
    for depth in range(1, len(LATENESS_DETAILS) + 1):
        group = LATENESS_DETAILS[:depth]
        own = counts.groupBy(*group).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        leaning = (F.coalesce("late", F.lit(0)) + F.col("share") * GROUP_LINES) / (F.coalesce("n", F.lit(0)) + GROUP_LINES)
        scored = scored.join(own, group, "left").withColumn("share", leaning).drop("n", "late")
    return scored.select("order_item_id", F.col("share").alias("late_probability"))

