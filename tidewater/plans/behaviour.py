"""How customers and visitors behave: visits to the shop, baskets, and customer details over time.

A busy crawler, a bestseller or a large buyer may hold a good part of all rows.  Rows are
therefore first reduced to what the result needs (one row per minute, order or day), which
combines map-side and bounds what a window over one visitor or customer has to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import name_key, parse_wallclock, trim_spaces
from tidewater.plans.silver import as_typed_logs, as_typed_orders, distinct_rows

CUSTOMER_DETAILS = ["customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode"]


def visitor_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each address: runs of views with at most ``gap_minutes`` between one and the next.

    Views without a time or an address are left out.  ``views`` counts repeated rows, and
    ``products`` the distinct names, case and padding aside.  The window that finds where visits start holds one row
    per address and time of view, however many views an address has in that minute.
    """
    views = (
        as_typed_logs(logs)
        .select("ip", F.col("event_timestamp").alias("time"), F.col("_tw_name_key").alias("product"))
        .where(F.col("ip").isNotNull() & F.col("time").isNotNull())
        .groupBy("ip", "time", "product")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("ip").orderBy("time")
    before = F.lag("time").over(in_order)
    starts = F.when(before.isNull() | (before < F.col("time") - F.expr(f"INTERVAL '{gap_minutes}' MINUTE")), F.col("time"))
    times = (
        views.select("ip", "time")
        .distinct()
        .withColumn("starts", starts)
        .select("ip", "time", F.last("starts", ignorenulls=True).over(in_order).alias("visit_start"))
    )
    return (
        views.join(times, ["ip", "time"])
        .groupBy("ip", "visit_start", "product")
        .agg(F.max("time").alias("time"), F.sum("n").alias("n"))
        .groupBy("ip", "visit_start")
        .agg(F.max("time").alias("visit_end"), F.sum("n").alias("views"), F.count("product").alias("products"))
    )


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that orders hold both of, and how far that exceeds chance (``lift``).

    Names are compared without case and padding.  Repeated lines and quantities don't matter.
    """
    held = (
        orders.select(trim_spaces("order_id").alias("order"), name_key("product_name").alias("product"))
        .where(F.col("order").isNotNull())
        .distinct()
    )
    all_orders = held.select(F.count_distinct("order")).first()[0]
    held = held.where(F.col("product").isNotNull())
    one, other = held.withColumnRenamed("product", "product_a"), held.withColumnRenamed("product", "product_b")
    pairs = (
        one.join(other, "order")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    holding = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(holding.toDF("product_a", "orders_a"), "product_a")
        .join(holding.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.lit(all_orders) / chance).alias("lift"),
        )
    )


def customer_history(orders: DataFrame) -> DataFrame:
    """Versions of each customer's segment and address, with the days on which they were valid.

    The details of a day are those of the order line that sorts first, NULL first.  Days in a
    row with the same details make one version, which lasts until the next one starts.
    Lines without a customer or an order day are left out.
    """
    key = F.col("order_date_key")
    day = F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
    rows = as_typed_orders(orders).select("customer_id", "order_date_key", *CUSTOMER_DETAILS)
    days = (
        distinct_rows(rows.where(F.col("customer_id").isNotNull() & key.isNotNull()))
        .groupBy("customer_id", "order_date_key")
        .agg(F.min(F.struct(*CUSTOMER_DETAILS)).alias("details"))
        .select("customer_id", day.alias("valid_from"), "details")
    )
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    following = F.lead("valid_from").over(in_order)
    return (
        days.withColumn("before", F.lag("details").over(in_order))
        .where(~F.col("details").eqNullSafe(F.col("before")))
        .select(
            "customer_id", "details.*", "valid_from",
            F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
        )
    )


def as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Each row of ``rows`` (``key``, ``at``) with the last of the ``versions`` that starts at or before it.

    ``versions`` has ``key``, ``since`` and a struct column ``version``.  Both inputs are merged in order of time and the last
    version is carried along.  Rows before the first version get NULL.
    """
    merged = rows.select(key, F.col(at), F.lit(None).cast(versions.schema["version"].dataType).alias("version")).unionByName(
        versions.select(key, F.col(since).alias(at), "version")
    )
    in_order = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("is_row", F.col("version").isNull()).withColumn("version", F.last("version", ignorenulls=True).over(in_order))
    return carried.where("is_row").drop("is_row")


def sales_by_address_at_order_time(orders: DataFrame) -> DataFrame:
    """Lines, orders, revenue and profit by order year and by where the customer lived then.

    Only distinct days of each customer meet the versions of their address, however many lines a customer has.
    """
    key = F.col("order_date_key")
    day = F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
    sales = (
        as_typed_orders(orders)
        .select("customer_id", day.alias("day"), "order_id", "sales_amount", "profit_per_order")
        .groupBy("customer_id", "day", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"), F.sum("profit_per_order").alias("profit"))
    )
    address = ["customer_country", "customer_state", "customer_city"]
    history = customer_history(orders).select("customer_id", "valid_from", F.struct(*address).alias("version"))
    days = sales.select("customer_id", "day").where("customer_id IS NOT NULL AND day IS NOT NULL").distinct()
    lived = as_of(days, history, "customer_id", "day", "valid_from").select("customer_id", "day", "version.*")
    return (
        sales.join(lived, ["customer_id", "day"], "left")
        .groupBy(F.year("day").alias("order_year"), *address)
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.sum("profit").cast("decimal(28,2)").alias("profit"),
        )
    )


def views_before_order(orders: DataFrame, logs: DataFrame, days: int = 7) -> DataFrame:
    """For each order line, the views of its product in the ``days`` before the order, and the latest of them.

    The views up to the order less those up to the start of the window give the number, so no line meets single views.
    Running sums are kept for each product and day, and from day to day, so a product that everybody views
    is spread over as many tasks as it has days.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def seconds(column: str):
        return F.timestamp_diff("SECOND", epoch, parse_wallclock(column))

    lines = (
        orders.select("order_item_id", name_key("product_name").alias("product"), seconds("order_date").alias("ordered"))
        .where(F.col("ordered").isNotNull())
        .groupBy("order_item_id")
        .agg(F.min(F.struct("ordered", "product")).alias("line"))
        .select("order_item_id", "line.*")
    )
    ends = F.explode(F.array(F.struct(F.col("ordered").alias("at"), F.lit(1).alias("sign")), F.struct((F.col("ordered") - days * 86_400).alias("at"), F.lit(-1).alias("sign"))))
    points = lines.select("product", "ordered").distinct().select("product", "ordered", ends.alias("end")).select("product", "ordered", "end.*")
    views = (
        logs.select(name_key("product").alias("product"), seconds("date").alias("at"))
        .where(F.col("at").isNotNull())
        .groupBy("product", "at")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    events = points.withColumn("views", F.lit(0)).unionByName(views, allowMissingColumns=True)
    events = events.withColumn("day", F.floor(F.col("at") / 86_400)).withColumn("viewed", F.when(F.col("views") > 0, F.col("at")))
    in_day = Window.partitionBy("product", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = (
        events.groupBy("product", "day")
        .agg(F.sum("views").alias("views"), F.max("viewed").alias("viewed"))
        .select(
            "product", "day",
            F.coalesce(F.sum("views").over(earlier_days), F.lit(0)).alias("views_before"), F.max("viewed").over(earlier_days).alias("viewed_before"),
        )
    )
    counted = (
        events.withColumn("views", F.coalesce(F.sum("views").over(in_day), F.lit(0)))
        .withColumn("viewed", F.max("viewed").over(in_day))
        .where(F.col("sign").isNotNull())
        .join(by_day, ["product", "day"])
        .groupBy("product", "ordered")
        .agg(
            F.sum(F.col("sign") * (F.col("views") + F.col("views_before"))).alias("views"),
            F.max(F.when(F.col("sign") == 1, F.coalesce("viewed", "viewed_before"))).alias("last_view"),
        )
    )
    return lines.join(counted, ["product", "ordered"], "left").select(
        "order_item_id",
        F.timestamp_add("SECOND", F.col("ordered"), epoch).alias("order_time"),
        F.coalesce("views", F.lit(0)).alias("views"),
        F.when(F.col("views") > 0, F.timestamp_add("SECOND", F.col("last_view"), epoch)).alias("last_view"),
    )
