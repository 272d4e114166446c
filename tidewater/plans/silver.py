"""Silver layer: the typed star schema built from the raw bronze tables.

Every function here is a pure ``DataFrame -> DataFrame`` plan; loading and
publishing live in :mod:`tidewater.plans.layers`.

Scale notes
-----------
* "One row per key, picked by an ordering" is an aggregate of ``min(struct(...))``
  rather than a ``row_number()`` window: the aggregate combines map-side, so a
  customer or product holding a third of all lines never lands whole in one task.
* Distinct products are grouped on case-folded keys with the smallest spelling
  kept by ``min``, again a map-side combined aggregate.
* Facts look up product keys with a size-checked broadcast (salted shuffle join
  above the bound) and get generated keys from
  :func:`tidewater.operators.keys.surrogate_key`, which never funnels rows through
  a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    mask_email,
    name_key,
    parse_coordinate,
    parse_flag,
    parse_hour,
    parse_int,
    parse_money,
    parse_rate,
    parse_wallclock,
    trim_spaces,
)
from tidewater.operators.audit import RunStamp, audit_columns
from tidewater.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from tidewater.operators.keys import surrogate_key

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)

CUSTOMER_ATTRIBUTES = [
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_zipcode",
    "latitude",
    "longitude",
]


def _fail_if_null(c: Column, message: str, strict: bool = True) -> Column:
    if not strict:
        return c
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


# Order-line texts the sales fact keeps, space-trimmed.
_FACT_TEXTS = [
    "delivery_status",
    "order_status",
    "shipping_mode",
    "market",
    "order_region",
    "order_state",
    "order_city",
    "order_country",
    "order_zipcode",
]

# ---------------------------------------------------------------------------
# Typed inputs: each raw text column is parsed once
# ---------------------------------------------------------------------------
_TYPED_MARK = "_tw_name_key"


def typed_order_lines(orders: DataFrame) -> DataFrame:
    """Every order line with every column the silver tables use, typed and trimmed once.

    The silver load writes this once and builds all dimensions and the sales
    fact from it, so the raw text is parsed a single time.  Dates are parsed in
    a first projection and turned into keys in a second, so each date text is
    parsed once per row.
    """
    parsed = orders.select(
        "*",
        parse_wallclock("order_date").alias("_order_ts"),
        parse_wallclock("shipping_date").alias("_ship_ts"),
    )
    return parsed.select(
        parse_int("order_id").alias("order_id"),
        parse_int("order_item_id").alias("order_item_id"),
        parse_int("customer_id").alias("customer_id"),
        name_key("product_name").alias(_TYPED_MARK),
        date_key("_order_ts").alias("order_date_key"),
        date_key("_ship_ts").alias("shipping_date_key"),
        parse_int("days_for_shipping_real").alias("days_for_shipping_real"),
        parse_int("days_for_shipment_scheduled").alias("days_for_shipping_scheduled"),
        parse_flag("late_delivery_risk").alias("late_delivery_risk"),
        *[trim_spaces(c).alias(c) for c in _FACT_TEXTS],
        parse_money("benefit_per_order").alias("benefit_per_order"),
        parse_money("sales_per_customer").alias("sales_per_customer"),
        parse_money("order_item_product_price").alias("product_price"),
        parse_int("order_item_quantity").alias("quantity"),
        parse_money("order_item_discount").alias("discount_amount"),
        parse_rate("order_item_discount_rate").alias("discount_rate"),
        parse_money("sales").alias("sales_amount"),
        parse_money("order_item_total").alias("item_total"),
        parse_money("order_profit_per_order").alias("profit_per_order"),
        parse_rate("order_item_profit_ratio").alias("profit_ratio"),
        trim_spaces("customer_fname").alias("first_name"),
        trim_spaces("customer_lname").alias("last_name"),
        trim_spaces("customer_segment").alias("customer_segment"),
        trim_spaces("customer_city").alias("customer_city"),
        trim_spaces("customer_state").alias("customer_state"),
        trim_spaces("customer_country").alias("customer_country"),
        trim_spaces("customer_zipcode").alias("customer_zipcode"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
        trim_spaces("customer_email").alias("email"),
        parse_int("department_id").alias("department_id"),
        trim_spaces("department_name").alias("department_name"),
        F.col("product_card_id").isNotNull().alias("_has_card"),
        parse_int("product_card_id").alias("product_card_id"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("product_description").alias("product_desc"),
        parse_int("product_category_id").alias("category_id"),
        trim_spaces("category_name").alias("category_name"),
    )


def as_typed_orders(orders: DataFrame) -> DataFrame:
    """``orders`` typed by :func:`typed_order_lines`, unless it already is."""
    return orders if _TYPED_MARK in orders.columns else typed_order_lines(orders)


def typed_access_logs(logs: DataFrame) -> DataFrame:
    """Every page view typed once: parsed time, date key, hour, trimmed address, path and names."""
    parsed = logs.select("*", parse_wallclock("date").alias("event_timestamp"))
    return parsed.select(
        name_key("product").alias(_TYPED_MARK),
        "event_timestamp",
        date_key("event_timestamp").alias("date_key"),
        parse_hour("hour").alias("hour"),
        trim_spaces("ip").alias("ip"),
        trim_spaces("url").alias("url"),
        trim_spaces("product").alias("product_name"),
        trim_spaces("category").alias("category_name"),
        trim_spaces("department").alias("department_name"),
    )


def as_typed_logs(logs: DataFrame) -> DataFrame:
    return logs if _TYPED_MARK in logs.columns else typed_access_logs(logs)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, found by hashing.

    A ``min`` over texts sorts its input.  After this step it sorts the few distinct rows, not
    every line; the condition on the count keeps the optimizer from merging the two steps.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.where(F.col("_copies") > 0).select(*df.columns)


# ---------------------------------------------------------------------------
# Departments
# ---------------------------------------------------------------------------
def dim_department(orders: DataFrame, stamp: RunStamp, strict: bool = True) -> DataFrame:
    """One row per department id found on the order lines.

    Names are space-trimmed and compared case-insensitively; the row shows the
    smallest spelling.  With ``strict`` (the load), a NULL id or one id carrying
    two different names fails the job when it runs; without it the table is
    built as it is, so quality checks can report the defect.  A line without a
    name tells nothing about it: the name on the department's other lines stands.
    """
    rows = distinct_rows(as_typed_orders(orders).select("department_id", "department_name"))
    grouped = rows.groupBy("department_id").agg(
        F.min("department_name").alias("department_name"),
        F.min(F.lower("department_name")).alias("_lo"),
        F.max(F.lower("department_name")).alias("_hi"),
    )
    if not strict:
        return audit_columns(grouped.select("department_id", "department_name"), stamp)
    conflict = F.raise_error(
        F.concat(
            F.lit("dim_department: two names for department id "),
            F.coalesce(F.col("department_id").cast("string"), F.lit("NULL")),
        )
    )
    checked = grouped.select(
        _fail_if_null(F.col("department_id"), "dim_department: NULL department id").alias("department_id"),
        F.when(F.col("_lo") != F.col("_hi"), conflict).otherwise(F.col("department_name")).alias("department_name"),
    )
    return audit_columns(checked, stamp)


# ---------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------
def customer_rows(orders: DataFrame) -> DataFrame:
    """The cleaned customer columns of every order line."""
    return as_typed_orders(orders).select("customer_id", "first_name", "last_name", *CUSTOMER_ATTRIBUTES)


def _name_order() -> list[Column]:
    """Sort order of a customer's name spellings: case-folded pair, then exact pair, NULL first."""
    return [
        F.lower("first_name").alias("_k1"),
        F.lower("last_name").alias("_k2"),
        F.col("first_name"),
        F.col("last_name"),
    ]


def _customer_output(best: str, stamp: RunStamp, strict: bool) -> list[Column]:
    return [
        _fail_if_null(F.col("customer_id"), "dim_customer: NULL customer id", strict).alias("customer_id"),
        F.col(f"{best}.first_name").alias("first_name"),
        F.col(f"{best}.last_name").alias("last_name"),
        *[F.col(f"{best}.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
        stamp.column().alias("dwh_create_date"),
    ]


def dim_customer(orders: DataFrame, stamp: RunStamp, strict: bool = True) -> DataFrame:
    """One whole cleaned order-line row per customer id, by alphabetically first name.

    The chosen line is the smallest by (lower first, lower last, first, last,
    then the remaining columns), NULL first, all taken as one struct so every
    column comes from the same line.  With ``strict`` a NULL customer id fails
    the job; without it the NULL id is kept as one row for the checks to report.
    """
    rows = distinct_rows(customer_rows(orders))
    best = rows.groupBy("customer_id").agg(
        F.min(F.struct(*_name_order(), *[F.col(c) for c in CUSTOMER_ATTRIBUTES])).alias("_best")
    )
    return best.select(*_customer_output("_best", stamp, strict))


def dim_customer_most_frequent(orders: DataFrame, stamp: RunStamp, strict: bool = True) -> DataFrame:
    """Variant customer dimension keeping each customer's most frequent name spelling.

    Lines are counted per exact (first, last) pair, NULL being a value; the pair
    with most lines wins, ties going to the pair that sorts first as in
    :func:`dim_customer`.  Within the pair, the line :func:`dim_customer` would
    pick supplies the other columns.  Equal lines are counted by hashing first, and all
    steps are map-side combined aggregates.
    """
    rows = customer_rows(orders)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_lines"))
    pairs = counted.groupBy("customer_id", "first_name", "last_name").agg(
        F.sum("_lines").alias("_n"),
        F.min(F.struct(*[F.col(c) for c in CUSTOMER_ATTRIBUTES])).alias("_rest"),
    )
    best = pairs.groupBy("customer_id").agg(
        F.min(
            F.struct(
                (-F.col("_n")).alias("_neg_n"),
                *_name_order(),
                *[F.col(f"_rest.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
            )
        ).alias("_best")
    )
    return best.select(*_customer_output("_best", stamp, strict))


def masked_emails(orders: DataFrame) -> DataFrame:
    """One row per distinct (customer id, email) with the email's local part hidden."""
    pairs = as_typed_orders(orders).select("customer_id", "email").distinct()
    return pairs.select("customer_id", mask_email("email").alias("masked_email"))


# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------
_PRODUCT_TEXTS = ["product_name", "product_desc", "category_name", "department_name"]


def catalog_products(orders: DataFrame) -> DataFrame:
    """Distinct products sold on order lines that carry a card id (``is_in_catalog`` true).

    The price comes from the order item's price and the category id from the
    product's category id.  Texts compare case-insensitively and show their
    smallest trimmed spelling, so float noise and padding give one product row.
    """
    rows = (
        as_typed_orders(orders)
        .where(F.col("_has_card"))
        .select(
            "product_card_id",
            "product_name",
            "product_price",
            "product_desc",
            "category_id",
            "category_name",
            "department_id",
            "department_name",
        )
    )
    grouped = distinct_rows(rows).groupBy(
        "product_card_id",
        F.lower("product_name").alias("_n"),
        "product_price",
        F.lower("product_desc").alias("_d"),
        "category_id",
        F.lower("category_name").alias("_c"),
        "department_id",
        F.lower("department_name").alias("_p"),
    ).agg(*[F.min(c).alias(c) for c in _PRODUCT_TEXTS])
    return grouped.select(
        "product_card_id",
        "product_name",
        "product_price",
        "product_desc",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
        F.lit(True).alias("is_in_catalog"),
    )


def log_only_products(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Products seen in the access log whose name key is on no order line.

    The test is a null-aware ``NOT IN``: a single order line without a product
    name removes every log-only product, and a log row without a product never
    qualifies.  The log is reduced to its distinct products before the anti
    join, so the join handles one row per product, not one per view.
    """
    typed_orders = as_typed_orders(orders)
    null_names = typed_orders.agg(F.count_if(F.col("product_name").isNull())).scalar()
    order_keys = typed_orders.select(F.col(_TYPED_MARK).alias("_k")).distinct()
    seen = (
        as_typed_logs(logs)
        .select("product_name", "category_name", "department_name")
        .where(F.col("product_name").isNotNull())
    )
    distinct_products = distinct_rows(seen).groupBy(
        F.lower("product_name").alias("_k"),
        F.lower("category_name").alias("_c"),
        F.lower("department_name").alias("_p"),
    ).agg(*[F.min(c).alias(c) for c in ["product_name", "category_name", "department_name"]])
    qualifying = distinct_products.join(order_keys, "_k", "left_anti").where(null_names == F.lit(0))
    return qualifying.select(
        F.lit(None).cast("int").alias("product_card_id"),
        "product_name",
        F.lit(None).cast("decimal(18,2)").alias("product_price"),
        F.lit(None).cast("string").alias("product_desc"),
        F.lit(None).cast("int").alias("category_id"),
        "category_name",
        F.lit(None).cast("int").alias("department_id"),
        "department_name",
        F.lit(False).alias("is_in_catalog"),
    )


def product_rows(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Catalog products plus log-only products, each with what its key hangs on: the name key and a number among equal ones.

    A load refuses products with equal name keys; only checks see numbers above 1.
    """
    products = catalog_products(orders).unionByName(log_only_products(logs, orders))
    alike = Window.partitionBy("name_key").orderBy(*[F.col(c).asc_nulls_first() for c in products.columns])
    return products.withColumn("name_key", name_key("product_name")).withColumn("copy", F.row_number().over(alike))


PRODUCT_KEYS = "name_key string, copy int, product_key int"


def _same_product(a: DataFrame, b: DataFrame) -> Column:
    return a["name_key"].eqNullSafe(b["name_key"]) & (a["copy"] == b["copy"])


def product_keys(products: DataFrame, known: DataFrame) -> DataFrame:
    """The keys of all products ever loaded: ``known`` ones as they are, new ``products`` numbered after them.

    A product keeps its key when it leaves the catalog, returns, or is sold after it was only viewed.
    """
    new = products.select("name_key", "copy")
    new = new.join(known, _same_product(new, known), "left_anti")
    last = known.agg(F.coalesce(F.max("product_key"), F.lit(0))).scalar()
    numbered = surrogate_key(new, "number", key_type="int")
    return known.unionByName(numbered.select("name_key", "copy", (F.col("number") + last).cast("int").alias("product_key")))


def with_product_keys(products: DataFrame, keys: DataFrame, stamp: RunStamp) -> DataFrame:
    """The product dimension: ``products`` with their keys from :func:`product_keys`."""
    columns = [c for c in products.columns if c not in ("name_key", "copy")]
    keyed = products.join(keys, _same_product(products, keys)).select(keys["product_key"], *[products[c] for c in columns])
    return audit_columns(keyed, stamp)


def dim_product(orders: DataFrame, logs: DataFrame, stamp: RunStamp, known: DataFrame | None = None) -> DataFrame:
    """Catalog products plus log-only products with a generated ``product_key``, that of ``known`` products unchanged."""
    products = product_rows(orders, logs)
    if known is None:
        known = orders.sparkSession.createDataFrame([], PRODUCT_KEYS)
    return with_product_keys(products, product_keys(products, known), stamp)


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------
def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Week is the ISO week stored beside the calendar year, weekday 1 is Sunday,
    and month and day names are English, whatever the session's locale or zone.
    """
    days = (end - start).days + 1
    d = F.col("full_date")
    base = spark.range(days).select(F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias("full_date"))
    return base.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofweek(d).cast("smallint").alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d)).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------
def _product_lookup(dim_product: DataFrame) -> DataFrame:
    return dim_product.select(name_key("product_name").alias("_dim_key"), "product_key")


def sales_rows(orders: DataFrame) -> DataFrame:
    """Every order line typed and cleaned, with the product name key for the lookup."""
    return as_typed_orders(orders).select(
        "order_id", "order_item_id", "customer_id", _TYPED_MARK, *[c for c in FACT_SALES_COLUMNS[4:]]
    )


FACT_SALES_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "product_key",
    "order_date_key",
    "shipping_date_key",
    "days_for_shipping_real",
    "days_for_shipping_scheduled",
    "late_delivery_risk",
    "delivery_status",
    "order_status",
    "shipping_mode",
    "market",
    "order_region",
    "order_state",
    "order_city",
    "order_country",
    "order_zipcode",
    "benefit_per_order",
    "sales_per_customer",
    "product_price",
    "quantity",
    "discount_amount",
    "discount_rate",
    "sales_amount",
    "item_total",
    "profit_per_order",
    "profit_ratio",
]


def fact_sales(
    orders: DataFrame,
    dim_product: DataFrame,
    stamp: RunStamp,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    keyed: bool = True,
) -> DataFrame:
    """Every order line, typed, with its product key and a generated ``sales_id``.

    No line is filtered or deduplicated; a line whose name key matches k product
    rows appears k times, and one matching none gets a NULL product key.  With
    ``keyed=False`` the ``sales_id`` column is NULL: reports, which never read
    it, then skip the numbering and its two shuffles.
    """
    rows = sales_rows(orders)
    joined = lookup_join(rows, _product_lookup(dim_product), F.col("_tw_name_key"), "_dim_key", "left", max_broadcast_rows)
    facts = joined.select(*FACT_SALES_COLUMNS)
    if keyed:
        facts = surrogate_key(facts, "sales_id", spread_by=["order_id", "order_item_id", "customer_id"])
    else:
        facts = facts.select(F.lit(None).cast("bigint").alias("sales_id"), *FACT_SALES_COLUMNS)
    return audit_columns(facts, stamp)


def access_log_rows(logs: DataFrame) -> DataFrame:
    """Every page view typed: parsed time, date key, hour from the hour column, trimmed address and path."""
    return as_typed_logs(logs).select(_TYPED_MARK, "event_timestamp", "date_key", "hour", "ip", "url")


FACT_ACCESS_LOG_COLUMNS = ["product_key", "event_timestamp", "date_key", "hour", "ip", "url"]


def access_log_with_products(logs: DataFrame, dim_product: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    rows = access_log_rows(logs)
    joined = lookup_join(rows, _product_lookup(dim_product), F.col("_tw_name_key"), "_dim_key", "left", max_broadcast_rows)
    return joined.select(*FACT_ACCESS_LOG_COLUMNS)


def fact_access_log(
    logs: DataFrame,
    dim_product: DataFrame,
    stamp: RunStamp,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    keyed: bool = True,
) -> DataFrame:
    """Every page view with product key, parsed time, date key, hour, address and path, keyed by ``log_id``.

    With ``keyed=False`` the ``log_id`` column is NULL and no numbering runs.
    """
    facts = access_log_with_products(logs, dim_product, max_broadcast_rows)
    if keyed:
        facts = surrogate_key(facts, "log_id", spread_by=["hour", "ip", "url"])
    else:
        facts = facts.select(F.lit(None).cast("bigint").alias("log_id"), *FACT_ACCESS_LOG_COLUMNS)
    return audit_columns(facts, stamp)
