"""Data-quality checks on the silver layer.

Each ``dq_*`` function returns what a data steward reads: violating rows, a
count, or a profile.  :func:`quality_report` runs all of them and reports one
pass/fail line per check.  The report folds the row-level checks of a table into
one aggregate, so each large table is scanned a handful of times, not once per
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import ip_invalid_loose, ip_invalid_strict, name_key
from tidewater.operators import checks
from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.silver import CALENDAR_END, CALENDAR_START


# ---------------------------------------------------------------------------
# Customer dimension
# ---------------------------------------------------------------------------
def dq_customer_key(dim_customer: DataFrame) -> DataFrame:
    return checks.key_violations(dim_customer, "customer_id")


def dq_customer_whitespace(dim_customer: DataFrame) -> DataFrame:
    return checks.whitespace_violations(dim_customer, ["first_name", "last_name"], "customer_id")


def dq_customer_countries(dim_customer: DataFrame) -> DataFrame:
    return checks.domain_profile(dim_customer, "customer_country")


# ---------------------------------------------------------------------------
# Product dimension
# ---------------------------------------------------------------------------
def dq_product_key(dim_product: DataFrame) -> DataFrame:
    return checks.key_violations(dim_product, "product_key")


def dq_catalog_card_id(dim_product: DataFrame) -> DataFrame:
    return dim_product.where(F.col("is_in_catalog") & F.col("product_card_id").isNull()).select("product_key")


def dq_catalog_split(dim_product: DataFrame) -> DataFrame:
    return checks.group_profile(dim_product, "is_in_catalog", "product_count")


def dq_product_whitespace(dim_product: DataFrame) -> DataFrame:
    return checks.whitespace_violations(dim_product, ["product_name"], "product_key")


def dq_product_name_conflicts(dim_product: DataFrame) -> DataFrame:
    """Name keys on more than one product row (they would multiply fact rows), with their distinct prices."""
    return (
        dim_product.groupBy(name_key("product_name").alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("product_price").alias("prices"),
        )
        .where(F.col("row_count") > 1)
    )


# ---------------------------------------------------------------------------
# Department and calendar dimensions
# ---------------------------------------------------------------------------
def dq_department_key(dim_department: DataFrame) -> DataFrame:
    return checks.key_violations(dim_department, "department_id")


def dq_department_whitespace(dim_department: DataFrame) -> DataFrame:
    return checks.whitespace_violations(dim_department, ["department_name"], "department_id")


def dq_date_key(dim_date: DataFrame) -> DataFrame:
    return checks.key_violations(dim_date, "date_key")


def dq_date_range(dim_date: DataFrame) -> DataFrame:
    return dim_date.agg(
        F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
        F.count(F.lit(1)).alias("total_days"),
    )


# ---------------------------------------------------------------------------
# Sales fact
# ---------------------------------------------------------------------------
def dq_sales_key(fact_sales: DataFrame) -> DataFrame:
    return checks.key_violations(fact_sales, "sales_id")


def dq_unmatched_products(fact_sales: DataFrame) -> DataFrame:
    return checks.count_where(fact_sales, F.col("product_key").isNull(), "unmatched_products")


def dq_unmatched_customers(fact_sales: DataFrame) -> DataFrame:
    return checks.count_where(fact_sales, F.col("customer_id").isNull(), "unmatched_customers")


def ship_before_order_rows(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose both date keys are calendar days and whose shipping day precedes the order day.

    The calendar is small and bounded by its date range, so it is broadcast
    after a size check; each role is an inner join, as a row outside the
    calendar cannot be judged.
    """
    dates = broadcast_if_small(dim_date.select("date_key", "full_date"))
    ordered = dates.select(F.col("date_key").alias("_o_key"), F.col("full_date").alias("_o_date"))
    shipped = dates.select(F.col("date_key").alias("_s_key"), F.col("full_date").alias("_s_date"))
    joined = (
        fact_sales.select("order_date_key", "shipping_date_key")
        .join(ordered, F.col("order_date_key") == F.col("_o_key"))
        .join(shipped, F.col("shipping_date_key") == F.col("_s_key"))
    )
    return joined.where(F.col("_s_date") < F.col("_o_date"))


def dq_ship_before_order(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    return checks.row_count(ship_before_order_rows(fact_sales, dim_date), "ship_before_order")


def _sales_formula_broken() -> Column:
    return checks.tolerance_mismatch(F.col("sales_amount"), F.col("product_price") * F.col("quantity"))


def _item_total_broken() -> Column:
    return checks.tolerance_mismatch(F.col("item_total"), F.col("sales_amount") - F.col("discount_amount"))


def dq_sales_formula(fact_sales: DataFrame) -> DataFrame:
    return checks.count_where(fact_sales, _sales_formula_broken(), "sales_formula_mismatches")


def dq_item_total_formula(fact_sales: DataFrame) -> DataFrame:
    return checks.count_where(fact_sales, _item_total_broken(), "item_total_mismatches")


def dq_delivery_statuses(fact_sales: DataFrame) -> DataFrame:
    return checks.domain_profile(fact_sales, "delivery_status")


def dq_order_statuses(fact_sales: DataFrame) -> DataFrame:
    return checks.domain_profile(fact_sales, "order_status")


# ---------------------------------------------------------------------------
# Access-log fact
# ---------------------------------------------------------------------------
def dq_log_key(fact_access_log: DataFrame) -> DataFrame:
    return checks.key_violations(fact_access_log, "log_id")


def dq_unmatched_log_products(fact_access_log: DataFrame) -> DataFrame:
    return checks.count_where(fact_access_log, F.col("product_key").isNull(), "unmatched_log_products")


def dq_url_whitespace(fact_access_log: DataFrame) -> DataFrame:
    return checks.whitespace_violations(fact_access_log, ["url"], "log_id")


def dq_invalid_ips(fact_access_log: DataFrame) -> DataFrame:
    """Rows with a missing or malformed address by the loose rule (only the first part must be numeric)."""
    return checks.count_where(fact_access_log, ip_invalid_loose("ip"), "invalid_ips")


def dq_invalid_ips_strict(fact_access_log: DataFrame) -> DataFrame:
    """Rows whose address is not four dot-separated parts of 1-3 digits, each 0 to 255."""
    return checks.count_where(fact_access_log, ip_invalid_strict("ip"), "invalid_ips")


# ---------------------------------------------------------------------------
# Reconciliation of bronze and silver
# ---------------------------------------------------------------------------
def dq_sales_row_counts(orders: DataFrame, fact_sales: DataFrame) -> DataFrame:
    return checks.reconciliation(orders, "bronze_sales_rows", fact_sales, "silver_sales_rows")


def dq_log_row_counts(logs: DataFrame, fact_access_log: DataFrame) -> DataFrame:
    return checks.reconciliation(logs, "bronze_log_rows", fact_access_log, "silver_log_rows")


# ---------------------------------------------------------------------------
# The combined report
# ---------------------------------------------------------------------------
def _outside(column: str, allowed: list[str]) -> Column:
    """Distinct values of ``column`` outside ``allowed``, NULL counting as one value."""
    return F.count_distinct(F.when(~F.col(column).isin(allowed), F.col(column))) + F.coalesce(
        F.max(F.col(column).isNull()).cast("long"), F.lit(0)
    )


def _stack(summary: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row summary with one column per check into rows ``(check_name, violations)``."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return summary.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, violations)")


def _count_of(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def quality_report(
    orders: DataFrame,
    logs: DataFrame,
    silver: dict[str, DataFrame],
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
) -> DataFrame:
    """One row per check: ``check_name``, ``violations`` and ``passed`` (violations = 0).

    Listing checks count the rows they list, counting checks report their count,
    reconciliations the absolute difference, domain profiles the distinct values
    outside the documented list (NULL included), and the calendar profile 0 when
    it spans the configured range.  The catalog split is a profile only: NULL.
    """
    cust, prod, dept = silver["dim_customer"], silver["dim_product"], silver["dim_department"]
    date, sales, log = silver["dim_date"], silver["fact_sales"], silver["fact_access_log"]
    days = (calendar_end - calendar_start).days + 1

    parts = [
        _count_of(dq_customer_key(cust), "dq_customer_key"),
        _stack(
            cust.agg(
                F.count_if(checks.untrimmed(F.col("first_name")) | checks.untrimmed(F.col("last_name"))).alias(
                    "dq_customer_whitespace"
                ),
                _outside("customer_country", schemas.CUSTOMER_COUNTRIES).alias("dq_customer_countries"),
            ),
            ["dq_customer_whitespace", "dq_customer_countries"],
        ),
        _count_of(dq_product_key(prod), "dq_product_key"),
        _stack(
            prod.agg(
                F.count_if(F.col("is_in_catalog") & F.col("product_card_id").isNull()).alias("dq_catalog_card_id"),
                F.count_if(checks.untrimmed(F.col("product_name"))).alias("dq_product_whitespace"),
            ),
            ["dq_catalog_card_id", "dq_product_whitespace"],
        ),
        prod.sparkSession.range(1).select(
            F.lit("dq_catalog_split").alias("check_name"), F.lit(None).cast("long").alias("violations")
        ),
        _count_of(dq_product_name_conflicts(prod), "dq_product_name_conflicts"),
        _count_of(dq_department_key(dept), "dq_department_key"),
        _count_of(dq_department_whitespace(dept), "dq_department_whitespace"),
        _count_of(dq_date_key(date), "dq_date_key"),
        date.agg(
            F.when(
                (F.min("full_date") == F.lit(calendar_start.isoformat()).cast("date"))
                & (F.max("full_date") == F.lit(calendar_end.isoformat()).cast("date"))
                & (F.count(F.lit(1)) == days),
                F.lit(0),
            )
            .otherwise(F.lit(1))
            .cast("long")
            .alias("violations")
        ).select(F.lit("dq_date_range").alias("check_name"), "violations"),
        _count_of(dq_sales_key(sales), "dq_sales_key"),
        _stack(
            sales.agg(
                F.count_if(F.col("product_key").isNull()).alias("dq_unmatched_products"),
                F.count_if(F.col("customer_id").isNull()).alias("dq_unmatched_customers"),
                F.count_if(F.coalesce(_sales_formula_broken(), F.lit(False))).alias("dq_sales_formula"),
                F.count_if(F.coalesce(_item_total_broken(), F.lit(False))).alias("dq_item_total_formula"),
                _outside("delivery_status", schemas.DELIVERY_STATUSES).alias("dq_delivery_statuses"),
                _outside("order_status", schemas.ORDER_STATUSES).alias("dq_order_statuses"),
            ),
            [
                "dq_unmatched_products",
                "dq_unmatched_customers",
                "dq_sales_formula",
                "dq_item_total_formula",
                "dq_delivery_statuses",
                "dq_order_statuses",
            ],
        ),
        _count_of(ship_before_order_rows(sales, date), "dq_ship_before_order"),
        _count_of(dq_log_key(log), "dq_log_key"),
        _stack(
            log.agg(
                F.count_if(F.col("product_key").isNull()).alias("dq_unmatched_log_products"),
                F.count_if(checks.untrimmed(F.col("url"))).alias("dq_url_whitespace"),
                F.count_if(ip_invalid_loose("ip")).alias("dq_invalid_ips"),
                F.count_if(ip_invalid_strict("ip")).alias("dq_invalid_ips_strict"),
            ),
            ["dq_unmatched_log_products", "dq_url_whitespace", "dq_invalid_ips", "dq_invalid_ips_strict"],
        ),
        _stack(
            dq_sales_row_counts(orders, sales).select(
                F.abs(F.col("bronze_sales_rows") - F.col("silver_sales_rows")).alias("dq_sales_row_counts")
            ),
            ["dq_sales_row_counts"],
        ),
        _stack(
            dq_log_row_counts(logs, log).select(
                F.abs(F.col("bronze_log_rows") - F.col("silver_log_rows")).alias("dq_log_row_counts")
            ),
            ["dq_log_row_counts"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )
