"""Quality checks pass on a clean load and catch seeded defects."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import _Silver
from tidewater.plans import quality


@pytest.fixture(scope="module")
def clean(spark, small):
    s = _Silver(spark, small)
    tables = {k: v.cache() for k, v in s.tables().items()}
    return s, tables


def test_clean_load_passes_row_level_checks(clean):
    s, t = clean
    assert quality.dq_customer_key(t["dim_customer"]).count() == 0
    assert quality.dq_product_key(t["dim_product"]).count() == 0
    assert quality.dq_sales_key(t["fact_sales"]).count() == 0
    assert quality.dq_log_key(t["fact_access_log"]).count() == 0
    assert quality.dq_date_key(t["dim_date"]).count() == 0
    assert quality.dq_customer_whitespace(t["dim_customer"]).count() == 0
    r = quality.dq_date_range(t["dim_date"]).first()
    assert (str(r.min_date), str(r.max_date), r.total_days) == ("2015-01-01", "2018-12-31", 1461)
    counts = quality.dq_sales_row_counts(s.orders, t["fact_sales"]).first()
    assert counts.bronze_sales_rows == counts.silver_sales_rows


def test_key_checks_catch_repeats_and_nulls(clean):
    _, t = clean
    cust = t["dim_customer"]
    bad = cust.unionByName(cust.where(F.col("customer_id") % 10 == 0)).unionByName(
        cust.limit(1).withColumn("customer_id", F.lit(None).cast("int"))
    )
    found = {r.customer_id: r.row_count for r in quality.dq_customer_key(bad).collect()}
    assert None in found and found[None] == 1
    assert len(found) - 1 == cust.where(F.col("customer_id") % 10 == 0).count() > 0


def test_whitespace_checks_catch_padding_but_not_null(clean):
    _, t = clean
    d = t["dim_department"]
    padded = d.withColumn(
        "department_name",
        F.when(F.col("department_id") % 2 == 0, F.concat(F.lit(" "), "department_name")).otherwise(
            F.concat("department_name", F.lit(" "))
        ),
    ).unionByName(d.limit(1).withColumn("department_name", F.lit(None).cast("string")))
    assert quality.dq_department_whitespace(padded).count() == d.count()


def test_formula_checks_are_strict_at_one_cent(clean):
    _, t = clean
    f = t["fact_sales"].where(F.col("sales_amount").isNotNull() & F.col("product_price").isNotNull() & F.col("quantity").isNotNull())
    base = quality.dq_sales_formula(f).first()[0]
    shifted = f.withColumn(
        "sales_amount",
        F.when(F.col("sales_id") % 10 == 0, F.col("sales_amount") + F.lit(Decimal("0.02")))
        .when(F.col("sales_id") % 10 == 1, F.col("sales_amount") + F.lit(Decimal("0.01")))
        .otherwise(F.col("sales_amount")),
    )
    caught = quality.dq_sales_formula(shifted).first()[0]
    expected = f.where((F.col("sales_id") % 10 == 0) & ~quality._sales_formula_broken()).count()
    assert caught - base == expected > 0


def test_domain_and_ship_before_order(clean):
    _, t = clean
    f = t["fact_sales"]
    odd = f.withColumn("order_status", F.when(F.col("sales_id") == 1, F.lit("Complete")).otherwise(F.col("order_status")))
    assert "Complete" in {r.order_status for r in quality.dq_order_statuses(odd).collect()}
    swapped = f.select(
        F.col("shipping_date_key").alias("order_date_key"), F.col("order_date_key").alias("shipping_date_key"), "sales_id"
    )
    before = quality.dq_ship_before_order(f, t["dim_date"]).first()[0]
    after = quality.dq_ship_before_order(swapped, t["dim_date"]).first()[0]
    assert after > before


def test_invalid_ips_strict_never_below_loose(clean):
    _, t = clean
    loose = quality.dq_invalid_ips(t["fact_access_log"]).first()[0]
    strict = quality.dq_invalid_ips_strict(t["fact_access_log"]).first()[0]
    assert strict >= loose


def test_report_has_27_checks_and_flags_defects(clean):
    s, t = clean
    report = {r.check_name: r for r in quality.quality_report(s.orders, s.logs, t).collect()}
    assert len(report) == 27
    assert report["dq_catalog_split"].violations is None and report["dq_catalog_split"].passed is None
    assert report["dq_date_range"].violations == 0
    assert report["dq_sales_key"].passed
    broken = dict(t)
    broken["fact_sales"] = t["fact_sales"].where(F.col("sales_id") % 10 != 0)
    again = {r.check_name: r for r in quality.quality_report(s.orders, s.logs, broken).collect()}
    assert again["dq_sales_row_counts"].violations > 0 and not again["dq_sales_row_counts"].passed
