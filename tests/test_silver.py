"""Silver dimensions and facts on small made-up order lines and page views."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import logs, orders
from tidewater.operators.audit import RunStamp
from tidewater.plans import silver

STAMP = RunStamp()


def test_customer_picks_alphabetically_first_name_and_variant_most_frequent(spark):
    rows = [{"customer_fname": "Zoe", "customer_city": "Z"}] * 3 + [{"customer_fname": "Ann", "customer_city": "A"}]
    o = orders(spark, *rows)
    first = silver.dim_customer(o, STAMP).first()
    frequent = silver.dim_customer_most_frequent(o, STAMP).first()
    assert (first.first_name, first.customer_city) == ("Ann", "A")
    assert (frequent.first_name, frequent.customer_city) == ("Zoe", "Z")


def test_customer_null_name_sorts_first_and_row_is_whole(spark):
    o = orders(
        spark,
        {"customer_fname": " ann ", "customer_lname": "Lee", "latitude": "18,5"},
        {"customer_fname": None, "customer_lname": "Zed", "latitude": "19.1234567"},
    )
    row = silver.dim_customer(o, STAMP).first()
    assert (row.first_name, row.last_name, row.latitude) == (None, "Zed", Decimal("19.123457"))


def test_customer_null_id_fails_only_when_strict(spark):
    o = orders(spark, {"customer_id": "x1"}, {"customer_id": "2"})
    with pytest.raises(PySparkException):
        silver.dim_customer(o, STAMP).collect()
    assert silver.dim_customer(o, STAMP, strict=False).count() == 2


def test_department_names_case_insensitive_and_conflicts_fail(spark):
    o = orders(spark, {"department_name": " outdoors"}, {"department_name": "Outdoors "})
    rows = silver.dim_department(o, STAMP).collect()
    assert [(r.department_id, r.department_name) for r in rows] == [(2, "Outdoors")]
    bad = orders(spark, {"department_name": "Outdoors"}, {"department_name": "Fitness"})
    with pytest.raises(PySparkException):
        silver.dim_department(bad, STAMP).collect()
    assert silver.dim_department(bad, STAMP, strict=False).count() == 1


def test_department_takes_its_name_from_the_lines_that_have_one(spark):
    o = orders(spark, {"department_name": None}, {"department_name": "Outdoors"}, {"department_id": "3", "department_name": None})
    rows = silver.dim_department(o, STAMP).collect()
    assert sorted((r.department_id, r.department_name) for r in rows) == [(2, "Outdoors"), (3, None)]


def test_catalog_products_collapse_noise_and_split_on_two_prices(spark):
    o = orders(
        spark,
        {"order_item_product_price": "37.9500008"},
        {"order_item_product_price": "37.95", "product_name": " trail tent"},
        {"order_item_product_price": "40.00"},
        {"product_card_id": None, "product_name": "No Card"},
    )
    rows = sorted(silver.catalog_products(o).collect(), key=lambda r: r.product_price)
    assert [(r.product_name, r.product_price) for r in rows] == [
        ("Trail Tent", Decimal("37.95")),
        ("Trail Tent", Decimal("40.00")),
    ]
    assert all(r.is_in_catalog for r in rows)


def test_log_only_products_null_aware(spark):
    o = orders(spark, {})
    lg = logs(spark, {}, {"product": "GIFT CARD 1 ", "category": "Cards", "department": "Clearance"}, {"product": "gift card 1"}, {"product": None})
    rows = silver.log_only_products(lg, o).collect()
    got = sorted((r.product_name, r.category_name, r.department_name, r.is_in_catalog, r.product_card_id) for r in rows)
    assert got == [("GIFT CARD 1", "Cards", "Clearance", False, None), ("gift card 1", "Tents", "Outdoors", False, None)]
    with_null = orders(spark, {}, {"product_name": None})
    assert silver.log_only_products(lg, with_null).count() == 0


def test_dim_product_keys_are_dense_and_lookups_multiply(spark):
    o = orders(spark, {"order_item_product_price": "37.95"}, {"order_item_product_price": "40.00", "order_item_id": "1001"})
    lg = logs(spark, {}, {"product": "Lamp X", "category": "Lamps", "department": "Home"})
    dp = silver.dim_product(o, lg, STAMP)
    keys = sorted(r.product_key for r in dp.collect())
    assert keys == [1, 2, 3]
    fs = silver.fact_sales(o, dp, STAMP)
    assert fs.count() == 4
    assert sorted(r.sales_id for r in fs.collect()) == [1, 2, 3, 4]
    fa = silver.fact_access_log(lg, dp, STAMP)
    assert fa.count() == 3
    assert fa.where(F.col("product_key").isNull()).count() == 0


def test_dim_date_calendar(spark):
    d = silver.dim_date(spark)
    assert d.count() == 1461
    assert d.where("is_weekend").count() == 418
    by_key = {r.date_key: r for r in d.where(F.col("date_key").isin(20160101, 20181231, 20150104)).collect()}
    assert by_key[20160101].week_of_year == 53 and by_key[20160101].year == 2016
    assert by_key[20181231].week_of_year == 1
    sunday = by_key[20150104]
    assert (sunday.day_of_week, sunday.day_name, sunday.month_name, sunday.is_weekend) == (1, "Sunday", "January", True)


def test_fact_sales_typing(spark):
    o = orders(
        spark,
        {
            "late_delivery_risk": "yes",
            "order_date": "2/30/2017 10:15",
            "shipping_date": "3/1/2017",
            "sales": "1e2",
            "order_status": " COMPLETE ",
        },
    )
    dp = silver.dim_product(o, logs(spark, {}), STAMP)
    row = silver.fact_sales(o, dp, STAMP).first()
    assert row.late_delivery_risk is None
    assert row.order_date_key is None and row.shipping_date_key == 20170301
    assert row.sales_amount is None and row.order_status == "COMPLETE"
    assert row.dwh_create_date == STAMP.at


def test_access_log_fact_keeps_bad_values(spark):
    lg = logs(spark, {"hour": "200", "ip": " 10.a.b.c ", "url": "/x "}, {"hour": "-1", "date": "6/31/2017 1:00"})
    dp = silver.dim_product(orders(spark, {}), lg, STAMP)
    rows = sorted(silver.fact_access_log(lg, dp, STAMP).collect(), key=lambda r: r.log_id)
    by_hour = {r.hour: r for r in rows}
    assert set(by_hour) == {200, None}
    assert by_hour[200].ip == "10.a.b.c" and by_hour[200].url == "/x"
    assert by_hour[200].event_timestamp == dt.datetime(2017, 6, 1, 10, 2)
    assert by_hour[None].event_timestamp is None and by_hour[None].date_key is None


def test_masked_emails_distinct_pairs(spark):
    o = orders(spark, {}, {}, {"customer_email": "zed@host.test"}, {"customer_email": None})
    rows = sorted((r.customer_id, r.masked_email or "") for r in silver.masked_emails(o).collect())
    assert rows == [(1, ""), (1, "***@host.test"), (1, "***@mail.test")]
