"""Typing and cleaning of raw text columns."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater import functions as tf


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_rounds_half_away_from_zero_and_rejects_other_shapes(spark):
    got = one_column(spark, ["199.9900055", "12,5", "-1.005", "1,234.50", "1e2", " 7 ", "", None], tf.parse_money)
    assert got == [Decimal("199.99"), Decimal("12.50"), Decimal("-1.01"), None, None, Decimal("7.00"), None, None]


def test_integer_parse(spark):
    got = one_column(spark, [" 7 ", "1.5", "2147483648", "+12", "-3", "\t4", "", None], tf.parse_int)
    assert got == [7, None, None, 12, -3, None, None, None]


def test_flag_parse(spark):
    got = one_column(spark, ["0", "2", "TRUE", "false", "yes", "1", None], tf.parse_flag)
    assert got == [False, True, True, False, None, True, None]


def test_hour_keeps_unsigned_tiny_integers(spark):
    assert one_column(spark, ["23", "200", "256", "-1", None, "x"], tf.parse_hour) == [23, 200, None, None, None, None]


def test_wallclock_and_date_key(spark):
    values = ["1/31/2018 2:56", "2/30/2018 1:00", "1/1/2017", "12/31/2017 23:59:59", "1/1/2017 24:00", "2017-01-01 10:00", None]
    got = one_column(spark, values, tf.parse_wallclock)
    assert got == [
        dt.datetime(2018, 1, 31, 2, 56),
        None,
        dt.datetime(2017, 1, 1),
        dt.datetime(2017, 12, 31, 23, 59, 59),
        None,
        None,
        None,
    ]
    keys = one_column(spark, values[:2], lambda c: tf.date_key(tf.parse_wallclock(c)))
    assert keys == [20180131, None]


def test_wallclock_ignores_daylight_saving_of_the_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/11/2018 2:30",)], "v string")
        row = df.select(tf.parse_wallclock("v").alias("t")).select(F.hour("t"), F.minute("t"), "t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row[0], row[1], row[2]) == (2, 30, dt.datetime(2018, 3, 11, 2, 30))


def test_windows_1252_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\xe9\x80\x92\x96 ok"),)], "b binary")
    assert df.select(tf.decode_cp1252("b")).first()[0] == "é€’– ok"


def test_full_name_treats_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", None), (None, None), ("Ann", "Lee")], "f string, l string")
    assert [r[0] for r in df.select(tf.full_name("f", "l")).collect()] == ["Ann ", " ", "Ann Lee"]


def test_mask_email(spark):
    got = one_column(spark, ["ann.lee7@mail.test", "nobody", "@host", None, "a@b@c"], tf.mask_email)
    assert got == ["***@mail.test", "***", "***@host", None, "***@b@c"]


@pytest.mark.parametrize(
    "ip, loose, strict",
    [
        (None, True, True),
        ("1.2.3", True, True),
        ("1.2.3.4.5", True, True),
        ("a.2.3.4", True, True),
        ("1.2.3.256", True, True),
        ("1.a.b.c", False, True),
        ("-1.2.3.4", False, True),
        ("10.0.0.1", False, False),
        ("255.255.255.255", False, False),
        (".1.2.3", True, True),
    ],
)
def test_ip_rules(spark, ip, loose, strict):
    df = spark.createDataFrame([(ip,)], "ip string")
    row = df.select(tf.ip_invalid_loose("ip").alias("l"), tf.ip_invalid_strict("ip").alias("s")).first()
    assert (row.l, row.s) == (loose, strict)


def test_trim_keeps_tabs(spark):
    assert one_column(spark, ["\t a  ", "  b "], tf.trim_spaces) == ["\t a", "b"]
