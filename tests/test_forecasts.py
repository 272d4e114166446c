"""Forecasts beat simple rules on the delivered orders and know nothing of later days."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import orders
from tidewater.functions import parse_flag, parse_int, parse_wallclock
from tidewater.plans import forecasts
from tidewater.sources import tables


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return tables.order_lines(spark, os.path.join(data_dir, "sf0.01")).withColumn("_ts", parse_wallclock("order_date")).cache()


def test_demand_is_closer_than_that_of_the_year_before(lines):
    found = {(r.product, r.month): r.units_forecast for r in forecasts.demand_forecast(lines).collect()}
    month = F.year("_ts") * 100 + F.month("_ts")
    sold = lines.groupBy(F.lower(F.trim("product_name")).alias("p"), month.alias("m")).agg(F.sum(parse_int("order_item_quantity")).alias("n"))
    units = {(r.p, r.m): r.n or 0 for r in sold.collect()}
    known = {p for p, m in units if m and m < 201711}
    assert set(found) == {(p, m) for p in known for m in (201711, 201712, 201801)} and min(found.values()) >= 0
    error = sum(abs(n - units.get(key, 0)) for key, n in found.items())
    repeated = sum(abs(units.get((p, m - 100), 0) - units.get((p, m), 0)) for p, m in found)
    assert error <= 0.9 * repeated


def test_later_orders_change_no_demand_forecast(spark):
    def line(name, date, n):
        return {"product_name": name, "order_date": date, "order_item_quantity": n}

    before = [line("Tent", "10/31/2017 23:59", "6"), line(" tent", "12/1/2016 8:00", "2"), line("Rope", "1/1/2017", "1"), line("Axe", None, "4")]
    later = [line("Tent", "11/1/2017 0:00", "900"), line("New", "12/1/2017 0:00", "5"), line("Rope", "2/30/2017", "70"), line("Axe", "1/1/2017", "x")]
    few, more = (sorted(forecasts.demand_forecast(orders(spark, *rows)).collect()) for rows in (before, before + later))
    assert few == more and [(r["product"], r.month) for r in few] == [(p, m) for p in ("rope", "tent") for m in (201711, 201712, 201801)]
    assert forecasts.demand_forecast(orders(spark, *later[:2])).collect() == []


def test_late_deliveries_are_told_better_than_by_their_share(lines):
    found = forecasts.late_delivery_forecast(lines)
    risk = parse_flag("late_delivery_risk").cast("double")
    share = lines.where("_ts < '2017-07-01'").agg(F.avg(risk)).first()[0]
    scored = lines.where("_ts >= '2017-07-01'").dropDuplicates(["order_item_id"])
    joined = scored.join(found, "order_item_id", "left")
    own, plain, rows, missing = joined.agg(
        F.avg(F.pow(F.col("late_probability") - risk, 2)), F.avg(F.pow(F.lit(share) - risk, 2)), F.count("*"),
        F.count_if(~F.coalesce(F.col("late_probability").between(0, 1), F.lit(False))),
    ).first()
    assert own <= 0.98 * plain and missing == 0 and rows == found.count()


def test_what_happens_after_an_order_changes_no_score(lines):
    later = F.col("_ts") >= "2017-07-01"
    unknown = ["shipping_date", "days_for_shipping_real", "delivery_status", "late_delivery_risk"]
    changed = lines.withColumns({c: F.when(later, F.lit("1")).otherwise(F.col(c)) for c in unknown})
    one, other = ({tuple(r) for r in forecasts.late_delivery_forecast(x).collect()} for x in (lines, changed))
    assert one == other and len(one) > 100


def test_lines_without_any_history_are_scored(spark):
    rows = [{"order_date": "7/1/2017 0:00"}, {"order_date": None, "order_item_id": "2"}, {"order_date": "7/2/2017", "order_item_id": "3", "market": None}]
    assert {tuple(r) for r in forecasts.late_delivery_forecast(orders(spark, *rows, rows[0])).collect()} == {("1000", 0.5), ("3", 0.5)}
