"""Streaming jobs: a restart in the middle loses and duplicates nothing."""

import time
from collections import Counter

from pyspark.sql import functions as F

from helpers import logs, orders
from tidewater import jobs, schemas
from tidewater.functions import parse_wallclock
from tidewater.operators.audit import RunStamp
from tidewater.plans import layers, silver
from tidewater.plans.layers import Warehouse
from tidewater.sources import tables
from tidewater.streaming import access_log as streams


def _split_input(spark, small, scratch, parts=4):
    """Write the page views as ``parts`` files of consecutive rows, keeping arrival order."""
    logs = tables.access_logs(spark, small)
    ordered = logs.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = logs.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        ordered.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.parquet(
            f"{scratch}/in/part{i}"
        )
    return logs


FACT_COLUMNS = ["product_key", "event_timestamp", "date_key", "hour", "ip", "url"]


def _facts(df):
    return Counter(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def _lines(spark, *views):
    """Lines of access-log extract files; the views are made up for the test."""
    rows = [(f"access_{i % 2}.csv", i + 2, ",".join(view).encode("cp1252")) for i, view in enumerate(views)]
    return spark.createDataFrame(rows, schemas.EXTRACT_LINES)


def test_views_streamed_into_the_published_fact_survive_stops_anywhere(spark, scratch, monkeypatch):
    views = [("Trail Tent", "Tents", f"6/{d}/2017 10:02", "Jun", "10", "Outdoors", "10.0.0.1", f"/p/{d}") for d in range(1, 7)]
    views += [("Unknown €", "Tents", "6/9/2017 10:02", "Jun", "200", "Outdoors", "", "/p/9 "), views[0], ("cut", "off")]
    for k in range(3):
        _lines(spark, *views[3 * k : 3 * k + 3]).coalesce(1).write.parquet(f"{scratch}/in/{k}")
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh, orders(spark, {}), logs(spark, {}, {}))
    layers.publish_gold(wh)
    loaded = {r.log_id for r in spark.table("gold.fact_access_logs").collect()}
    arriving = spark.readStream.schema(schemas.EXTRACT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    publish, stage, stops, counts = wh.store.publish, wh.store.stage, iter([1, 2, 3, 4]), []

    def stopping(step, before):
        def run(*args, **kwargs):
            stop = next(stops, None)
            if stop and before:
                raise RuntimeError("stopped before the step")
            out = step(*args, **kwargs)
            if stop:
                raise RuntimeError("stopped after the step")
            return out

        return run

    monkeypatch.setattr(wh.store, "stage", stopping(stage, before=False))
    monkeypatch.setattr(wh.store, "publish", stopping(publish, before=False))
    for attempt in range(8):
        if attempt == 2:
            monkeypatch.setattr(wh.store, "stage", stage)
        try:
            streams.start_published_fact_stream(wh, arriving, "test", streams.access_log_lines).awaitTermination()
            break
        except Exception:
            counts.append(spark.table("gold.fact_access_logs").count())
    assert len(counts) == 4 and set(counts) <= {2, 5, 8, 10}
    raw = spark.createDataFrame([tuple(x or None for x in v) for v in views if len(v) == 8], schemas.ACCESS_LOGS)
    both = logs(spark, {}, {}).unionByName(raw)
    shown = spark.table("gold.fact_access_logs")
    assert _facts(shown) == _facts(silver.fact_access_log(both, wh.store.read("silver", "dim_product"), RunStamp()))
    ids = [r.log_id for r in shown.collect()]
    assert len(set(ids)) == len(ids) and loaded <= set(ids) and None not in ids
    assert [r.line for r in wh.store.read("etl", "access_log_rejects").collect()] == ["cut,off"]


def test_hourly_views_equal_batch_counts(spark, small, scratch):
    logs = _split_input(spark, small, scratch)
    target, ck = f"{scratch}/hourly", f"{scratch}/ck_h"
    q = streams.start_hourly_views_stream(spark, f"{scratch}/in/*", target, ck, max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.window_start, r.name_key): r.views for r in streams.read_hourly_views(spark, target).collect()}
    ts = logs.select(
        parse_wallclock("date").alias("t"), F.lower(F.trim("product")).alias("k")
    ).where(F.col("t").isNotNull())
    expected = ts.groupBy(F.date_trunc("hour", "t").alias("w"), "k").count()
    want = {(r.w, r.k): r["count"] for r in expected.collect()}
    assert got == want


def test_view_exactly_three_days_late_is_counted(spark, scratch):
    # made-up views: the second file holds one exactly 3 days behind the first, the third moves on
    for k, when in enumerate(["6/10/2017 10:30", "6/7/2017 10:30", "6/10/2017 10:40"]):
        logs(spark, {"date": when}).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        time.sleep(1.1)  # files are taken in order of their time
    q = streams.start_hourly_views_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    counts = {str(r.window_start): r.views for r in streams.read_hourly_views(spark, f"{scratch}/out").collect()}
    assert counts == {"2017-06-10 10:00:00": 2, "2017-06-07 10:00:00": 1}


def test_jobs_called_again_add_only_files_that_arrived_since(spark, scratch):
    # made-up delivery: two views at first, then a file with a third
    orders(spark, {}).write.parquet(f"{scratch}/order_lines.parquet")
    logs(spark, {"date": "6/10/2017 10:30"}, {"date": "6/10/2017 11:30"}).write.parquet(f"{scratch}/access_logs.parquet")
    before = {r.log_id: r for r in jobs.stream_access_log_silver(spark, scratch).collect()}
    assert len(before) == 2
    assert [r.views for r in jobs.hourly_product_views_stream(spark, scratch).collect()] == [1, 1]

    logs(spark, {"date": "6/10/2017 11:45"}).write.parquet(f"{scratch}/access_logs_2.parquet")
    after = {r.log_id: r for r in jobs.stream_access_log_silver(spark, scratch).collect()}
    assert len(after) == 3
    assert all(after[i] == row for i, row in before.items())  # load times included
    assert spark.table("silver.fact_access_log").count() == 3
    counts = {str(r.window_start): r.views for r in jobs.hourly_product_views_stream(spark, scratch).collect()}
    assert counts == {"2017-06-10 10:00:00": 1, "2017-06-10 11:00:00": 2}
