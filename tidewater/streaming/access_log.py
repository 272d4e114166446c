"""Structured Streaming jobs over arriving page views.

* :func:`start_published_fact_stream` cleans each view exactly as the batch fact does, looks up its product in
  the published dimension, and appends it to the published page-view fact, where gold shows it beside the loaded ones.
* :func:`start_hourly_views_stream` counts views per product name key and hour
  of event time with a 3-day watermark, so rows up to 3 days late still count;
  each batch writes the groups it changed to a folder of its own (``batch_id=N``), and :func:`read_hourly_views` keeps
  the latest count per group.

Both keep their progress in a checkpoint folder.  A batch that is repeated after a stop or a lost
executor replaces itself, so no view is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater import schemas
from tidewater.functions import name_key, parse_wallclock
from tidewater.operators.audit import RunStamp
from tidewater.operators.keys import surrogate_key
from tidewater.plans.layers import Warehouse
from tidewater.plans.silver import access_log_with_products
from tidewater.sources import extracts


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wallclock_to_instant(c: Column) -> Column:
    """A zone-less wall-clock time as the instant of the same reading in UTC (zone-independent)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_to_wallclock(c: Column) -> Column:
    """Inverse of :func:`wallclock_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def access_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw page views arriving as Parquet files under ``source`` (declared schema, never inferred)."""
    reader = spark.readStream.schema(schemas.ACCESS_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# ---------------------------------------------------------------------------
# Page views, appended to the published fact batch by batch
# ---------------------------------------------------------------------------
# Ids of loaded views lie below; each later batch has a range of this size for its own.
IDS_OF_A_BATCH = 1 << 42


def access_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page views and rejected lines among arriving lines of access-log extract files."""
    return extracts.ingest_access_log_csv(lines), extracts.ingest_rejects(lines, [extracts.ACCESS_LOG_LAYOUT])


def published_fact_writer(wh: Warehouse, stream: str, split: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]):
    """A ``foreachBatch`` function that appends arriving page views to ``silver.fact_access_log``.

    ``split`` turns a batch into raw page views and, if it can have any, rejected lines, which go to
    ``etl.access_log_rejects``.  A batch is written to folders that no reader knows and then published in one step, under
    a name made of the ``stream`` and the batch.  A batch that is repeated after a stop finds its name published
    and adds nothing, or writes its rows anew.  Products that the published dimension lacks get no key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        mark = f"_{stream}_batch{batch_id}"
        loaded = wh.store.folders("silver", "fact_access_log")
        if any(folder.endswith(mark) for folder in loaded):
            return
        views, rejects = split(batch)
        facts = access_log_with_products(views, wh.store.read("silver", "dim_product"))
        ids = F.col("log_id") + IDS_OF_A_BATCH * len(loaded)
        rows = surrogate_key(facts, "log_id").withColumn("log_id", ids).withColumn("dwh_create_date", RunStamp().column())
        added = {"silver.fact_access_log": [*loaded, wh.store.stage(rows, "silver", "fact_access_log", mark=mark)]}
        if rejects is not None:
            before = wh.store.folders("etl", "access_log_rejects")
            added["etl.access_log_rejects"] = [*before, wh.store.stage(rejects, "etl", "access_log_rejects", mark=mark)]
        wh.store.publish(added)

    return write


def start_published_fact_stream(
    wh: Warehouse, arriving: DataFrame, stream: str, split: Callable, available_now: bool = True
) -> StreamingQuery:
    """Start appending ``arriving`` rows, a streaming DataFrame, to the published page-view fact.

    The checkpoint is kept under the warehouse root by the name of the ``stream``, so a stream goes on where it stopped.
    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps running.
    """
    writer = arriving.writeStream.foreachBatch(published_fact_writer(wh, stream, split)).option(
        "checkpointLocation", f"{wh.store.root}/streams/{stream}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Hourly product views with late data
# ---------------------------------------------------------------------------
def hourly_view_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Views per product name key and event hour; rows up to ``lateness`` behind still count.

    The watermark is kept on the hour itself (the grouping key).  A value equal to
    the watermark counts as late, so the watermark trails by one hour more than
    ``lateness``: a row exactly ``lateness`` behind the newest event is still counted.
    """
    events = stream.select(
        F.date_trunc("hour", wallclock_to_instant(parse_wallclock("date"))).alias("_hour"),
        name_key("product").alias("name_key"),
    ).where(F.col("_hour").isNotNull())
    return (
        events.withWatermark("_hour", f"{lateness} 1 hour")
        .groupBy("_hour", "name_key")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(instant_to_wallclock(F.col("_hour")).alias("window_start"), "name_key", "views")
    )


def hourly_views_batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def start_hourly_views_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "3 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the hourly view count; each micro-batch writes the groups whose count changed."""
    counts = hourly_view_counts(access_log_stream(spark, source, max_files_per_trigger), lateness)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(hourly_views_batch_writer(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_views(spark: SparkSession, target: str) -> DataFrame:
    """Current count per (hour, name key): the value from the latest batch that updated it."""
    updates = spark.read.parquet(target)
    return updates.groupBy("window_start", "name_key").agg(F.max_by("views", "batch_id").alias("views"))
