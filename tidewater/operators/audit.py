"""Load stamps and the per-step audit trail of a warehouse run."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class RunStamp:
    """One wall-clock load time (no zone) shared by every row a run writes."""

    at: dt.datetime = field(default_factory=dt.datetime.now)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def column(self) -> Column:
        return F.to_timestamp_ntz(F.lit(self.at.strftime("%Y-%m-%d %H:%M:%S.%f")))


def audit_columns(df: DataFrame, stamp: RunStamp, name: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with the run's single load timestamp; the rows are otherwise unchanged."""
    return df.withColumn(name, stamp.column())


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("layer", T.StringType(), True),
        T.StructField("step", T.StringType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("seconds", T.DoubleType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
    ]
)


@dataclass
class StepRecord:
    layer: str
    step: str
    rows_written: int
    status: str
    error: str | None
    seconds: float
    started_at: dt.datetime


class AuditTrail:
    """Collects one record per load step: rows written, status, error and duration.

    The records are tiny driver-side metadata (one per step, never per row);
    :meth:`to_frame` turns them into a DataFrame that the run appends to the
    audit table.
    """

    def __init__(self, run: RunStamp):
        self.run = run
        self.records: list[StepRecord] = []

    def step(self, layer: str, step: str):
        return _StepTimer(self, layer, step)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.run.run_id, r.layer, r.step, r.rows_written, r.status, r.error, r.seconds, r.started_at)
            for r in self.records
        ]
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


class _StepTimer:
    def __init__(self, trail: AuditTrail, layer: str, step: str):
        self.trail, self.layer, self.step = trail, layer, step
        self.rows = 0

    def __enter__(self):
        self.t0 = time.monotonic()
        self.started = dt.datetime.now()
        return self

    def __exit__(self, exc_type, exc, tb):
        seconds = time.monotonic() - self.t0
        if exc is None:
            rec = StepRecord(self.layer, self.step, int(self.rows), "ok", None, seconds, self.started)
        else:
            message = f"{exc_type.__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
            rec = StepRecord(self.layer, self.step, 0, "failed", message, seconds, self.started)
        self.trail.records.append(rec)
        return False
