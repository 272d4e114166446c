"""Byte-balanced shards by a histogram sort.

Rows are ordered by a hash of their text, so equal texts lie side by side, and the order
is cut into ranges of nearly equal bytes.  The cut keys are found without sorting: each
pass counts the exact bytes below a set of candidate keys in every partition, and the
next pass probes only the gaps that hold a wanted cut.  The rows then move once, to the
task of their range, which numbers them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.column_names import unused_names
from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored

PROBES_PER_GAP = 24
RANGE_BYTES = 32 << 20
COUNTS = "bucket long, bytes long, rows long, low_key long, low_tie long, high_key long, high_tie long"

Key = tuple[int, int]


@dataclass
class Gap:
    """Keys between two counted boundaries: bytes and rows below it and in it, and its least and greatest key."""

    below: int
    rows_below: int
    bytes: int
    low: Key
    high: Key


def bucket_of(keys: np.ndarray, ties: np.ndarray, cuts: list[Key]) -> np.ndarray:
    """How many of the sorted ``cuts`` are at most each (key, tie)."""
    cut_keys = np.array([k for k, _ in cuts], np.int64)
    cut_ties = np.array([t for _, t in cuts], np.int64)
    first = np.searchsorted(cut_keys, keys, "left")
    last = np.searchsorted(cut_keys, keys, "right")
    for k in np.unique(keys[first < last]):  # keys equal to a cut's: the tie decides
        own = keys == k
        a, b = np.searchsorted(cut_keys, k, "left"), np.searchsorted(cut_keys, k, "right")
        last[own] = a + np.searchsorted(cut_ties[a:b], ties[own], "right")
    return last


def count_between(rows: DataFrame, cuts: list[Key]) -> list:
    """Exact bytes, rows and key range in each bucket between ``cuts``, summed over all partitions."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for x in batches:
            x = x.assign(bucket=bucket_of(x["key"].to_numpy(), x["tie"].to_numpy(), cuts))
            x = x.sort_values(["key", "tie"], kind="stable")
            parts.append(
                x.groupby("bucket", as_index=False).agg(
                    bytes=("size", "sum"), rows=("size", "size"),
                    low_key=("key", "first"), low_tie=("tie", "first"),
                    high_key=("key", "last"), high_tie=("tie", "last"),
                )
            )
            if len(parts) > 50:
                parts = [merged(parts)]
        if parts:
            yield merged(parts)

    def merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
        x = pd.concat(parts)
        low = x.sort_values(["low_key", "low_tie"]).groupby("bucket")[["low_key", "low_tie"]].first()
        high = x.sort_values(["high_key", "high_tie"]).groupby("bucket")[["high_key", "high_tie"]].last()
        return x.groupby("bucket")[["bytes", "rows"]].sum().join(low).join(high).reset_index()

    return (
        rows.select("key", "tie", "size")
        .mapInPandas(count, COUNTS)
        .groupBy("bucket")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.min(F.struct("low_key", "low_tie")).alias("low"),
            F.max(F.struct("high_key", "high_tie")).alias("high"),
        )
        .orderBy("bucket")
        .collect()
    )


def _between(low: Key, high: Key, n: int) -> list[Key]:
    """Keys spread evenly from ``low`` to ``high``, and the one after ``high``.

    Both ends are probed too: the next pass then counts nothing outside with what lies between, so
    each pass narrows the gap, down to a single key if need be.
    """
    flat = lambda key: ((key[0] + 2**63) << 64) + key[1] + 2**63
    a, b = flat(low), flat(high)
    steps = {a + (b - a) * i // n for i in range(n + 1)} | {min(b + 1, 2**128 - 1)}
    return [((x >> 64) - 2**63, (x & (2**64 - 1)) - 2**63) for x in sorted(steps)]


def find_cuts(rows: DataFrame, parts: int, tolerance: int) -> list[Key]:
    """``parts - 1`` keys that cut ``rows`` (key, tie, size) into ranges of equal bytes.

    A cut misses its target by at most ``tolerance`` bytes, or by the bytes of the one
    (key, tie) on which the target falls.
    """
    cuts: list[Key] = []
    settled: dict[int, Key] = {}  # by number of the cut
    while True:
        counts = count_between(rows, cuts)
        gaps, below, rows_below = [], 0, 0
        for c in counts:
            gaps.append(Gap(below, rows_below, c["bytes"], tuple(c["low"]), tuple(c["high"])))
            below, rows_below = below + c["bytes"], rows_below + c["rows"]
        if not gaps:
            return []
        starts, probes = [g.below for g in gaps], set()
        for i in range(1, parts):
            if i in settled:
                continue
            target = below * i // parts
            g = gaps[at := bisect_right(starts, target) - 1]
            after = gaps[at + 1].low if at + 1 < len(gaps) else (g.high[0], min(g.high[1] + 1, 2**63 - 1))
            left, right = target - g.below, g.below + g.bytes - target
            if min(left, right) <= tolerance or g.low == g.high:
                settled[i] = g.low if left <= right else after
            else:
                probes.update(_between(g.low, g.high, PROBES_PER_GAP))
        if not probes:
            return [settled[i] for i in range(1, parts)]
        cuts = sorted(probes)


def shard_by_bytes(df: DataFrame, text_col: str, id_col: str, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to the rows of ``df``; every shard gets nearly equal bytes.

    A row's size is the UTF-8 bytes of its text plus 1 (null text: 1).  A shard's bytes differ
    from the mean by at most ``tolerance`` of it and one row.  Equal texts stay together
    unless a cut falls on them, so a text that fills more than a shard spreads over several.
    Rows equal in text and id stay together.  ``slot`` numbers the rows of a shard from 0.
    An empty table gives an empty result.  Columns of ``df`` with these three names are replaced.
    """
    df = df.drop("size", "shard", "slot")
    key_col, tie_col, range_col, row_col, before_col = unused_names(df, "key", "tie", "range", "row", "before")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.withColumns(
        {"size": F.octet_length(text) + F.lit(1).cast("long"), key_col: F.xxhash64(text), tie_col: F.xxhash64(id_col)}
    )
    narrow = stored(rows.select(F.col(key_col).alias("key"), F.col(tie_col).alias("tie"), "size"), "shard-keys")
    total = narrow.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = -(-total // (shards * RANGE_BYTES)) or 1
    cuts = find_cuts(narrow, shards * per_shard, int(tolerance * total / shards))

    @F.pandas_udf("int")
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(bucket_of(key.to_numpy(), tie.to_numpy(), cuts).astype("int32"))

    before = [0] * (shards * per_shard)  # rows of the same shard in earlier ranges
    counted = {c["bucket"]: c["rows"] for c in count_between(narrow, cuts)}
    for r in range(1, len(before)):
        before[r] = before[r - 1] + counted.get(r - 1, 0) if r % per_shard else 0
    starts = df.sparkSession.createDataFrame(list(enumerate(before)), f"{range_col} int, {before_col} long")
    order = Window.partitionBy(range_col).orderBy(key_col, tie_col)
    return (
        rows.withColumn(range_col, range_of(key_col, tie_col))
        .withColumn(row_col, F.row_number().over(order))
        .join(F.broadcast(starts), range_col)  # one row per range
        .withColumns(
            {
                "shard": (F.col(range_col) / per_shard).cast("int"),
                "slot": F.col(before_col) + F.col(row_col) - F.lit(1).cast("long"),
            }
        )
        .drop(key_col, tie_col, range_col, row_col, before_col)
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 8 shards of nearly equal bytes."""
    docs = documents(spark, folder).select(
        "doc_id", "text", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32")
    )
    return shard_by_bytes(docs, "text", "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
