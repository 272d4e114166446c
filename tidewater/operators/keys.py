"""Generated keys: number the rows of a table 1..n.

A global ``row_number()`` would pull every row into one task.  Instead the rows
are numbered in hash buckets and the buckets are laid end to end:

1. Every row falls into one of ``buckets`` buckets by a hash of its values, or of some of them.  The
   rows of each bucket are counted first (one row per bucket, so at most
   ``buckets`` rows: a proven bound), which gives every bucket its first number.
2. The rows are shuffled once, by bucket, and numbered in a total order of their
   values.  The more rows there are, the more partitions they are spread over, so
   a task's memory does not grow with the table.
3. A bucket with far more rows than the others holds many copies of a row, or rows
   that the hashed values do not tell apart.  Only the rows of such crowded buckets are collapsed to one row with a copy count,
   before the shuffle.  Rows with many copies are cut into chunks of at most
   ``chunk_rows`` copies, which are dealt to all buckets anew and expanded into
   their consecutive numbers after those of all other rows.

The numbering depends only on the rows and the parameters, never on the
input partitioning, so a rerun on the same input (also after lost executors)
gives every row the same number.  Identical rows are interchangeable and may
swap numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 14
DEFAULT_CHUNK_ROWS = 1 << 17
ROWS_PER_PARTITION = 1 << 18

_COPIES = "_tw_copies"
_CHUNK = "_tw_chunk"
_LEN = "_tw_len"
_BUCKET = "_tw_bucket"
_BEFORE = "_tw_before"
_OFFSET = "_tw_offset"


def _bucket(values: list[Column], chunk: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*values, chunk.cast("bigint")), F.lit(buckets)).alias(_BUCKET)


def _offsets(totals: DataFrame) -> DataFrame:
    """The number of rows before each bucket: a running sum over one row per bucket, so at most ``buckets`` rows."""
    until = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(_BUCKET, (F.sum(_LEN).over(until) - F.col(_LEN)).alias(_OFFSET))


def surrogate_key(
    df: DataFrame,
    name: str,
    key_type: str = "bigint",
    buckets: int = DEFAULT_BUCKETS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``df`` with a first column ``name`` numbering its rows 1..n, each number once.

    The rows are counted when this is called, so ``df`` is read once then and once with the result.  With
    ``spread_by``, columns that tell most rows apart, the count computes only these columns.
    """
    values = [F.col(c) for c in df.columns]
    rows = df.select(*values, _bucket([F.col(c) for c in spread_by or df.columns], F.lit(0), buckets))
    sizes = dict(map(tuple, rows.groupBy(_BUCKET).count().collect()))
    most = chunk_rows + 2 * sum(sizes.values()) // buckets
    even = {bucket: n for bucket, n in sizes.items() if n <= most}
    listed = ", ".join(f"({bucket}L, {n}L)" for bucket, n in (even or {0: 0}).items())
    totals = df.sparkSession.sql(f"SELECT * FROM VALUES {listed} AS t({_BUCKET}, {_LEN})")
    placed = rows.join(F.broadcast(_offsets(totals)), _BUCKET)
    partitions = sum(even.values()) // ROWS_PER_PARTITION
    if partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        placed = placed.repartition(partitions, _BUCKET)
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*[c.asc_nulls_first() for c in values])
    numbered = placed.select((F.col(_OFFSET) + F.row_number().over(in_bucket)).alias(name), *values)
    if len(even) < len(sizes):
        crowded = rows.join(F.broadcast(totals), _BUCKET, "left_anti").select(*values)
        numbered = numbered.unionByName(_numbered_copies(crowded, name, sum(even.values()), buckets, chunk_rows))
    return numbered.select(F.col(name).cast(key_type).alias(name), *values)


def _numbered_copies(df: DataFrame, name: str, last: int, buckets: int, chunk_rows: int) -> DataFrame:
    """Number rows that have many copies, from ``last`` + 1 on."""
    values = [F.col(c) for c in df.columns]
    counted = df.groupBy(*values).agg(F.count(F.lit(1)).alias(_COPIES))
    chunks = counted.withColumn(
        _CHUNK,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(_COPIES) - 1) / chunk_rows).cast("bigint"))),
    ).select(
        *values,
        F.col(_CHUNK),
        F.least(F.lit(chunk_rows).cast("bigint"), F.col(_COPIES) - F.col(_CHUNK) * chunk_rows).alias(_LEN),
        _bucket(values, F.col(_CHUNK), buckets),
    )

    in_bucket = Window.partitionBy(_BUCKET).orderBy(
        *[c.asc_nulls_first() for c in values], F.col(_CHUNK)
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = chunks.withColumn(_BEFORE, F.sum(_LEN).over(in_bucket) - F.col(_LEN))

    totals = chunks.groupBy(_BUCKET).agg(F.sum(_LEN).alias(_LEN))
    start = F.col(_OFFSET) + F.col(_BEFORE) + F.lit(last + 1)
    return placed.join(F.broadcast(_offsets(totals)), _BUCKET).select(
        F.explode(F.sequence(start, start + F.col(_LEN) - 1)).alias(name),
        *values,
    )
