"""Dimension lookups with an explicit size check before broadcasting.

A fact joins a dimension on a key.  The dimension is broadcast only after its
rows and bytes have been checked against bounds.  Above the bound the join
shuffles both sides; the fact side is salted so that a hot key, such as one
product holding a third of all lines, is spread over ``salt_buckets`` tasks,
and the dimension side is replicated once per salt value.

The salt is a hash of the fact row itself, so a repeated task gives each row the
salt it had before, in whatever order the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a narrow (key plus a few columns) dimension projection that may be broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20
DEFAULT_SALT_BUCKETS = 64

_SALT = "_tw_salt"


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and MAX_BROADCAST_BYTES (one aggregate over it)."""
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(16))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size.cast("long")), F.lit(0))).first()
    return rows <= max_rows and size <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its size is within the bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``fact`` to ``dim`` where ``fact_key`` equals ``dim[dim_key]``.

    Every fact row is kept for ``how='left'``; a fact row matching k dimension
    rows appears k times.  The dimension should already be projected to the key
    and the columns the caller needs.  A NULL fact key never matches.
    """
    keyed = fact.withColumn("_tw_key", fact_key)
    if fits_broadcast(dim, max_broadcast_rows):
        joined = keyed.join(F.broadcast(dim), keyed["_tw_key"] == dim[dim_key], how)
        return joined.drop("_tw_key", dim_key) if dim_key not in fact.columns else joined.drop("_tw_key")
    salted_fact = keyed.withColumn(_SALT, F.pmod(F.xxhash64(*(keyed[c] for c in keyed.columns)), F.lit(salt_buckets)).cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (salted_fact["_tw_key"] == salted_dim[dim_key]) & (salted_fact[_SALT] == salted_dim[_SALT])
    joined = salted_fact.join(salted_dim, cond, how).drop(salted_fact[_SALT]).drop(salted_dim[_SALT])
    return joined.drop("_tw_key", dim_key) if dim_key not in fact.columns else joined.drop("_tw_key")
