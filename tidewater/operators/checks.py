"""Nine reusable data-quality checks that work on any DataFrame.

Each returns a small DataFrame: the violating rows, a count, or a profile.
They are plain aggregations (map-side combined) or filters, so they scale with
the table and never collect rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values, NULL included, that are NULL or occur on more than one row, with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(key).isNull() | (F.col(count_name) > 1))
    )


def untrimmed(c: Column) -> Column:
    """True when a value has leading or trailing spaces; NULL values are never flagged."""
    return F.coalesce(c != F.trim(c), F.lit(False))


def whitespace_violations(df: DataFrame, columns: list[str], show: str) -> DataFrame:
    """The ``show`` column of each row where any of ``columns`` has leading or trailing spaces."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | untrimmed(F.col(c))
    return df.where(cond).select(show)


def domain_profile(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL being one value."""
    return df.select(column).distinct()


def domain_violations(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Distinct values outside the allowed list, NULL included."""
    return domain_profile(df, column).where(~F.coalesce(F.col(column).isin(allowed), F.lit(False)))


def count_where(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """Exactly one row: the number of rows where ``predicate`` is true (NULL counts as false)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def group_profile(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per value of one column."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def tolerance_mismatch(actual: Column, expected: Column, tolerance: str = "0.01") -> Column:
    """True when two decimals differ by strictly more than the tolerance; NULL when either is NULL."""
    return F.abs(actual - expected) > F.lit(tolerance).cast("decimal(10,4)")


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def reconciliation(left: DataFrame, left_name: str, right: DataFrame, right_name: str) -> DataFrame:
    """Exactly one row with the row counts of two tables side by side.

    Both counts are one-row aggregates; they are put side by side with a join on
    a constant, so each input is scanned once and no pairs of data rows are formed.
    """
    a = row_count(left, left_name).withColumn("_tw_one", F.lit(1))
    b = row_count(right, right_name).withColumn("_tw_one", F.lit(1))
    return a.join(b, "_tw_one").drop("_tw_one")
