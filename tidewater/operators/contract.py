"""Declared table constraints, checked before a load may replace published tables.

Parquet cannot enforce primary keys, NOT NULL or text lengths, so a load counts
violations of each declared rule and refuses to publish when any is above zero.
Row-level rules of one table are folded into one aggregate; each key rule is one
more aggregate on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas

CONTRACT_COLUMNS = ["table_name", "column_name", "rule", "limit", "violations"]


def _key_rule(table: str, df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("violations")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(None).cast("int").alias("limit"),
        "violations",
    )


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    rules: list[tuple[str, str, int | None, object]] = []
    for column in schemas.NOT_NULL_COLUMNS.get(table, []):
        rules.append((column, "not_null", None, F.count_if(F.col(column).isNull())))
    for column, limit in schemas.MAX_LENGTHS.items():
        if column in df.columns:
            rules.append((column, "max_length", limit, F.count_if(F.length(column) > limit)))
    if not rules:
        return None
    summary = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, _, expr) in enumerate(rules)])
    stacked = ", ".join(
        f"'{col}', '{rule}', CAST({'NULL' if limit is None else limit} AS INT), CAST(_r{i} AS BIGINT)"
        for i, (col, rule, limit, _) in enumerate(rules)
    )
    return summary.selectExpr(f"stack({len(rules)}, {stacked}) AS (column_name, rule, limit, violations)").select(
        F.lit(table).alias("table_name"), "column_name", "rule", "limit", "violations"
    )


def table_contract(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, rule) with its violation count; rules without violations show 0."""
    parts = []
    for table in schemas.SILVER_TABLES:
        df = silver[table]
        parts.append(_key_rule(table, df, schemas.PRIMARY_KEYS[table]))
        rows = _row_rules(table, df)
        if rows is not None:
            parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CONTRACT_COLUMNS)


class ContractViolation(RuntimeError):
    """Raised when a load breaks a declared constraint; nothing has been published."""


def enforce(contract: DataFrame) -> None:
    """Raise :class:`ContractViolation` listing every rule with violations (a small result)."""
    broken = contract.where(F.col("violations") > 0).collect()
    if broken:
        detail = "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken)
        raise ContractViolation(f"table contract violated: {detail}")
