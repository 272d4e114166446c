"""What the columns of raw tables hold, to choose types for them and to notice when a delivery looks different."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import date_key, parse_int, parse_money, parse_wallclock
from tidewater.functions import reference_text as t


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row for each text column of ``table``, over all its rows: missing, different and frequent values, and what they parse as.

    The values of all columns are first counted in one pass, which combines before it shuffles; patterns and lengths then look
    at each different value once.
    """
    values = table.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), "value")))
    return (
        values.groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            rows(value.isNull()).alias("nulls"),
            rows(F.trim(value) == "").alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            top.alias("top"),
            rows(parse_int("value").isNotNull()).alias("integers"),
            rows(parse_money("value").isNotNull()).alias("decimals"),
            rows(date_key(parse_wallclock("value")).isNotNull()).alias("dates"),
        )
        .select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "nulls", "blanks", "distinct_values", "max_length",
            F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"), "integers", "decimals", "dates",
        )
    )


def _column_sql(table: str, column: str) -> str:
    c = f'"{column}"'
    return f"""SELECT '{table}', '{column}', count(*), count(*) - count({c}), count(*) FILTER (trim({c}, ' ') = ''),
       count(DISTINCT {c}), max(length({c})),
       (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, encode({c}) LIMIT 1),
       coalesce((SELECT count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0),
       count({t.integer(c)}), count({t.money(c)}), count({t.wallclock(c)})
FROM {table}"""


PROFILE_BRONZE_SQL = "\nUNION ALL ".join(
    [_column_sql("order_lines", c) for c in schemas.ORDER_COLUMNS] + [_column_sql("access_logs", c) for c in schemas.ACCESS_LOG_COLUMNS]
)
