"""Readers for the landed source tables of one delivery folder.

A delivery folder holds one Parquet dataset per source: the raw order lines and
product page views as the bronze layer receives them (every column text), the
raw lines of CSV extract files, the field dictionary file and the source specs.
Each reader passes the declared schema, so nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "order_lines", schemas.ORDER_LINES)


def order_lines_next(spark: SparkSession, folder: str) -> DataFrame:
    """The full delivery of the order lines that follows ``order_lines``."""
    return _read(spark, folder, "order_lines_next", schemas.ORDER_LINES)


def access_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "access_logs", schemas.ACCESS_LOGS)


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "extract_lines", schemas.EXTRACT_LINES)


def dictionary_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "dictionary_lines", schemas.DICTIONARY_LINES)


def source_specs(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "source_specs", schemas.SOURCE_SPECS)
