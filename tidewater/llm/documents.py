"""Readers of the text tables in a delivery folder, with the columns that the operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents", "doc_id long, text string, lang string, source string, n_chars long")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels", "doc_id long, quality int, toxic int")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "benchmark", "item_id long, text string")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "pages", "page_id long, url string, html string")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings", "vec_id long, embedding array<float>, label int")
