"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept, and returns them with the same
columns; the last returns packed sequences.  Between stages the documents are written and read
again, so a stage can be repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import without_benchmark_items
from tidewater.llm.documents import benchmark, documents, labels
from tidewater.llm.line_templates import without_recurring_lines
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_classifier import good_labels, quality_posteriors
from tidewater.llm.shared_tables import stored


def without(docs: DataFrame, judged: DataFrame, name: str) -> DataFrame:
    """``docs`` without those that ``judged`` (doc_id, kept) rejects; documents with a null id stay."""
    rejected = stored(judged.where("NOT kept").select("doc_id"), name)
    return docs.join(rejected.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely of low quality or toxic than not."""
    return without(docs, quality_posteriors(docs, good_labels(labels(spark, folder))), "low-quality")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take boilerplate lines out of the texts; ``n_chars`` follows the text."""
    cleaned = without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    return without(docs, near_duplicates(docs), "near-duplicates")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, benchmark(spark, folder))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of up to 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("recurring_lines", drop_recurring_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
