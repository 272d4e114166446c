"""The corpus pipeline from raw documents to packed sequences, with defects planted among given documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COPIES, LEAKS = 1_000_000, 2_000_000


@pytest.fixture(scope="module")
def packed(spark, small, tmp_path_factory):
    """The result over the given documents, copies of them and texts that quote a whole benchmark item; and the documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    given = {name: spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("documents", "labels", "benchmark")}
    docs = given["documents"]
    item = given["benchmark"].where(F.length("text") > 100).orderBy("item_id").first().text
    copies = docs.withColumn("doc_id", F.col("doc_id") + COPIES)
    # Few enough not to be a recurring line, and too unlike their document to go as near copies of it.
    good = docs.join(given["labels"].where("quality = 1 AND toxic = 0").select("doc_id"), "doc_id").where(F.length("text") > 800)
    leaks = good.orderBy("doc_id").limit(3).withColumns(
        {"doc_id": F.col("doc_id") + LEAKS, "text": F.concat_ws("\n", F.substring("text", 1, 400), F.lit(item))}
    )
    blank = docs.limit(2).withColumns({"doc_id": -F.col("doc_id") - 1, "text": F.lit(None).cast("string")})
    given["documents"] = docs.unionByName(copies).unionByName(leaks).unionByName(blank)
    for name, table in given.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, folder).toPandas(), docs.join(given["labels"], "doc_id").toPandas()


def test_copies_and_benchmark_texts_are_gone(packed):
    ids = set(packed[0]["doc_id"])
    assert ids and not any(i >= COPIES for i in ids)


def test_most_good_documents_stay_and_bad_ones_go(packed):
    ids, docs = set(packed[0]["doc_id"]), packed[1]
    good = docs[(docs["quality"] == 1) & (docs["toxic"] == 0)]
    bad = docs[docs["quality"] == 0]
    assert good["doc_id"].isin(ids).mean() > 0.7  # the given documents hold near copies of their own
    assert bad["doc_id"].isin(ids).mean() < 0.1


def test_pieces_hold_each_document_whole(packed):
    pieces = packed[0].sort_values(["doc_id", "start"])
    for _, own in pieces.groupby("doc_id"):
        ends = (own["start"] + own["length"]).tolist()
        assert own["start"].tolist() == [0, *ends[:-1]] and ends[-1] == own["doc_tokens"].iloc[0]
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
