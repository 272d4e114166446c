"""Groups of near-duplicate texts by an inverted index over MinHash signatures.

A text is the set of its word shingles.  Texts with equal sets form a class, and only one
of each class goes on.  Its signature has one minimum per hash function, and the class is
posted under each of these values.  Two similar sets agree in at least ``matches_needed``
coordinates, so they meet under one of the few rarest values of both (prefix filter); long
posting lists of common passages are thus never merged.  Classes that meet and agree in so many
coordinates form families.  Within a family, pairs that no link connects yet are confirmed on
their whole sets if they agree in enough coordinates.  Only links that join two
groups leave a task: at most one per text, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored
from tidewater.llm.word_hashing import mixed, shingle_hashes, word_hashes

COORDINATES = 24
MISS_RATE = 1e-5
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000
BLOCK_SIGNATURES = 4000
BATCH_SIGNATURES = 20_000
SIGNATURES = "id long, n_shingles long, set_a long, set_b long, signature array<long>"

_seeds = np.random.default_rng(7).integers(1, 2**63, (2, COORDINATES, 1), dtype=np.uint64)


def matches_needed(similarity: float, coordinates: int = COORDINATES) -> int:
    """The most coordinates that sets of this similarity agree in with all but MISS_RATE probability."""
    chance, needed = 0.0, 0
    while True:
        chance += comb(coordinates, needed) * similarity**needed * (1 - similarity) ** (coordinates - needed)
        if chance > MISS_RATE:
            return max(1, needed)
        needed += 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the shingle hashes under each hash function."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 50_000):
        part = shingles[at : at + 50_000] * (_seeds[0] | np.uint64(1)) + _seeds[1]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def text_signatures(df: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Number of distinct shingles, a 128-bit fingerprint of their set, and the signature (null for an empty set)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"].tolist()):
                s = np.unique(shingle_hashes(words, shingle_words))
                a, b = mixed(s).sum(dtype=np.uint64), mixed(s ^ _seeds[1][0]).sum(dtype=np.uint64)
                rows.append((len(s), a.astype(np.int64), b.astype(np.int64), signature(s).view(np.int64) if len(s) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(sign, SIGNATURES)


def families(classes: DataFrame, needed: int) -> DataFrame:
    """``id`` and ``component`` of classes (id, signature) that ``needed`` common coordinates link, directly or over others.

    Only classes that meet under one of their rarest values are compared.  Meeting is not enough to be a family: passages
    that many texts quote would chain more and more unlike texts together as a corpus grows.
    """
    posted = classes.select("id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    rarest = (
        posted.join(shared, "value")
        .withColumns({"rank": F.row_number().over(own.orderBy("n", "value")), "shared": F.count("*").over(own)})
        # A class's unshared values are its rarest; what is left of the prefix falls on shared ones.
        .where(F.col("shared") - F.col("rank") >= needed - 1)
        .select("id", "value")
    )
    return connected_components(alike(stored(rarest, "postings"), classes, needed))


def alike(postings: DataFrame, classes: DataFrame, needed: int) -> DataFrame:
    """Links (a, b) that connect all classes which meet in ``postings`` (id, value) and agree in ``needed`` coordinates.

    A long posting list is cut into blocks, and each pair of its blocks is compared on its own.
    """
    lists = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    lists = lists.select("value", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    batches = 1 + postings.count() // BATCH_SIGNATURES
    placed = in_block_pairs(postings.join(lists, "value"), "value").withColumn(
        "batch", F.pmod(F.xxhash64("value", "i", "j"), F.lit(batches))
    )

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["value", "i", "j", "id"])
        ids, signs = batch["id"].to_numpy(), np.stack(batch["signature"].to_numpy())
        place = batch[["value", "i", "j"]].to_numpy()
        start = np.flatnonzero(np.append(True, (place[1:] != place[:-1]).any(axis=1)))
        found = []
        for first, end in zip(start, np.append(start[1:], len(ids)), strict=True):
            group = np.arange(first, end)
            for x in range(first, end - 1):
                matches = (signs[x + 1 : end] == signs[x]).sum(axis=1)
                for y in np.flatnonzero((matches >= needed) & (group[x + 1 - first :] != group[x - first])) + x + 1:
                    if group[y - first] != group[x - first]:
                        group[group == group[y - first]] = group[x - first]
                        found.append((ids[x], ids[y]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.join(classes.select("id", "signature"), "id").groupBy("batch").applyInPandas(link, "a long, b long")


def in_block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Copies of ``members`` (id, ``group``, blocks), one for each pair (i, j) of blocks of the group that its own block is in."""
    return (
        members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )


def links_between(ids: list[int], sets: list[np.ndarray], percent: int, needed: int) -> list[tuple[int, int]]:
    """Links that connect all texts whose sets overlap by ``percent`` of their union, none of them superfluous."""
    group = np.arange(len(ids))
    signs = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    local = np.split(local, np.cumsum(sizes)[:-1])
    marked = np.zeros(max(x.max() for x in local) + 1, bool)
    out = []
    for x in range(len(ids) - 1):
        matches = (signs[x + 1 :] == signs[x]).sum(axis=1)
        others = np.flatnonzero((matches >= needed) & (group[x + 1 :] != group[x]))
        if not len(others):
            continue
        marked[local[x]] = True
        for y in (others[np.argsort(-matches[others], kind="stable")] + x + 1).tolist():
            if group[x] == group[y]:
                continue
            common = int(np.count_nonzero(marked[local[y]]))
            if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                group[group == group[y]] = group[x]
                out.append((ids[x], ids[y]))
        marked[local[x]] = False
    return out


def confirmed_links(df: DataFrame, members: DataFrame, shingle_words: int, percent: int, needed: int) -> DataFrame:
    """Links (a, b) within the families of ``members`` (id, component, n_shingles), confirmed on whole sets.

    A large family is cut into blocks, and each pair of its blocks is compared by a task of its own.
    """
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = in_block_pairs(members.join(sizes, "component"), "component")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(shingle_hashes(w, shingle_words)) for w in word_hashes(group["text"].tolist())]
        kept = [k for k, s in enumerate(sets) if len(s)]
        if len(kept) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids = group["id"].tolist()
        found = links_between([ids[k] for k in kept], [sets[k] for k in kept], percent, needed)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    texts = df.join(stored(placed, "families"), "id")
    return texts.groupBy("component", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` % of their union.  ``component_id`` is the smallest id reachable over links,
    and ``kept`` tells if it is the row's own.  A text of fewer words is one shingle; a null
    text or one without words has none and is linked with nothing.  Rows that share an id count as
    linked.  Other columns of ``df`` are not used; an empty table gives an empty result.
    """
    needed = matches_needed(percent / 100)
    signed = stored(text_signatures(df, id_col, text_col, shingle_words), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0")
    copies = filled.groupBy(key).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    with_class = signed.join(stored(copies, "copies"), key, "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("class"), "signature"
    )
    classes = with_class.where("id = class AND n_shingles > 0").select("id", "n_shingles", "signature")
    members = families(classes, needed).join(classes.select("id", "n_shingles"), "id")
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = connected_components(confirmed_links(texts, members, shingle_words, percent, needed))
    component = F.coalesce("component", "class")
    return (
        with_class.drop("signature")
        .join(groups.withColumnRenamed("id", "class"), "class", "left")
        .select(
            F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles that share 85 % of their union."""
    return near_duplicates(documents(spark, folder), shingle_words=3, percent=85)
