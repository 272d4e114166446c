"""Find documents that contain benchmark items, also with their passages reordered.

Items and documents that share a run of ``min_match`` words are compared by greedy string
tiling: the longest runs of words that both have, and that no earlier tile covers, are
marked again and again.  Runs are found by hashes of all windows of a length (Karp-Rabin),
down to ``min_match`` words.  A document is contaminated if tiles cover enough of
an item, in whatever order they come.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import benchmark, documents
from tidewater.llm.shared_tables import stored
from tidewater.llm.word_hashing import mixed, shingle_hashes, word_hashes

MIN_MATCH = 5
MIN_COVERAGE = 0.8
BLOCK_BYTES = 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "doc_id long, item_id long, coverage double, tiles int"


class Windows:
    """Hashes of all windows of any length over one sequence of words.

    A window is the combination of its first and last power of two of words, so each length takes a single pass.
    """

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def hashes(self, length: int) -> np.ndarray:
        if length > len(self.levels[0]):
            return np.empty(0, np.uint64)
        top = length.bit_length() - 1
        while len(self.levels) <= top:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mixed(last[:-half] * BASE + last[half:]))
        own = self.levels[top]
        n = len(self.levels[0]) - length + 1
        return mixed(own[:n] * BASE + own[length - (1 << top) :][:n])


def free_run(free: np.ndarray) -> np.ndarray:
    """How many places in a row are free from each place on."""
    places = np.arange(len(free))
    taken = np.where(free, len(free), places)
    return np.minimum.accumulate(taken[::-1])[::-1] - places


def tile(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, words) of at least ``min_match`` words, longest first; none overlap.

    Only the parts of the text that share a run of ``min_match`` words with the item are looked at, and only places
    that no tile covers yet.  The search ends when tiles cover the item.
    """
    shared = np.flatnonzero(np.isin(Windows(text).hashes(min_match), Windows(item).hashes(min_match)))
    change = np.zeros(len(text) + 2, np.int64)
    np.add.at(change, shared, 1)
    np.add.at(change, shared + min_match, -1)
    covered = np.cumsum(change)[:-1] > 0
    places = np.flatnonzero(covered | np.r_[False, covered[:-1]])  # one place after each part keeps it from the next
    free_item, free_text = np.ones(len(item), bool), covered[places]
    in_item, in_text = Windows(item), Windows(np.r_[text, np.uint64(0)][places])

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free windows of a length that both have: places in item and text, each with their hashes."""
        i, j = np.flatnonzero(free_run(free_item) >= length), np.flatnonzero(free_run(free_text) >= length)
        of_i, of_j = in_item.hashes(length)[i], in_text.hashes(length)[j]
        i, j = i[np.isin(of_i, of_j)], j[np.isin(of_j, of_i)]
        return i, j, in_item.hashes(length)[i], in_text.hashes(length)[j]

    tiles, longest = [], len(item)
    while True:
        longest = min(longest, int(free_run(free_item).max(initial=0)), int(free_run(free_text).max(initial=0)))
        # A common window holds shorter common ones, so the greatest common length is found by halving.
        length = bisect_left(range(min_match, longest + 1), True, key=lambda n: not len(common(n)[0])) + min_match - 1
        if length < min_match:
            return tiles
        i, j, of_i, of_j = common(length)
        waiting: dict[int, list[int]] = {}
        for place, key in zip(i[::-1].tolist(), of_i[::-1].tolist()):
            waiting.setdefault(key, []).append(place)
        end = 0
        for place, key in zip(j.tolist(), of_j.tolist()):
            if place < end or key not in waiting:
                continue
            own = waiting[key]
            while own and not free_item[own[-1] : own[-1] + length].all():
                own.pop()
            if not own:
                del waiting[key]
                if not waiting:
                    break
                continue
            start, end = own.pop(), place + length
            free_item[start : start + length] = free_text[place:end] = False
            tiles.append((start, int(places[place]), length))
        longest = length - 1


def benchmark_matches(
    df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Pairs of a row of ``df`` and an item of which tiles cover at least ``min_coverage``.

    Words are compared with A-Z lower-cased.  Items of fewer than ``min_match`` words and null
    texts match nothing.  Texts may be of any length and repeat themselves; repeated rows are matched alike, other columns
    are not used, and an empty table on either side gives no pairs.  The items go to every task in blocks of about 8 MB, with one pass over ``df``
    for each block, so there may be any number of them.
    """
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def matches(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        words = [w if len(w) >= min_match else w[:0] for w in word_hashes(own["text"].tolist())]
        seeds = [shingle_hashes(w, min_match) for w in words]
        seed = np.concatenate([*seeds, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        order = np.argsort(seed, kind="stable")
        seed, owner, ids = seed[order], owner[order], own["item_id"].tolist()

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], word_hashes(batch["text"].tolist())):
                    if len(text) < min_match or not len(seed):
                        continue
                    runs = np.unique(shingle_hashes(text, min_match))
                    first, last = np.searchsorted(seed, runs, "left"), np.searchsorted(seed, runs, "right")
                    shared = {k for a, b in zip(first[first < last], last[first < last]) for k in owner[a:b]}
                    for k in sorted(shared):
                        tiles = tile(words[k], text, min_match)
                        coverage = sum(t[2] for t in tiles) / len(words[k])
                        if coverage >= min_coverage:
                            rows.append((doc_id, ids[k], coverage, len(tiles)))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])

        return stored(texts.mapInPandas(search, MATCHES), "benchmark-matches")

    return reduce(DataFrame.union, [matches(b) for b in range(blocks)])


def without_benchmark_items(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text contains no benchmark item; rows with a null id are kept."""
    found = benchmark_matches(df, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return df.join(found, id_col, "left_anti").select(df.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document whether it is free of benchmark items, and the item it covers most of if not."""
    docs = documents(spark, folder).select("doc_id", "text")
    best = benchmark_matches(docs, benchmark(spark, folder)).groupBy("doc_id").agg(
        F.max(F.struct("coverage", "item_id", "tiles")).alias("best"), F.count("*").alias("items")
    )
    return docs.join(best, "doc_id", "left").select(
        "doc_id", F.col("best").isNull().alias("kept"), "best.item_id", "best.coverage", "best.tiles",
        F.coalesce("items", F.lit(0)).alias("n_items"),
    )
