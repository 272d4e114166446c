"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

The score of two rows is the inner product of their vectors.  A negative is hard when its score is a given
share of a positive's score, so each positive of an anchor opens a window of scores.

Candidates are indexed by a cover tree.  A further coordinate gives all vectors one length, which turns
inner products into distances.  The top level is a set of centres picked on at most ``SAMPLED_ROWS`` rows; every row
belongs to its nearest centre, and the rows of a centre are cut into blocks by a hash of their ids.  Each
block is a tree of its own: the children of a node are picked farthest first until they halve its radius, at
most ``CHILDREN`` of them, and every node knows the exact radius that covers its rows.  A radius bounds the
scores of all rows below it.  A search opens nodes by their highest possible score, passes over those that
lie outside all windows or below the best rows found, and computes exact scores in the leaves.

Anchors meet the blocks in groups of bounded size, so memory is bounded whatever the number of rows; what each
block finds is at most the wanted number of rows for each window.

Rows with a null label or vector, or with a component that is null, NaN or infinite, take no part.  Of rows that share an id,
the one that sorts first counts.  Shorter vectors count as ending in zeros.  Equal scores are ordered by id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared_tables import stored

SAMPLED_ROWS = 10_000
CENTRES = 32
BLOCK_ROWS = 8_192
ANCHOR_ROWS = 1_024
CHILDREN = 16
LEAF_ROWS = 256

BLOCK = "ids binary, labels binary, points binary, nodes binary"


# ---------------------------------------------------------------------------
# Cover tree over one block
# ---------------------------------------------------------------------------
def augmented(points: np.ndarray) -> np.ndarray:
    """``points`` with a further coordinate that gives all of them the length of the longest."""
    square = np.einsum("ij,ij->i", points, points)
    return np.column_stack([points, np.sqrt(np.maximum(0, square.max(initial=0) - square))])


def farthest_first(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, each as far as possible from those before it, until all points are within ``radius`` of one.

    Returns the centres' places, and for each point its nearest centre and the distance to it.
    """
    centres = [0]
    nearest = np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < most and distance.max() > radius:
        centres.append(int(distance.argmax()))
        other = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = other < distance
        nearest[closer], distance[closer] = len(centres) - 1, other[closer]
    return np.array(centres), nearest, distance


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``points`` and the tree's nodes over it, the root first.

    A node is a row of numbers: the place of its centre, the radius that covers its points, its first and last
    place (end exclusive), and its first and last child; leaves have no children.
    """
    order = np.arange(len(points))
    nodes: list[list[float]] = []

    def node(first: int, end: int, centre: int) -> list[float]:
        far = np.linalg.norm(points[order[first:end]] - points[centre], axis=1).max()
        nodes.append([centre, far, first, end, 0, 0])
        return nodes[-1]

    waiting = [node(0, len(points), 0)] if len(points) else []
    while waiting:
        parent = waiting.pop()
        _, radius, first, end = parent[:4]
        if end - first <= LEAF_ROWS or radius == 0:
            continue
        own = order[first:end]
        centres, nearest, _ = farthest_first(points[own], CHILDREN, radius / 2)
        sizes = np.bincount(nearest, minlength=len(centres))
        order[first:end] = own[np.argsort(nearest, kind="stable")]
        parent[4] = len(nodes)
        for centre, start, size in zip(own[centres], first + np.cumsum(sizes) - sizes, sizes, strict=True):
            waiting.append(node(int(start), int(start + size), int(centre)))
        parent[5] = len(nodes)
    place = np.empty(len(points), int)
    place[order] = np.arange(len(points))
    table = np.array(nodes, float).reshape(-1, 6)
    table[:, 0] = place[table[:, 0].astype(int)]
    return order, table


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------
class Best:
    """The first ``most`` rows of each window, by score and then by id."""

    def __init__(self, windows: int, most: int):
        self.most = most
        self.window, self.id, self.score = np.empty(0, int), np.empty(0, np.int64), np.empty(0)
        self.least = np.full(windows, -np.inf)  # a row below it is no longer among the first

    def add(self, window: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        window, id, score = (np.concatenate(x) for x in ((self.window, window), (self.id, id), (self.score, score)))
        order = np.lexsort((id, -score, window))
        window = window[order]
        rank = np.arange(len(order)) - np.searchsorted(window, window)
        first = rank < self.most
        self.window, self.id, self.score = window[first], id[order][first], score[order][first]
        full = rank == self.most - 1
        self.least[window[full]] = score[order][full]


def search(
    block: tuple[np.ndarray, ...], anchors: tuple[np.ndarray, ...], low: np.ndarray, high: np.ndarray, most: int, same_label: bool
) -> Best:
    """For each anchor and window, the first rows of a block whose score lies in it; windows count on along the anchors.

    ``block`` has the ids, labels, points and nodes of a tree, ``anchors`` ids, labels and points.  ``low`` and ``high`` have a
    row for each anchor and a column for each window.  Rows with the anchor's own id are left out.
    """
    ids, labels, points, nodes = block
    anchor_ids, anchor_labels, queries = anchors
    best = Best(low.size, most)
    if not len(ids) or not len(queries):
        return best
    lifted = augmented(points)
    length = np.linalg.norm(lifted, axis=1).max()
    query_length = np.linalg.norm(queries, axis=1)
    slack = 1e-9 * (length + query_length.max(initial=0)) ** 2 + 1e-9

    def bounds(node: int, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that rows below a node can have, for each anchor in ``who``."""
        centre, radius = lifted[int(nodes[node, 0])], nodes[node, 1]
        squares = query_length[who] ** 2 + length**2
        distance = np.sqrt(np.maximum(0, squares - 2 * (queries[who] @ centre[:-1])))
        return (
            (squares - (distance + radius) ** 2) / 2 - slack,
            (squares - np.maximum(0, distance - radius) ** 2) / 2 + slack,
        )

    def open_for(who: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Which anchors have a window that the scores can reach, and that isn't full of better rows."""
        least = np.maximum(low[who], best.least.reshape(low.shape)[who])
        return ((highest[:, None] >= least) & (lowest[:, None] <= high[who])).any(axis=1)

    everyone = np.arange(len(queries))
    lowest, highest = bounds(0, everyone)
    waiting = [(-highest.max(), 0, everyone, lowest, highest)]
    while waiting:
        _, node, who, lowest, highest = heapq.heappop(waiting)
        still = open_for(who, lowest, highest)
        who = who[still]
        if not len(who):
            continue
        first, end, child, last_child = nodes[node, 2:].astype(int)
        if child < last_child:
            for k in range(child, last_child):
                lowest, highest = bounds(k, who)
                reached = open_for(who, lowest, highest)
                if reached.any():
                    highest = highest[reached]
                    heapq.heappush(waiting, (-highest.max(), k, who[reached], lowest[reached], highest))
            continue
        scores = queries[who] @ points[first:end].T
        fits = (anchor_labels[who, None] == labels[None, first:end]) == same_label
        fits &= anchor_ids[who, None] != ids[None, first:end]
        least = np.maximum(low[who], best.least.reshape(low.shape)[who])
        inside = fits[:, None] & (scores[:, None] >= least[:, :, None]) & (scores[:, None] <= high[who][:, :, None])
        row, window, column = np.nonzero(inside)
        if len(row):
            best.add(who[row] * low.shape[1] + window, ids[first:end][column], scores[row, column])
    return best


# ---------------------------------------------------------------------------
# Blocks of rows in Spark
# ---------------------------------------------------------------------------
def usable(rows: DataFrame, id: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, all vectors of one size."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = (
        rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector"), bad.alias("bad"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT bad")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.*")
    )
    rows = stored(rows, "vectors")
    size = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.tolist()).astype(float) if len(vectors) else np.empty((0, 1))


def tree_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` as blocks, numbered from 0, each with its cover tree."""
    sample = _matrix(rows.limit(SAMPLED_ROWS).select("vector").toPandas()["vector"])
    top = sample[farthest_first(augmented(sample), CENTRES)[0]] if len(sample) else sample
    heaviest = (top**2).sum(axis=1) / 2

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"])
            yield batch.assign(centre=(points @ top.T - heaviest).argmax(axis=1) if len(batch) else [])

    near = stored(rows.mapInPandas(nearest, "id long, label long, vector array<double>, centre int"), "vectors-by-centre")
    sizes = dict(near.groupBy("centre").count().collect())  # at most CENTRES rows
    parts = F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, -(-n // BLOCK_ROWS))]) if sizes else F.create_map()
    part = F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("centre"))) if sizes else F.lit(0)

    def build(block: pd.DataFrame) -> pd.DataFrame:
        points = _matrix(block["vector"])
        order, nodes = cover_tree(augmented(points))
        columns = block["id"].to_numpy(np.int64), block["label"].to_numpy(np.int64), points
        return pd.DataFrame([[*[c[order].tobytes() for c in columns], nodes.tobytes()]], columns=["ids", "labels", "points", "nodes"])

    blocks = near.withColumn("part", part).groupBy("centre", "part").applyInPandas(build, BLOCK)
    return numbered(blocks, "block", "tree-blocks")


def numbered(rows: DataFrame, name: str, table: str) -> DataFrame:
    """``rows``, each a whole block, stored with a number from 0 on."""
    written = stored(rows.withColumn("key", F.monotonically_increasing_id()), table)
    keys = written.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias(name))  # one small row for each block
    return written.join(keys, "key").drop("key")


def best_rows(blocks: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``anchor``, ``window``, ``id``, ``score`` and ``rank`` of the first rows in each anchor's windows.

    ``anchors`` has id, label, vector and the windows' bounds, arrays ``low`` and ``high``.
    """
    n_blocks, n_groups = blocks.count(), max(1, -(-anchors.count() // ANCHOR_ROWS))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(0, n_blocks - 1))))
    who = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")).withColumn("block", everywhere)
    spread = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))

    def run(who: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(who):
            return pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []})
        types = {"ids": np.int64, "labels": np.int64, "points": float, "nodes": float}
        ids, labels, points, nodes = (np.frombuffer(block[c][0], t) for c, t in types.items())
        widest = max(map(len, who["low"]))
        low, high = np.full((len(who), widest), np.inf), np.full((len(who), widest), -np.inf)  # a missing window holds nothing
        for i, (lows, highs) in enumerate(zip(who["low"], who["high"], strict=True)):
            low[i, : len(lows)], high[i, : len(highs)] = lows, highs
        best = search(
            (ids, labels, points.reshape(len(ids), -1), nodes.reshape(-1, 6)),
            (who["id"].to_numpy(), who["label"].to_numpy(), _matrix(who["vector"])),
            low, high, most, same_label,
        )
        anchor, window = np.divmod(best.window, widest)
        return pd.DataFrame({"anchor": who["id"].to_numpy()[anchor], "window": window, "id": best.id, "score": best.score})

    found = (
        who.groupBy("block", "group")
        .cogroup(spread.groupBy("block", "group"))
        .applyInPandas(run, "anchor long, window int, id long, score double")
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_numbers(vector: str, steps: int = 256) -> Column:
    """Each component in whole steps of 1/``steps``, rounded down, so that scores are exact."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * steps).cast("double"))


def hard_negatives(
    rows: DataFrame,
    anchor: str,
    id: str = "id",
    label: str = "label",
    vector: str = "vector",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """For each anchor, its best ``positives`` of the same label, and for each of them the best ``negatives`` in its window.

    ``anchor`` is a condition on ``id``, as SQL, that picks the anchors.  A window reaches from ``low`` to ``high`` percent of the
    positive's score.  Returns ``anchor``, ``positive``, ``rank`` from 1, ``negative``, ``positive_score`` and ``negative_score``.
    """
    known = usable(rows, id, label, vector)
    blocks = tree_blocks(known)
    anchors = known.where(anchor)
    everything = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = best_rows(blocks, everything, positives, same_label=True).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive"), F.col("score").alias("positive_score")
    )
    near = stored(near, "positives")
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("near"))

    def bounds(percent: int) -> Column:
        return F.transform("near", lambda n: n["positive_score"] * percent / 100)

    scores = scores.select(F.col("anchor").alias("id"), bounds(low).alias("low"), bounds(high).alias("high"))
    far = best_rows(blocks, anchors.join(scores, "id"), negatives, same_label=False)
    return far.join(near, ["anchor", "window"]).select(
        "anchor", "positive", "rank", F.col("id").alias("negative"), "positive_score", F.col("score").alias("negative_score")
    )
