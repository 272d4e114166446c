"""Tokens of two vocabularies over the same text: which overlap, and where both end.

Both token rows of a text spell the same bytes.  An A token and a B token are linked where their
byte ranges overlap, and the places where both an A and a B token end cut a text into groups.  A
link lies between two neighbouring ends of either row, so all links come from merging the two rows of
ends.  The merge is cut into pieces of equal work: a binary search along a diagonal finds how many
ends of each row come before a cut, so no piece needs another.  Pieces give overlaps and the ends in
common; groups that cross a border of pieces close when the ends of all pieces are laid end to end.

Counts of id pairs cover all texts.  They are first added up within each task.  The most frequent pairs,
at most ``COMMON_PAIRS``, are then looked up in every task; rarer ones are joined by a shuffle.

Null texts, empty texts and texts that one of the vocabularies does not spell exactly (it may
replace some character) have no tokens: all their counts are 0 and ``groups`` is empty.  Repeated rows
count each time.  A text is held whole by one task, whatever its length.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored
from tidewater.llm.tokens import encoding, token_ids

PIECE_ENDS = 1 << 16
BATCH_CHARACTERS = 2_000_000
BATCH_LINK_BYTES = 1 << 22
COMMON_PAIRS = 1 << 20
COUNTED_PAIRS = 1 << 22

ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


# ---------------------------------------------------------------------------
# Vocabularies
# ---------------------------------------------------------------------------
@cache
def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary file."""
    model = encoding(path)
    return [model.decode_single_token_bytes(i) for i in range(model.n_vocab)]


@cache
def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def piece_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a piece model, whose U+2581 stands for a space."""
    model = piece_model(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


@cache
def _lengths(tokens, path: str) -> np.ndarray:
    return np.array([len(t) for t in tokens(path)])


@cache
def _printed(size: int) -> np.ndarray:
    """Each id below ``size`` as text, followed by nothing, a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")], "S")


# ---------------------------------------------------------------------------
# Merging two rows of ends
# ---------------------------------------------------------------------------
def merge_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` lie before each cut of their merged order into pieces of ``size`` ends.

    Equal ends stay on the same side of a cut.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low = np.where(searching & before, middle + 1, low)
        high = np.where(searching & ~before, middle, high)
    other = diagonal - low
    split = (low > 0) & (other < len(b))
    split[split] = a[low[split] - 1] == b[other[split]]
    return low, other + split


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct end in a piece: the A and the B token before it, and whether both end there."""
    ends = np.concatenate([a, b])
    ends.sort(kind="stable")
    new = np.empty(len(ends), bool)
    new[:1] = True
    np.not_equal(ends[1:], ends[:-1], out=new[1:])
    first = np.flatnonzero(new)
    both = np.diff(first, append=len(ends)) == 2
    in_a, in_b = np.searchsorted(a, ends[first]), np.searchsorted(b, ends[first])
    return in_a, in_b, both


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, by the ends of both rows, and whether both tokens of a pair end together."""
    cut_a, cut_b = merge_cuts(a, b, size)
    pieces = []
    for i, i_end, j, j_end in zip(cut_a, cut_a[1:], cut_b, cut_b[1:], strict=False):
        in_a, in_b, both = merge_piece(a[i:i_end], b[j:j_end])
        pieces.append((in_a + i, in_b + j, both))
    return tuple(np.concatenate(x) for x in zip(*pieces, strict=True))


# ---------------------------------------------------------------------------
# Alignment of texts
# ---------------------------------------------------------------------------
def _printed_groups(ids: tuple, last: tuple, starts: tuple, table: np.ndarray) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``.

    ``ids`` are the A and B ids of all texts, ``last`` the last A and B token of each group, ``starts`` the
    first tokens of each text and the number of all tokens, ``table`` the printed ids.
    """
    (a, b), (last_a, last_b), (start_a, start_b) = ids, last, starts
    mark_a, mark_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = 2, 3
    mark_b[start_b[1:] - 1] = 0
    before_b = np.concatenate([[0], last_b + 1])
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(last_a, prepend=-1))] = a * 4 + mark_a
    out[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b * 4 + mark_b
    start = start_a + start_b
    for first, end in zip(start, start[1:], strict=False):
        yield table[out[first:end]].tobytes().replace(b"\0", b"")


def align(texts: list[str | None], byte_vocabulary: str, piece_vocabulary: str, digest: bool) -> list[tuple]:
    """The columns of ``ALIGNED`` after the id, for each text."""
    a_tokens, b_tokens = byte_tokens(byte_vocabulary), piece_tokens(piece_vocabulary)
    a_lengths, b_lengths = _lengths(byte_tokens, byte_vocabulary), _lengths(piece_tokens, piece_vocabulary)
    code = np.min_scalar_type(len(a_tokens) * len(b_tokens))
    out: list[tuple] = [(0, 0, 0, 0, "", b"")] * len(texts)
    found, rows_a, rows_b = [], [], []
    for k, text in enumerate(texts):
        if not text:
            continue
        spelled = b" " + text.encode("utf-8", "surrogatepass")
        b = piece_model(piece_vocabulary).encode(text, num_threads=1)
        if b"".join(map(b_tokens.__getitem__, b)) != spelled:
            continue
        a = np.array(token_ids(byte_vocabulary, " " + text, plain=True))
        if a_lengths[a].sum() == len(spelled):  # a byte-level token row of this length spells the text
            found.append(k)
            rows_a.append(a)
            rows_b.append(np.array(b))
    if not found:
        return out
    a, b = np.concatenate(rows_a), np.concatenate(rows_b)
    in_a, in_b, both = overlaps(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
    start_a, start_b = (np.cumsum([0, *map(len, rows)]) for rows in (rows_a, rows_b))
    links = (a[in_a] * len(b_tokens) + b[in_b]).astype(code)
    start = np.searchsorted(in_a, start_a)
    groups = np.concatenate([[0], np.cumsum(both)])[start]
    table = _printed(max(len(a_tokens), len(b_tokens)))
    printed = _printed_groups((a, b), (in_a[both], in_b[both]), (start_a, start_b), table)
    for n, (k, text) in enumerate(zip(found, printed, strict=True)):
        out[k] = (
            len(rows_a[n]), len(rows_b[n]), int(groups[n + 1] - groups[n]), int(start[n + 1] - start[n]),
            hashlib.sha256(text).hexdigest() if digest else text.decode(), links[start[n] : start[n + 1]].tobytes(),
        )
    return out


def aligned_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """``id`` and the alignment of each text of ``docs``; its other columns are not read.

    A tokens are those of a space and the text in a byte-level vocabulary file, B tokens those of the text
    in a piece model, which adds the space itself.  ``groups`` has the ids as ``a1,a2|b1;a3|b2,b3`` or, with
    ``digest``, the SHA-256 of that.  ``links`` holds a number for each link, in order: the A id times the
    size of the B vocabulary, plus the B id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in batches:
            before = batch["text"].str.len().fillna(0).cumsum().shift(fill_value=0)
            for _, part in batch.groupby(before // BATCH_CHARACTERS):
                rows = align(part["text"].tolist(), byte_vocabulary, piece_vocabulary, digest)
                yield pd.DataFrame([(i, *row) for i, row in zip(part["id"], rows, strict=True)], columns=names)

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(run, ALIGNED)


# ---------------------------------------------------------------------------
# Counts of id pairs over all texts
# ---------------------------------------------------------------------------
def _added(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes and the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1) != 0) if len(codes) else np.empty(0, int)
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def link_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch in parts of about ``BATCH_LINK_BYTES`` of links, since the arrays made from them take many times as much."""
    for batch in batches:
        before = batch["links"].map(len).cumsum().shift(fill_value=0)
        for _, part in batch.groupby(before // BATCH_LINK_BYTES):
            yield part


def pair_counts(aligned: DataFrame, code: np.dtype, b_size: int) -> DataFrame:
    """``pair``, the number of links with it in all texts, and whether no other pair of its B id has more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in link_batches(batches):
            found, n = np.unique(np.frombuffer(b"".join(batch["links"]), code), return_counts=True)
            codes, counts = _added(np.concatenate([codes, found.astype(np.int64)]), np.concatenate([counts, n]))
            if len(codes) > COUNTED_PAIRS:
                yield pd.DataFrame({"pair": codes, "n": counts})
                codes, counts = codes[:0], counts[:0]
        yield pd.DataFrame({"pair": codes, "n": counts})

    counted = aligned.select("links").mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = stored(counted.withColumn("b", F.col("pair") % b_size), "token-pairs")
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))  # at most one row for each B id
    return counted.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def common_pairs(pairs: DataFrame, most: int = COMMON_PAIRS) -> int:
    """The smallest power of 2 such that at most ``most`` pairs have so many links."""
    sizes = pairs.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs")).collect()
    left = most
    for bits, n in sorted(sizes, reverse=True):
        left -= n
        if left < 0:
            return 1 << bits
    return 1


def with_pair_counts(aligned: DataFrame, code: np.dtype, b_size: int, most: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without links, but with ``n_best`` and ``count_sum`` over them.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included; ``count_sum`` adds
    up the counts of the links' pairs.
    """
    spark = aligned.sparkSession
    pairs = pair_counts(aligned, code, b_size)
    least = common_pairs(pairs, most)
    common = pairs.where(F.col("n") >= least).toPandas().sort_values("pair")
    past_all = np.iinfo(code).max  # so that a search never ends behind the table
    table = spark.sparkContext.broadcast(
        (
            np.append(common["pair"].to_numpy(), past_all).astype(code),
            np.append(common["n"].to_numpy(), 0).astype(np.int64),
            np.append(common["best"].to_numpy(), False).astype(bool),
        )
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = table.value
        for batch in link_batches(batches):
            links = np.frombuffer(b"".join(batch["links"]), code)
            ends = np.append(0, np.cumsum(batch["n_links"].to_numpy(np.int64)))
            at = np.searchsorted(known, links)
            hit = known[at] == links

            def total(of_link: np.ndarray, ends: np.ndarray = ends) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(of_link))[ends])

            rare = links[~hit].astype(np.int64)
            yield batch.drop(columns="links").assign(
                count_sum=total(np.where(hit, n[at], 0)),
                n_best=total(hit & best[at]),
                rare=np.split(rare, np.cumsum(total(~hit))[:-1]),
            )

    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(kept).schema.add("count_sum", "long").add("n_best", "long").add("rare", T.ArrayType(T.LongType()))
    scored = stored(aligned.mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id()), "token-links")
    rare = (
        scored.select("row", F.explode("rare").alias("pair"))
        .join(pairs.where(F.col("n") < least).hint("merge"), "pair")
        .groupBy("row")
        .agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    )
    return scored.join(rare.hint("merge"), "row", "left").select(
        *kept,
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how common its aligned pairs are in all of them."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    b_size = len(piece_tokens(b))
    aligned = stored(aligned_tokens(documents(spark, folder), a, b, digest=True), "token-alignment")
    return with_pair_counts(aligned, np.min_scalar_type(len(byte_tokens(a)) * b_size), b_size).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
