"""Pack documents into training sequences of several context sizes.

Each task packs the documents it reads, in blocks of bounded size.  Full windows of the
longest size are cut off first.  What is left of a document goes to the tier of the
shortest window that holds it.  The tiers are packed from the longest down: a window
starts with a document of its own tier and its gap is filled with the longest fitting
documents of shorter tiers; only the last bit of a gap is filled by cutting one.  All
sequences but the last of a task are full, so there is hardly any padding.

Sequences are numbered over all tasks and dealt into step groups: the groups of every
tier hold the same number of tokens, so that each training step costs the same.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored
from tidewater.llm.tokens import token_bytes

WINDOWS = (256, 512, 1024, 2048)
BLOCK_TOKENS = 4_000_000
STEP_TOKENS = 64 * 2048
ID_BYTES = 4
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " task int, window int, sequence long, offset long"
)

Piece = tuple[int, int, int]  # document of the block, first token, tokens


class Pool:
    """Pieces by length, with a bit set for every length that is present."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.pieces[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, longest: int) -> Piece | None:
        """The longest piece of at most ``longest`` tokens."""
        at = (self.lengths & ((2 << longest) - 1)).bit_length() - 1
        if at < 1:
            return None
        piece = self.pieces[at].pop()
        if not self.pieces[at]:
            self.lengths ^= 1 << at
        return piece

    def take_above(self, length: int) -> Piece | None:
        """The shortest piece of more than ``length`` tokens."""
        above = self.lengths >> (length + 1)
        return self.take(length + (above & -above).bit_length()) if above else None


def pack(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> Iterator[tuple[int, list[Piece]]]:
    """Pack documents of these token counts; yields each sequence's window and pieces.

    Every sequence fills its window, except the last one, which may end early.
    """
    longest, pool = windows[-1], Pool()
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield longest, [(doc, start, longest)]
        if length > whole:
            pool.add((doc, whole, length - whole))
    for window, shorter in zip(reversed(windows), (*reversed(windows[:-1]), 0), strict=True):
        while pool.lengths >> (shorter + 1):
            sequence = [pool.take(window)]
            gap = window - sequence[0][2]
            while gap and (piece := pool.take(gap)):
                sequence.append(piece)
                gap -= piece[2]
            if gap and (piece := pool.take_above(gap)):
                doc, start, length = piece
                sequence.append((doc, start, gap))
                pool.add((doc, start + gap, length - gap))
                gap = 0
            yield (longest if gap else window), sequence


def pack_documents(
    df: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id", end_id: int = 1,
    windows: tuple[int, ...] = WINDOWS,
) -> DataFrame:
    """Pack all rows of ``df`` into sequences; one row per piece of a document.

    A document is the ids of its text and ``end_id``; a null or empty text is ``end_id`` alone.
    ``ids`` holds a piece's ids as little-endian 32-bit numbers, ``start`` its place in the
    document and ``offset`` its place in the sequence.  ``window`` is the sequence's context
    size and ``step_group`` the training step, counted from 0 for each window.  Repeated rows
    are packed as often as they occur.  Other columns of ``df`` are not returned.
    """

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = end_id.to_bytes(ID_BYTES, "little")
        task, numbers = TaskContext.get().partitionId(), dict.fromkeys(windows, 0)
        docs: list[tuple[int, int, int, bytes]] = []  # id, first token, tokens of the whole document, ids
        held = 0

        def packed(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal docs, held
            rows, left = [], []
            for window, sequence in pack([len(d[3]) // ID_BYTES for d in docs], windows):
                if not last and window > sum(p[2] for p in sequence):
                    left = [(docs[d][0], docs[d][1] + s, docs[d][2], docs[d][3][s * 4 : (s + n) * 4]) for d, s, n in sequence]
                    continue
                for (d, s, n), at in zip(sequence, accumulate((p[2] for p in sequence), initial=0)):
                    doc_id, first, total, ids = docs[d]
                    rows.append((doc_id, first + s, n, ids[s * 4 : (s + n) * 4], total, task, window, numbers[window], at))
                numbers[window] += 1
            docs, held = left, 0
            if rows:
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in batch.itertuples(index=False):
                ids = token_bytes(tokenizer_path, text) + end
                docs.append((doc_id, 0, len(ids) // ID_BYTES, ids))
                held += len(ids) // ID_BYTES
                if held >= BLOCK_TOKENS:
                    yield from packed(last=False)
        yield from packed(last=True)

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(rows.mapInPandas(pack_task, PIECES), "packed-pieces")
    # One row per task and window, numbered through by small running sums.
    counts = pieces.groupBy("window", "task").agg((F.max("sequence") + 1).alias("n"))
    upto = Window.orderBy("window", "task").rowsBetween(Window.unboundedPreceding, -1)
    within = upto.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "window", "task",
        F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("first"),
        F.coalesce(F.sum("n").over(within), F.lit(0)).alias("first_of_window"),
    )
    step = F.col("first_of_window") + F.col("sequence")
    return pieces.join(starts, ["window", "task"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("first") + F.col("sequence")).alias("sequence_id"),
        "offset", "window",
        F.floor(step * F.col("window") / STEP_TOKENS).alias("step_group"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, folder), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )
