"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body or its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sums(numbers: Column) -> Column:
    """0 and the sums of the first 1, 2, ... numbers."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def running_sums(steps: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array that isn't empty.

    They are built in blocks, so that a text with very many matches doesn't copy a long array for each.
    """

    def blocks(steps: Column) -> Column:
        last = F.floor((F.size(steps) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: _sums(F.slice(steps, b * BLOCK + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        starts = F.slice(_sums(F.transform(blocks, lambda block: F.element_at(block, -1))), F.lit(1), F.size(blocks))
        return F.flatten(
            F.transform(
                F.arrays_zip(blocks.alias("block"), starts.alias("start")),
                lambda z: F.transform(F.slice(z["block"], 2, BLOCK), lambda x: x + z["start"]),
            )
        )

    return bound(steps, lambda s: bound(blocks(s), joined))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``found`` of the leftmost non-overlapping matches, in characters from 0, end exclusive."""

    def place(found: Column, between: Column) -> Column:
        steps = F.transform(F.arrays_zip(found.alias("m"), between.alias("b")), lambda z: F.length(z["b"]) + F.length(z["m"]))
        ends = running_sums(F.filter(steps, lambda s: s.isNotNull()))
        return F.transform(
            F.arrays_zip(ends.alias("end"), found.alias("found")),
            lambda m: F.struct(
                (m["end"] - F.length(m["found"])).alias("start"), m["end"].alias("end"), m["found"].alias("found")
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = bound(found, lambda f: bound(F.split(text, pattern, -1), lambda b: place(f, b)))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))
