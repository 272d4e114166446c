"""What changed between two deliveries of the same source, and names that were spelled anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import name_key

MOST_EDITS = 2
MARKS = 1 << 26  # bits, in at most MARKS / 64 rows


def _fingerprints(lines: DataFrame) -> DataFrame:
    """One 128-bit hash of all columns for each line id; of lines with one id, the one whose hash is lowest counts."""
    return lines.select("order_item_id", _fingerprint(lines).alias("hash")).groupBy("order_item_id").agg(F.min("hash").alias("hash"))


def _fingerprint(lines: DataFrame) -> Column:
    # A NULL leaves a hash as it is, so the places of the NULLs are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in lines.columns])
    return F.struct(F.xxhash64(*lines.columns, nulls).alias("a"), F.xxhash64(F.lit("b"), nulls, *lines.columns).alias("b"))


def _marked(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``lines`` whose ``hash`` is among ``hashes`` and a few others, found without moving any line.

    Each hash sets one of ``MARKS`` bits, and the table of these bits is small enough for every task.
    """
    mark = F.pmod(F.col("hash.a"), F.lit(MARKS))
    word, bit = F.floor(mark / 64).alias("word"), (mark % 64).cast("int")
    bits = hashes.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return lines.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


def order_line_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Lines that are new, gone or different in ``later``, matched by ``order_item_id``, and which columns differ.

    Values are compared exactly as they stand, and copies of a line count once.  First only ids and hashes meet; whole
    lines are read again for the ids that differ, and lines that did not change are left out before any is moved, so the
    cost of moving them follows the changes and not the deliveries.
    """
    columns = schemas.ORDER_COLUMNS
    earlier, later = earlier.select(*columns), later.select(*columns)
    before, after = _fingerprints(earlier), _fingerprints(later)
    differ = (
        before.withColumnRenamed("hash", "before")
        .join(after.withColumnRenamed("hash", "after"), "order_item_id", "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )

    def whole_lines(lines: DataFrame, side: str) -> DataFrame:
        wanted = differ.where(F.col(side).isNotNull()).select("order_item_id", F.col(side).alias("hash"))
        own = _marked(lines.withColumn("hash", _fingerprint(lines)), wanted).join(wanted, ["order_item_id", "hash"])
        return own.dropDuplicates(["order_item_id"]).select("order_item_id", F.struct(*columns).alias(side))

    both = whole_lines(earlier, "before").join(whole_lines(later, "after"), "order_item_id", "full")
    old, new = F.col("before"), F.col("after")
    names = F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns])
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return both.select(
        change.alias("change"),
        F.when(old.isNotNull() & new.isNotNull(), F.array_compact(names)).alias("changed_columns"),
        F.coalesce(new, old).alias("line"),
    ).select("change", "changed_columns", "line.*")


def _pieces(length: Column, text: Column, shifts: range) -> Column:
    """The pieces of ``text`` where a name of ``length`` characters has its three thirds, moved by each of ``shifts``."""
    thirds = []
    for i in range(MOST_EDITS + 1):
        start = F.floor(length * i / (MOST_EDITS + 1)).cast("int")
        size = F.floor(length * (i + 1) / (MOST_EDITS + 1)).cast("int") - start
        for shift in shifts:
            at = start + shift
            fits = (at >= 0) & (at + size <= F.length(text))
            thirds.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("third"), F.substring(text, at + 1, size).alias("piece"))))
    return F.array_compact(F.array(*thirds))


def near_matching_products(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Viewed names that no order line has, with the sold names that are one or two edits away.

    A sold name is cut into three parts.  Two edits leave at least one of them whole, moved by at most two
    characters, so names that share no such part are never compared, and no pair within two edits is missed.
    """
    sold = orders.select(name_key("product_name").alias("sold_name")).where(F.col("sold_name").isNotNull()).distinct()
    viewed = logs.select(name_key("product").alias("viewed_name")).groupBy("viewed_name").agg(F.count("*").alias("views"))
    viewed = viewed.join(sold, F.col("viewed_name") == F.col("sold_name"), "left_anti").where(F.col("viewed_name").isNotNull())
    length = F.length("viewed_name")
    lengths = F.explode(F.sequence(F.greatest(length - MOST_EDITS, F.lit(0)), length + MOST_EDITS))
    sold_parts = sold.select("sold_name", F.explode(_pieces(F.length("sold_name"), F.col("sold_name"), range(1))).alias("part"))
    viewed_parts = viewed.select("viewed_name", lengths.alias("length")).select(
        "viewed_name", F.explode(_pieces(F.col("length"), F.col("viewed_name"), range(-MOST_EDITS, MOST_EDITS + 1))).alias("part")
    )
    edits = F.levenshtein("viewed_name", "sold_name", MOST_EDITS)
    return (
        viewed_parts.distinct()
        .join(sold_parts, "part")
        .select("viewed_name", "sold_name")
        .distinct()
        .withColumn("edits", edits)
        .where("edits > 0")
        .join(viewed, "viewed_name")
        .select("viewed_name", "sold_name", "edits", "views")
    )
