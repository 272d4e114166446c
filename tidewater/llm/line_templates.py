"""Drop lines of boilerplate that recur across documents, by templates found in a tree of fixed depth.

A line's path in the tree is its number of words and its leading words, with words that
hold a digit as a wildcard.  At a leaf, lines are compared word by word: a word that several texts have in
its place belongs to the template, any other is a variable field.  Lines of which more than a small share is
variable differ in what they say, and stay.  A template recurs if at least MIN_TEXTS different texts have it.  Copies
of a document share all their lines, and that alone does not make them boilerplate: a group of
near copies counts as one text, however large it is.  Texts are near copies if they share most of
their pairs of neighbouring words, of which a long line gives no more than a few dozen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.column_names import unused_names
from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored

MIN_WORDS = 3
LEADING_WORDS = 8
MIN_TEXTS = 5
MAX_VARIABLE_PERCENT = 20
LINE_PAIRS = 32
TEXT_PAIRS = 64
MIN_COMMON_PERCENT = 67
# Near copies are set aside in ever fewer parts of a template's texts, so that no task holds them all.
PARTS = (4096, 64, 1)


def words(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def template(line_words: Column) -> Column:
    """Hash of the path in the tree of a line with these words; null for fewer than MIN_WORDS words."""
    leading = F.transform(
        F.slice(line_words, 1, LEADING_WORDS), lambda w: F.when(w.rlike("[0-9]"), F.lit("*")).otherwise(w)
    )
    return F.when(F.size(line_words) >= MIN_WORDS, F.xxhash64(F.size(line_words), leading))


def sample_of_pairs(lines: Column) -> Column:
    """Hashes of up to TEXT_PAIRS pairs of neighbouring words of a text, the same ones in near copies.

    ``lines`` has the words of each line.  No line gives more than LINE_PAIRS, so that a long
    passage of boilerplate does not make short texts alike.
    """

    def pairs(line: Column) -> Column:
        hashes = F.transform(line, lambda w, i: F.hash(w, F.get(line, i + 1)))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, LINE_PAIRS)

    # Hashed again: a long line's least hashes are smaller than those of a short one.
    hashes = F.transform(F.flatten(F.transform(lines, pairs)), lambda h: F.hash(h))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, TEXT_PAIRS)


def _unlike(samples: Column) -> Column:
    """Up to MIN_TEXTS of ``samples``, of which no two are of near copies."""

    def add(found: Column, sample: Column) -> Column:
        def near(other: Column) -> Column:
            common = F.size(F.array_intersect(other, sample))
            return 100 * common >= MIN_COMMON_PERCENT * F.greatest(F.size(other), F.size(sample))

        return F.when((F.size(found) >= MIN_TEXTS) | F.exists(found, near), found).otherwise(
            F.concat(found, F.array(sample))
        )

    return F.aggregate(samples, F.array().cast("array<array<int>>"), add)


def recurring(held: DataFrame) -> DataFrame:
    """``template`` of those that at least MIN_TEXTS unlike texts have; ``held`` is (text_key, template, pairs), each once."""
    frequent = held.groupBy("template").agg(F.count("*").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    held = held.join(stored(frequent.select("template"), "frequent-templates"), "template")
    for parts in PARTS:
        part = F.pmod("text_key", F.lit(parts)).alias("part")
        held = (
            held.groupBy("template", part)
            .agg(_unlike(F.sort_array(F.collect_list("pairs"))).alias("unlike"))
            .select("template", F.col("part").alias("text_key"), F.explode("unlike").alias("pairs"))
        )
    return held.groupBy("template").agg(F.count("*").alias("texts")).where(F.col("texts") >= MIN_TEXTS).select("template")


def generalised(lines: DataFrame) -> DataFrame:
    """``line`` and ``form`` of those ``lines`` (template, line, tail, texts) that have few variable fields.

    ``tail`` has the words after the leading ones.  Lines with equal words in all places that are
    not variable have the same form.
    """
    words_at = lines.select("template", "line", "texts", F.posexplode("tail").alias("place", "word"))
    at = ["template", "place", "word"]
    common = words_at.groupBy(at).agg(F.sum("texts").alias("n")).where(F.col("n") >= MIN_TEXTS).select(at)
    fixed = words_at.join(common, at).groupBy("line").agg(
        F.count("*").alias("fixed"), F.bit_xor(F.xxhash64("place", "word")).alias("words")
    )
    variable = F.size("tail") - F.coalesce("fixed", F.lit(0))
    return (
        lines.join(fixed, "line", "left")
        .where(100 * variable <= MAX_VARIABLE_PERCENT * (LEADING_WORDS + F.size("tail")))
        .select("line", F.xxhash64("template", F.coalesce("words", F.lit(0))).alias("form"))
    )


def recurring_lines(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``line`` of all boilerplate in ``texts`` (text_key, lines, pairs), which holds each text once."""
    leaves = texts.select("text_key", "pairs", F.explode(F.array_distinct("lines.template")).alias("template"))
    leaves = stored(recurring(leaves), "recurring-leaves")
    held = texts.select("text_key", F.explode(F.array_distinct("lines")).alias("held")).select("text_key", "held.*")
    held = stored(held.join(leaves, "template"), "lines-of-recurring-leaves")
    lines = held.groupBy("template", "line").agg(F.first("tail").alias("tail"), F.count("*").alias("texts"))
    forms = stored(generalised(stored(lines, "distinct-lines")), "line-forms")
    formed = stored(held.select("text_key", "line").join(forms, "line"), "formed-lines")
    owners = formed.select("text_key", F.col("form").alias("template")).distinct()
    boilerplate = stored(recurring(owners.join(texts.select("text_key", "pairs"), "text_key")), "recurring-templates")
    return formed.join(boilerplate.withColumnRenamed("template", "form"), "form").select("text_key", "line")


def without_recurring_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with recurring lines taken out of its texts, and ``n_dropped_lines``.

    All rows and columns stay.  A text of which all lines recur becomes empty; a null text
    stays null.  Copies of a text are treated alike, texts may be of any length, and an empty table stays empty.
    """
    columns = [c for c in df.columns if c != "n_dropped_lines"]
    text = F.col(text_col)
    key_col, lines_col, dropped_col, kept_col = unused_names(df, "key", "lines", "dropped", "kept")
    keyed = df.withColumns({key_col: F.xxhash64(text), lines_col: F.split(text, "\n")})

    def parts(line: Column) -> Column:
        tail = F.transform(F.slice(line["words"], LEADING_WORDS + 1, F.greatest(F.size(line["words"]), F.lit(1))), lambda w: F.hash(w))
        return F.struct(template(line["words"]).alias("template"), line["line"].alias("line"), tail.alias("tail"))

    split = F.transform(lines_col, lambda line: F.struct(F.xxhash64(line).alias("line"), words(line).alias("words")))
    keys = stored(
        keyed.where(text.isNotNull())
        .select(F.col(key_col).alias("text_key"), split.alias("lines"))
        .select(
            "text_key",
            F.filter(F.transform("lines", parts), lambda line: line["template"].isNotNull()).alias("lines"),
            sample_of_pairs(F.col("lines.words")).alias("pairs"),
        )
        .dropDuplicates(["text_key"]),
        "line-templates",
    )
    dropped = recurring_lines(keys).groupBy(F.col("text_key").alias(key_col)).agg(F.collect_set("line").alias(dropped_col))
    kept = F.filter(lines_col, lambda line: ~F.array_contains(dropped_col, F.xxhash64(line)))
    # A merge join at every size: Spark splits its skewed keys, which copies of one text are.
    joined = keyed.join(stored(dropped, "dropped-templates").hint("merge"), key_col, "left").withColumn(
        kept_col, F.when(F.col(dropped_col).isNull(), F.col(lines_col)).otherwise(kept)
    )
    return joined.select(
        *(F.array_join(kept_col, "\n").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns),
        F.coalesce(F.size(lines_col) - F.size(kept_col), F.lit(0)).alias("n_dropped_lines"),
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return without_recurring_lines(documents(spark, folder).select("doc_id", "text"))
