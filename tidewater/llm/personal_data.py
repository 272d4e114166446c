"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans.  Looser generators propose further, overlapping spans:
addresses written to evade patterns, card numbers with odd separators, phone numbers without
a country code.  Boosted trees judge each candidate by its format and the words before it,
and those above a calibrated threshold are added.  The trees are turned into column
expressions, so all of it is one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import documents
from tidewater.llm.text_spans import bound, matches

KINDS = ("email", "ip", "card", "phone")

# The base formats.  Each pattern takes a whole run of its characters or none, so long runs take one pass.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][ -]?){14})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser formats of candidates.
LOOSE = {
    # A dot with a space on one side only ends a sentence.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++"
    r"(?:(?:\.| \. | ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9.])[0-9]{4}([ ./_-]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+.,/-])\(?[0-9]{3}\)?[ .-]{0,2}[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.,/-][0-9])",
}
CONTEXT_CHARS = 30

# Training spans are made from these: kind, whether it is personal data, the words before it, its format.
# All are made up.  # stands for a random digit, L for a last digit that makes the checksum right.
EXAMPLES = [
    ("email", 1, "contact", "kim.##(at)mail#.example"), ("email", 1, "write to", "team##[at]host[dot]example"),
    ("email", 1, "", "a.lee## @ post#.example"), ("email", 1, "mail", "lee_# [at] news [dot] example"),
    ("email", 0, "", "## @ #.##"), ("email", 0, "price", "# @ ##.## "), ("email", 0, "order", "##@#.#"), ("email", 0, "", "#x @ ##.#"),
    ("card", 1, "card", "####.####.####.###L"), ("card", 1, "paid by visa", "#### / #### / #### / ###L"),
    ("card", 1, "", "####_####_####_###L"), ("card", 0, "", "####.####.####.####"), ("card", 0, "order", "####/####/####/####"),
    ("card", 0, "serial no", "####.####.####.###"), ("card", 0, "part", "####_####_####_#####"),
    ("phone", 1, "call", "(###) ###-####"), ("phone", 1, "phone", "###-###-####"), ("phone", 1, "tel", "### ### ####"),
    ("phone", 1, "fax", "###.###.####"), ("phone", 1, "", "(###) ###-####"), ("phone", 0, "", "### ### ####"),
    ("phone", 0, "order", "###-###-####"), ("phone", 0, "serial", "### ### ####"), ("phone", 0, "part", "###.###.####"),
    ("phone", 0, "invoice", "(###) ###-####"),
]
TRAINING_SPANS = 5000
TREES, DEPTH = 10, 4
MIN_PRECISION = 0.99


def luhn_holds(digits: Column) -> Column:
    """Whether the check digit at the end of a string of digits is right; false for an empty one."""

    def add(total: Column, place: Column, turned: Column) -> Column:
        digit = F.substring(turned, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    def holds(turned: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(turned))
        return F.aggregate(places, F.lit(0), lambda total, place: add(total, place, turned)) % 10 == 0

    return (F.length(digits) > 0) & bound(F.reverse(digits), holds)


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a base pattern is an address or number of its kind."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits_of(found)).between(14, 19) & luhn_holds(digits_of(found))
    if kind == "phone":
        return F.length(digits_of(found)).between(10, 15)
    return F.lit(True)


def features(kind: Column, found: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a candidate: its format and what the words before it say."""
    flags = {
        "brackets": found.rlike(r"[\[(]"),
        "letters_at_end": found.rlike("[A-Za-z]{2,}$"),
        "letters_at_start": found.rlike("^[A-Za-z]"),
        "checksum": luhn_holds(digits_of(found)),
        "told_contact": before.rlike(r"(?i)\b(call|contact|e?-?mail|fax|mobile|phone|reach|tel|write)\b"),
        "told_payment": before.rlike(r"(?i)\b(card|credit|debit|paid|visa)\b"),
        "told_number": before.rlike(r"(?i)\b(id|invoice|isbn|item|model|no|number|order|part|price|ref|serial|version)\b"),
    }
    sizes = {"kind": kind, "length": F.length(found), "digits": F.length(digits_of(found))}
    return {k: v.cast("double") for k, v in (sizes | flags).items()}


def training_spans(spark: SparkSession) -> DataFrame:
    """``label`` and features of TRAINING_SPANS spans made from EXAMPLES."""
    examples = F.array(*(F.struct(F.lit(KINDS.index(k)), F.lit(y), F.lit(b), F.lit(f)) for k, y, b, f in EXAMPLES))
    rows = spark.range(TRAINING_SPANS).withColumn("e", F.get(examples, (F.col("id") % len(EXAMPLES)).cast("int")))
    rows = rows.select("id", *(F.col("e")[f"col{i}"].alias(n) for i, n in enumerate(("kind", "label", "before", "format"), 1)))
    drawn = F.transform(
        F.split("format", ""),
        lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c),
    )
    rows = rows.withColumn("drawn", F.array_join(drawn, ""))
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: luhn_holds(F.concat(digits_of(F.col("drawn")), d.cast("string"))))
    rows = rows.withColumn("found", F.regexp_replace("drawn", F.lit("L$"), F.get(last, F.lit(0)).cast("string")))
    return rows.select("id", "label", *(v.alias(k) for k, v in features(F.col("kind"), F.col("found"), F.col("before")).items()))


def tree_column(lines: Iterator[str], values: list[Column]) -> Column:
    """A regression tree, as printed by Spark, as a column of the features' columns."""
    line = next(lines)
    if leaf := re.match(r"\s*Predict: (\S+)", line):
        return F.lit(float(leaf[1]))
    number, limit = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line).groups()
    below = tree_column(lines, values)
    next(lines)  # Else
    return F.when(values[int(number)] <= float(limit), below).otherwise(tree_column(lines, values))


class SpanJudge:
    """Boosted trees for candidates, with the least score at which MIN_PRECISION of held-out spans are right."""

    def __init__(self, spark: SparkSession):
        spans = training_spans(spark).cache()
        names = [c for c in spans.columns if c not in ("id", "label")]
        held_out = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(spans.where(~held_out))
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows.select("features", "label"))
        self.trees = [(w, t.toDebugString.splitlines()[1:]) for w, t in zip(model.treeWeights, model.trees)]
        scored = spans.where(held_out).select("label", self.score([F.col(n) for n in names]).alias("score"))
        above = Window.orderBy(F.desc("score"))  # over the few distinct scores of a fixed number of spans
        precise = (
            scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
            .select("score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
            .where(F.col("precision") >= MIN_PRECISION)
        )
        least = precise.agg(F.min("score")).first()[0]
        self.least_score = float("inf") if least is None else least
        spans.unpersist()

    def score(self, values: list[Column]) -> Column:
        return sum((F.lit(w) * tree_column(iter(t), values) for w, t in self.trees), F.lit(0.0))

    def accepts(self, kind: Column, found: Column, before: Column) -> Column:
        return self.score(list(features(kind, found, before).values())) >= self.least_score


def with_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``base_spans`` and ``added_spans``: start, kind (place in KINDS) and end, by start and kind.

    Places count characters from 0, with the end exclusive.  A null text has no spans.  No added span
    overlaps a base span.  Columns of these names are replaced.
    """
    judge = SpanJudge(df.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    def valid(kind: str) -> Column:
        return spans(F.filter(matches(text, BASE[kind]), lambda m: is_valid(kind, m["found"])), KINDS.index(kind))

    def chosen(kind: str) -> Column:
        def free(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS)))
            clear = ~F.exists("base_spans", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
            return clear & judge.accepts(F.lit(KINDS.index(kind)), m["found"], before)

        return spans(F.filter(matches(text, LOOSE[kind]), free), KINDS.index(kind))

    return df.withColumn("base_spans", F.array_sort(F.concat(*map(valid, KINDS)))).withColumn(
        "added_spans", F.array_sort(F.concat(*map(chosen, LOOSE)))
    )


def redacted(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with all personal data in its texts replaced by its kind in brackets; a null text stays null."""
    spans = F.array_sort(F.concat("base_spans", "added_spans"))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(F.col(text_col), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.when(s["end"] <= done["at"], "").otherwise(F.concat(between, F.get(names, s["kind"])))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], new).alias("text"))

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col)))

    replaced = F.when(F.size(spans) == 0, F.col(text_col)).otherwise(F.aggregate(spans, start, step, finish))
    return with_personal_data(df, text_col).withColumn(text_col, replaced).drop("base_spans", "added_spans")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    found = with_personal_data(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base_spans", "added_spans"))).alias("spans"),
        F.size("added_spans").cast("long").alias("n_added"),
    )
