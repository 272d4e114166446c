"""Quality rules for texts: fixed limits, then outliers by robust statistics of similar texts.

Each text becomes a vector of transformed statistics.  For every language and source the
minimum covariance determinant method looks for the centre and spread of the tightest half of its
texts, so that junk does not shape them while it is the smaller part: from the medians and from
some single texts on, it takes the nearest half of the texts, computes their mean and covariance,
and repeats.  The start that ends with the smallest determinant counts.  Texts far from the centre
in Mahalanobis distance are rejected.  All of it is grouped aggregation; hot groups are combined
before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import documents
from tidewater.llm.shared_tables import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE_SHARE = 0.5
SINGLE_STARTS = 5
STEPS = 4
FALSE_ALARM_RATE = 1e-8
WORD = r"[^\x20\x09-\x0D]+"

# Statistics that are compared, with the least spread that each is taken to have: a source whose
# texts are all alike must not reject the first one that has a symbol.
LEAST_SPREAD = {"word_length": 0.4, "symbol_rate": 0.04, "repeated_lines": 0.08, "repeated_words": 0.12}


def word_statistics(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` with counts of its texts: n_words, word_chars, n_symbols, n_dup_lines, n_lines, n_repeat_words.

    ``n_repeat_words`` counts the words in runs of three words that occur twice or more in the
    text.  Runs are compared by 64-bit hashes.  A null text has no words and no lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<run:bigint,at:int>>")
    columns = df.columns
    df = df.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    df = df.withColumn(
        "_runs",
        F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.struct(
                F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("run"), i.alias("at")
            ),
        ),
    )
    hashes = F.transform("_runs", lambda r: r["run"])
    # Few texts repeat anything; only theirs are sorted.
    df = df.withColumn(
        "_sorted", F.when(F.size(F.array_distinct(hashes)) < F.size("_runs"), F.sort_array("_runs")).otherwise(none)
    )
    df = df.withColumn(
        "_repeated",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda r, i: r["run"].eqNullSafe(F.get("_sorted", i - 1)["run"])
                    | r["run"].eqNullSafe(F.get("_sorted", i + 1)["run"]),
                ),
                lambda r: r["at"],
            )
        ),
    )
    covered = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3))))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    return df.select(
        *(F.col(f"`{c}`") for c in columns),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
    )


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with an even number of degrees of freedom that lies below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def _factor(spread: DataFrame, names: list[str], scale: float, least: dict[str, float]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance matrix, as columns _l_i_j."""
    for i in range(len(names)):
        for j in range(i + 1):
            value = F.col(f"_c_{j}_{i}") * scale
            if i == j:
                value = value + least[names[i]] ** 2
            for k in range(j):
                value = value - F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}")
            spread = spread.withColumn(f"_l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"_l_{j}_{j}"))
    return spread.drop(*(c for c in spread.columns if c.startswith("_c_")))


def _with_distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance to the row's centre _m_i and factor _l_i_j."""
    for i, name in enumerate(names):
        rest: Column = F.col(name) - F.col(f"_m_{i}")
        for k in range(i):
            rest = rest - F.col(f"_l_{i}_{k}") * F.col(f"_z_{k}")
        rows = rows.withColumn(f"_z_{i}", rest / F.col(f"_l_{i}_{i}"))
    return rows.withColumn("distance", sum((F.col(f"_z_{i}") ** 2 for i in range(1, len(names))), F.col("_z_0") ** 2))


def robust_distances(rows: DataFrame, group: list[str], least_spread: dict[str, float]) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row from the centre of its group.

    ``least_spread`` names an even number of columns and the least standard deviation of each.
    Group columns must not be null.  In a group of one row its distance is 0.
    """
    names, own = list(least_spread), rows.columns
    size = len(names)
    # Makes the covariance of the nearest share of normally distributed rows that of all rows.
    scale = CORE_SHARE / chi_square_share(chi_square_quantile(CORE_SHARE, size), size + 2)
    middle = F.struct(*(F.percentile_approx(n, 0.5).cast("double").alias(f"_m_{i}") for i, n in enumerate(names)))
    point = F.struct(*(F.col(n).cast("double").alias(f"_m_{i}") for i, n in enumerate(names)))
    single = (F.min_by(point, F.xxhash64(*names, F.lit(k))) for k in range(SINGLE_STARTS))
    starts = rows.groupBy(*group).agg(F.array(middle, *single).alias("_starts"))
    starts = stored(starts.select(*group, F.posexplode("_starts").alias("_start", "_at")), "group-starts")
    points, tried = rows.select(*group, *names), [*group, "_start"]
    around = sum(((F.col(n) - F.col(f"_m_{i}")) / s) ** 2 for i, (n, s) in enumerate(least_spread.items()))
    placed = points.join(starts.select(*tried, "_at.*"), group).withColumn("distance", around)
    for step in range(STEPS):
        reach = placed.groupBy(*tried).agg(F.percentile_approx("distance", CORE_SHARE).alias("_reach"))
        core = placed.select(*tried, *names, "distance").join(reach, tried).where("distance <= _reach")
        spread = core.groupBy(*tried).agg(
            *(F.avg(n).alias(f"_m_{i}") for i, n in enumerate(names)),
            *(F.covar_pop(names[j], names[i]).alias(f"_c_{j}_{i}") for i in range(size) for j in range(i + 1)),
        )
        shape = stored(_factor(spread, names, scale, least_spread), f"group-shapes-{step}")
        placed = _with_distance(points.join(shape, group), names)
    # Half the logarithm of the determinant: the factor is triangular.
    determinant = sum((F.log(f"_l_{i}_{i}") for i in range(1, size)), F.log("_l_0_0")).alias("_determinant")
    fields = [c for c in shape.columns if c not in group]
    tightest = shape.groupBy(*group).agg(F.min(F.struct(determinant, *fields)).alias("_shape")).select(*group, "_shape.*")
    return _with_distance(rows.join(stored(tightest, "tightest-shapes"), group), names).select(*own, "distance")


def judged_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """The id and counts of every row of ``df``, with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` texts have fewer than 50 words or more than half of their words in repeated
    runs; they have no distance and don't shape their group.  Others are kept unless their distance is one that
    a normally distributed text exceeds once in a hundred million.  Null group values form a group
    with empty ones.  Repeated rows are judged alike.
    """
    group = {f"group_{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(group_cols)}
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(v.alias(k) for k, v in group.items()))
    n = F.greatest("n_words", F.lit(1))
    counted = stored(
        word_statistics(texts, "text")
        .drop("text")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
                "word_length": F.col("word_chars") / n,
                "symbol_rate": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
                "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
            }
        ),
        "text-statistics",
    )
    passed = robust_distances(counted.where("NOT base_failed"), list(group), LEAST_SPREAD)
    cutoff = chi_square_quantile(1 - FALSE_ALARM_RATE, len(LEAST_SPREAD))
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(failed).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance",
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules on all documents, with outliers by language and source."""
    judged = judged_texts(documents(spark, folder))
    return judged.withColumn("kept", F.coalesce("kept", F.lit(False)))
