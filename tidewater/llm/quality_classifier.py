"""Quality of documents from their text and from where they come.

A logistic model, fitted on labelled documents, gives the evidence of each text.  The mean
evidence of a host's texts says what the host publishes, and of a path's texts what that
part of the host does.  These site rates are empirical Bayes posteriors: every level is
shrunk towards the one above it, the more the fewer texts it has, and the strength
of shrinking is estimated from how much the sites differ.  A document's posterior combines
its own evidence with the rate of its site's other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import documents, labels
from tidewater.llm.shared_tables import stored
from tidewater.llm.word_hashing import shingle_hashes, word_hashes

MAX_LABELLED = 20_000
MIN_WORD_TEXTS = 5
CHANCE_FINDS = 0.05
WEIGHT_PENALTY = 1.0
MOST_EVIDENCE = 12.0
MIN_STRENGTH, MAX_STRENGTH = 2.0, 10_000.0


@dataclass
class TextModel:
    """Words that tell of bad texts (sorted hashes), and a logistic model of the features."""

    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float  # log odds of a good text among the labelled ones

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log odds of a good text that its features add to the prior."""
        x = (features - self.mean) / self.scale
        logit = np.c_[np.ones(len(x)), x] @ self.weights
        return np.clip(logit - self.prior, -MOST_EVIDENCE, MOST_EVIDENCE)


def text_features(texts: list[str | None], telling: np.ndarray) -> np.ndarray:
    """One row of features per text; a null text counts as empty."""
    rows = []
    for text, words in zip(texts, word_hashes(texts)):
        raw = np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
        size, n = max(1, int(raw.sum())), max(1, len(words))
        letters = max(1, int(raw[65:91].sum() + raw[97:123].sum()))
        symbols = int(raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum())
        symbols -= int(raw[[44, 46]].sum())  # commas and full stops
        runs = shingle_hashes(words, 3)
        told = np.isin(np.unique(words), telling).sum() if len(telling) else 0
        rows.append(
            (
                np.log1p(len(words)), size / n, np.sqrt(symbols / size), raw[65:91].sum() / letters,
                1 - len(np.unique(runs)) / max(1, len(runs)), min(told, 3), float(told > 0), np.sqrt(raw[48:58].sum() / size),
            )
        )
    return np.array(rows, float).reshape(len(rows), 8)


def logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a leading constant, by Newton's method with an L2 penalty."""
    x = np.c_[np.ones(len(x)), x]
    penalty = WEIGHT_PENALTY * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words that occur in bad texts more often than chance gives for any word."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for good, w in zip(batch["good"], word_hashes(batch["text"].tolist())):
                yield pd.DataFrame({"word": np.unique(w).view(np.int64), "good": good})

    counts = (
        sample.mapInPandas(words, "word long, good int")
        .groupBy("word")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    )
    counts = stored(counts.where(F.col("good") + F.col("bad") >= MIN_WORD_TEXTS), "word-counts")
    totals = sample.agg(F.avg(1 - F.col("good"))).first()
    share = min(0.99, max(0.01, totals[0] or 0.0))
    # Log likelihood ratio of the word's own share of bad texts against that of all texts.
    n, good, bad = F.col("good") + F.col("bad"), F.col("good"), F.col("bad")
    ratio = bad * F.log(F.greatest(bad, F.lit(0.5)) / (n * share)) + good * F.log(
        F.greatest(good, F.lit(0.5)) / (n * (1 - share))
    )
    # All words that pass; a sample of at most MAX_LABELLED texts bounds their number.
    best = counts.where(bad > n * share).where(ratio > float(np.log(max(1, counts.count()) / CHANCE_FINDS)))
    return np.sort(best.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))


def fit_text_model(df: DataFrame, good: DataFrame, id_col: str, text_col: str) -> TextModel:
    """Fit on at most MAX_LABELLED rows of ``good`` (id, good 0 or 1), picked by a hash of their id.

    Half of the sample finds the telling words and the other half weighs them, so that
    chance finds get no weight.  Without labels of both kinds there is no evidence.
    """
    picked = good.where("good IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(picked), "id"), "labelled-texts")  # at most MAX_LABELLED ids
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))
    words = telling_words(sample.where(half == 0).select("text", "good"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = text_features(batch["text"].tolist(), words)
            yield pd.DataFrame({"good": batch["good"], "features": list(features)})

    measured = sample.where(half == 1).select("text", "good").mapInPandas(measure, "good int, features array<double>").toPandas()
    y = measured["good"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return TextModel(words[:0], np.zeros(8), np.ones(8), np.zeros(9), 0.0)
    x = np.array(measured["features"].tolist())
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    weights = logistic_weights((x - mean) / scale, y)
    return TextModel(words, mean, scale, weights, float(np.log(y.sum() / (len(y) - y.sum()))))


def site_sums(scored: DataFrame, levels: list[str], prior: float) -> tuple[DataFrame, list[float]]:
    """For every site at the lowest of ``levels`` the texts ``n_<depth>`` and the sums ``good_<depth>`` of
    its own and all higher levels, and for each level how strongly it is shrunk towards the one above.

    ``scored`` has the levels, from host down, and ``p``, each text's chance to be good.
    """
    sites = stored(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sites")
    sums, strengths = None, []
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        n, good = f"n_{depth}", f"good_{depth}"
        level = sites.groupBy(*own).agg(F.sum("n").alias(n), F.sum("good").alias(good))
        if sums is not None:
            level = level.join(sums, own[:-1])
        above = rate_without(F.lit(0.0), strengths, prior, texts=0)
        # How far sites differ beyond what their number of texts explains gives the strength of the prior.
        noise = above * (1 - above)
        moments = level.agg(
            F.avg(F.when(F.col(n) > 1, (F.col(good) / F.col(n) - above) ** 2 - noise / F.col(n))), F.avg(noise)
        ).first()
        spread, noise_mean = moments[0] or 0.0, moments[1] or 0.25
        strengths.append(min(MAX_STRENGTH, max(MIN_STRENGTH, noise_mean / spread - 1 if spread > 0 else MAX_STRENGTH)))
        sums = stored(level, f"site-sums-{depth}")
    return sums, strengths


def rate_without(p: Column, strengths: list[float], prior: float, texts: int = 1) -> Column:
    """Posterior rate of good texts at a site of :func:`site_sums`, leaving out ``texts`` of its texts with the sum ``p``."""
    rate = F.lit(prior)
    for depth, strength in enumerate(strengths, 1):
        rate = (F.col(f"good_{depth}") - p + strength * rate) / (F.col(f"n_{depth}") - texts + strength)
    return rate


def quality_posteriors(
    df: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_cols: tuple[str, ...] = ("source", "lang")
) -> DataFrame:
    """The id of every row of ``df`` with ``evidence``, ``site_rate``, ``posterior`` and ``kept``.

    ``good`` has labelled ids and ``good``, 1 or 0.  ``site_cols`` name the host and what
    divides it, from the top down; a null value counts as an empty one.  ``kept`` rows are more likely good than not.
    Null texts count as empty and texts may be of any length; repeated rows are judged alike, other columns are
    not used, and an empty table gives an empty result.
    """
    model = fit_text_model(df, good, id_col, text_col)
    levels = [f"site_{i}" for i in range(len(site_cols))]
    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(s) for c, s in zip(site_cols, levels)]

    @F.pandas_udf("double")
    def evidence(text: pd.Series) -> pd.Series:
        return pd.Series(model.evidence(text_features(text.tolist(), model.words)))

    scored = stored(df.select(F.col(id_col).alias("id"), *sites, evidence(text_col).alias("evidence")), "text-evidence")
    chance = 1 / (1 + F.exp(-(F.col("evidence") + model.prior)))
    prior = 1 / (1 + float(np.exp(-model.prior)))
    sites, strengths = site_sums(scored.withColumn("p", chance), levels, prior)
    # A text's own evidence counts once: its site's rate is that of the site's other texts.
    judged = scored.join(sites, levels).withColumn("rate", rate_without(chance, strengths, prior))
    judged = judged.withColumn("rate", F.greatest(F.lit(1e-9), F.least("rate", F.lit(1 - 1e-9))))
    posterior = 1 / (1 + F.exp(-F.col("evidence")) * (1 - F.col("rate")) / F.col("rate"))
    return judged.select(
        F.col("id").alias(id_col), "evidence", F.col("rate").alias("site_rate"), posterior.alias("posterior"),
        (posterior >= 0.5).alias("kept"),
    )


def good_labels(labelled: DataFrame) -> DataFrame:
    """A document is good if it is of high quality and not toxic."""
    return labelled.select(F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of all documents by text, source and language."""
    return quality_posteriors(documents(spark, folder), good_labels(labels(spark, folder)))
