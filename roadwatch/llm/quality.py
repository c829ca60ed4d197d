"""Text quality by Bradley-Terry ranking.

The model never predicts a label directly.  It learns a strength for every
text so that, in a pair of one good and one bad document, the good one is
stronger: logistic loss on the difference of the two feature vectors.  The
cut between good and bad is then a quantile of the strengths of the labelled
documents, at the share of bad ones among them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import in_small_batches, saved, text_or_empty

#: A score of this value or more means good quality.
CUT = 0.3
#: Training treats rows as equally strong within 1/32, and all beyond this strength on either side.
_STRONGEST, _GROUPS_PER_UNIT = 16.0, 32
_SYMBOLS = b"!#$%&*+/<=>@[]^_{|}~"
FEATURES = ("log_words", "word_length", "repeated_words", "repeated_neighbours", "capitals", "digits",
            "symbols", "stops", "lines", "one_letter_words")


def features(text: str) -> list[float]:
    """What the text looks like, independent of its language: shares of characters and of repeated words."""
    data = text.encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    # Long texts repeat words anyway: compare the number of distinct words with the usual growth, n ** 0.8.
    distinct = len(set(words)) / n ** 0.8 if words else 1.0
    return [np.log1p(len(words)), min(size / n, 40.0), min(distinct, 1.5), np.sqrt(repeated / n),
            np.sqrt(count[65:91].sum() / size), np.sqrt(count[48:58].sum() / size),
            np.sqrt(count[list(_SYMBOLS)].sum() / size), np.sqrt(count[[44, 46]].sum() / size),
            np.sqrt(count[10] / size), np.sqrt(sum(len(w) == 1 for w in words) / n)]


@dataclass(frozen=True)
class Ranking:
    """Trained weights; ``score`` maps texts to 0..1, and :data:`CUT` is the border of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        strength = ((rows - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.border + np.log(CUT / (1 - CUT)), -60, 60)))


def _pair_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One Newton step on the regularised mean loss of all pairs of a good and a bad row.

    ``good`` and ``bad`` hold one line per group of rows with nearly equal strength:
    their number, the sums of their features and those of the features' products.
    """
    size = len(weights)
    (n, x, xx), (m, y, yy) = [(s[:, 0], s[:, 1:size + 1], s[:, size + 1:]) for s in (good, bad)]
    gap = (x @ weights / n)[:, None] - y @ weights / m
    lost = 1 / (1 + np.exp(np.clip(gap, -60, 60)))
    bent, pairs = lost * (1 - lost), n.sum() * m.sum()
    slope = (lost @ m @ x - n @ lost @ y) / pairs - 1e-3 * weights
    mixed = x.T @ bent @ y
    bend = ((bent @ m @ xx + n @ bent @ yy).reshape(size, size) - mixed - mixed.T) / pairs + 1e-3 * np.eye(size)
    return np.linalg.solve(bend, slope)


def _group_sums(rows: DataFrame, strength: Column) -> tuple[np.ndarray, np.ndarray]:
    """For the good and the bad rows the lines that :func:`_pair_step` takes; few, however many rows there are."""
    size = len(FEATURES)
    group = F.floor(F.greatest(F.least(strength, F.lit(_STRONGEST)), F.lit(-_STRONGEST)) * _GROUPS_PER_UNIT)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.count(F.lit(1)), *[F.sum(f) for f in FEATURES], *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in upper]]
    got = rows.groupBy("good", group.alias("group")).agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)])
    got = got.toPandas().sort_values(["good", "group"])
    place = [1 + size + upper.index((min(i, j), max(i, j))) for i in range(size) for j in range(size)]
    lines = got.drop(columns=["good", "group"]).to_numpy(float)[:, [*range(size + 1), *place]]
    good = got["good"].to_numpy(bool)
    return lines[good], lines[~good]


def _level(rows: DataFrame, strength: Column, below: int) -> float:
    """The strength that ``below`` of the rows do not reach, found by counting in ever smaller steps."""
    low, step = -4.0 * _STRONGEST, 8.0 * _STRONGEST
    values = rows.select(F.greatest(F.least(strength, F.lit(-low)), F.lit(low)).alias("value"))
    for _ in range(3):
        step /= 1024
        at = F.floor((F.col("value") - low) / step).alias("at")
        for part, n in sorted(map(tuple, values.select(at).filter("at BETWEEN 0 AND 1024").groupBy("at").count().collect())):
            if below < n:
                break
            below -= n
        low += part * step
    return low


def _strength(weights: np.ndarray) -> Column:
    # The weights are one array value, so that Spark compiles the sums of all training steps only once.
    products = F.zip_with(F.array(*FEATURES), F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking on ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Every labelled row counts, and every pair of a good and a bad one: rows of
    nearly equal strength are summed up by Spark and enter the pairs together.
    Rows with a NULL id or label teach nothing.  Without both kinds of label
    every text scores as good.
    """
    @F.pandas_udf("array<double>")
    def features_of(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", (F.col("quality") > 0).alias("good"))
    measured = in_small_batches(docs).filter("doc_id IS NOT NULL").select("doc_id", features_of(text_or_empty()).alias("x"))
    rows = saved(measured.join(known, "doc_id").select("good", *[F.col("x")[i].alias(f) for i, f in enumerate(FEATURES)]),
                 "quality_training")
    size = len(FEATURES)
    about = rows.agg(F.count(F.lit(1)), F.count_if("good"), *[F.avg(f) for f in FEATURES], *[F.stddev_pop(f) for f in FEATURES]).first()
    n, n_good = about[:2]
    if n_good in (0, n):
        return Ranking(np.zeros(size), np.ones(size), np.zeros(size), -2.0)
    # Rounded, as the order in which Spark adds numbers up changes their last digits: a re-run learns the same.
    mean, scale = np.round(about[2:size + 2], 9), np.round(about[size + 2:], 9) + 1e-6
    rows = rows.select("good", *[((F.col(f) - float(m)) / float(s)).alias(f) for f, m, s in zip(FEATURES, mean, scale)])
    weights = np.zeros(size)
    for _ in range(25):
        step = _pair_step(*_group_sums(rows, _strength(weights)), weights)
        weights = np.round(weights + step, 6)
        if np.abs(step).max() < 1e-3:
            break
    return Ranking(mean, scale, weights, _level(rows, _strength(weights), n - n_good))


def quality_score(text: Column, model: Ranking) -> Column:
    """Score of ``text`` from 0 to 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.score(rows))

    return of_texts(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: Ranking) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1: good) for every row of ``docs``, repeated rows included."""
    scored = in_small_batches(docs).select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def drop_low_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """The rows of ``docs`` that score as good, columns unchanged."""
    return in_small_batches(docs).filter(quality_score(F.col("text"), model) >= CUT)
