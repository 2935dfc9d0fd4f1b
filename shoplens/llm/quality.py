"""Quality scores learned from preferences between documents.

A Bradley-Terry model gives each document a strength, a weighted sum of features of its text,
such that a document judged good beats one judged bad with the probability
``1 / (1 + exp(strength(bad) - strength(good)))``. The weights come from logistic loss on the
feature differences of all such pairs. The strength that separates the classes is the quantile of
the training strengths at the share of bad documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.selection import smallest_values
from shoplens.llm.frames import SLICE_BYTES, passing_storage, with_text_results

#: weight of the squared weights beside the mean loss of a pair
PENALTY = 1 / 200_000
#: scaled features are cut off at this many standard deviations
LARGEST = 8.0
#: bins of strengths in which documents are summed up: so many for one unit, and at most so many
BINS_PER_UNIT, BINS = 64, 16384
#: the score at the separating strength; documents at or above it are predicted good
GOOD_SCORE = 0.7

_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_BLANK = b" \t\n\r\x0b\x0c"


def text_features(text: bytes) -> list[float]:
    """Figures on the letters, signs, words and repeats of a whole UTF-8 text."""
    counts = np.zeros(256)
    for i in range(0, len(text), SLICE_BYTES):
        piece = np.frombuffer(text, np.uint8, min(SLICE_BYTES, len(text) - i), i)
        counts += np.bincount(piece, minlength=256)
    size = max(counts.sum(), 1.0)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    letters = upper + counts[97:123].sum() + counts[128:].sum()
    ends = counts[list(b".,;:?'\"-")].sum()
    blank = counts[list(_BLANK)].sum()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    n = max(len(words), 1)
    return [
        np.log1p(len(words)),
        letters / size,
        upper / max(letters, 1.0),
        digits / size,
        ends / size,
        np.sqrt(max(size - letters - digits - ends - blank, 0.0) / size),
        np.log1p((size - blank) / n),
        len(set(words)) / n,
        len(set(words)) / np.sqrt(n),
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(lines) / n),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scaled features and the strength that separates good from bad."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.spread, -LARGEST, LARGEST)
        return scaled @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, ``GOOD_SCORE`` at the separating strength."""
        shift = np.log(GOOD_SCORE / (1 - GOOD_SCORE))
        margin = np.clip(self.strength(features) - self.threshold, -30, 30)
        return 1 / (1 + np.exp(-margin - shift))


def _strength(names: list[str], weights: np.ndarray) -> Column:
    """Weighted sum of columns; as an array, new weights need no newly compiled code."""
    parts = F.zip_with(F.array(*names), F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def _pair_loss(scaled: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all (good, bad) pairs, and its slope.

    Documents of one class whose strengths fall into the same narrow bin stand for each other
    with their mean features, so the driver gets a row per bin and no pair is left out.
    """
    names = scaled.columns[1:]
    width = max(1 / BINS_PER_UNIT, 2 * LARGEST * np.abs(weights).sum() / BINS)
    bins = F.floor(_strength(names, weights / width))
    found = scaled.groupBy("good", bins.alias("bin")).agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in names))
    rows = np.array([[*r] for r in found.orderBy("good", "bin").collect()], dtype=float)
    share, means = rows[:, 2], rows[:, 3:] / rows[:, 2:3]
    good = rows[:, 0] == 1
    better, worse = share[good] / share[good].sum(), share[~good] / share[~good].sum()
    loss, slope = 0.0, np.zeros(len(weights))
    for some in np.array_split(np.arange(len(better)), len(better) // 256 + 1):
        apart = (means[good][some] @ weights)[:, None] - means[~good] @ weights
        loss += better[some] @ np.logaddexp(0, -apart) @ worse
        lost = better[some][:, None] * worse / (1 + np.exp(np.clip(apart, -500, 500)))
        slope += lost.sum(axis=0) @ means[~good] - lost.sum(axis=1) @ means[good][some]
    return loss + PENALTY * weights @ weights / 2, slope + PENALTY * weights


def _fitted_weights(scaled: DataFrame) -> np.ndarray:
    """Weights of least loss, by the BFGS method; each step is one aggregation."""
    names = scaled.columns[1:]
    products = scaled.agg(*(F.avg(F.col(a) * F.col(b)) for a in names for b in names)).first()
    size = len(names)
    inverse = np.linalg.inv(np.array(products, dtype=float).reshape(size, size) / 2 + 1e-3 * np.eye(size))
    weights = np.zeros(size)
    loss, slope = _pair_loss(scaled, weights)
    for _ in range(100):
        step = -inverse @ slope
        gain = -slope @ step
        if gain < 1e-7:
            break
        for _ in range(8):
            next_loss, next_slope = _pair_loss(scaled, weights + step)
            if next_loss <= loss - 1e-4 * gain:
                break
            step, gain = step / 2, gain / 2
        else:
            break
        change = next_slope - slope
        if step @ change > 0:
            turn = np.eye(size) - np.outer(step, change) / (step @ change)
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / (step @ change)
        weights, loss, slope = weights + step, next_loss, next_slope
    return weights


def fit_preferences(documents: DataFrame) -> QualityModel:
    """A model of the least penalised logistic loss over all (good, bad) pairs of ``documents``.

    ``documents`` has the columns ``good`` (1 or 0) and ``features``; it is read many times.
    Without documents of both kinds there is no pair and every document scores the same.
    """
    size = len(text_features(b""))
    names = [f"x{i}" for i in range(size)]
    rows = documents.select("good", *(F.get("features", F.lit(i)).alias(x) for i, x in enumerate(names)))
    figures = (F.count("*"), F.coalesce(F.sum("good"), F.lit(0)))
    n, good, *moments = rows.agg(*figures, *map(F.avg, names), *map(F.stddev_pop, names)).first()
    if good in (0, n):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    centre, spread = np.array(moments[:size]), np.array(moments[size:]) + 1e-6

    def scaled(name: str, middle: float, unit: float) -> Column:
        return F.greatest(F.least((F.col(name) - middle) / unit, F.lit(LARGEST)), F.lit(-LARGEST)).alias(name)

    compared = rows.select("good", *map(scaled, names, centre.tolist(), spread.tolist()))
    weights = _fitted_weights(compared)
    strengths = compared.select(F.lit(0).alias("group"), _strength(names, weights).alias("value"))
    place = (n - 1) * (1 - good / n)
    below, above = math.floor(place), math.ceil(place)
    found = smallest_values(strengths, lambda _: {below, above})[0]
    threshold = found[below].value + (place - below) * (found[above].value - found[below].value)
    return QualityModel(centre, spread, weights, threshold)


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """A model fitted on all labelled documents.

    Labels other than 0 and 1, and ids that are null or unknown to ``documents``, are left out.
    An id with several labels counts as good only if all of them are 1.
    """
    judged = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(F.min(label).cast("int").alias("good"))
    )
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def start():
        return lambda texts: [[text_features(t or b"") for t in texts]]

    # joined by their few figures, so that no text is shuffled
    measured = with_text_results(texts, "text", "of", _FEATURES, start, keep_text=False)
    with passing_storage(documents.sparkSession) as store:
        return fit_preferences(store(measured.join(judged, "id").select("good", "of.features")))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    into: str = "quality",
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` plus a struct ``into`` with the ``score`` of each whole text.

    A null text is scored as an empty one.
    """

    def start():
        return lambda texts: [model.score(np.array([text_features(t or b"") for t in texts]))]

    return with_text_results(documents, text, into, _SCORE, start, keep_text)
