"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees which telling words a text
has and the probabilities of the categories before it; while learning, those come from models
that were fitted without the row in question, as they will for new texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import stored, with_text_results

#: labelled documents that the chain is fitted on, chosen by a hash of their ids
TRAINING_ROWS = 20_000
#: telling words kept for each category
WORDS_PER_CATEGORY = 150
#: a word must occur in so many training documents
MIN_DOCUMENTS = 3
#: and its share of the category must lie so many standard deviations from the average
MIN_SURPRISE = 4
FOLDS = 3
#: from here on a text is treated as having the category; a few telling words in a long text
#: score lower than one half, texts without any far lower than this
TOXIC_SCORE = 0.1

_WORD = re.compile(r"[^\W\d_]+")
_WORDS = T.StructType([T.StructField("words", T.ArrayType(T.StringType()))])


def distinct_words(text: bytes | None) -> set[str]:
    """The lower-cased words of a UTF-8 text."""
    return set(_WORD.findall((text or b"").decode("utf-8", "replace").lower()))


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model with intercept, by Newton's method with an L2 penalty."""
    x = np.c_[np.ones(len(features), features.dtype), features]
    rate = np.clip(target.mean() if len(target) else 0.0, 1e-4, 1 - 1e-4)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(rate / (1 - rate))
    shrink = np.full(len(weights), penalty)
    shrink[0] = 1e-3
    start = weights * (np.arange(len(weights)) == 0)
    for _ in range(25):
        p = probability(weights, features)
        slope = shrink * (weights - start) - x.T @ (target - p)
        curve = x.T @ (x * (p * (1 - p))[:, None].astype(x.dtype)) + np.diag(shrink)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


@dataclass(frozen=True)
class ToxicityChain:
    """Telling words and one linear model per category, in the order of prediction."""

    categories: tuple[str, ...]
    places: dict[str, int]
    models: tuple[np.ndarray, ...]

    def features(self, texts: Sequence[set[str]]) -> np.ndarray:
        """Which telling words each text has."""
        x = np.zeros((len(texts), len(self.places)), np.float32)
        for row, words in enumerate(texts):
            x[row, [self.places[w] for w in words & self.places.keys()]] = 1
        return x

    def predict(self, texts: Sequence[set[str]]) -> list[np.ndarray]:
        """The probability of each category, earlier ones fed to later models."""
        x = self.features(texts)
        found = []
        for weights in self.models:
            found.append(probability(weights, x))
            x = np.c_[x, found[-1].astype(np.float32)]
        return found


def learn_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    rows: int = TRAINING_ROWS,
) -> ToxicityChain:
    """A chain over ``categories``, the columns of ``labels`` that hold 0 or 1.

    At most ``rows`` labelled documents are used. Rows with a null id or label are left out; an
    id with several labels has a category if any of them says so. Without labelled documents
    every probability is next to zero.
    """
    named = {f"y{i}": c for i, c in enumerate(categories)}
    judged = (
        labels.select(F.col(key).alias("id"), *(F.col(c).cast("int").alias(y) for y, c in named.items()))
        .dropna()
        .groupBy("id")
        .agg(*(F.max(y).alias(y) for y in named))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def start():
        return lambda texts: [[sorted(distinct_words(t)) for t in texts]]

    chosen = texts.join(F.broadcast(judged), "id")
    known = stored(with_text_results(chosen, "text", "of", _WORDS, start, keep_text=False))
    total = known.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(y), F.lit(0)).alias(y) for y in named)).first()
    counts = (
        known.select(F.explode("of.words").alias("word"), *named)
        .groupBy("word")
        .agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in named))
        .where(F.col("n") >= MIN_DOCUMENTS)
    )
    telling: set[str] = set()
    for y in named:
        rate = (total[y] + 0.5) / (total["n"] + 1)
        surprise = F.abs(F.col(y) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
        best = counts.where(surprise >= MIN_SURPRISE).orderBy(F.desc(surprise), "word").limit(WORDS_PER_CATEGORY)
        telling.update(r["word"] for r in best.select("word").collect())
    places = {w: i for i, w in enumerate(sorted(telling))}
    held = F.array_intersect("of.words", F.array(*map(F.lit, places)).cast("array<string>"))
    sample = known.select("id", held.alias("words"), *named).orderBy("id", "words").limit(rows).toPandas()
    x = ToxicityChain((), places, ()).features([set(w) for w in sample["words"]])
    fold = np.arange(len(x)) % FOLDS
    models = []
    for y in named:
        target = (sample[y].to_numpy() > 0).astype(float)
        models.append(fit_linear(x, target))
        unseen = np.zeros(len(x), np.float32)
        for f in range(FOLDS):
            unseen[fold == f] = probability(fit_linear(x[fold != f], target[fold != f]), x[fold == f])
        x = np.c_[x, unseen]
    return ToxicityChain(tuple(categories), places, tuple(models))


def score_toxicity(
    documents: DataFrame,
    chain: ToxicityChain,
    text: str = "text",
    into: str = "toxicity",
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` plus a struct ``into`` with the probability of each category.

    Whole texts are scored; a null text has no words.
    """
    fields = T.StructType([T.StructField(c, T.DoubleType()) for c in chain.categories])

    def start():
        return lambda texts: chain.predict([distinct_words(t) for t in texts])

    return with_text_results(documents, text, into, fields, start, keep_text)
