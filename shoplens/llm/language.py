"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (one to three characters, words padded with
a boundary mark) of a language by rank. A text gets the language whose profile has the smallest
out-of-place distance to the text's own ranking: the sum over the text's n-grams of how far
their ranks lie apart, where an n-gram missing from the profile counts the profile's length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import SLICE_BYTES, with_text_results

#: n-grams in a language's profile and in a text's own ranking
PROFILE_SIZE = 400
#: the answer for a text without letters
UNDETERMINED = "und"

_BOUNDARY = 1
_PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of ``text``; empty if it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    marked = np.where(letter, points, _BOUNDARY)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    edge = np.array([_BOUNDARY], np.uint64)
    a = np.concatenate([edge, marked[kept].astype(np.uint64), edge])
    pairs = a[:-1] << np.uint64(21) | a[1:]
    triples = pairs[:-1] << np.uint64(21) | a[2:]
    inside = a[1:-1] != _BOUNDARY
    return np.concatenate([a[1:-1][inside], pairs, triples[inside]])


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their summed counts."""
    found, at = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and how often each occurs; long texts go piece by piece."""
    step = SLICE_BYTES // 4
    parts = [
        np.unique(ngrams(text[i : i + step]), return_counts=True)
        for i in range(0, max(len(text), 1), step)
    ]
    return parts[0] if len(parts) == 1 else _merged(*map(list, zip(*parts)))


def _count_by_language(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums n-gram counts per language over one task, so that few rows are shuffled."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            waiting = [totals[lang]] if lang in totals else []
            size = 0
            for text in texts:
                waiting.append(ngram_counts(text))
                size += len(waiting[-1][0])
                if size > 1_000_000:
                    waiting, size = [_merged(*map(list, zip(*waiting)))], 0
            totals[lang] = _merged(*map(list, zip(*waiting)))
    for lang, (codes, counts) in totals.items():
        yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": counts})


def learn_profiles(
    documents: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> dict[str, list[int]]:
    """The n-grams of each language in ``documents`` by falling frequency, ``size`` at most.

    All given texts are counted; rows without text or language are left out. Equally frequent
    n-grams are ordered by code. Only the finished profiles reach the driver.
    """
    known = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = known.mapInPandas(_count_by_language, "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in best.select("lang", "rank", "gram").toLocalIterator():
        profiles.setdefault(row["lang"], []).append((row["rank"], row["gram"]))
    return {k: [gram for _, gram in sorted(v)] for k, v in sorted(profiles.items())}


def identify(
    documents: DataFrame,
    profiles: dict[str, list[int]],
    text: str = "text",
    into: str = "language",
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` plus a struct ``into`` of ``lang_pred`` and ``score``.

    ``score`` is 1 minus the out-of-place distance as a share of the largest possible one. A
    null text, a text without letters, and any text when no profile was learned get ``und`` and
    score 0. Between equally near languages the first by name wins.
    """
    names = list(profiles)
    size = max([1, *map(len, profiles.values())])

    def start():
        known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        ranks = np.full((len(names), len(known) + 1), -1, np.int64)
        for i, profile in enumerate(profiles.values()):
            ranks[i, np.searchsorted(known, np.array(profile, np.uint64))] = range(len(profile))

        def of(text: bytes | None) -> tuple[str, float]:
            codes, counts = ngram_counts((text or b"").decode("utf-8", "replace"))
            if not len(codes) or not names:
                return UNDETERMINED, 0.0
            top = codes[np.lexsort((codes, -counts))[:size]]
            at = np.searchsorted(known, top)
            at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
            places = ranks[:, at]
            apart = np.where(places < 0, size, np.abs(places - np.arange(len(top))))
            distance = apart.sum(axis=1) / (size * len(top))
            best = int(distance.argmin())
            return names[best], float(1 - distance[best])

        return lambda texts: list(zip(*map(of, texts)))

    return with_text_results(documents, text, into, _PREDICTION, start, keep_text)
