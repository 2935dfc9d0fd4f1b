"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when long pieces of the item, in any order, make up most of
it. Pieces are found greedily: the longest run of words that item and document share is marked
in both, then the longest among what is unmarked, down to five words. Runs of a length are
compared by Karp-Rabin hashes and then word by word. Only items that share a seed of five words
with a document are tiled against it.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import stored, text_blocks, unused_name, with_text_results

#: shortest run of words that counts as a piece
MIN_WORDS = 5
#: share of an item's words that the pieces must cover
MIN_COVERAGE = 0.8

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LEAKS = T.StructType(
    [
        T.StructField("coverage", T.DoubleType()),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)


def words_of(text: str) -> list[str]:
    """The lower-cased words of ``text``, without punctuation."""
    return _WORD.findall(text.lower())


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, given as numbers."""
    values = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length if len(values) else 0):
        values = values * _BASE + words[i : i + len(values)].astype(np.uint64) + np.uint64(1)
    return values


def _prefix_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any run follows, and the powers of the base."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _BASE)])
    return np.r_[np.uint64(0), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:-1])], powers


def _shared_runs(a: np.ndarray, b: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Places where ``a`` and ``b`` share a run of ``length``, at most one for each place of ``a``."""
    sums_a, powers = _prefix_hashes(a)
    sums_b, more = _prefix_hashes(b)
    powers = powers if len(powers) > len(more) else more
    top = len(powers) - 1
    at_a, at_b = np.arange(len(a) - length + 1), np.arange(len(b) - length + 1)
    hash_a = (sums_a[at_a + length] - sums_a[at_a]) * powers[top - at_a]
    hash_b = (sums_b[at_b + length] - sums_b[at_b]) * powers[top - at_b]
    order = np.argsort(hash_b, kind="stable")
    found = np.searchsorted(hash_b[order], hash_a)
    hit = found < len(order)
    hit[hit] = hash_b[order[found[hit]]] == hash_a[hit]
    pairs = zip(np.flatnonzero(hit).tolist(), order[found[hit]].tolist())
    return [(i, j) for i, j in pairs if np.array_equal(a[i : i + length], b[j : j + length])]


def tiled_words(item: np.ndarray, document: np.ndarray, shortest: int = MIN_WORDS) -> int:
    """How many words of ``item`` lie in non-overlapping runs that it shares with ``document``."""
    a, b = item.astype(np.int64), document.astype(np.int64)
    marked = 0
    longest = min(len(a), len(b))
    while longest >= shortest:
        low, high, runs = shortest - 1, longest, []
        while low < high:  # a shared run contains shorter ones
            middle = (low + high + 1) // 2
            if found := _shared_runs(a, b, middle):
                low, runs = middle, found
            else:
                high = middle - 1
        if not runs:
            break
        longest = low
        for i, j in runs:
            if (a[i : i + longest] >= 0).all() and np.array_equal(a[i : i + longest], b[j : j + longest]):
                a[i : i + longest] = -2 * np.arange(i, i + longest) - 1
                b[j : j + longest] = -2 * np.arange(j, j + longest) - 2
                marked += longest
    return marked


class Items:
    """Benchmark items prepared for lookups by seed."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, words_of(text)) for i, text in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        self.ids = [i for i, _ in split]
        self.words = [np.array([self.numbers[w] for w in ws], np.int64) for _, ws in split]
        seeds = [run_hashes(w, MIN_WORDS) for w in self.words]
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        all_seeds = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(all_seeds, kind="stable")
        self.seeds, self.owners = all_seeds[order], owners[order]

    def leaks(self, text: str, least: float) -> tuple[float, list[int]]:
        """The largest coverage of an item by ``text`` and the items covered by ``least``."""
        known = self.numbers.get
        words = np.array([known(w, 0) for w in words_of(text)], np.int64)
        runs = run_hashes(words, MIN_WORDS)
        first = np.searchsorted(self.seeds, runs)
        last = np.searchsorted(self.seeds, runs, side="right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return 0.0, []
        inside = np.zeros(len(words) + 1, bool)
        for i in range(MIN_WORDS):
            inside[hits + i] = True
        kept = inside | np.r_[False, inside[:-1]]  # one unknown word stays between the pieces
        shared = np.where(inside[:-1], words, 0)[kept[:-1]]
        found = np.unique(np.concatenate([self.owners[a:b] for a, b in set(zip(first[hits], last[hits]))]))
        coverage = {
            self.ids[i]: tiled_words(self.words[i], shared) / len(self.words[i]) for i in found
        }
        return max(coverage.values()), sorted(i for i, c in coverage.items() if c >= least)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    into: str = "leaks",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """``documents`` plus a struct ``into`` of ``coverage`` and ``items``.

    ``items`` are the ids of the items covered by ``min_coverage`` or more, ``coverage`` is the
    largest share of any item. Null texts cover nothing. Items without id or text, and items of
    fewer than five words, are never found. An empty benchmark leaves every document clean.
    A larger benchmark takes several passes over the documents. A column named as ``into`` is replaced.
    """
    frame, so_far = documents, None
    for block in text_blocks(benchmark, item, item_text):
        if so_far:
            frame = stored(frame)
        name = unused_name(frame, "leaks_of_block")
        items = frame.sparkSession.sparkContext.broadcast(block)

        def start(items=items):
            prepared = Items(items.value)

            def work(texts):
                decoded = ((t or b"").decode("utf-8", "replace") for t in texts)
                return list(zip(*(prepared.leaks(t, min_coverage) for t in decoded)))

            return work

        frame = with_text_results(frame, text, name, _LEAKS, start)
        if so_far:
            both = F.struct(
                F.greatest(f"{so_far}.coverage", f"{name}.coverage").alias("coverage"),
                F.array_union(f"{so_far}.items", f"{name}.items").alias("items"),
            )
            frame = frame.withColumn(so_far, both).drop(name)
        so_far = so_far or name
    return frame.drop(into).withColumnRenamed(so_far, into)
