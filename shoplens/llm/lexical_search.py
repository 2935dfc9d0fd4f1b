"""Ranked search for the documents that share the most telling terms with each query text.

Every document is a vector of term impacts. Each task orders its vectors by length and cuts them
into buckets. Once a query has found enough documents, the length of its own vector times that of a
bucket's longest bounds every score in the bucket, so shorter buckets are skipped. Inside a bucket
only the lists of the query's heaviest terms are read; what the others can add is bounded by
the length of what is left of both vectors. Documents that may still rank are scored in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import stored, text_blocks, with_text_results

#: vectors of a bucket
BUCKET_ROWS = 512
#: share of a query's squared length that its heaviest terms make up
FOCUS = 0.6

#: letters and digits as they are, A-Z in lower case, bytes of other characters as they are
_FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_VECTOR = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())),
    ]
)
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLDED).split()


def _count_terms(numbers: dict[bytes, int]):
    """Counts all terms of a text, and the occurrences of those that have a number."""

    def count(text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        words = terms_of(text or b"")
        known = [i for i in map(numbers.get, words) if i is not None]
        return len(words), *np.unique(np.array(known, np.int32), return_counts=True)

    return count


class Query:
    """One query text: its terms, heaviest first, with their weights."""

    def __init__(self, item: int, terms: Counter[int], weights: np.ndarray):
        numbers = np.array(sorted(terms), np.int64)
        factors = np.array([terms[t] for t in numbers.tolist()], np.int64) * weights[numbers]
        order = np.argsort(-factors, kind="stable")
        self.item, self.terms, self.factors = item, numbers[order], factors[order]
        squares = np.cumsum(self.factors.astype(float) ** 2)
        self.length = math.sqrt(squares[-1]) if len(squares) else 0.0
        self.focus = int(np.searchsorted(squares, FOCUS * squares[-1])) + 1 if len(squares) else 0
        self.rest = math.sqrt(max(squares[-1] - squares[self.focus - 1], 0)) if len(squares) else 0.0
        self.least = 1
        self.documents, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, documents: np.ndarray, scores: np.ndarray, k: int) -> None:
        """Keeps the ``k`` best documents so far; later ones must reach the last of them."""
        documents, scores = np.r_[self.documents, documents], np.r_[self.scores, scores]
        best = np.lexsort((documents, -scores))[:k]
        self.documents, self.scores = documents[best], scores[best]
        if len(best) == k:
            self.least = max(int(self.scores[-1]), 1)


class Buckets:
    """Impact vectors in the order of their lengths, with a list for each bucket and term."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        row = np.repeat(np.arange(len(keys)), sizes)
        squares = np.bincount(row, impacts.astype(float) ** 2, len(keys))
        order = np.argsort(-squares, kind="stable")
        place = np.argsort(order)
        by_row = np.argsort(place[row], kind="stable")
        self.keys, self.squares = keys[order], squares[order]
        self.terms, self.impacts = terms[by_row], impacts[by_row]
        self.rows = place[row][by_row]
        self.starts = np.r_[0, np.cumsum(sizes[order])]
        self.width = int(terms.max()) + 1 if len(terms) else 1
        listed = self.rows // BUCKET_ROWS * self.width + self.terms
        self.by_term = np.argsort(listed, kind="stable")
        self.listed = listed[self.by_term]

    def search(self, query: Query, lookup: np.ndarray, k: int) -> None:
        """Adds to ``query`` what these vectors have to offer; ``lookup`` holds its factors by term."""
        for first in range(0, len(self.keys), BUCKET_ROWS):
            if query.length * math.sqrt(self.squares[first]) * (1 + 1e-9) < query.least:
                break
            found = first + self._candidates(query, first)
            if not len(found):
                continue
            sizes = self.starts[found + 1] - self.starts[found]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(self.starts[found] - ends + sizes, sizes)
            products = np.r_[0, np.cumsum(lookup[self.terms[at]] * self.impacts[at])]
            scores = products[ends] - products[ends - sizes]
            good = scores >= query.least
            if good.any():
                query.add(self.keys[found[good]], scores[good], k)

    def _candidates(self, query: Query, first: int) -> np.ndarray:
        """Rows of the bucket from ``first`` on that may reach the least score."""
        wanted = first // BUCKET_ROWS * self.width + query.terms[: query.focus]
        known = query.terms[: query.focus] < self.width
        wanted, factors = wanted[known], query.factors[: query.focus][known]
        starts = np.searchsorted(self.listed, wanted)
        sizes = np.searchsorted(self.listed, wanted, side="right") - starts
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(ends) else 0
        at = self.by_term[np.arange(n) + np.repeat(starts - ends + sizes, sizes)]
        impacts = self.impacts[at].astype(float)
        squares = self.squares[first : first + BUCKET_ROWS]
        rows = self.rows[at] - first
        partial = np.bincount(rows, np.repeat(factors, sizes) * impacts, len(squares))
        left = np.maximum(squares * (1 + 1e-9) - np.bincount(rows, impacts**2, len(squares)), 0)
        return np.flatnonzero((partial + query.rest * np.sqrt(left)) * (1 + 1e-9) >= query.least)


def _search(queries: list[tuple[int, Counter[int]]], weights: np.ndarray, documents: int, terms: int, k: int):
    """The task that ranks its own documents for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [Query(item, counts, weights) for item, counts in queries]
        lookup = np.zeros(len(weights) + 1, np.int64)
        for batch in batches:
            n, listed, counts = (batch.column(c) for c in ("n", "terms", "counts"))
            sizes = listed.value_lengths().to_numpy()
            count = counts.flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * n.to_numpy() * documents // terms
            impacts = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(length, sizes))
            buckets = Buckets(batch.column("key").to_numpy(), sizes, listed.flatten().to_numpy(), impacts)
            for query in asked:
                lookup[query.terms] = query.factors
                buckets.search(query, lookup, k)
                lookup[query.terms] = 0
        for query in asked:
            items = np.full(len(query.documents), query.item)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (items, query.documents, query.scores)], ["item_id", "doc_id", "score"]
            )

    return run


def _best_of_block(documents: DataFrame, text: str, block: list[tuple[int, str]], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each query text of a block."""
    asked = [(item, Counter(terms_of(t.encode()))) for item, t in block]
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def start():
        count = _count_terms(shared.value)
        return lambda texts: list(zip(*map(count, texts)))

    vectors = stored(with_text_results(documents, text, "vector", _VECTOR, start, keep_text=False).select("key", "vector.*"))
    total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    having = np.zeros(len(numbers), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    queries = [(item, Counter({numbers[t]: n for t, n in terms.items()})) for item, terms in asked]
    ranked = vectors.where(F.col("key").isNotNull() & (F.size("terms") > 0))
    return ranked.mapInArrow(_search(queries, weights, total[0], total[1] or 1, k), _FOUND)


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    document scores for each term of the item, repeats included: more for rare terms and for many
    occurrences, less in a long document. All of it is computed in whole numbers, so equal inputs
    rank alike everywhere; equal scores are ranked by the smaller key. Documents without a shared term
    are not listed.

    Null texts have no terms. Documents with a null key count in the statistics but are not listed;
    rows that repeat a key are documents of their own. Items without id or text find nothing; of items
    that share an id, the smallest text counts. Items are searched in blocks, each of which reads the
    documents once.
    """
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("id"), F.col(item_text).alias("t")).dropna().groupBy("id").agg(F.min("t").alias("t"))
    found = None
    for block in text_blocks(asked, "id", "t"):
        best = _best_of_block(source, "text", block, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
