"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import lexical_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    sizes = [sum(c.values()) for _, c in counts]
    number, total = sum(n > 0 for n in sizes), sum(sizes)
    having = Counter(t for _, c in counts for t in c)
    best = {}
    for item, text in items:
        if item is not None and text is not None:
            best[item] = min(best.get(item, text), text)
    found = []
    for item, text in best.items():
        scored = []
        for (doc, count), n in zip(counts, sizes):
            m = 25 + (75 * n * number) // total if total else 0
            score = 0
            for t in _terms(text):
                if count[t]:
                    w = math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1)))
                    score += w * (1000000000 * count[t] // (1000 * count[t] + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket", [512, 8])
def test_ranking_equals_scoring_everything(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "é", "x9", "漢") for b in range(60)]

    def prose(n):
        return rng.choice([" ", "-", "\n", "_"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))

    items = [(i, prose(rng.randrange(1, 40))) for i in range(12)]
    documents = [(i, prose(rng.randrange(1, 300))) for i in range(300)]
    documents += [(300 + i, f"{prose(50)} {items[i % 12][1].upper()} {prose(50)}") for i in range(40)]
    documents += [(400 + i, documents[7][1]) for i in range(30)]
    documents += [(500, None), (501, ""), (502, "?!\t"), (None, items[0][1]), (503, "long " * 40000)]
    items += [(20, None), (None, "ab0"), (21, ""), (22, "unknownterm"), (23, "ab1 ab1 ab1 é2"), (24, "b"), (24, "ab3"), items[0]]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string").selectExpr("*", "1 AS key", "2 AS vector")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = lexical_search.rank_documents(frame.repartition(3), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(documents, items, 10)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(some.limit(0), items).count() == 0
    assert lexical_search.rank_documents(some, items.limit(0)).count() == 0
