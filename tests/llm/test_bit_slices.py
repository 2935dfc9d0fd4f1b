"""Inner-product search against scoring every pair in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.llm import bit_slices


def _expected(rows, every, k):
    def usable(v):
        return bool(v) and all(x is not None and math.isfinite(x) and abs(x) < 65536 for x in v)

    whole = {}
    for i, v in rows:
        if i is not None and usable(v):
            numbers = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, numbers), numbers)
    found = set()
    for q, a in whole.items():
        if q % every == 0:
            scored = sorted(
                (-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(b) == len(a)
            )
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return found


@pytest.mark.parametrize("block, asked", [(1 << 15, 1 << 14), (100, 7)])
def test_search_finds_the_best_of_all_rows(spark, monkeypatch, block, asked):
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", block)
    monkeypatch.setattr(bit_slices, "QUERY_ROWS", asked)
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(0, 0.2, (700, 12)).tolist())]
    rows += [(i, rows[0][1]) for i in range(700, 830)]  # one vector many times
    rows += [(i, v) for i, v in enumerate(rng.normal(0, 90, (40, 12)).tolist(), 900)]
    rows += [(i, [0.0] * 12) for i in range(950, 960)] + [(i, [0.5, -0.25]) for i in (960, 961, 970)]
    rows += [(980, None), (990, []), (1000, [None] * 12), (1010, [math.nan] * 12), (1020, [math.inf] * 12)]
    rows += [(None, [0.1] * 12), (1030, [1e9] * 12), rows[10], rows[20], (1040, [2.0, 1.0]), (1040, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    index = bit_slices.build_index(frame)
    found = bit_slices.search_index(index, frame.where("vec_id % 10 = 0"), k=5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows, 10, 5)


def test_empty_tables(spark):
    frame = spark.createDataFrame([(10, [1.0])], "vec_id bigint, embedding array<float>")
    index = bit_slices.build_index(frame)
    assert bit_slices.search_index(index, frame).count() == 0
    assert bit_slices.search_index(index, frame.limit(0)).count() == 0
    assert bit_slices.search_index(bit_slices.build_index(frame.limit(0)), frame).count() == 0


def test_sums_of_bitmaps():
    rng = np.random.default_rng(4)
    bits = rng.integers(0, 2, (4, 9, 130)).astype(bool)
    stacks = [bit_slices._bitmaps(b[: 9 - 2 * p]) for p, b in enumerate(bits)]
    want = sum(b[: 9 - 2 * p].sum(axis=0) << p for p, b in enumerate(bits))
    total = bit_slices.added(stacks)
    rows = bit_slices._bitmaps(np.ones(130, bool))
    assert bit_slices.kth_largest(total, rows, 5) == np.sort(want)[-5]
    for bound in (0, 7, int(want.max()), 1 << 12):
        kept = np.unpackbits(bit_slices.at_least(total, rows, bound).view(np.uint8), bitorder="little")
        assert kept[:130].tolist() == (want >= bound).astype(int).tolist()
