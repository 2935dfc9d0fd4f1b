"""Exact global positions, tiles and quantiles against straightforward definitions."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.ranking import (
    exact_quantiles,
    ntile_of_position,
    with_positions,
    with_running_totals,
)


def _ntile(n: int, tiles: int) -> list[int]:
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + 1 if t < r else q)
    return out


def test_tiles_match_ntile_definition(spark):
    for n in list(range(1, 41)) + [97, 1000]:
        df = spark.range(n).select(F.col("id").alias("user_id"))
        ranked = with_positions(df.repartition(7), [F.col("user_id")], "pos")
        tiles = ranked.select(
            "user_id", ntile_of_position(F.col("pos"), F.lit(n), 5).alias("t")
        ).orderBy("user_id")
        assert [r["t"] for r in tiles.collect()] == _ntile(n, 5)


def test_thirteen_rows_in_five_tiles(spark):
    sizes = [len([t for t in _ntile(13, 5) if t == k]) for k in range(1, 6)]
    assert sizes == [3, 3, 3, 2, 2]
    df = spark.range(3).select(F.col("id").alias("user_id"))
    pos = with_positions(df, [F.col("user_id")], "pos")
    assert [r["t"] for r in pos.select(ntile_of_position(F.col("pos"), F.lit(3), 5).alias("t"))
            .orderBy("t").collect()] == [1, 2, 3]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=9))
def test_positions_ignore_partitioning(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "user_id long, v long").repartition(parts)
    got = {
        r["user_id"]: r["pos"]
        for r in with_positions(df, [F.col("v").desc(), F.col("user_id")], "pos").collect()
    }
    expected = {u: i for i, (u, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_running_totals(spark):
    rows = [(i, float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "k long, w double").repartition(4)
    got = {r["k"]: r["acc"] for r in with_running_totals(df, [F.col("k")], {"acc": F.col("w")})
           .collect()}
    acc, expected = 0.0, {}
    for k, w in rows:
        acc += w
        expected[k] = acc
    assert got == expected


def test_exact_quantiles_interpolate(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75, 0.0, 1.0])
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, p)))


def test_exact_quantiles_of_several_columns(spark):
    from shoplens.functions.ranking import exact_quantiles_many

    rows = [(1.0, None), (5.0, 2.0), (3.0, 8.0), (None, 4.0), (9.0, 6.0), (2.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(2)
    got = exact_quantiles_many(df, ["a", "b"], [0.1, 0.5, 0.9])
    for col, idx in (("a", 0), ("b", 1)):
        values = [r[idx] for r in rows if r[idx] is not None]
        for p in (0.1, 0.5, 0.9):
            assert got[col][p] == pytest.approx(float(np.quantile(values, p)))
    empty = df.where(F.col("a") > 100)
    assert exact_quantiles_many(empty, ["a"], [0.5]) == {"a": {0.5: None}}
