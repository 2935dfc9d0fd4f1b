"""Values found by rank, and splits at such values, against sorting in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions import selection
from shoplens.operators.splits import seeded_split


@pytest.mark.parametrize("bins", [5, 4096])
def test_values_at_every_rank(spark, monkeypatch, bins):
    monkeypatch.setattr(selection, "BINS", bins)
    rng = random.Random(5)
    groups = {
        "skewed": [rng.lognormvariate(0, 8) for _ in range(60)] + [7.0] * 40,
        "wide": [-1e308, 1e308, -math.inf, math.inf, math.nan, math.nan, 5e-324, 0.0, -3.0, 1e-300],
        None: [2.5],
        "same": [1.0] * 9,
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "group string, value double").repartition(5)
    sizes = {}
    found = selection.smallest_values(frame, lambda n: range(0, n, 3), sizes)
    assert sizes == {g: len(values) for g, values in groups.items()}
    for group, values in groups.items():
        order = sorted(values, key=lambda v: (math.isnan(v), v))
        assert set(found[group]) == set(range(0, len(order), 3))
        for rank, (value, smaller) in found[group].items():
            assert value == order[rank] or math.isnan(value) and math.isnan(order[rank])
            assert smaller == next(i for i, v in enumerate(order) if v == value or v is order[rank] or math.isnan(v))
    assert selection.smallest_values(frame.limit(0), lambda n: [0]) == {}


@pytest.mark.parametrize("fraction", [0.0, 0.2, 0.37, 1.0])
def test_split_takes_the_smallest_digests_of_each_class(spark, fraction):
    classes = {i: (None, "a", "b", "b")[i % 4] for i in range(203)}
    frame = spark.createDataFrame(list(classes.items()), "user_id bigint, kind string").repartition(4)
    want = set()
    for kind in (None, "a", "b"):
        users = [i for i, k in classes.items() if k == kind]
        users.sort(key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
        want |= set(users[: math.ceil(round(fraction * len(users), 9))])
    split = seeded_split(frame, "kind", fraction)
    assert {r["user_id"] for r in split.where("split = 'test'").collect()} == want
    assert split.columns == ["user_id", "kind", "split"] and split.count() == 203


def test_rows_that_share_a_key_are_not_parted(spark):
    frame = spark.range(40).select((F.col("id") % 4).alias("user_id")).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    sides = seeded_split(frame).groupBy("user_id").agg(F.collect_set("split").alias("s")).collect()
    assert len(sides) == 5 and all(len(r["s"]) == 1 for r in sides)
    assert seeded_split(frame.limit(0)).count() == 0


def test_splits_do_not_sort(spark):
    plan = seeded_split(spark.range(50).withColumnRenamed("id", "user_id"))._jdf.queryExecution().toString()
    assert "Sort" not in plan and "Exchange" not in plan
