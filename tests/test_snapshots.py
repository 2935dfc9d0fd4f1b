"""Marts during and after rebuilds, failed ones included."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import marts as jobs
from shoplens.sources import marts
from tests.conftest import data_dir


def _numbers(frame) -> list[int]:
    return sorted(r[0] for r in frame.collect())


@pytest.mark.parametrize("kind", ["path", "table"])
def test_readers_keep_their_rows(spark, tmp_path, kind):
    target = f"{tmp_path}/numbers" if kind == "path" else "snapshot_tests.numbers"
    marts.write_mart(spark.range(3), target)
    started = marts.read_mart(spark, target)
    marts.write_mart(started.select((F.col("id") + 10).alias("id")), target)  # may read what it replaces
    assert _numbers(started) == [0, 1, 2]
    assert _numbers(marts.read_mart(spark, target)) == [10, 11, 12]
    failing = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        marts.write_mart(failing, target)
    assert _numbers(marts.read_mart(spark, target)) == [10, 11, 12]
    assert marts.mart_exists(spark, target)


def test_only_own_old_builds_are_deleted(spark, tmp_path):
    target = f"{tmp_path}/numbers"
    other = marts.new_snapshot(spark, target)
    spark.range(1).write.parquet(other)
    marts.show_snapshot(spark, other)
    for n in range(4):
        marts.write_mart(spark.range(n), target)
    left = marts.outdated_snapshots(spark, target)
    assert len(left) == 2 and left[0].endswith(other.rsplit("/", 1)[1])
    assert marts.read_mart(spark, target).count() == 3


def test_marts_are_published_together_or_not_at_all(spark, tmp_path, monkeypatch):
    location, target = os.path.join(data_dir(), "sf0.001"), f"{tmp_path}/published"
    with pytest.raises(FileNotFoundError):
        jobs.published_marts(spark, target)
    checks = {r["check_name"]: r for r in jobs.publish_marts(spark, location, target).collect()}
    assert len(checks) == 6 and all(r["passed"] and r["left_value"] > 0 for r in checks.values())
    first = jobs.published_marts(spark, target)
    buyers = marts.read_mart(spark, f"{first}/rfm_user_features").count()
    assert checks["cohort_buyers"]["left_value"] == buyers

    whole = jobs.reports.country_distribution
    monkeypatch.setattr(jobs.reports, "country_distribution", lambda lines: whole(lines).limit(2))
    checks = jobs.publish_marts(spark, location, target).collect()
    assert {r["check_name"] for r in checks if not r["passed"]} == {"country_buyers", "country_gmv"}
    assert jobs.published_marts(spark, target) == first
