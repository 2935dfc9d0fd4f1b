"""Live marts fed in two file batches equal the batch marts; restarts neither lose nor double
count rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.operators import funnel, reports
from shoplens.plans.inputs import valid_lines
from shoplens.sources.tables import read_source
from shoplens.streaming import (
    stream_country_gmv,
    stream_monthly_active_users,
    stream_purchase_funnel,
)
from shoplens.streaming.live_marts import _combined
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def arriving_shop():
    """A copy of the odd sample whose order lines and events arrive in two file batches.

    The second batch repeats part of the first (collector retries) and includes rows that
    are older than rows of the first batch (late arrivals).
    """
    source = os.path.join(data_dir(), "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd sample")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "shop_users"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    batches = {}
    for name in ("order_items", "web_events"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        table = table.sort_by([("created_at", "descending")])
        half = table.num_rows // 2
        first = table.slice(0, half)
        second = table.slice(half)
        repeats = first.slice(0, max(1, half // 10))
        batches[name] = (first, pa.concat_tables([second, repeats]))
        os.makedirs(os.path.join(root, name))
    return root, batches


def _arrive(root, batches, step):
    for name, parts in batches.items():
        pq.write_table(parts[step], os.path.join(root, name, f"part-{step}.parquet"))


def test_live_marts_equal_batch_marts(spark, arriving_shop, scratch):
    root, batches = arriving_shop
    out = os.path.join(scratch, "live")
    jobs = [
        (stream_monthly_active_users, lambda: reports.monthly_active_users(valid_lines(spark, root))),
        (stream_country_gmv, lambda: reports.country_distribution(valid_lines(spark, root))),
        (stream_purchase_funnel, lambda: funnel.purchase_funnel(
            funnel.session_flags(read_source(spark, root, "web_events")))),
    ]
    _arrive(root, batches, 0)
    for job, _ in jobs:
        job(spark, root, output=f"{out}/{job.__name__}", checkpoint=f"{out}/ck/{job.__name__}")
    _arrive(root, batches, 1)
    for job, batch in jobs:
        got = job(spark, root, output=f"{out}/{job.__name__}", checkpoint=f"{out}/ck/{job.__name__}")
        assert_same_rows(got.toPandas(), batch().toPandas())
    # A restart with nothing new changes nothing.
    for job, batch in jobs:
        got = job(spark, root, output=f"{out}/{job.__name__}", checkpoint=f"{out}/ck/{job.__name__}")
        assert_same_rows(got.toPandas(), batch().toPandas())


def test_hot_keys_are_combined_before_the_shuffle(spark):
    rows = spark.range(0, 40_000, 1, 4).selectExpr(
        "IF(id % 10 < 9, 'crawler', CAST(id AS STRING)) AS session", "IF(id % 2 = 0, NULL, 1.5) AS mark"
    )
    combined = _combined(rows)
    assert combined.distinct().exceptAll(rows.distinct()).count() == 0
    assert combined.distinct().count() == rows.distinct().count()
    assert combined.where("session = 'crawler'").count() <= 16
