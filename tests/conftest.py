"""Shared fixtures: one local Spark session per test run and the sample table folders.

The folder holding the sample scales (``sf0.001``, ``sf0.01``, ``sf0.1``) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

SHOP_TABLES = ("order_items", "products", "shop_users", "web_events")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shoplens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.shoplens.outputRoot", f"{scratch}/out")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the shop tables of ``location`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows (doubles compared with a tolerance)."""
    got, expected = _normalise(got), _normalise(expected)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    keys = list(got.columns)
    g = got.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    e = expected.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            np.testing.assert_allclose(
                a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, err_msg=c
            )
        else:
            assert (a.astype(str) == b.astype(str)).all(), c
