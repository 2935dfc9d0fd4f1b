"""Text, times, models and fits that storage or odd input could quietly change."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shoplens.operators import clv
from shoplens.plans.modeling import _load_or_train
from shoplens.sources.files import export_csv, path_exists, read_csv
from shoplens.sources.tables import read_source


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    rows = spark.createDataFrame([("China ", 1), (" Denim", 2), ("China", 3)], "name string, n int")
    export_csv(rows, f"{tmp_path}/out")
    back = read_csv(spark, f"{tmp_path}/out", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_times_without_zone_are_utc_in_any_session(spark, tmp_path):
    row = spark.sql(
        "SELECT 1L AS id, 2L AS order_id, 3L AS user_id, 4L AS product_id, 5L AS inventory_item_id,"
        " 'Complete' AS status, TIMESTAMP_NTZ '2024-07-01 12:00:00' AS created_at,"
        " CAST(NULL AS TIMESTAMP) AS shipped_at, CAST(NULL AS TIMESTAMP) AS delivered_at,"
        " CAST(NULL AS TIMESTAMP) AS returned_at, 9.5D AS sale_price"
    )
    row.write.parquet(f"{tmp_path}/order_items.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = read_source(spark, str(tmp_path), "order_items").selectExpr("unix_seconds(created_at)")
        found = seconds.first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp()


def test_a_broken_saved_model_is_not_replaced(spark, tmp_path):
    assert not path_exists(spark, f"{tmp_path}/none")
    spark.range(1).selectExpr("'broken'").write.text(f"{tmp_path}/churn/metadata")
    with pytest.raises(Exception):
        _load_or_train(spark, "", str(tmp_path), "churn", lambda *a, **k: pytest.fail("trained anew"))


def test_series_ends_on_missing_arguments():
    found = clv.hyp2f1_series(1.0, 1.0, 2.0, np.array([0.5, np.nan]))
    assert found[0] == pytest.approx(2 * np.log(2)) and np.isnan(found[1])


def test_a_fit_without_minimum_raises():
    with pytest.raises(RuntimeError, match="did not converge"):
        clv._newton_minimise(lambda t: (-t[0], np.array([-1.0]), np.array([[0.0]])), np.zeros(1))
