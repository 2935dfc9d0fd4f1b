"""Source checks, mart and report round trips, the refresh and mining jobs, approximate
reports and the shape of the physical plans."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import rfm
from shoplens.plans import approx, baskets, distributions, marts, rfm as rfm_jobs
from shoplens.plans.inputs import valid_lines
from shoplens.sources import files
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import SourceSchemaError, read_source
from tests.conftest import assert_same_rows, data_dir


def _sample(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


def test_missing_or_mistyped_column_fails(spark, scratch):
    table = pq.read_table(os.path.join(_sample("sf0.001"), "products.parquet"))
    missing = os.path.join(scratch, "bad_missing")
    os.makedirs(missing, exist_ok=True)
    pq.write_table(table.drop(["category"]), os.path.join(missing, "products.parquet"))
    with pytest.raises(SourceSchemaError, match="products.*category"):
        read_source(spark, missing, "products")
    mistyped = os.path.join(scratch, "bad_type")
    os.makedirs(mistyped, exist_ok=True)
    idx = table.schema.get_field_index("retail_price")
    changed = table.set_column(idx, "retail_price", pa.array(["x"] * table.num_rows))
    pq.write_table(changed, os.path.join(mistyped, "products.parquet"))
    with pytest.raises(SourceSchemaError, match="retail_price"):
        read_source(spark, mistyped, "products")


def test_extra_columns_are_ignored_and_ints_widen(spark, scratch):
    table = pq.read_table(os.path.join(_sample("sf0.001"), "products.parquet"))
    idx = table.schema.get_field_index("distribution_center_id")
    narrowed = table.set_column(
        idx, "distribution_center_id", table.column(idx).cast(pa.int32())
    ).append_column("extra", pa.array([1] * table.num_rows))
    folder = os.path.join(scratch, "widen")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(narrowed, os.path.join(folder, "products.parquet"))
    df = read_source(spark, folder, "products")
    assert "extra" not in df.columns
    assert dict(df.dtypes)["distribution_center_id"] == "bigint"


def test_mart_round_trip_path_and_catalog(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    path = os.path.join(scratch, "marts_rt", "m")
    write_mart(df, path)
    write_mart(df.limit(1), path)
    assert read_mart(spark, path).count() == 1
    write_mart(df, "shoplens_test_ns.m")
    assert_same_rows(read_mart(spark, "shoplens_test_ns.m").toPandas(), df.toPandas())


def test_csv_round_trip_with_arrays(spark, scratch):
    schema = "antecedents array<string>, consequents array<string>, lift double"
    df = spark.createDataFrame([(["a", "b, c"], ["d"], 1.5), (["é"], ["x", "y"], None)], schema)
    path = os.path.join(scratch, "csv_rt")
    files.export_csv(df, path, single_file=True)
    from pyspark.sql import types as T

    back = files.read_csv(spark, path, T.StructType.fromDDL(schema))
    assert_same_rows(back.toPandas(), df.toPandas())


def test_mine_basket_rules_file_reads_back(spark, scratch):
    out = os.path.join(scratch, "mining")
    rules = baskets.mine_basket_rules(spark, _sample(), output=out, min_lift=0.0)
    direct = baskets.association_rules(spark, _sample(), min_lift=0.0)
    assert rules.count() > 0
    assert_same_rows(rules.toPandas(), direct.toPandas())
    assert read_mart(spark, f"{out}/marts/order_category_baskets").count() > 0


def test_refresh_rebuilds_named_marts_and_is_repeatable(spark, scratch):
    target = os.path.join(scratch, "refresh")
    only = marts.refresh_all_marts(spark, _sample("sf0.001"), target,
                                   ["category_pairs", "monthly_active_users"]).collect()
    assert [r["mart"] for r in only] == ["category_pairs", "monthly_active_users"]
    first = marts.refresh_all_marts(spark, _sample("sf0.001"), target).collect()
    assert len(first) == 9
    snapshot = read_mart(spark, f"{target}/rfm_user_features").toPandas()
    again = marts.refresh_all_marts(spark, _sample("sf0.001"), target).collect()
    assert first == again
    assert_same_rows(read_mart(spark, f"{target}/rfm_user_features").toPandas(), snapshot)
    assert_same_rows(
        read_mart(spark, f"{target}/country_distribution").toPandas(),
        distributions.country_distribution(spark, _sample("sf0.001")).toPandas(),
    )
    with pytest.raises(ValueError):
        marts.refresh_all_marts(spark, _sample("sf0.001"), target, ["nope"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_reports_within_five_percent(spark, scale):
    location = _sample(scale)
    if not os.path.isdir(location):
        pytest.skip(scale)
    exact = {r["month"]: r["active_users"]
             for r in distributions.monthly_active_users(spark, location).collect()}
    approx_mau = {r["month"]: r["active_users"]
                  for r in approx.approx_monthly_active_users(spark, location).collect()}
    assert set(exact) == set(approx_mau)
    for k, v in exact.items():
        assert abs(approx_mau[k] - v) <= 0.05 * v
    exact_c = {r["country"]: r for r in distributions.country_distribution(spark, location).collect()}
    for r in approx.approx_country_distribution(spark, location).collect():
        assert abs(r["users"] - exact_c[r["country"]]["users"]) <= 0.05 * exact_c[r["country"]]["users"]
        assert r["gmv"] == pytest.approx(exact_c[r["country"]]["gmv"])
    events = read_source(spark, location, "web_events")
    truth = {
        (r["traffic_source"], r["browser"]): r
        for r in events.groupBy("traffic_source", "browser").agg(
            F.count_distinct("session_id").alias("s"), F.count_distinct("user_id").alias("u"),
            F.count_distinct("id").alias("e")).collect()
    }
    for r in approx.approx_distinct_sessions_by_channel(spark, location).collect():
        t = truth[(r["traffic_source"], r["browser"])]
        assert abs(r["sessions"] - t["s"]) <= 0.05 * t["s"]
        assert abs(r["users"] - t["u"]) <= 0.05 * max(t["u"], 1)
        assert r["events"] == t["e"]


def test_approximate_quintiles_rank_error(spark):
    location = _sample()
    metrics = rfm.rfm_metrics(valid_lines(spark, location)).toPandas()
    n = len(metrics)
    for r in approx.approx_rfm_score_bounds(spark, location).collect():
        values = metrics[r["measure"]].astype(float)
        assert (values == r["value"]).any()
        below, upto = (values < r["value"]).sum(), (values <= r["value"]).sum()
        target = r["q"] * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_plans_stay_in_the_jvm_and_distributed(spark):
    location = _sample()
    metrics_plan = rfm_jobs.rfm_metrics(spark, location)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in metrics_plan and "ArrowEvalPython" not in metrics_plan
    lines = metrics_plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only per-partition partial aggregates (one row each) may meet in one task.
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], line
    scan = valid_lines(spark, location).select("user_id", "sale_price")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,Cancelled))" in text
    assert "ReadSchema: struct<id:bigint,user_id:bigint,product_id:bigint,status:string,sale_price:double>" in text


def _joins_of_lines_with_users(plan) -> list[str]:
    """The side with the order lines of every join of order lines with users in a logical plan."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [side for child in children for side in _joins_of_lines_with_users(child)]
    if plan.nodeName() == "Join":
        left, right = (child.toString() for child in children)
        if "inventory_item_id" in left and "street_address" in right and "inventory_item_id" not in right:
            found.append(left)
    return found


def test_lines_are_rolled_up_before_users_are_joined(spark):
    from shoplens.plans import cohorts as cohort_jobs
    from shoplens.plans import features as feature_jobs
    from shoplens.plans import staging as staging_jobs

    jobs = [
        rfm_jobs.rfm_metrics,
        feature_jobs.feature_mart,
        feature_jobs.future_spend,
        cohort_jobs.first_order_cohorts,
        cohort_jobs.cohort_retention_by_traffic_source,
        staging_jobs.order_rollup,
        distributions.country_distribution,
        distributions.category_distribution,
        distributions.monthly_active_users,
    ]
    for job in jobs:
        plan = job(spark, _sample("sf0.001"))._jdf.queryExecution().optimizedPlan()
        sides = _joins_of_lines_with_users(plan)
        assert sides, job.__name__
        for side in sides:
            assert "Aggregate [user_id#" in side, job.__name__


def test_reports_read_saved_marts(spark, scratch):
    from shoplens.plans import funnel as funnel_jobs

    location, saved = _sample("sf0.001"), os.path.join(scratch, "saved")
    builders = {
        rfm_jobs.build_rfm_mart: [rfm_jobs.segment_summary, rfm_jobs.overview_kpis, rfm_jobs.rfm_quadrants],
        funnel_jobs.build_purchase_funnel_mart: [funnel_jobs.funnel_stages, funnel_jobs.top_funnel_channels],
        distributions.build_country_distribution_mart: [distributions.top_countrys_plus_other],
        distributions.build_category_distribution_mart: [distributions.top_categorys_plus_other],
    }
    for build, reports in builders.items():
        mart = f"{saved}/{build.__name__}"
        build(spark, location, mart)
        for report in reports:
            rows = report(spark, location, mart=mart)
            assert all(saved in file for file in rows.inputFiles()), report.__name__
            assert_same_rows(rows.toPandas(), report(spark, location).toPandas())


def test_shops_do_not_share_default_outputs(spark):
    one = distributions.build_country_distribution_mart(spark, _sample("sf0.001"))
    before = one.count(), sorted(one.inputFiles())
    distributions.build_country_distribution_mart(spark, _sample("sf0.01"))
    assert (one.count(), sorted(one.inputFiles())) == before


def test_quarantine_writes_both_sides_and_reasons(spark, scratch):
    from shoplens.plans import staging as staging_jobs

    out = os.path.join(scratch, "quarantine")
    location = _sample("odd") if os.path.isdir(_sample("odd")) else _sample()
    bad = staging_jobs.quarantine_order_items(spark, location, output=out)
    passing = read_mart(spark, f"{out}/order_items_passing")
    reasons = {r["reason"]: r["lines"] for r in read_mart(spark, f"{out}/quarantine_reasons").collect()}
    assert sum(reasons.values()) == bad.count()
    distinct = read_source(spark, location, "order_items").dropDuplicates(["id"]).count()
    assert passing.count() + bad.count() == distinct


def test_aggregations_stay_hash_based(spark):
    from shoplens.plans import features as feature_jobs
    from shoplens.plans import staging as staging_jobs
    from shoplens.operators import staging as staging_ops

    location = _sample("sf0.001")
    plans = [
        feature_jobs.feature_mart(spark, location),
        staging_jobs.enrich_order_lines(spark, location),
        staging_ops.dedupe_web_events(read_source(spark, location, "web_events")),
        approx.approx_distinct_sessions_by_channel(spark, location),
    ]
    for df in plans:
        assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_cohort_csv_is_one_ordered_file(spark, scratch):
    import glob

    from shoplens.plans import cohorts as cohort_jobs

    path = os.path.join(scratch, "cohort_csv")
    rows = cohort_jobs.export_cohort_retention_csv(spark, _sample("sf0.001"), path=path).collect()
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "cohort_month,months_since_signup,active_users,cohort_users,retention_rate"
    keys = [(line.split(",")[0], int(line.split(",")[1])) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == len(rows)


def test_country_map_csv_ordered_by_buyers(spark, scratch):
    import glob

    from shoplens.plans import distributions as distribution_jobs

    path = os.path.join(scratch, "country_csv")
    distribution_jobs.export_country_gmv_map(spark, _sample("sf0.01"), path=path).collect()
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "country,users,gmv"
    users = [int(line.split(",")[-2]) for line in lines[1:]]
    assert users == sorted(users, reverse=True)
    assert not any(line.split(",")[0] in ("Brasil", "Deutschland") for line in lines[1:])


def test_customer_profile_for_chosen_ids(spark):
    from shoplens.plans import features as feature_jobs

    location = _sample("sf0.001")
    mart = feature_jobs.feature_mart(spark, location)
    present = [r["user_id"] for r in mart.orderBy("user_id").limit(2).collect()]
    rows = feature_jobs.customer_profile(spark, location, user_ids=present + [-1]).collect()
    assert {r["user_id"] for r in rows} == set(present)
    assert len(rows) == 11 * len(present)
    assert sorted({r["feature_order"] for r in rows}) == list(range(1, 12))
