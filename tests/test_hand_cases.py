"""Hand-checked results on a tiny shop whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import baskets, cohorts, features, funnel, reports, rfm, staging
from tests.shop_cases import shop_tables, web_events


@pytest.fixture(scope="module")
def lines(spark):
    order_items, products, users = shop_tables(spark)
    return staging.valid_order_lines(order_items, products, users).persist()


def test_staging_counts(spark):
    order_items, products, users = shop_tables(spark)
    assert staging.enrich_order_lines(order_items, products, users).count() == 14
    assert staging.valid_order_lines(order_items, products, users).count() == 12
    bounds = staging.observation_bounds(
        staging.valid_order_lines(order_items, products, users)
    ).first()
    assert bounds["cutoff"] == dt.date(2024, 4, 1)
    reasons = {
        r["order_item_id"]: r["reason"]
        for r in staging.quarantine_order_items(order_items, products, users).collect()
    }
    assert reasons == {14: "null_status", 15: "unknown_product"}


def test_rfm_mart(lines):
    mart = {r["user_id"]: r for r in rfm.rfm_user_features(lines).collect()}
    expected = {
        1: (3, 100.0, 0, 177, 1 / 3, 5, 5, 4, rfm.HIGH_VALUE_ACTIVE),
        2: (2, 45.0, 150, 1, 0.0, 1, 3, 2, rfm.GENERAL),
        3: (2, 110.0, 90, 1, 0.0, 3, 4, 5, rfm.GENERAL),
        4: (1, 70.0, 46, 0, 0.0, 4, 1, 3, rfm.NEW_OR_PROMISING),
        5: (1, 16.0, 131, 0, 0.0, 2, 2, 1, rfm.DORMANT),
    }
    assert set(mart) == set(expected)
    for user, (f, m, rec, ten, rr, r_s, f_s, m_s, seg) in expected.items():
        row = mart[user]
        assert (row["frequency"], row["recency_days"], row["tenure_days"]) == (f, rec, ten)
        assert row["monetary"] == pytest.approx(m)
        assert row["return_rate"] == pytest.approx(rr)
        assert (row["r_score"], row["f_score"], row["m_score"]) == (r_s, f_s, m_s)
        assert row["user_segment"] == seg


def test_segment_summary_keeps_empty_segment(lines):
    rows = reports.segment_summary(rfm.rfm_user_features(lines)).collect()
    assert [r["display_rank"] for r in rows] == [1, 2, 3, 4, 5]
    at_risk = rows[4]
    assert at_risk["user_segment"] == rfm.HIGH_VALUE_AT_RISK
    assert at_risk["users"] is None and at_risk["gmv"] is None


def test_features_true_and_line_weighted(spark, lines):
    users = shop_tables(spark)[2]
    true = {r["user_id"]: r for r in features.churn_clv_features(lines, users).collect()}
    weighted = {
        r["user_id"]: r
        for r in features.churn_clv_features(lines, users, line_weighted=True).collect()
    }
    expected = {
        1: (2, 60.0, 180.0, 30.0, 22, 65, 1.5, 0.5, 1.5, 40.0, 0),
        2: (2, 45.0, 135.0, 22.5, 60, 1, 1.5, 0.0, 0.0, 0.0, 1),
        3: (1, 50.0, 50.0, 50.0, 1, 0, 1.0, 0.0, 0.0, 60.0, 0),
        5: (1, 16.0, 32.0, 16.0, 41, 0, 1.0, 0.0, 0.0, 0.0, 1),
    }
    assert set(true) == set(expected)
    for user, (f, m, mw, aov, rec, ten, cats, rr, rrw, clv, churn) in expected.items():
        row, wrow = true[user], weighted[user]
        assert row["frequency"] == f and row["recency_days"] == rec and row["tenure_days"] == ten
        assert row["monetary"] == pytest.approx(m) and wrow["monetary"] == pytest.approx(mw)
        assert row["avg_order_value"] == pytest.approx(aov)
        assert row["avg_categories_per_order"] == pytest.approx(cats)
        assert row["return_rate"] == pytest.approx(rr)
        assert wrow["return_rate"] == pytest.approx(rrw)
        assert row["clv_next_90d"] == pytest.approx(clv)
        assert row["churned_next_90d"] == churn


def test_cohort_retention(lines):
    rows = cohorts.cohort_retention(lines).collect()
    got = {(r["cohort_month"].month, r["months_since_signup"]): r["active_users"] for r in rows}
    assert got == {(1, 0): 2, (1, 1): 1, (1, 2): 1, (1, 5): 1, (2, 0): 1, (3, 0): 1, (3, 1): 1,
                   (5, 0): 1}
    assert all(r["retention_rate"] == 1.0 for r in rows if r["months_since_signup"] == 0)


def test_baskets_and_lift(lines):
    b = baskets.order_category_baskets(lines)
    counts = {r["category"]: r for r in baskets.category_order_counts(b).collect()}
    assert {c: r["n_orders"] for c, r in counts.items()} == {"A": 4, "B": 4, "C": 3}
    assert {r["total_orders"] for r in counts.values()} == {9}
    lift = baskets.category_lift(b)
    rows = lift.collect()
    assert [(r["category_a"], r["category_b"], r["co_purchase_orders"]) for r in rows] == [
        ("A", "B", 2)
    ]
    assert rows[0]["lift"] == pytest.approx(1.125)
    share = baskets.single_category_order_share(baskets.basket_matrix(b)).first()
    assert share["share"] == pytest.approx(7 / 9)


def test_canonical_country_report(lines, spark):
    countries = reports.country_distribution(lines)
    got = {r["country"]: (r["users"], r["gmv"]) for r in reports.country_gmv_map(countries).collect()}
    assert got == {"Brazil": (2, 145.0), "Germany": (2, 180.0), "Japan": (1, 16.0)}
    kpis = reports.overview_kpis(rfm.rfm_user_features(lines)).first()
    assert kpis["users"] == 5 and kpis["gmv"] == pytest.approx(341.0)
    assert kpis["avg_order_value"] == pytest.approx(341 / 9)
    assert kpis["avg_return_rate"] == pytest.approx(1 / 15)


def test_funnel_steps_are_independent(spark):
    events = web_events(
        spark,
        [
            (1, "s1", "Email", "Chrome", "product"),
            (2, "s1", "Email", "Chrome", "cart"),
            (3, "s1", "Email", "Chrome", "purchase"),
            (4, "s2", "Email", "Chrome", "product"),
            (5, "s2", "Email", "Chrome", "product"),
            (6, "s3", "Email", "Chrome", "purchase"),
            (7, "s1", "Search", "Safari", "product"),
            (8, "s4", "Search", "Safari", "home"),
            (9, "s4", "Search", "Safari", "Product"),
        ],
    )
    rows = {
        (r["traffic_source"], r["browser"]): r
        for r in funnel.purchase_funnel(funnel.session_flags(events)).collect()
    }
    email = rows[("Email", "Chrome")]
    assert (email["sessions"], email["sessions_viewed_product"], email["sessions_added_to_cart"],
            email["sessions_purchased"]) == (3, 2, 1, 2)
    assert email["view_to_cart_rate"] == 0.5 and email["cart_to_purchase_rate"] == 2.0
    assert email["overall_conversion_rate"] == pytest.approx(2 / 3)
    search = rows[("Search", "Safari")]
    assert (search["sessions"], search["sessions_viewed_product"]) == (2, 1)
    assert search["cart_to_purchase_rate"] is None and search["overall_conversion_rate"] == 0.0


def test_canonicalize_values_only_exact_aliases(spark):
    df = spark.createDataFrame(
        [("Brasil",), ("BRASIL",), ("Brasil ",), (None,), ("Deutschland",), ("Japan",)], "c string"
    )
    got = [r["c"] for r in reports.canonicalize_values(df, "c").collect()]
    assert got == ["Brazil", "BRASIL", "Brasil ", None, "Germany", "Japan"]


def test_future_prices_do_not_leak_into_features(spark):
    from pyspark.sql import functions as F

    order_items, products, users = shop_tables(spark)
    cutoff = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    bumped = order_items.withColumn(
        "sale_price",
        F.when(F.col("created_at") >= F.lit(cutoff), F.col("sale_price") * 7 + 1)
        .otherwise(F.col("sale_price")),
    )
    history_cols = [c for c in features.FEATURE_COLUMNS]

    def feats(items):
        lines = staging.valid_order_lines(items, products, users)
        return {r["user_id"]: r for r in features.churn_clv_features(lines, users).collect()}

    before, after = feats(order_items), feats(bumped)
    assert set(before) == set(after)
    for user in before:
        assert [before[user][c] for c in history_cols] == [after[user][c] for c in history_cols]
        assert before[user]["churned_next_90d"] == after[user]["churned_next_90d"]
    assert any(before[u]["clv_next_90d"] != after[u]["clv_next_90d"] for u in before)


def test_cohort_matrix_pivots_offsets(lines):
    matrix = {r["cohort_month"].month: r for r in cohorts.cohort_matrix(cohorts.cohort_retention(lines)).collect()}
    assert matrix[1]["0"] == 1.0 and matrix[1]["1"] == 0.5 and matrix[1]["5"] == 0.5
    assert matrix[1]["3"] is None and matrix[2]["1"] is None


def test_no_valid_lines_gives_empty_results(spark):
    from pyspark.sql import functions as F

    order_items, products, users = shop_tables(spark)
    cancelled = order_items.withColumn("status", F.lit("Cancelled"))
    lines = staging.valid_order_lines(cancelled, products, users)
    assert rfm.rfm_user_features(lines).count() == 0
    assert features.churn_clv_features(lines, users).count() == 0
    assert cohorts.cohort_retention(lines).count() == 0
    summary = reports.segment_summary(rfm.rfm_user_features(lines)).collect()
    assert len(summary) == 5 and all(r["users"] is None for r in summary)
    b = baskets.order_category_baskets(lines)
    assert baskets.frequent_itemsets(baskets.basket_matrix(b)).count() == 0
