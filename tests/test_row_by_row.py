"""Every report worked out row by row in plain Python, on sample tables with odd rows in them.

The sample is the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoplens import streaming
from shoplens.plans import baskets, clv, cohorts, distributions, features, funnel, rfm, staging
from tests.conftest import data_dir
from tests.shop_rows import UTC, Shop, day_of


def _value(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, float):
        return float(f"{value:.9g}") + 0.0
    return tuple(value) if isinstance(value, list) else value


def _rows(found) -> Counter:
    return Counter(tuple(map(_value, r)) for r in found)


def _month(moment: dt.datetime) -> dt.date:
    return day_of(moment).replace(day=1)


@pytest.fixture(scope="module")
def shop() -> Shop:
    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no tables with odd rows")
    return Shop(folder)


def test_staging(spark, shop):
    lines = staging.valid_order_lines(spark, shop.folder).select("order_item_id", "category", "country", "sale_price")
    assert _rows(lines.collect()) == _rows((x["id"], x["category"], x["country"], x["sale_price"]) for x in shop.lines)
    bounds = staging.observation_bounds(spark, shop.folder).first()
    assert (_value(bounds["max_date"]), bounds["cutoff"]) == (_value(shop.latest), shop.cutoff)
    assert staging.dedupe_web_events(spark, shop.folder).count() == len(shop.events)
    split = features.split_at_cutoff(spark, shop.folder).select("order_item_id", "side").collect()
    sides = ((x["id"], "history" if day_of(x["created_at"]) < shop.cutoff else "future") for x in shop.lines)
    assert _rows(split) == _rows(sides)


def test_cohorts(spark, shop):
    months = {u: {_month(x["created_at"]) for x in lines} for u, lines in shop.by("user_id").items()}
    first = {u: min(m) for u, m in months.items()}
    sizes = Counter(first.values())
    assert _rows(cohorts.first_order_cohorts(spark, shop.folder).collect()) == _rows(first.items())
    assert _rows(cohorts.monthly_activity(spark, shop.folder).collect()) == _rows((u, m) for u in months for m in months[u])
    assert _rows(cohorts.cohort_sizes(spark, shop.folder).collect()) == _rows(sizes.items())

    def retention(key):
        total = Counter((key(u), first[u]) for u in first)
        active = Counter(
            (key(u), first[u], (m.year - first[u].year) * 12 + m.month - first[u].month) for u in months for m in months[u]
        )
        return _rows((k, c, o, n, n / total[k, c]) for (k, c, o), n in active.items())

    columns = ["cohort_month", "months_since_signup", "active_users", "retention_rate"]
    whole = cohorts.build_cohort_retention_mart(spark, shop.folder).selectExpr("1", *columns)
    assert _rows(whole.collect()) == retention(lambda u: 1)
    split = cohorts.cohort_retention_by_traffic_source(spark, shop.folder).select("traffic_source", *columns)
    assert _rows(split.collect()) == retention(lambda u: shop.users[u]["traffic_source"])

    signed = defaultdict(list)
    orders = {u: min(x["created_at"] for x in lines) for u, lines in shop.by("user_id").items()}
    for u, user in shop.users.items():
        signed[user["traffic_source"], _month(user["created_at"])].append(
            (day_of(orders[u]) - day_of(user["created_at"])).days if u in orders else None
        )
    want = []
    for (source, month), waits in signed.items():
        known = [w for w in waits if w is not None]
        want.append((source, month, len(waits), len(known), len(known) / len(waits), statistics.fmean(known) if known else None))
    assert _rows(cohorts.first_order_conversion(spark, shop.folder).collect()) == _rows(want)


def test_funnel(spark, shop):
    sessions = defaultdict(set)
    for e in shop.events:
        sessions[e["traffic_source"], e["browser"], e["session_id"]].add(e["event_type"])
    channels = defaultdict(lambda: [0, 0, 0, 0])
    for (source, browser, _), kinds in sessions.items():
        for i, seen in enumerate((True, "product" in kinds, "cart" in kinds, "purchase" in kinds)):
            channels[source, browser][i] += seen
    rates = {k: (c / v if v else None, p / c if c else None, p / n) for k, (n, v, c, p) in channels.items()}
    want = _rows((*k, *v, *rates[k]) for k, v in channels.items())
    assert _rows(funnel.build_purchase_funnel_mart(spark, shop.folder).collect()) == want
    sources = defaultdict(lambda: [0, 0, 0, 0])
    for (source, _), counts in channels.items():
        sources[source] = [a + b for a, b in zip(sources[source], counts)]
    assert _rows(funnel.funnel_by_source(spark, shop.folder).collect()) == _rows((k, *v) for k, v in sources.items())
    names = ("sessions", "viewed_product", "added_to_cart", "purchased")
    stages = [(i + 1, n, sum(v[i] for v in sources.values())) for i, n in enumerate(names)]
    assert [tuple(r) for r in funnel.funnel_stages(spark, shop.folder).collect()] == stages
    top = sorted(channels.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    found = funnel.top_funnel_channels(spark, shop.folder).collect()
    assert [tuple(r)[:6] for r in found] == [(*k, *v) for k, v in top]


def test_baskets(spark, shop):
    sets = {o: {x["category"] for x in lines} - {None} for o, lines in shop.by("order_id").items()}
    # an order counts in the total even if its only category is null
    single = Counter(c for s in sets.values() for c in s)
    pairs = Counter(p for s in sets.values() for p in combinations(sorted(s), 2))
    lift = {(a, b): n * len(sets) / (single[a] * single[b]) for (a, b), n in pairs.items()}
    both = [(a, b, pairs[a, b], x) for (a, b), x in lift.items()]
    assert _rows(baskets.build_category_pairs_mart(spark, shop.folder).collect()) == _rows((*p, n) for p, n in pairs.items())
    assert _rows(baskets.category_lift(spark, shop.folder).collect()) == _rows(both)
    both += [(b, a, n, x) for a, b, n, x in both]
    assert _rows(baskets.export_category_affinity_matrix(spark, shop.folder).collect()) == _rows(both)
    best = {a: max(x for c, _, _, x in both if c == a) for a, *_ in both}
    partners = baskets.category_affinity_top_pairs(spark, shop.folder).collect()
    assert {r[0] for r in partners} == set(best) and len(partners) == len(best)
    assert all(_rows([(*r[:2], r["co_purchase_orders"], r["lift"])]) <= _rows(both) for r in partners)
    assert all(r["lift"] == pytest.approx(best[r[0]]) for r in partners)


def test_distributions(spark, shop):
    def split(name):
        return [
            (v, len({x["user_id"] for x in lines}), sum(x["sale_price"] for x in lines)) for v, lines in shop.by(name).items()
        ]

    countries, categories = split("country"), split("category")
    assert _rows(distributions.build_country_distribution_mart(spark, shop.folder).collect()) == _rows(countries)
    assert _rows(distributions.build_category_distribution_mart(spark, shop.folder).collect()) == _rows(categories)
    for rows, job in (
        (countries, distributions.top_countrys_plus_other),
        (categories, distributions.top_categorys_plus_other),
    ):
        ranked = sorted(((v, n) for v, n, _ in rows), key=lambda r: (-r[1], r[0] is None, r[0]))
        found = [tuple(r) for r in job(spark, shop.folder).collect()]
        assert sorted(found[:9], key=lambda r: (-r[1], r[0] is None, r[0])) == ranked[:9]
        assert [n for _, n in found[9:]] == ([sum(n for _, n in ranked[9:])] if ranked[9:] else [])
    months = defaultdict(list)
    for x in shop.lines:
        months[_month(x["created_at"])].append(x)
    active = {m: len({x["user_id"] for x in lines}) for m, lines in months.items()}
    assert _rows(distributions.build_monthly_active_users_mart(spark, shop.folder).collect()) == _rows(active.items())
    assert _rows(streaming.stream_monthly_active_users(spark, shop.folder).collect()) == _rows(active.items())


def test_features_and_their_reports(spark, shop):
    history = [x for x in shop.lines if day_of(x["created_at"]) < shop.cutoff]
    future = shop.by("user_id", lines=[x for x in shop.lines if day_of(x["created_at"]) >= shop.cutoff])
    spend = {u: sum(x["sale_price"] for x in lines) for u, lines in future.items()}
    assert _rows(features.future_spend(spark, shop.folder).collect()) == _rows(spend.items())
    mart = {}
    for u, lines in shop.by("user_id", lines=history).items():
        orders = shop.by("order_id", lines=lines).values()
        days = [day_of(min(x["created_at"] for x in o)) for o in orders]
        total, n = sum(x["sale_price"] for x in lines), len(orders)
        mart[u] = {
            "frequency": n,
            "monetary": total,
            "avg_order_value": total / n,
            "recency_days": (shop.cutoff - max(days)).days,
            "tenure_days": (max(days) - min(days)).days,
            "avg_categories_per_order": sum(len({x["category"] for x in o} - {None}) for o in orders) / n,
            "return_rate": sum(any(x["returned_at"] for x in o) for o in orders) / n,
            **{c: shop.users[u][c] for c in ("age", "country", "gender", "traffic_source")},
            "clv_next_90d": spend.get(u, 0.0),
            "churned_next_90d": int(u not in spend),
        }
    names = list(next(iter(mart.values())))
    found = features.build_churn_clv_features_mart(spark, shop.folder).select("user_id", *names)
    assert _rows(found.collect()) == _rows((u, *m.values()) for u, m in mart.items())
    complete = {u: m for u, m in mart.items() if None not in m.values()}
    assert {r[0] for r in features.complete_features(spark, shop.folder).select("user_id").collect()} == set(complete)
    inputs = ((u, m["frequency"] - 1, m["tenure_days"], m["recency_days"] + m["tenure_days"], m["avg_order_value"]) for u, m in complete.items())
    assert _rows(clv.clv_inputs(spark, shop.folder).collect()) == _rows(r for r in inputs if r[4] > 0)

    profile = []
    for order, (name, churned) in enumerate((("Retained", 0), ("Churned", 1)), 1):
        group = [m for m in mart.values() if m["churned_next_90d"] == churned]
        means = (statistics.fmean(m[c] for m in group) if group else None for c in ("frequency", "monetary"))
        profile.append((order, name, len(group), *means))
    assert _rows(features.churn_group_profile(spark, shop.folder).collect()) == _rows(profile)

    split = features.stratified_split(spark, shop.folder).select("user_id", "split").collect()
    assert {r[0] for r in split} == set(complete) and len(split) == len(complete)
    side = defaultdict(Counter)
    for u, name in split:
        side[name][complete[u]["churned_next_90d"]] += 1
    balance = ((c, n, n / side["test"].total()) for c, n in side["test"].items())
    assert _rows(features.class_balance(spark, shop.folder).collect()) == _rows(balance)
    train = side["train"]
    weights = Counter({_value(train.total() / (len(train) * n)): n for n in train.values()})
    assert Counter(_value(r["weight"]) for r in features.balanced_class_weights(spark, shop.folder).collect()) == weights

    segments = {r["user_id"]: r for r in rfm.build_rfm_mart(spark, shop.folder).collect()}
    assert set(segments) == set(shop.by("user_id"))
    groups = defaultdict(list)
    for u, m in mart.items():
        groups[segments[u]["user_segment"]].append(m)
    crosstab = (
        (s, len(g), sum(m["churned_next_90d"] for m in g), statistics.fmean(m["churned_next_90d"] for m in g), statistics.fmean(m["clv_next_90d"] for m in g))
        for s, g in groups.items()
    )
    assert _rows(features.segment_churn_crosstab(spark, shop.folder).collect()) == _rows(crosstab)
    returned = defaultdict(list)
    for r in segments.values():
        returned[r["user_segment"]].append(r["return_rate"])
    means = [statistics.fmean(r) for r in returned.values()]
    buyers = {c: len({x["user_id"] for x in lines}) for c, lines in shop.by("country").items() if c is not None}
    top = min(buyers, key=lambda c: (-buyers[c], c))
    churn = statistics.fmean(m["churned_next_90d"] for m in mart.values())
    headline = (churn, min(means), max(means), statistics.fmean(r["frequency"] for r in segments.values()), top, buyers[top])
    assert _rows(features.headline_insights(spark, shop.folder).collect()) == _rows([headline])

    medians = {c: statistics.median(r[c] for r in segments.values()) for c in ("frequency", "monetary")}
    quadrants = (
        (u, "_".join("high" if r[c] > medians[c] else "low" for c in ("frequency", "monetary"))) for u, r in segments.items()
    )
    assert _rows(rfm.rfm_quadrants(spark, shop.folder).select("user_id", "quadrant").collect()) == _rows(quadrants)
    alias = {"Brasil": "Brazil", "Deutschland": "Germany"}
    home = {u: alias.get(c := shop.users[u]["country"], c) for u in segments}
    detail = rfm.export_rfm_user_detail(spark, shop.folder).select("user_id", "country", "monetary", "user_segment")
    assert _rows(detail.collect()) == _rows((u, home[u], r["monetary"], r["user_segment"]) for u, r in segments.items())
    held, people = defaultdict(list), Counter(home.values())
    for u, r in segments.items():
        held[home[u], r["user_segment"]].append(r["monetary"])
    revenue = ((c, s, len(v), sum(v), len(v) / people[c]) for (c, s), v in held.items())
    assert _rows(rfm.segment_revenue_by_country(spark, shop.folder).collect()) == _rows(revenue)


def test_browsing_features(spark, shop):
    known = {r[0] for r in features.build_churn_clv_features_mart(spark, shop.folder).select("user_id").collect()}
    visits = defaultdict(lambda: defaultdict(list))
    for e in shop.events:
        if e["user_id"] in known and day_of(e["created_at"]) < shop.cutoff:
            visits[e["user_id"]][e["session_id"]].append(e)
    want = []
    for u in known:
        kinds = [[e["event_type"] for e in s] for s in visits[u].values()]
        last = [(shop.cutoff - day_of(e["created_at"])).days for s in visits[u].values() for e in s]
        carts = sum("cart" in k and "purchase" not in k for k in kinds)
        want.append((u, len(kinds), sum(k.count("product") for k in kinds), carts, min(last, default=None)))
    assert _rows(features.build_browsing_features_mart(spark, shop.folder).collect()) == _rows(want)
