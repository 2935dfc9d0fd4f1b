"""Lifetime value: hand-checked values, series against a direct sum, fits against an
independent NumPy objective and against simulated customers with known parameters."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import clv

BG = clv.BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
GG = clv.GammaGammaParams(p=6.25, q=3.74, gamma=15.44)


def _inputs(spark, rows):
    return spark.createDataFrame(rows, "user_id long, x long, t_x double, t_obs double, m double")


def test_hand_checked_values(spark):
    df = _inputs(spark, [(1, 2, 30.43, 38.86, 40.0), (2, 0, 0.0, 1.0, 40.0), (3, 3, 5.0, 9.0, 40.0)])
    y = {r["user_id"]: r for r in clv.expected_purchases(df, BG, (39, 90)).collect()}
    assert y[1]["y39"] == pytest.approx(1.226028, abs=1e-6)
    assert y[2]["y90"] == pytest.approx(1.793096, abs=1e-6)
    m = {r["user_id"]: r["expected_order_value"] for r in clv.expected_order_value(df, GG).collect()}
    assert m[3] == pytest.approx(39.390414, abs=1e-6)
    assert m[2] == pytest.approx(35.218978, abs=1e-6)


def _direct_2f1(a, b, c, z, terms=20000):
    total, term = 1.0, 1.0
    for k in range(1, terms):
        term *= (a + k - 1) * (b + k - 1) / ((c + k - 1) * k) * z
        total += term
    return total


def test_series_against_direct_sum():
    cases = [(0.243 + 2, 2.426 + 2, 0.793 + 2.426 + 1, 0.3), (1.5, -0.2, 2.2, 0.94),
             (3.0, 0.5, 4.5, 0.999), (0.2, 0.1, 0.3, 0.0)]
    for a, b, c, z in cases:
        assert clv.hyp2f1_series(a, b, c, z) == pytest.approx(_direct_2f1(a, b, c, z), rel=1e-12)


def test_valuation_is_discounted_increments(spark):
    df = _inputs(spark, [(1, 2, 30.0, 200.0, 25.0), (2, 0, 0.0, 40.0, 30.0)])
    got = {r["user_id"]: r for r in clv.probabilistic_clv(df, BG, GG).collect()}
    ys = {r["user_id"]: r for r in clv.expected_purchases(df, BG, (30, 60, 90)).collect()}
    ms = {r["user_id"]: r["expected_order_value"] for r in clv.expected_order_value(df, GG).collect()}
    for u in (1, 2):
        y = [0.0, ys[u]["y30"], ys[u]["y60"], ys[u]["y90"]]
        want = sum(ms[u] * (y[k] - y[k - 1]) / 1.01**k for k in (1, 2, 3))
        assert got[u]["clv_unclipped"] == pytest.approx(want)
        assert got[u]["clv"] == pytest.approx(max(want, 0.0))


def _bgnbd_objective(theta, x, tx, T, pen):
    r, al, a, b = theta
    lg = np.vectorize(math.lgamma)
    ll = (lg(r + x) - lg(r) + r * np.log(al) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x))
    first = (al + T) ** -(r + x)
    second = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * (al + tx) ** -(r + x), 0.0)
    ll = ll + np.log(first + second)
    return -np.mean(ll) + pen * np.sum(np.square(theta))


def _simulate_bgnbd(rng, n, r, alpha, a, b):
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    big_t = rng.integers(30, 400, n).astype(float)
    xs, txs = [], []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam[i])
            if t > big_t[i]:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        xs.append(x)
        txs.append(last)
    return np.array(xs), np.array(txs), big_t


def test_bgnbd_fit_is_the_penalised_minimiser(spark):
    rng = np.random.default_rng(3)
    x, tx, big_t = _simulate_bgnbd(rng, 1500, 0.6, 30.0, 0.8, 2.5)
    df = _inputs(spark, [(i, int(x[i]), float(tx[i]), float(big_t[i]), 10.0) for i in range(len(x))])
    fit = clv.fit_bgnbd(df, penalizer=0.01)
    scale = 10.0 / big_t.max()
    theta = np.array([fit["r"], fit["alpha"] * scale, fit["a"], fit["b"]])
    f = _bgnbd_objective(theta, x, tx * scale, big_t * scale, 0.01)
    assert fit["objective"] == pytest.approx(f, rel=1e-9)
    for i in range(4):
        for step in (1e-4, -1e-4):
            moved = theta.copy()
            moved[i] *= 1 + step
            assert _bgnbd_objective(moved, x, tx * scale, big_t * scale, 0.01) >= f - 1e-12


def test_bgnbd_recovers_known_parameters(spark):
    rng = np.random.default_rng(11)
    truth = (0.6, 30.0, 0.8, 2.5)
    x, tx, big_t = _simulate_bgnbd(rng, 4000, *truth)
    df = _inputs(spark, [(i, int(x[i]), float(tx[i]), float(big_t[i]), 10.0) for i in range(len(x))])
    fit = clv.fit_bgnbd(df, penalizer=0.0)
    assert fit["r"] == pytest.approx(truth[0], rel=0.25)
    assert fit["alpha"] == pytest.approx(truth[1], rel=0.3)
    assert fit["a"] == pytest.approx(truth[2], rel=0.4)
    assert fit["b"] == pytest.approx(truth[3], rel=0.5)


def test_gamma_gamma_recovers_known_parameters(spark):
    rng = np.random.default_rng(5)
    p, q, g = 6.0, 4.0, 15.0
    n = 4000
    nu = rng.gamma(q, 1 / g, n)
    x = rng.integers(1, 8, n)
    m = np.array([rng.gamma(p, 1 / nu[i], x[i]).mean() for i in range(n)])
    df = _inputs(spark, [(i, int(x[i]), 1.0, 2.0, float(m[i])) for i in range(n)])
    fit = clv.fit_gamma_gamma(df, penalizer=0.0)
    assert fit["p"] == pytest.approx(p, rel=0.15)
    assert fit["q"] == pytest.approx(q, rel=0.25)
    assert fit["gamma"] == pytest.approx(g, rel=0.3)
    lg = np.vectorize(math.lgamma)

    def objective(theta, pen=0.0):
        pp, qq, gg = theta
        ll = (lg(pp * x + qq) - lg(pp * x) - lg(qq) + qq * np.log(gg) + (pp * x - 1) * np.log(m)
              + pp * x * np.log(x) - (pp * x + qq) * np.log(gg + m * x))
        return -np.mean(ll) + pen * np.sum(np.square(theta))

    best = np.array([fit["p"], fit["q"], fit["gamma"]])
    assert fit["objective"] == pytest.approx(objective(best), rel=1e-9)


def test_gamma_gamma_without_repeat_buyers(spark):
    df = _inputs(spark, [(1, 0, 0.0, 5.0, 10.0)])
    assert clv.fit_gamma_gamma(df)["p"] is None


def test_summary_matches_numpy(spark):
    values = [0.0, 0.0, 1.5, 2.5, 10.0, 3.25, 0.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "user_id long, clv double")
    row = clv.clv_summary(df).first()
    arr = np.array(values)
    assert row["count"] == 8 and row["mean"] == pytest.approx(arr.mean())
    assert row["std"] == pytest.approx(arr.std(ddof=1))
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert row[name] == pytest.approx(np.quantile(arr, p))
    assert row["zero_share"] == pytest.approx(3 / 8)
    assert df.where(F.col("clv") == 0).count() == 3
