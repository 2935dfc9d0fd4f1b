"""Probabilistic lifetime value: BG/NBD repeat purchases and Gamma-Gamma order values.

Formulas follow Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (Marketing
Science, 2005) and "RFM and CLV: Using Iso-Value Curves for Customer Base Analysis" (Journal
of Marketing Research, 2005).

Everything per user stays in Spark. The fits minimise the penalised mean negative
log-likelihood over log-parameters with damped Newton steps: each step is one Spark
aggregation returning the likelihood part that depends on continuous per-user values, with
its gradient and Hessian. Terms that depend only on the repeat count ``x`` (log-gamma
differences) are evaluated on the driver from the histogram of ``x``, whose size is bounded by
the number of distinct repeat counts. Only 3 or 4 parameters live on the driver.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import special
from shoplens.functions.literals import literal_frame
from shoplens.functions.ranking import exact_quantiles
from shoplens.session import checkpoint_dir

log = logging.getLogger(__name__)

#: Horizons, in days, of the three monthly steps of the valuation.
MONTH_DAYS = 30
#: Monthly discount rate of the valuation.
MONTHLY_DISCOUNT = 0.01
#: Times are rescaled so that the longest observation period is this long during the fit.
FIT_TIME_SCALE = 10.0


@dataclass(frozen=True)
class BgNbdParams:
    """BG/NBD parameters, ``alpha`` in days."""

    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    """Gamma-Gamma spend parameters."""

    p: float
    q: float
    gamma: float


def clv_inputs(complete: DataFrame) -> DataFrame:
    """Per user: ``x`` repeat orders, ``t_x`` first-to-last order days, ``t_obs`` first order
    to cutoff days, ``m`` mean order value; users with ``m <= 0`` are dropped."""
    return complete.select(
        "user_id",
        F.greatest(F.col("frequency") - 1, F.lit(0)).cast("bigint").alias("x"),
        F.col("tenure_days").cast("bigint").alias("t_x"),
        (F.col("recency_days") + F.col("tenure_days")).cast("bigint").alias("t_obs"),
        F.col("avg_order_value").cast("double").alias("m"),
    ).where(F.col("m") > 0)


# ---------------------------------------------------------------------------------------------
# Expected purchases and order value at given parameters


def _make_hyp2f1():
    """Build the series evaluator inside a closure so that Spark ships it to Python workers
    by value (the workers need NumPy and pandas, not this package)."""
    import numpy
    import pandas

    def hyp2f1_series(a, b, c, z):
        """Gauss 2F1(a, b; c; z) for 0 <= z < 1, summing its power series to convergence.

        Not a number (null in a column) where an argument is missing or not finite.
        """
        a, b, c, z = (numpy.asarray(v, dtype=float) for v in (a, b, c, z))
        a, b, c, z = numpy.broadcast_arrays(a, b, c, z)
        active = numpy.isfinite(a + b + c + z)
        total = numpy.where(active, 1.0, numpy.nan)
        term = numpy.ones_like(z)
        k = 0
        while active.any():
            k += 1
            ratio = (a + k - 1) * (b + k - 1) / ((c + k - 1) * k) * z
            term = numpy.where(active, term * ratio, 0.0)
            total = total + term
            shrinking = numpy.abs((a + k) * (b + k) / ((c + k) * (k + 1)) * z) < 1
            small = numpy.abs(term) <= 1e-17 * numpy.abs(total)
            active = active & ~(small & shrinking)
        return total

    def hyp2f1_batch(a, b, c, z):
        return pandas.Series(hyp2f1_series(a.to_numpy(), b.to_numpy(), c.to_numpy(), z.to_numpy()))

    return hyp2f1_series, hyp2f1_batch


hyp2f1_series, _hyp2f1_batch = _make_hyp2f1()

#: Vectorised Gauss hypergeometric function 2F1(a, b; c; z) for 0 <= z < 1 (Arrow batches).
hyp2f1 = F.pandas_udf(_hyp2f1_batch, T.DoubleType())


def expected_purchases_col(params: BgNbdParams, t: float) -> Column:
    """Expected orders in the next ``t`` days of a user with ``x``, ``t_x``, ``t_obs``.

    Uses the Euler transform of 2F1, whose parameters do not grow with ``x``.
    """
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    x = F.col("x").cast("double")
    big_t = F.col("t_obs").cast("double")
    t_x = F.col("t_x").cast("double")
    z = F.lit(t) / (F.lit(alpha) + big_t + F.lit(t))
    series = hyp2f1(F.lit(a + b - 1 - r), F.lit(a - 1), F.lit(a + b - 1) + x, z)
    head = F.try_divide(F.lit(a + b - 1) + x, F.lit(a - 1))
    numer = F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(a - 1)) * series
    denom = F.lit(1.0) + F.when(
        x > 0,
        F.lit(a)
        / (F.lit(b - 1) + x)
        * F.pow((F.lit(alpha) + big_t) / (F.lit(alpha) + t_x), F.lit(r) + x),
    ).otherwise(F.lit(0.0))
    return head * numer / denom


def expected_purchases(inputs: DataFrame, params: BgNbdParams, days=(30, 60, 90)) -> DataFrame:
    """Expected orders per user in each horizon of ``days``: columns ``y<days>``."""
    return inputs.select(
        "user_id", *[expected_purchases_col(params, d).alias(f"y{d}") for d in days]
    )


def expected_order_value_col(params: GammaGammaParams) -> Column:
    """Mean order value shrunk toward the population: ``p(γ + m x) / (p x + q − 1)``.

    Null where the denominator is zero (``q = 1`` and ``x = 0``: the mean does not exist).
    """
    x = F.col("x").cast("double")
    p, q, g = F.lit(params.p), F.lit(params.q), F.lit(params.gamma)
    return F.try_divide(p * (g + F.col("m") * x), p * x + q - 1)


def expected_order_value(inputs: DataFrame, params: GammaGammaParams) -> DataFrame:
    """Expected value of a future order per user."""
    return inputs.select("user_id", expected_order_value_col(params).alias("expected_order_value"))


def probabilistic_clv(
    inputs: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
    months: int = 3,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Discounted value of the next ``months`` 30-day months per user, clipped at zero.

    ``clv_unclipped = Σ_k M (Y(30k) − Y(30(k−1))) / (1 + discount)^k`` with ``Y(0) = 0``.
    """
    value = expected_order_value_col(gg)
    ys = [F.lit(0.0)] + [expected_purchases_col(bg, MONTH_DAYS * k) for k in range(1, months + 1)]
    staged = inputs.select(
        "user_id", value.alias("_m"), *[y.alias(f"_y{k}") for k, y in enumerate(ys)]
    )
    total = None
    for k in range(1, months + 1):
        step = F.col("_m") * (F.col(f"_y{k}") - F.col(f"_y{k - 1}")) / F.lit((1 + discount) ** k)
        total = step if total is None else total + step
    return staged.select(
        "user_id",
        total.cast("double").alias("clv_unclipped"),
        F.greatest(total, F.lit(0.0)).cast("double").alias("clv"),
    )


def clv_summary(clv: DataFrame, column: str = "clv") -> DataFrame:
    """One row: count, mean, sample deviation, min, quartiles (linear interpolation), max and
    the share of users valued at exactly zero."""
    checkpoint_dir(clv.sparkSession)
    clv = clv.select(column).checkpoint()
    quartiles = exact_quantiles(clv, column, [0.25, 0.5, 0.75])
    stats = clv.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        F.count_if(F.col(column) == 0).alias("_zeros"),
    )

    def lit(v):
        return F.lit(None if v is None else float(v)).cast("double")

    return stats.select(
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
        F.col("min").cast("double"),
        lit(quartiles[0.25]).alias("q25"),
        lit(quartiles[0.5]).alias("q50"),
        lit(quartiles[0.75]).alias("q75"),
        F.col("max").cast("double"),
        F.try_divide(F.col("_zeros").cast("double"), F.col("count")).alias("zero_share"),
    )


# ---------------------------------------------------------------------------------------------
# Penalised maximum likelihood


#: Largest gradient of a finished fit; rounding keeps it from reaching zero.
FLAT_GRADIENT = 1e-6


def _newton_minimise(evaluate, theta0: np.ndarray, tol: float = 1e-10, max_steps: int = 200):
    """Minimise ``f(θ)`` given ``evaluate(θ) -> (f, grad, hess)`` by damped Newton steps.

    The damping grows until a step lowers ``f`` and shrinks after each success. Raises
    ``RuntimeError`` if the gradient is not close to zero in the end.
    """
    theta = np.asarray(theta0, dtype=float)
    f, g, h = evaluate(theta)
    damping = 1e-3
    for _ in range(max_steps):
        if np.max(np.abs(g)) < tol:
            break
        improved = False
        step = np.zeros_like(theta)
        while damping < 1e12:
            shifted = h + damping * np.diag(np.maximum(np.abs(np.diag(h)), 1e-8))
            try:
                step = np.clip(-np.linalg.solve(shifted, g), -2.0, 2.0)
            except np.linalg.LinAlgError:
                damping *= 10
                continue
            f_new, g_new, h_new = evaluate(theta + step)
            if np.isfinite(f_new) and f_new <= f:
                theta, f, g, h = theta + step, f_new, g_new, h_new
                damping = max(damping / 10, 1e-12)
                improved = True
                break
            damping *= 10
        if not improved or np.max(np.abs(step)) < 1e-13:
            break
    if not np.max(np.abs(g)) < FLAT_GRADIENT:
        raise RuntimeError(f"the fit did not converge; its gradient is {g}")
    return theta, f


def _log_space(f, grad_p, hess_p, params, penalizer):
    """Objective, gradient and Hessian in log-parameters from natural-parameter ones."""
    grad_p = grad_p + 2 * penalizer * params
    hess_p = hess_p + 2 * penalizer * np.eye(len(params))
    g = params * grad_p
    h = np.outer(params, params) * hess_p + np.diag(params * grad_p)
    return f + penalizer * float(np.sum(params**2)), g, h


def _x_histogram(df: DataFrame, weight: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct repeat counts and their number of users (at most one row per distinct x)."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    rows = df.groupBy("x").agg(n.alias("n")).collect()
    xs = np.array([float(r["x"]) for r in rows])
    ns = np.array([float(r["n"]) for r in rows])
    return xs, ns


_THETA_SCHEMA = "p_r double, p_al double, p_a double, p_b double, p_la double, p_scale double"


def _bgnbd_sum_plan(grouped: DataFrame):
    """A function from a one-row parameter frame to the one-row aggregate of the likelihood
    part, gradient and Hessian sums over users.

    All column expressions are built once; each Newton step only swaps the parameter frame,
    so the plan (and its generated code) is the same at every step. Per-row terms are staged
    in successive projections so each appears once.
    """
    x, w = F.col("x"), F.col("w")
    first = [
        x.cast("double").alias("x"),
        w.cast("double").alias("w"),
        F.col("p_r"), F.col("p_a"), F.col("p_la"),
        (F.col("p_al") + F.col("t_obs").cast("double") * F.col("p_scale")).alias("at"),
        (F.col("p_al") + F.col("t_x").cast("double") * F.col("p_scale")).alias("ax"),
        (F.col("p_b") - 1 + x.cast("double")).alias("bx"),
    ]
    x = F.col("x")
    second = [F.col("*"), (F.col("p_r") + x).alias("rx"), F.log("at").alias("lt"),
              F.log("ax").alias("ls")]
    third = [
        F.col("*"),
        (-F.col("rx") * F.col("lt")).alias("ta"),
        F.when(x > 0, F.col("p_la") - F.log("bx") - F.col("rx") * F.col("ls"))
        .otherwise(F.lit(-math.inf))
        .alias("tb"),
    ]
    fourth = [F.col("*"), F.greatest("ta", "tb").alias("top")]
    fifth = [
        F.col("*"),
        (F.col("top") + F.log(F.exp(F.col("ta") - F.col("top"))
                              + F.exp(F.col("tb") - F.col("top")))).alias("lse"),
    ]
    sixth = [
        F.col("*"),
        F.exp(F.col("ta") - F.col("lse")).alias("wa"),
        F.exp(F.col("tb") - F.col("lse")).alias("wb"),
    ]
    at, ax, rx, bx = F.col("at"), F.col("ax"), F.col("rx"), F.col("bx")
    wa, wb, lse, pa = F.col("wa"), F.col("wb"), F.col("lse"), F.col("p_a")
    ga = [-F.col("lt"), -rx / at, F.lit(0.0), F.lit(0.0)]
    gb = [-F.col("ls"), -rx / ax, 1 / pa, F.when(x > 0, -1 / bx).otherwise(F.lit(0.0))]
    ha = {(0, 1): -1 / at, (1, 1): rx / (at * at)}
    hb = {(0, 1): -1 / ax, (1, 1): rx / (ax * ax), (2, 2): -1 / (pa * pa),
          (3, 3): F.when(x > 0, 1 / (bx * bx)).otherwise(F.lit(0.0))}
    aggs = [F.sum(w * lse).alias("s")]
    for i in range(4):
        aggs.append(F.sum(w * (wa * ga[i] + wb * gb[i])).alias(f"g{i}"))
    for i in range(4):
        for j in range(i, 4):
            dij = (ga[i] - gb[i]) * (ga[j] - gb[j])
            hij = wa * ha.get((i, j), F.lit(0.0)) + wb * hb.get((i, j), F.lit(0.0))
            aggs.append(F.sum(w * (hij + wa * wb * dij)).alias(f"h{i}{j}"))

    def build(theta: DataFrame) -> DataFrame:
        staged = grouped.crossJoin(F.broadcast(theta))
        for cols in (first, second, third, fourth, fifth, sixth):
            staged = staged.select(*cols)
        return staged.agg(*aggs)

    return build


def _bgnbd_sums(plan, spark, scale: float, params) -> dict:
    """Evaluate a :func:`_bgnbd_sum_plan` at ``(r, α_s, a, b)``: ``{"s", "g", "h"}``."""
    r, al, a, b = params
    theta = literal_frame(spark, [(r, al, a, b, math.log(a), scale)], _THETA_SCHEMA)
    row = plan(theta).first()
    hess = np.zeros((4, 4))
    for i in range(4):
        for j in range(i, 4):
            hess[i, j] = hess[j, i] = row[f"h{i}{j}"]
    return {"s": row["s"], "g": np.array([row[f"g{i}"] for i in range(4)]), "h": hess}


def fit_bgnbd(inputs: DataFrame, penalizer: float = 0.01) -> dict:
    """Fit BG/NBD by penalised maximum likelihood over all users of ``inputs``.

    Times are scaled so the longest ``t_obs`` is 10; the penalty ``penalizer·Σθ²`` applies to
    ``(r, α_s, a, b)`` on that scale. Returns ``r, alpha`` (days), ``a, b`` and ``objective``.
    Users are first grouped by ``(x, t_x, t_obs)``; that table is kept in memory during the
    fit, and each Newton iteration is one aggregation over it.
    """
    grouped = (
        inputs.groupBy("x", "t_x", "t_obs").agg(F.count(F.lit(1)).alias("w")).persist()
    )
    try:
        stats = grouped.agg(F.sum("w").alias("n"), F.max("t_obs").alias("t_max")).first()
        n, t_max = stats["n"], stats["t_max"]
        if not n:
            return {"r": None, "alpha": None, "a": None, "b": None, "objective": None}
        scale = FIT_TIME_SCALE / t_max if t_max else 1.0
        xs, counts = _x_histogram(grouped, "w")
        lg, dg, tg = special.lgamma, special.digamma, special.trigamma

        plan = _bgnbd_sum_plan(grouped)
        spark = grouped.sparkSession

        def evaluate(theta):
            r, al, a, b = np.exp(theta)
            part = _bgnbd_sums(plan, spark, scale, (r, al, a, b))
            grad, hess = part["g"].copy(), part["h"].copy()
            # Terms depending on x only, from the histogram of x.
            g_x = np.sum(counts * (lg(r + xs) - lg(r) + lg(a + b) + lg(b + xs) - lg(b)
                                   - lg(a + b + xs)))
            ll = part["s"] + g_x + n * r * math.log(al)
            grad += np.array([
                np.sum(counts * (dg(r + xs) - dg(r))) + n * math.log(al),
                n * r / al,
                np.sum(counts * (dg(a + b) - dg(a + b + xs))),
                np.sum(counts * (dg(a + b) + dg(b + xs) - dg(b) - dg(a + b + xs))),
            ])
            t_ab = np.sum(counts * (tg(a + b) - tg(a + b + xs)))
            hess[0, 0] += np.sum(counts * (tg(r + xs) - tg(r)))
            hess[0, 1] += n / al
            hess[1, 0] += n / al
            hess[1, 1] += -n * r / al**2
            hess[2, 2] += t_ab
            hess[2, 3] += t_ab
            hess[3, 2] += t_ab
            hess[3, 3] += np.sum(counts * (tg(a + b) + tg(b + xs) - tg(b) - tg(a + b + xs)))
            return _log_space(-ll / n, -grad / n, -hess / n, np.array([r, al, a, b]), penalizer)

        theta, objective = _newton_minimise(evaluate, np.zeros(4))
    finally:
        grouped.unpersist()
    r, al, a, b = np.exp(theta)
    log.info("BG/NBD fit: r=%s alpha=%s a=%s b=%s objective=%s", r, al / scale, a, b, objective)
    return {"r": float(r), "alpha": float(al / scale), "a": float(a), "b": float(b),
            "objective": float(objective)}


def fit_gamma_gamma(inputs: DataFrame, penalizer: float = 0.01) -> dict:
    """Fit Gamma-Gamma by penalised maximum likelihood over users with ``x > 0``.

    Returns ``p, q, gamma`` and ``objective``; all null when no user repeats. The repeat
    buyers' ``(x, m)`` are kept in memory during the fit; each Newton iteration is one
    aggregation over them.
    """
    repeat = inputs.where(F.col("x") > 0).select(
        F.col("x").cast("double").alias("x"), F.col("m").cast("double").alias("m")
    ).persist()
    try:
        consts = repeat.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("x") * F.log("m")).alias("sxlm"),
            F.sum(F.log("m")).alias("slm"),
        ).first()
        n = consts["n"]
        if not n:
            return {"p": None, "q": None, "gamma": None, "objective": None}
        sxlm, slm = consts["sxlm"], consts["slm"]
        xs, counts = _x_histogram(repeat)
        lg, dg, tg = special.lgamma, special.digamma, special.trigamma

        x, m = F.col("x"), F.col("m")
        pg, pq, pp = F.col("p_g"), F.col("p_q"), F.col("p_p")
        base_cols = [x, m, pp, pq, pg, (pg + m * x).alias("base")]
        base = F.col("base")
        lb = F.log(base)
        pxq = pp * x + pq
        aggs = [
            F.sum(pxq * lb).alias("s"),
            F.sum(x * lb).alias("dp"),
            F.sum(lb).alias("dq"),
            F.sum(pxq / base).alias("dg"),
            F.sum(x / base).alias("hpg"),
            F.sum(1 / base).alias("hqg"),
            F.sum(-pxq / (base * base)).alias("hgg"),
        ]
        spark = repeat.sparkSession

        def evaluate(theta):
            p, q, g = np.exp(theta)
            params = literal_frame(spark, [(p, q, g)], "p_p double, p_q double, p_g double")
            row = repeat.crossJoin(F.broadcast(params)).select(*base_cols).agg(*aggs).first()
            ll = (
                np.sum(counts * (lg(p * xs + q) - lg(p * xs) - lg(q) + p * xs * np.log(xs)))
                + n * q * math.log(g) + p * sxlm - slm - row["s"]
            )
            grad = np.array([
                np.sum(counts * xs * (dg(p * xs + q) - dg(p * xs) + np.log(xs))) + sxlm - row["dp"],
                np.sum(counts * (dg(p * xs + q) - dg(q))) + n * math.log(g) - row["dq"],
                n * q / g - row["dg"],
            ])
            hess = np.array([
                [np.sum(counts * xs**2 * (tg(p * xs + q) - tg(p * xs))),
                 np.sum(counts * xs * tg(p * xs + q)), -row["hpg"]],
                [0.0, np.sum(counts * (tg(p * xs + q) - tg(q))), n / g - row["hqg"]],
                [0.0, 0.0, -n * q / g**2 - row["hgg"]],
            ])
            hess = np.triu(hess) + np.triu(hess, 1).T
            return _log_space(-ll / n, -grad / n, -hess / n, np.array([p, q, g]), penalizer)

        theta, objective = _newton_minimise(evaluate, np.zeros(3))
    finally:
        repeat.unpersist()
    p, q, g = np.exp(theta)
    log.info("Gamma-Gamma fit: p=%s q=%s gamma=%s objective=%s", p, q, g, objective)
    return {"p": float(p), "q": float(q), "gamma": float(g), "objective": float(objective)}
