"""Lifetime-value jobs: inputs, fixed-parameter valuation, the two fits and the full job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import clv
from shoplens.operators.clv import BgNbdParams, GammaGammaParams
from shoplens.plans.features import complete_rows
from shoplens.session import shop_path
from shoplens.sources.files import path_exists
from shoplens.sources.marts import write_report
from shoplens.functions.literals import literal_frame

log = logging.getLogger(__name__)

#: Fixed BG/NBD parameters (time in days) for valuing users without a fit.
FIXED_BGNBD = BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
#: Fixed Gamma-Gamma parameters for valuing users without a fit.
FIXED_GAMMA_GAMMA = GammaGammaParams(p=6.25, q=3.74, gamma=15.44)


def clv_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Per-user repeat count, purchase span, observation time and mean order value."""
    return clv.clv_inputs(complete_rows(spark, location))


def expected_purchases(
    spark: SparkSession, location: str, params: BgNbdParams = FIXED_BGNBD
) -> DataFrame:
    """Expected orders in the next 30, 60 and 90 days at given BG/NBD parameters."""
    return clv.expected_purchases(clv_inputs(spark, location), params)


def expected_order_value(
    spark: SparkSession, location: str, params: GammaGammaParams = FIXED_GAMMA_GAMMA
) -> DataFrame:
    """Expected value of a future order per user at given Gamma-Gamma parameters."""
    return clv.expected_order_value(clv_inputs(spark, location), params)


def probabilistic_clv_fixed(
    spark: SparkSession,
    location: str,
    bg: BgNbdParams = FIXED_BGNBD,
    gg: GammaGammaParams = FIXED_GAMMA_GAMMA,
) -> DataFrame:
    """Discounted three-month value per user at given parameters, clipped at zero."""
    return clv.probabilistic_clv(clv_inputs(spark, location), bg, gg)


def clv_summary(spark: SparkSession, location: str) -> DataFrame:
    """Distribution summary of the fixed-parameter lifetime values."""
    return clv.clv_summary(probabilistic_clv_fixed(spark, location))


def fit_bgnbd(spark: SparkSession, location: str, penalizer: float = 0.01) -> DataFrame:
    """Penalised maximum-likelihood BG/NBD parameters over all users (one row)."""
    fitted = clv.fit_bgnbd(clv_inputs(spark, location), penalizer)
    return literal_frame(
        spark,
        [tuple(fitted[k] for k in ("r", "alpha", "a", "b", "objective"))],
        "r double, alpha double, a double, b double, objective double",
    )


def fit_gamma_gamma(spark: SparkSession, location: str, penalizer: float = 0.01) -> DataFrame:
    """Penalised maximum-likelihood Gamma-Gamma parameters over repeat buyers (one row)."""
    fitted = clv.fit_gamma_gamma(clv_inputs(spark, location), penalizer)
    return literal_frame(
        spark,
        [tuple(fitted[k] for k in ("p", "q", "gamma", "objective"))],
        "p double, q double, gamma double, objective double",
    )


def _valued(inputs: DataFrame, bg: dict[str, float], gg: dict[str, float | None]) -> DataFrame:
    """Three-month values at fitted parameters; null where no spend model could be fitted."""
    if gg["p"] is None:
        return inputs.selectExpr(
            "user_id", "CAST(NULL AS DOUBLE) AS clv_unclipped", "CAST(NULL AS DOUBLE) AS clv"
        )
    return clv.probabilistic_clv(
        inputs,
        BgNbdParams(bg["r"], bg["alpha"], bg["a"], bg["b"]),
        GammaGammaParams(gg["p"], gg["q"], gg["gamma"]),
    )


def value_customers(
    spark: SparkSession,
    location: str,
    reports: str | None = None,
    user_ids: list[int] | None = None,
) -> DataFrame:
    """Three-month value of all or chosen users at the parameters that
    :func:`fit_probabilistic_clv` saved in ``reports``; it runs first where none are saved.

    Run that job again when the history has grown; until then new orders are valued at the
    saved parameters.
    """
    reports = reports or shop_path(spark, location, "reports")
    saved = f"{reports}/clv_parameters"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        log.info("no lifetime-value parameters at %s; fitting them", saved)
        fit_probabilistic_clv(spark, location, reports)
    fitted: dict[str, dict[str, float | None]] = {"bgnbd": {}, "gamma_gamma": {}}
    for row in spark.read.parquet(saved).collect():
        fitted[row["model"]][row["parameter"]] = row["value"]
    rows = complete_rows(spark, location)
    if user_ids is not None:
        chosen = literal_frame(spark, [(int(u),) for u in user_ids], "user_id bigint")
        rows = rows.join(chosen, "user_id", "left_semi")
    return _valued(clv.clv_inputs(rows), fitted["bgnbd"], fitted["gamma_gamma"])


def fit_probabilistic_clv(
    spark: SparkSession, location: str, output: str | None = None, penalizer: float = 0.01
) -> DataFrame:
    """The lifetime-value job: fit both models on the complete feature rows, value every user
    for three months, and write the fitted parameters and the value summary as reports."""
    output = output or shop_path(spark, location, "reports")
    inputs = clv.clv_inputs(complete_rows(spark, location)).persist()
    bg = clv.fit_bgnbd(inputs, penalizer)
    gg = clv.fit_gamma_gamma(inputs, penalizer)
    params = literal_frame(
        spark,
        [("bgnbd", k, v) for k, v in bg.items()] + [("gamma_gamma", k, v) for k, v in gg.items()],
        "model string, parameter string, value double",
    )
    write_report(params, f"{output}/clv_parameters")
    values = _valued(inputs, bg, gg)
    target = f"{output}/clv_values"
    write_report(values, target)
    values = spark.read.parquet(target)
    summary = clv.clv_summary(values)
    write_report(summary, f"{output}/clv_summary")
    log.info("lifetime value summary: %s", summary.first())
    inputs.unpersist()
    return values
