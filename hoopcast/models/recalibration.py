"""Probability recalibration by Platt scaling, which fits a slope and intercept on the log odds (Platt, 1999)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, when

from hoopcast.functions.probabilities import brier_score, is_evaluable, logit, sigmoid
from hoopcast.models import network
from hoopcast.operators.metrics import BY_MODEL
from hoopcast.session import materialize, release

# Clipped log odds lie within +-16, so a model has at most 65,536 bins per outcome.
BINS_PER_UNIT = 2048
MAX_STEPS = 100


def fit_recalibration(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    tolerance: float = 1e-7,
    cells_per_unit: int = BINS_PER_UNIT,
) -> DataFrame:
    """Return each group's `n_rows`, fitted `slope` and `intercept`, and Brier score before and after recalibration.

    Minimises the total log loss plus an L2 penalty, half the squared distance from slope 1 and intercept 0, which
    keeps the fit finite for any input. A fine histogram of the log odds gives a near-exact initial estimate, refined
    by Newton steps over all rows; one is usually enough. Each pass updates all groups.
    """
    valid_df = scored.filter(is_evaluable()).select(
        *by, "outcome", "pred", logit().alias("x")
    )
    bins = valid_df.groupBy(
        *by, "outcome", floor(col("x") * cells_per_unit).alias("cell")
    ).agg(count("*").alias("n"), avg("x").alias("x"))
    schema = valid_df.selectExpr(
        *by, "0D AS slope", "0D AS intercept"
    ).schema.toNullable()
    initial_fits = materialize(
        bins.groupBy(*by).applyInArrow(
            lambda group: _fit_binned(list(by), group), schema
        )
    )
    fits = initial_fits.selectExpr(
        "*", "0D AS slope_step", "0D AS intercept_step", "double('inf') AS best_loss"
    )
    for _ in range(MAX_STEPS):
        prev_fits = fits
        fits = materialize(_newton_step(valid_df, fits, by))
        release(initial_fits, prev_fits)
        step_size = "greatest(abs(slope_step), abs(intercept_step)) / greatest(1, abs(slope), abs(intercept))"
        if fits.filter(f"overshot OR {step_size} > {tolerance}D").isEmpty():
            return fits.select(
                *by, "n_rows", "slope", "intercept", "brier_before", "brier_after"
            )
    raise RuntimeError(f"The recalibration did not converge in {MAX_STEPS} steps")


def recalibrate(
    scored: DataFrame, fits: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add `calibrated_pred`, which is null if the group has no fit or `pred` is not a valid probability."""
    joined = scored.join(fits.select(*by, "slope", "intercept"), list(by), "left")
    calibrated = when(
        col("pred").between(0, 1), sigmoid(col("slope") * logit() + col("intercept"))
    )
    return joined.select(*scored.columns, calibrated.alias("calibrated_pred"))


def _newton_step(df: DataFrame, fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply one Newton step to each fit, or backtrack by half of the previous step if it increased the loss."""
    fits = fits.select(
        *by, "slope", "intercept", "slope_step", "intercept_step", "best_loss"
    )
    aggregates = (
        df.join(fits, list(by), "left")
        .selectExpr("*", "slope * x + intercept AS z")
        .withColumn("q", sigmoid(col("z")))
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_rows"),
            brier_score("pred").alias("brier_before"),
            brier_score("q").alias("brier_after"),
            expr(
                "sum(greatest(if(outcome = 1, -z, z), 0) + log1p(exp(-abs(z)))) AS log_loss"
            ),
            expr("sum((q - outcome) * x) AS residual_x"),
            expr("sum(q - outcome) AS residual"),
            expr("1 + sum(q * (1 - q) * x * x) AS h_ss"),
            expr("sum(q * (1 - q) * x) AS h_si"),
            expr("1 + sum(q * (1 - q)) AS h_ii"),
        )
    )
    steps = (
        aggregates.join(fits, list(by))
        .selectExpr(
            "*",
            "log_loss + ((slope - 1) * (slope - 1) + intercept * intercept) / 2 AS loss",
            "residual_x + slope - 1 AS g_s",
            "residual + intercept AS g_i",
            "h_ss * h_ii - h_si * h_si AS determinant",
        )
        .selectExpr("*", "loss > best_loss * (1 + 1e-11) AS overshot")
        .withColumns(
            {
                "slope_step": expr(
                    "if(overshot, slope_step / 2, (h_si * g_i - h_ii * g_s) / determinant)"
                ),
                "intercept_step": expr(
                    "if(overshot, intercept_step / 2, (h_si * g_s - h_ss * g_i) / determinant)"
                ),
            }
        )
    )
    return steps.withColumns(
        {
            "slope": expr("slope + if(overshot, -slope_step, slope_step)"),
            "intercept": expr(
                "intercept + if(overshot, -intercept_step, intercept_step)"
            ),
            "best_loss": expr("least(loss, best_loss)"),
        }
    )


def _fit_binned(by: list[str], bins: pa.Table) -> pa.Table:
    """Minimise the penalised log loss on a histogram, approximating each row by the mean log odds of its bin."""
    n = bins["n"].to_numpy()
    outcome = bins["outcome"].to_numpy()
    design = np.column_stack([bins["x"], np.ones(len(bins))])
    identity = np.array([1.0, 0.0])

    def compute_loss(params: np.ndarray) -> float:
        return (
            n @ np.logaddexp(0, (1 - 2 * outcome) * (design @ params))
            + np.square(params - identity).sum() / 2
        )

    params = identity
    for _ in range(MAX_STEPS):
        q = network.sigmoid(design @ params)
        hessian = design.T * (n * q * (1 - q)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, identity - params - design.T @ (n * (q - outcome))
        )
        max_loss = compute_loss(params) * (1 + 1e-12)
        while compute_loss(params + step) > max_loss:
            step /= 2
        params = params + step
        if np.abs(step).max() < 1e-9:
            break
    return (
        bins.select(by)[:1]
        .append_column("slope", [params[:1]])
        .append_column("intercept", [params[1:]])
    )
