"""Model evaluation metrics. Inputs have an `outcome`, a `pred` and the non-null grouping columns `by`.

Rows with a missing or invalid probability are excluded, as are rows without a known outcome for metrics that
require one. Duplicate rows are counted each time they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from hoopcast.functions.probabilities import (
    DECISION_THRESHOLD,
    accuracy,
    brier_score,
    has_valid_probability,
    is_evaluable,
    log_loss,
    predicted_class,
    squared_error,
)
from hoopcast.operators.distributions import histogram, kernel_density, quantile_points
from hoopcast.operators.repeats import deduplicate_by_max
from hoopcast.session import materialize

BY_MODEL = ("model_name",)
CALIBRATION_BINS = 10
PREDICTION_BINS = 50
DENSITY_POINTS = 200


def final_metrics(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute Brier score, accuracy and log loss per group."""
    return (
        scored.filter(is_evaluable())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            brier_score().alias("brier"),
            accuracy().alias("accuracy"),
            log_loss().alias("log_loss"),
        )
    )


def daily_metrics(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute Brier score, accuracy and calibration per UTC day of `scored_at`.

    The result does not depend on the session time zone. Supports streaming input.
    """
    utc_day = expr("date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))")
    n_rows, mean_pred, positive_rate = _calibration_aggregates()
    return (
        scored.filter(is_evaluable())
        .groupBy(*by, utc_day.alias("scored_on"))
        .agg(
            n_rows,
            brier_score().alias("brier"),
            accuracy().alias("accuracy"),
            mean_pred,
            positive_rate,
        )
    )


def threshold_predictions(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add the predicted classes `class_inclusive` (`pred` >= `threshold`) and `class_strict` (`pred` > `threshold`)."""
    return scored.filter(has_valid_probability()).withColumns(
        {
            "class_inclusive": predicted_class(threshold=threshold),
            "class_strict": predicted_class(threshold=threshold, inclusive=False),
        }
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, inclusive: bool = False
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp`. By default exactly 0.5 is classified as a loss, unlike in `final_metrics`."""
    classified = scored.filter(is_evaluable()).withColumn(
        "_call", predicted_class(inclusive=inclusive)
    )
    return classified.groupBy(*by).agg(
        expr("count_if(outcome = 0 AND _call = 0) AS tn"),
        expr("count_if(outcome = 0 AND _call = 1) AS fp"),
        expr("count_if(outcome = 1 AND _call = 0) AS fn"),
        expr("count_if(outcome = 1 AND _call = 1) AS tp"),
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. The last three are 0 where they are undefined."""
    return confusion.selectExpr(
        "*",
        "(tp + tn) / (tn + fp + fn + tp) AS accuracy",
        "zeroifnull(try_divide(tp, tp + fp)) AS precision_score",
        "zeroifnull(try_divide(tp, tp + fn)) AS recall_score",
        "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1_score",
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean prediction and observed win rate in each non-empty, equal-width, right-closed bin of [0, 1]."""
    bin_no = expr(
        " + ".join(["0", *(f"int(pred > {edge / bins}D)" for edge in range(1, bins))])
    )
    return (
        scored.filter(is_evaluable())
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(*_calibration_aggregates())
    )


def equal_count_calibration(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    bins: int = CALIBRATION_BINS,
    n_quantiles: int = 401,
) -> DataFrame:
    """Compute calibration in `bins` approximately equal-frequency bins, numbered from 1.

    The upper edges are approximate quantiles. They are materialised first, so the metrics are exact for the edges
    returned. Equal predictions share a bin, which can leave later bins empty.
    """
    valid = scored.filter(is_evaluable())
    group_window = Window.partitionBy(*by)
    cdf = F.sum("weight").over(group_window.orderBy("value")) / F.sum("weight").over(
        group_window
    )
    points = quantile_points(valid, by, "pred", n_quantiles).withColumn("share", cdf)
    inner_edges = (
        expr(f"min(if(share >= {edge / bins}D, value, NULL))")
        for edge in range(1, bins)
    )
    edges = materialize(
        points.groupBy(*by).agg(array(*inner_edges, F.max("greatest")).alias("edges"))
    )
    bin_no = expr(
        " + ".join(["1", *(f"int(pred > edges[{edge}])" for edge in range(bins - 1))])
    )
    bin_stats = (
        valid.join(edges, list(by), "left")
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(*_calibration_aggregates())
    )
    all_bins = edges.selectExpr(*by, "posexplode(edges) AS (pos, upper_edge)")
    all_bins = all_bins.selectExpr(*by, "pos + 1 AS bin_no", "upper_edge")
    return all_bins.join(bin_stats, [*by, "bin_no"], "left").fillna({"n_rows": 0})


def prediction_histogram(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = PREDICTION_BINS
) -> DataFrame:
    """Compute a histogram of the predictions over their observed range."""
    return histogram(scored.filter(has_valid_probability()), by, "pred", bins)


def prediction_density(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    n_points: int = DENSITY_POINTS,
    bins: int = PREDICTION_BINS,
) -> DataFrame:
    """Estimate the kernel density of the predictions; `scaled_count` scales it to a histogram with `bins` bins."""
    return kernel_density(
        scored.filter(has_valid_probability()), by, "pred", n_points
    ).selectExpr(
        *by,
        "point_no",
        "grid_value AS grid_pred",
        "bandwidth",
        "density",
        f"density * n_rows * value_range / {bins} AS scaled_count",
    )


def compare_models_paired(scored: DataFrame) -> DataFrame:
    """Compare Brier scores for each pair of models on their shared examples, with the difference's standard error.

    Predictions are deduplicated to the latest per example and model. However often an example was scored, it has at
    most one row per model, so the join on `example_id` has no hot key.
    """
    valid = scored.filter(is_evaluable()).select(
        "example_id", "model_name", "scored_at", "pred", "outcome"
    )
    latest = deduplicate_by_max(
        valid, ["example_id", "model_name"], ["scored_at", "pred", "outcome"]
    )
    errors = latest.select(
        "example_id", "model_name", squared_error(), predicted_class()
    )
    left = errors.toDF("example_id", "model_a", "error_a", "call_a")
    right = errors.toDF("example_id", "model_b", "error_b", "call_b")
    return (
        left.join(right.hint("merge"), "example_id")
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            expr("count(*) AS n_examples"),
            expr("avg(error_a) AS brier_a"),
            expr("avg(error_b) AS brier_b"),
            expr("stddev_samp(error_a - error_b) / sqrt(count(*)) AS std_error"),
            expr("count_if(call_a = call_b) AS n_agree"),
        )
    )


def _calibration_aggregates() -> list[Column]:
    return [
        expr("count(*) AS n_rows"),
        expr("avg(pred) AS mean_pred"),
        expr("avg(outcome) AS positive_rate"),
    ]
