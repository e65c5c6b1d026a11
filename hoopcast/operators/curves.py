"""ROC and precision-recall curves, and their summary metrics.

The exact operators all take the output of `count_by_threshold`, so they can share one pass over the scored rows.
A row is classified as a win if its prediction is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from hoopcast.functions.probabilities import is_evaluable
from hoopcast.operators.distributions import quantile_points
from hoopcast.operators.metrics import BY_MODEL
from hoopcast.operators.ordering import (
    ROWS_PER_SLICE,
    with_lead,
    with_preceding_aggregates,
    with_slices,
)

# For each negative, count the positives with a higher prediction plus half of those tied with it.
_ROC_AUC_SQL = "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))"
_PRECISION_SQL = "tp / (tp + fp)"


def count_by_threshold(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Count `positives` and `negatives` per distinct prediction (`threshold`), sliced for running totals."""
    levels = (
        scored.filter(is_evaluable())
        .groupBy(*by, col("pred").alias("threshold"))
        .agg(
            expr("count_if(outcome = 1) AS positives"),
            expr("count_if(outcome = 0) AS negatives"),
        )
    )
    return with_slices(
        levels, "threshold", descending=True, rows_per_slice=rows_per_slice
    )


def roc_curve(levels: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute false and true positive counts and rates by descending threshold, with the origin at `point_no` 0.

    An intermediate point is dropped if its incoming and outgoing steps are equal. A rate is null for a group with no
    rows of the corresponding class.
    """
    steps = with_lead(levels, by, -col("threshold"), ["negatives", "positives"])
    steps = steps.withColumn(
        "bends",
        expr("NOT (negatives <=> next_negatives AND positives <=> next_positives)"),
    )
    counts = _with_cumulative_counts(
        steps,
        by,
        bends_before=("sum", expr("int(bends)")),
        highest=("max", col("threshold")),
        highest_bend=("max", expr("if(bends, threshold, NULL)")),
    )
    # Always keep the highest threshold. If it would otherwise be dropped, later point numbers shift by one.
    points = counts.filter("bends OR highest IS NULL").selectExpr(
        *by,
        "bends_before + if(highest <=> highest_bend, 1, 2) AS point_no",
        "threshold",
        "fp",
        "tp",
        "n_negative",
        "n_positive",
    )
    return _with_start_point(points, fp="0", tp="0").selectExpr(
        *by,
        "point_no",
        "threshold",
        "fp",
        "tp",
        "try_divide(fp, n_negative) AS fpr",
        "try_divide(tp, n_positive) AS tpr",
    )


def precision_recall_curve(
    levels: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute precision and recall at every threshold, starting from the conventional precision 1 at recall 0."""
    points = _with_cumulative_counts(
        levels, by, levels_before=("sum", lit(1))
    ).selectExpr(
        *by,
        "levels_before + 1 AS point_no",
        "threshold",
        f"{_PRECISION_SQL} AS precision_score",
        "coalesce(try_divide(tp, n_positive), 1D) AS recall_score",
    )
    return _with_start_point(points, precision_score="1D", recall_score="0D")


def curve_summary(levels: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact `roc_auc`, unweighted `mean_precision` over curve points and standard `average_precision`."""
    return (
        _with_cumulative_counts(levels, by)
        .groupBy(*by)
        .agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr(f"{_ROC_AUC_SQL} AS roc_auc"),
            expr("count(*) AS n_thresholds"),
            expr(f"(1 + sum({_PRECISION_SQL})) / (count(*) + 1) AS mean_precision"),
            expr(
                f"try_divide(sum({_PRECISION_SQL} * positives), sum(positives)) AS average_precision"
            ),
        )
    )


def best_threshold(levels: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the threshold that maximises F1, with its counts. Ties go to the highest threshold."""
    candidates = _with_cumulative_counts(levels, by).selectExpr(
        "*", "n_positive - tp AS fn", "2 * tp / (tp + fp + n_positive) AS f1_score"
    )
    best = candidates.groupBy(*by).agg(
        expr("max(struct(f1_score, threshold, tp, fp, fn)) AS best")
    )
    return best.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1_score"
    )


def approx_roc_curve(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, n_quantiles: int = 1000
) -> DataFrame:
    """Approximate the AUC and the maximum TPR at each FPR from 1% to 99%, in one pass with bounded memory.

    Each class's predictions are replaced by evenly spaced quantiles. The error in either rate is at most
    0.7 / `n_quantiles` at any threshold, and the error in the AUC is at most twice that.
    """
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("value"))
    points = (
        quantile_points(
            scored.filter(is_evaluable()), [*by, "outcome"], "pred", n_quantiles
        )
        .repartition(*by)
        .groupBy(*by, "value")
        .agg(
            expr("sum(weight * outcome) AS positives"),
            expr("sum(weight * (1 - outcome)) AS negatives"),
            expr("sum(n_rows) AS n_rows"),
        )
        .withColumn("tp", F.sum("positives").over(cumulative_window))
        .withColumn(
            "fpr",
            try_divide(
                F.sum("negatives").over(cumulative_window),
                F.sum("negatives").over(group_window),
            ),
        )
    )
    return (
        points.selectExpr("*", "explode(sequence(1, 99)) AS fpr_percent")
        .groupBy(*by, "fpr_percent")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(
                "try_divide(max(if(100 * fpr <= fpr_percent, tp, 0)), max(tp)) AS tpr"
            ),
            expr(f"{_ROC_AUC_SQL} AS roc_auc"),
        )
        .filter("roc_auc IS NOT NULL")
    )


def _with_cumulative_counts(
    levels: DataFrame, by: Sequence[str], **extra_aggs: tuple[str, Column]
) -> DataFrame:
    """Add `tp` and `fp` at each threshold, the totals `n_positive` and `n_negative`, and any extra aggregates."""
    counts = with_preceding_aggregates(
        levels,
        by,
        [desc("threshold")],
        {
            "tp": ("sum", col("positives")),
            "fp": ("sum", col("negatives")),
            **extra_aggs,
        },
        totals={"n_positive": "tp", "n_negative": "fp"},
    )
    return counts.withColumns(
        {"tp": expr("tp + positives"), "fp": expr("fp + negatives")}
    )


def _with_start_point(points: DataFrame, **values: str) -> DataFrame:
    """Prepend a point 0 with the given values to each curve, duplicating point 1 to avoid a second scan."""
    exploded = points.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) AS is_start"
    )
    start_values = {"point_no": "0", "threshold": "NULL", **values}
    return exploded.withColumns(
        {
            name: expr(f"if(is_start, {value}, {name})")
            for name, value in start_values.items()
        }
    ).drop("is_start")
