"""Feature drift between each season and the earlier seasons that its model would be trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from hoopcast.operators.ordering import (
    with_row_index,
    with_preceding_aggregates,
    with_slices,
)
from hoopcast.operators.profile import (
    COUNT_FEATURES,
    DERIVED_FEATURES,
    with_game_features,
)
from hoopcast.session import materialize

_GROUP_KEYS = ["season_no", "feature"]


def feature_drift(
    games: DataFrame, features: Sequence[str] = (*DERIVED_FEATURES, *COUNT_FEATURES)
) -> DataFrame:
    """Compare each season after the first with all earlier seasons, returning counts, means and `drift` per feature.

    The drift is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between the two empirical CDFs.
    It is null if either sample has no non-null values. The games are scanned once and aggregated into value counts.
    """
    stack_args = ", ".join(
        f"{index}, double(`{name}`)" for index, name in enumerate(features)
    )
    unpivoted = with_game_features(games.filter("season IS NOT NULL")).selectExpr(
        "season", f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    counts = materialize(unpivoted.groupBy("season", "feature", "value").count())
    seasons = with_row_index(
        with_slices(counts.select("season").distinct(), "season"),
        [],
        ["season"],
        "season_no",
    )
    indexed_counts = counts.join(seasons, "season")
    return (
        _compute_means(indexed_counts)
        .join(
            _compute_ks_distances(
                indexed_counts.filter("value IS NOT NULL"), seasons.count()
            ),
            _GROUP_KEYS,
            "left",
        )
        .withColumn("feature", lit(list(features))[col("feature")])
        .select(
            "season",
            "feature",
            "n_values",
            "n_missing",
            "n_earlier",
            "mean_value",
            "earlier_mean",
            "drift",
        )
    )


def _compute_means(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("season", *_GROUP_KEYS).agg(
        expr("sum(nvl2(value, count, 0)) AS n_values"),
        expr("sum(nvl2(value, 0, count)) AS n_missing"),
        expr("sum(value * count) AS total"),
    )
    prior_window = (
        Window.partitionBy("feature")
        .orderBy("season_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_earlier = F.sum("n_values").over(prior_window)
    stat_columns = {
        "n_earlier": n_earlier,
        "mean_value": try_divide("total", "n_values"),
        "earlier_mean": try_divide(F.sum("total").over(prior_window), n_earlier),
    }
    return totals.withColumns(stat_columns).filter("season_no > 0")


def _compute_ks_distances(counts: DataFrame, n_seasons: int) -> DataFrame:
    """Compute KS distances by forward-filling each value's running count across seasons, then summing in value order."""
    window_sql = "OVER (PARTITION BY feature, value ORDER BY season_no)"
    spans = counts.selectExpr(
        "*",
        f"sum(count) {window_sql} AS to_date",
        f"lead(season_no, 1, {n_seasons}) {window_sql} AS next_no",
    )
    filled = spans.withColumn(
        "later_no", expr("explode(sequence(season_no, next_no - 1))")
    ).selectExpr(
        "later_no AS season_no",
        "feature",
        "value",
        "if(later_no = season_no, count, 0) AS own",
        "to_date",
    )
    sums = {
        "own_below": ("sum", col("own")),
        "earlier_below": ("sum", expr("to_date - own")),
    }
    totals = {"n_own": "own_below", "n_before": "earlier_below"}
    cdf_diff_sql = "try_divide(own_below + own, n_own) - try_divide(earlier_below + to_date - own, n_before)"
    cumulative = with_preceding_aggregates(
        with_slices(filled, "value"), _GROUP_KEYS, ["value"], sums, totals
    )
    return cumulative.groupBy(*_GROUP_KEYS).agg(
        expr(f"max(abs({cdf_diff_sql})) AS drift")
    )
