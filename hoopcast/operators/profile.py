"""Data profiling for games: derived features, score distributions, correlations and season trends.

All rows are counted, including duplicates and corrections. Each statistic skips only nulls in its own inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from hoopcast.functions.games import (
    SHOT_STATS,
    SIDES,
    score_margin,
    shooting_percentages,
)
from hoopcast.operators.correlation import pairwise_correlations
from hoopcast.operators.distributions import histogram, sketch_merge_salt
from hoopcast.operators.ordering import with_preceding_aggregates, with_slices
from hoopcast.operators.teams import to_canonical_matchups
from hoopcast.session import materialize

SCORE_BINS = 30
SCORE_MEASURES = ("w_score", "l_score", "margin")
SCORE_PERCENTILES = (5, 25, 50, 75, 95)

DERIVED_FEATURES = (
    "margin",
    *(f"{side}_{shot}_pct" for shot in SHOT_STATS for side in SIDES),
)
COUNT_FEATURES = tuple(
    f"{side}_{stat}"
    for stat in ("or", "dr", "ast", "to", "stl", "blk")
    for side in SIDES
)
TREND_COLUMNS = ("season", "w_score", "l_score", "w_fgm", "w_fga", "w_fgm3", "w_fga3")


def with_game_features(games: DataFrame) -> DataFrame:
    """Add `margin` and the three shooting percentages for both teams."""
    return games.withColumns({"margin": score_margin(), **shooting_percentages()})


def season_trends(games: DataFrame) -> DataFrame:
    """Average the scores, margin and winners' per-game shooting percentages by season. Supports streaming input."""
    agg_exprs = (expr.alias(name) for name, expr in trend_aggregates().items())
    return games.filter("season IS NOT NULL").groupBy("season").agg(*agg_exprs)


def trend_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for `season_trends`, keyed by output column."""
    return {
        "n_games": count("*"),
        "mean_margin": avg(score_margin()),
        "mean_w_score": avg("w_score"),
        "mean_l_score": avg("l_score"),
        **{
            f"mean_{name}": avg(shooting_percentages()[name])
            for name in ("w_fg_pct", "w_fg3_pct")
        },
    }


def score_distributions(
    games: DataFrame, bins: int = SCORE_BINS, copies: str | None = None
) -> DataFrame:
    """Compute histograms and means of winning scores, losing scores and margins, each binned over its own range.

    Scores have low cardinality, so a single scan computes value counts and later steps use only those.
    `copies` optionally names a weight column holding the number of games each row represents.
    """
    values = _unpivot_scores(
        games.withColumn("copies", col(copies) if copies else lit(1)), ["copies"]
    )
    counts = materialize(
        values.groupBy("measure_name", "value").agg(F.sum("copies").alias("count"))
    )
    means = counts.groupBy("measure_name").agg(
        F.expr("sum(double(value) * count) / sum(count) AS mean_value")
    )
    bin_counts = histogram(counts, ["measure_name"], "value", bins, weight=col("count"))
    return bin_counts.withColumnRenamed("n_rows", "n_games").join(means, "measure_name")


def score_quantiles(
    games: DataFrame, percentiles: Sequence[int] = SCORE_PERCENTILES
) -> DataFrame:
    """Compute score quantiles per season and measure: the smallest value with `pct` percent of games at or below it.

    Scores have low cardinality, so exact value counts are both smaller and faster than a quantile sketch.
    """
    keys = ["season", "measure_name"]
    counts = (
        _unpivot_scores(games.filter("season IS NOT NULL"), ["season"])
        .groupBy(*keys, "value")
        .count()
    )
    cumulative_counts = with_preceding_aggregates(
        with_slices(counts, "value"),
        keys,
        ["value"],
        {"n_below": ("sum", col("count"))},
        totals={"n_games": "n_below"},
    )
    return (
        cumulative_counts.withColumn("pct", explode(lit(list(percentiles))))
        .filter(
            "100 * n_below < greatest(pct * n_games, 1) AND pct * n_games <= 100 * (n_below + count)"
        )
        .selectExpr(*keys, "pct", "n_games", "value AS quantile_value")
    )


def approx_matchup_coverage(games: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct matchups per season (`n_pairs`) and cumulatively (`n_pairs_to_date`).

    A theta sketch keeps the 2 ** `sketch_bits` smallest hashes. It is exact below that cardinality and has a standard
    error of 0.8% above it at the default size. Row order and duplicates do not affect the estimate.
    """
    partial_sketches = (
        to_canonical_matchups(games.filter("season IS NOT NULL"))
        .select(
            "season", xxhash64("team1", "team2").alias("pairing"), sketch_merge_salt()
        )
        .groupBy("season", "branch")
        .agg(
            count("*").alias("n_games"),
            theta_sketch_agg("pairing", sketch_bits).alias("sketch"),
        )
    )
    season_sketches = partial_sketches.groupBy("season").agg(
        F.sum("n_games").alias("n_games"),
        theta_union_agg("sketch", sketch_bits).alias("sketch"),
    )
    cumulative_sketch = theta_union_agg("sketch", sketch_bits).over(
        Window.orderBy("season")
    )  # One row per season.
    return season_sketches.select(
        "season",
        "n_games",
        theta_sketch_estimate("sketch").alias("n_pairs"),
        theta_sketch_estimate(cumulative_sketch).alias("n_pairs_to_date"),
    )


def correlation_matrix(games: DataFrame) -> DataFrame:
    """Correlate the margin, six shooting percentages and twelve box score counts, with one row per matrix cell."""
    correlations = pairwise_correlations(
        with_game_features(games), (*DERIVED_FEATURES, *COUNT_FEATURES)
    )
    return correlations.withColumnRenamed("n_rows", "n_games")


def margin_correlations(games: DataFrame) -> DataFrame:
    """Rank the other 18 features by signed correlation with the margin, descending with nulls last."""
    margin_df = correlation_matrix(games).filter(
        "feature_a = 'margin' AND feature_b <> 'margin'"
    )
    # The global window has only one row per feature. Round off floating-point error, then break ties by name.
    rank = row_number().over(
        Window.orderBy(F.round("correlation", 12).desc_nulls_last(), "feature_b")
    )
    return margin_df.select(
        col("feature_b").alias("feature"), rank.alias("place"), "n_games", "correlation"
    )


def _unpivot_scores(games: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    measures = games.withColumn("margin", score_margin())
    return measures.unpivot(
        list(id_cols), list(SCORE_MEASURES), "measure_name", "value"
    ).filter("value IS NOT NULL")
