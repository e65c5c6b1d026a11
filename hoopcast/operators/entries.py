"""Validation and scoring of submitted forecasts: rows of `entry_id`, `matchup_id`, `pred` and `submitted_at`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hoopcast.functions.probabilities import has_valid_probability
from hoopcast.operators.matchups import valid_matchups, with_matchup_teams
from hoopcast.operators.ordering import with_preceding_aggregates, with_slices
from hoopcast.operators.pruning import build_range_filter
from hoopcast.operators.repeats import deduplicate_by_max
from hoopcast.operators.teams import pair_results
from hoopcast.session import map_concurrently, materialize

MATCHUP_KEYS = ("season", "team1", "team2")

# Scores that are equal when rounded to this many decimals share a rank.
RANK_DECIMALS = 9


def latest_forecasts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid `pred` per matchup and `by` group. Ties go to the highest `pred`."""
    valid = valid_matchups(df.filter(has_valid_probability())).select(
        *by, *MATCHUP_KEYS, "submitted_at", "pred"
    )
    return deduplicate_by_max(
        valid, [*by, *MATCHUP_KEYS], ["submitted_at", "pred"]
    ).drop("submitted_at")


def validate_entries(df: DataFrame) -> DataFrame:
    """Count each entry's invalid IDs, invalid probabilities, duplicate matchups and missing pairs.

    An entry must cover every pair of the teams it references in a season. The number of missing pairs is derived from
    team and matchup counts, rolled up from a single scan, without enumerating the pairs.
    """
    checked = with_matchup_teams(df).withColumn(
        "has_probability", has_valid_probability()
    )
    matchups = checked.groupBy(
        "entry_id",
        *(
            expr(f"if(id_status = 'valid', {name}, NULL)").alias(name)
            for name in MATCHUP_KEYS
        ),
    ).agg(
        expr("count(*) AS n_rows"),
        expr("count(*) - count_if(has_probability) AS n_bad_preds"),
    )
    # Assign a matchup's counts to team1 to avoid double counting; team2 is only needed for the team count.
    unpivoted = matchups.selectExpr(
        "entry_id",
        "season",
        """stack(2, team1, n_rows, n_bad_preds, if(season IS NULL, 0L, 1L), team2, 0L, 0L, 0L)
           AS (team_id, n_rows, n_bad_preds, n_matchups)""",
    )
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in ("n_rows", "n_bad_preds", "n_matchups")
    ]
    team_counts = unpivoted.groupBy("entry_id", "season", "team_id").agg(*sums)
    season_counts = team_counts.groupBy("entry_id", "season").agg(
        *sums, expr("count(team_id) AS n_teams")
    )
    entry_counts = season_counts.groupBy("entry_id").agg(
        *sums,
        expr("sum(if(season IS NULL, n_rows, 0)) AS n_bad_ids"),
        expr("sum(n_teams * (n_teams - 1) DIV 2) AS n_pairs"),
    )
    violation_counts = entry_counts.selectExpr(
        "entry_id",
        "n_rows",
        "n_bad_ids",
        "n_bad_preds",
        "n_rows - n_bad_ids - n_matchups AS n_repeats",
        "n_pairs - n_matchups AS n_missing",
    )
    return violation_counts.withColumn(
        "accepted", expr("n_bad_ids + n_bad_preds + n_repeats + n_missing = 0")
    )


def entry_errors(
    forecasts: DataFrame, games: DataFrame, keep_unplayed: bool = True
) -> DataFrame:
    """Compute each entry's `n_forecasts`, number of matched games (`n_games`) and total `squared_errors`.

    Games are pre-aggregated to wins and losses per matchup, so each forecast joins to at most one row.
    If `keep_unplayed` is false, range filters on season and team prune the forecast scan when there are few games.
    """
    results = materialize(pair_results(games, ["season"]))
    if not keep_unplayed:
        filters = map_concurrently(
            games.sparkSession,
            lambda name: build_range_filter(results, name),
            ("season", "team1"),
        )
        forecasts = forecasts.filter(filters[0] & filters[1])
    joined = forecasts.join(
        results, list(MATCHUP_KEYS), "left" if keep_unplayed else "inner"
    )
    return joined.groupBy("entry_id").agg(
        expr("count(*) AS n_forecasts"),
        expr("zeroifnull(sum(n_games)) AS n_games"),
        expr(
            "sum(team1_wins * (1 - pred) * (1 - pred) + (n_games - team1_wins) * pred * pred) AS squared_errors"
        ),
    )


def score_entries(df: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each entry's Brier score and rank (`place`) over played games; both are null if it forecast none."""
    errors = entry_errors(latest_forecasts(df, ["entry_id"]), games)
    scores = materialize(
        errors.selectExpr(
            "entry_id",
            "n_forecasts",
            "n_games",
            "try_divide(squared_errors, n_games) AS brier",
        )
    ).withColumn("level", F.round("brier", RANK_DECIMALS))
    score_counts = with_slices(
        scores.filter("level IS NOT NULL").groupBy("level").count(), "level"
    )
    ranks = with_preceding_aggregates(
        score_counts, [], ["level"], {"n_better": ("sum", col("count"))}
    )
    return scores.join(
        ranks.selectExpr("level", "n_better + 1 AS place"), "level", "left"
    ).drop("level")
