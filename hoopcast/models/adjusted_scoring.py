"""Offensive and defensive ratings per team and season, adjusted for opponent strength and home advantage.

A team's score in a game is modelled as the season's mean score plus its offensive rating plus its opponent's defensive
rating, with the home advantage added at home and subtracted away. The coefficients are fitted by ridge regression with
a unit L2 penalty, so the solution is unique even for a team with a single game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from hoopcast.functions.games import is_complete
from hoopcast.models.linear_systems import solve
from hoopcast.session import ScratchScope, materialize

_WINNER_VENUE_SIGN = "CASE w_loc WHEN 'H' THEN 1 WHEN 'A' THEN -1 ELSE 0 END"


def adjusted_team_scoring(games: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return `n_games`, `adj_points`, `adj_points_against` and the season's `home_edge` per season and team.

    Adjusted points are those expected against an average opponent at a neutral venue. All complete games between two
    different teams are used. The games are scanned once and aggregated by team pair to build the normal equations.
    The ridge penalty guarantees that every value is within `tolerance` of the exact solution.
    """
    with ScratchScope(games.sparkSession) as scope:
        pairs = materialize(_aggregate_by_pair(games))
        teams = materialize(
            _aggregate_by_team(pairs).withColumn(
                "id", 3 * monotonically_increasing_id()
            )
        )
        seasons = materialize(_aggregate_by_season(teams))
        teams = teams.join(seasons.select("season", "mean", "edge_id"), "season")
        solutions = solve(
            _build_unknowns(teams, seasons),
            _build_off_diagonal_entries(pairs, teams),
            tolerance,
        )

        ratings = (
            teams.join(solutions.selectExpr("id", "solution AS offence"), "id")
            .join(solutions.selectExpr("id - 1 AS id", "solution AS defence"), "id")
            .join(
                solutions.selectExpr("id AS edge_id", "solution AS home_edge"),
                "edge_id",
            )
        )
        points_exprs = (
            "mean + offence AS adj_points",
            "mean + defence AS adj_points_against",
        )
        return scope.keep(
            ratings.selectExpr(
                "season", "team_id", "n_games", *points_exprs, "home_edge"
            )
        )


def _aggregate_by_pair(games: DataFrame) -> DataFrame:
    valid = (
        games.filter(is_complete())
        .filter("w_team_id <> l_team_id")
        .withColumn("venue", expr(_WINNER_VENUE_SIGN))
    )
    return valid.groupBy("season", "w_team_id", "l_team_id").agg(
        expr("count(*) AS n_games"),
        expr("sum(double(w_score)) AS w_points"),
        expr("sum(double(l_score)) AS l_points"),
        expr("sum(venue) AS w_venues"),
        expr("count_if(venue <> 0) AS n_hosted"),
        expr("sum(venue * (double(w_score) - l_score)) AS home_margin"),
    )


def _aggregate_by_team(pairs: DataFrame) -> DataFrame:
    team_rows = pairs.selectExpr(
        "*",
        """stack(2, w_team_id, w_points, l_points, w_venues, l_team_id, l_points, w_points, -w_venues)
           AS (team_id, scored, conceded, venues)""",
    )
    sums = (
        F.sum(name).alias(name)
        for name in (
            "n_games",
            "scored",
            "conceded",
            "venues",
            "n_hosted",
            "home_margin",
        )
    )
    return team_rows.groupBy("season", "team_id").agg(*sums)


def _aggregate_by_season(teams: DataFrame) -> DataFrame:
    """Aggregate team totals by season and assign an ID to each season's home advantage coefficient.

    Each team uses `id` for its offence and `id + 1` for its defence, so the home advantage uses `min(id) + 2`.
    """
    return teams.groupBy("season").agg(
        expr("min(id) + 2 AS edge_id"),
        expr("sum(scored) / sum(n_games) AS mean"),
        expr("sum(n_hosted) AS n_hosted"),
        expr("sum(home_margin) / 2 AS home_margin"),
    )


def _build_unknowns(teams: DataFrame, seasons: DataFrame) -> DataFrame:
    ratings = teams.selectExpr(
        "season AS system",
        "n_games + 1D AS diagonal",
        "stack(2, id, scored - n_games * mean, id + 1, conceded - n_games * mean) AS (id, target)",
    )
    return ratings.union(
        seasons.selectExpr("season", "n_hosted + 1D", "edge_id", "home_margin")
    )


def _build_off_diagonal_entries(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the matrix entries coupling each offence to its opponents' defences, and each rating to home advantage."""
    for side in "wl":
        ids = teams.selectExpr("season", f"team_id AS {side}_team_id", f"id AS {side}")
        pairs = pairs.join(ids, ["season", f"{side}_team_id"])
    pair_entries = pairs.selectExpr(
        "stack(2, w, l + 1, l, w + 1) AS (first, second)", "double(n_games) AS value"
    )
    return pair_entries.union(
        teams.selectExpr(
            "stack(2, id, edge_id, double(venues), id + 1, edge_id, double(-venues))"
        )
    )
