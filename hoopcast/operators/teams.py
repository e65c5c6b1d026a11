"""Teams and their win-loss records. Every input row is counted, so deduplicate the games first if needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from hoopcast.functions.games import (
    SHOT_STATS,
    is_complete,
    record_label,
    score_margin,
    shooting_percentages,
)
from hoopcast.operators.ordering import with_row_index, with_slices

TOP_TEAMS = 20


def appearances(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per non-null `team_id`, with a `won` flag, in a single scan."""
    team_games = games.selectExpr(
        "*", "stack(2, w_team_id, true, l_team_id, false) AS (team_id, won)"
    )
    return team_games.filter("team_id IS NOT NULL")


def distinct_teams(games: DataFrame) -> DataFrame:
    """Return the `team_id` of every team that won or lost a game."""
    return appearances(games).select("team_id").distinct()


def with_team_index(teams: DataFrame) -> DataFrame:
    """Add `team_no`, a zero-based index in ID order, to a DataFrame of distinct teams."""
    return with_row_index(with_slices(teams, "team_id"), [], ["team_id"], "team_no")


def with_team_names(df: DataFrame, team_names: DataFrame) -> DataFrame:
    """Left join `team_name` on `team_id`; unmatched teams get null."""
    return df.join(team_names.select("team_id", "team_name"), "team_id", "left")


def win_loss_counts(games: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count `wins` and `losses` per team. A team that plays itself gets one of each."""
    return (
        appearances(games)
        .groupBy(*group_cols, "team_id")
        .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
    )


def with_win_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("win_pct", expr("wins / (wins + losses)"))


def team_records(games: DataFrame) -> DataFrame:
    """Compute wins, losses, game count, win percentage and record label per team."""
    return records_from_counts(win_loss_counts(games))


def records_from_counts(counts: DataFrame) -> DataFrame:
    """Compute `team_records` from pre-aggregated `wins` and `losses`."""
    totals = counts.withColumn("n_games", expr("wins + losses"))
    return with_win_pct(totals).withColumn(
        "record_label", record_label("wins", "losses")
    )


def top_teams(games: DataFrame, k: int = TOP_TEAMS) -> DataFrame:
    """Return the records of the top `k` teams by games played, ranked in `place`. Ties go to the lower ID."""
    return top_teams_from_records(team_records(games), k)


def top_teams_from_records(records: DataFrame, k: int = TOP_TEAMS) -> DataFrame:
    """Compute `top_teams` from pre-aggregated team records."""
    order_cols = [desc("n_games"), "team_id"]
    top_records = records.orderBy(*order_cols).limit(k)
    return top_records.withColumn(
        "place", row_number().over(Window.orderBy(*order_cols))
    )


def team_season_profiles(games: DataFrame) -> DataFrame:
    """Compute each team's record, mean points for and against, and shooting per season, across wins and losses."""
    team_games = appearances(
        games.filter("season IS NOT NULL").withColumns(shooting_percentages())
    )
    return team_games.groupBy("season", "team_id").agg(
        expr("count(*) AS n_games"),
        expr("count_if(won) AS wins"),
        expr("avg(if(won, w_score, l_score)) AS mean_points"),
        expr("avg(if(won, l_score, w_score)) AS mean_points_against"),
        *(
            expr(f"avg(if(won, w_{shot}_pct, l_{shot}_pct)) AS mean_{shot}_pct")
            for shot in SHOT_STATS
        ),
    )


def to_canonical_matchups(games: DataFrame) -> DataFrame:
    """Return games between two different teams in submission order: `team1` is the lower ID, `team2` the higher."""
    return games.filter("w_team_id <> l_team_id").selectExpr(
        "*",
        "least(w_team_id, l_team_id) AS team1",
        "greatest(w_team_id, l_team_id) AS team2",
        "w_team_id < l_team_id AS team1_won",
    )


def pair_results(games: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count `n_games` and `team1_wins` per matchup."""
    return (
        to_canonical_matchups(games)
        .groupBy(*group_cols, "team1", "team2")
        .agg(expr("count(*) AS n_games"), expr("count_if(team1_won) AS team1_wins"))
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Aggregate complete games into head-to-head records, from the perspective of the lower team ID."""
    matchups = to_canonical_matchups(games.filter(is_complete())).withColumn(
        "margin", score_margin()
    )
    return matchups.groupBy("team1", "team2").agg(
        expr("count(*) AS n_games"),
        expr("count_if(team1_won) AS team1_wins"),
        expr("avg(if(team1_won, margin, -margin)) AS mean_margin"),
        expr("min(season) AS first_season"),
        expr("max(season) AS last_season"),
    )
