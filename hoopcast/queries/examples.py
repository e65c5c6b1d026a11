"""Queries for training examples and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators import examples, random_split, season_split
from hoopcast.operators.teams import with_team_names
from hoopcast.plans import prepare
from hoopcast.queries.sql_parts import COMPLETE_GAMES_CTE, EXAMPLES_CTE
from hoopcast.session import scratch_folder
from hoopcast.sources.tables import read_table


def mirror_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two labelled examples per game, one from each team's perspective."""
    return examples.mirror_games(_read_games(spark, data_dir))


MIRROR_GAMES_SQL = f"WITH {EXAMPLES_CTE} SELECT game_id, season, team1, team2, margin, outcome FROM mirrored"


def season_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training season range and the validation season, with their game counts."""
    return season_split.season_range(_read_games(spark, data_dir))


SEASON_RANGE_SQL = f"""
WITH {COMPLETE_GAMES_CTE}
SELECT min(season) FILTER (trains) AS first_train_season, max(season) FILTER (trains) AS last_train_season,
       max(season) AS val_season, count(DISTINCT season) FILTER (trains) AS n_train_seasons,
       count(*) FILTER (trains) AS n_train_games, count(*) FILTER (NOT trains) AS n_val_games
FROM complete_games"""


def standardize_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each margin's exact z-score and the truncated z-score used as model input."""
    return season_split.standardized_margins(_read_games(spark, data_dir))


STANDARDIZE_MARGIN_SQL = f"""
WITH {EXAMPLES_CTE}
SELECT split_name, margin, count(*) AS n_examples, scaled, score_diff AS truncated FROM examples GROUP BY ALL"""


def team_id_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's upper bound on team IDs and the number of validation games with out-of-range IDs."""
    return season_split.team_id_bound(_read_games(spark, data_dir))


TEAM_ID_BOUND_SQL = f"""
WITH {EXAMPLES_CTE},
bound AS (SELECT max(team1) + 1 AS num_teams, count(DISTINCT team1) AS n_train_teams FROM mirrored WHERE trains)
SELECT *, (SELECT count(*) FROM complete_games WHERE NOT trains AND (w_team_id >= num_teams OR l_team_id >= num_teams))
          AS n_val_games_outside
FROM bound"""


def unseen_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that appear in the validation season but not in the training set."""
    unseen = with_team_names(
        season_split.unseen_teams(_read_games(spark, data_dir)),
        read_table(spark, data_dir, "teams"),
    )
    return unseen.select("team_id", "team_name", "n_val_games", "above_bound")


UNSEEN_TEAMS_SQL = f"""
WITH {EXAMPLES_CTE},
trained AS (SELECT team1 AS team_id FROM mirrored WHERE trains),
validated AS (SELECT unnest(list_distinct([w_team_id, l_team_id])) AS team_id FROM complete_games WHERE NOT trains)
SELECT team_id, team_name, count(*) AS n_val_games,
       coalesce(team_id > (SELECT max(team_id) FROM trained), true) AS above_bound
FROM validated ANTI JOIN trained USING (team_id) LEFT JOIN teams USING (team_id) GROUP BY team_id, team_name"""


def prepare_season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set that holds out the latest season, and return its examples."""
    training_set = prepare.prepare_season_split(
        spark, _read_games(spark, data_dir), scratch_folder(spark, "season-split")
    )
    return training_set.examples.select(
        "game_id", "season", *examples.FEATURE_COLUMNS, "split_name"
    )


PREPARE_SEASON_SPLIT_SQL = f"""
WITH {EXAMPLES_CTE} SELECT game_id, season, team1, team2, score_diff, outcome, split_name FROM examples"""


def prepare_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set with a random 20% holdout stratified by outcome, and return its examples."""
    training_set = prepare.prepare_random_split(
        spark, _read_games(spark, data_dir), scratch_folder(spark, "random-split")
    )
    return training_set.examples.drop("season")


def split_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with a random 20% of games held out, keeping each game's examples in the same split."""
    return random_split.split_by_game(mirror_games(spark, data_dir)).drop("season")


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")
