"""Queries that generate matchups, write submissions, and validate and score external entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoopcast.functions.matchups import FORECAST_SEASON, matchup_id
from hoopcast.models.model import DEFAULT_EMBEDDING_DIM, LINEAR_MODELS, NEURAL_NETWORK
from hoopcast.operators import embeddings, entries, matchups
from hoopcast.operators.examples import with_neutral_margin
from hoopcast.operators.teams import distinct_teams
from hoopcast.plans import predict
from hoopcast.queries.sql_parts import (
    APPEARANCES_CTE,
    PAIRS_CTE,
    PLAYING_TEAMS_CTE,
    parsed_ids_cte,
    predictions,
)
from hoopcast.session import scratch_folder
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.tables import read_table


def all_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of known teams with its matchup ID."""
    pairs = matchups.all_matchups(distinct_teams(read_table(spark, data_dir, "games")))
    return pairs.withColumn("matchup_id", matchup_id(FORECAST_SEASON))


ALL_MATCHUPS_SQL = (
    f"WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE} SELECT team1, team2, matchup_id FROM pairs"
)


def matchup_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's matchup ID into its season, teams and validation status."""
    return matchups.with_matchup_teams(_read_distinct_requests(spark, data_dir)).drop(
        "matchup_id"
    )


MATCHUP_TEAMS_SQL = f"""
WITH {parsed_ids_cte("matchup_requests")}
SELECT DISTINCT request_id, season, team1, team2,
       CASE sign(team2 - team1) WHEN 1 THEN 'valid' WHEN -1 THEN 'reversed' WHEN 0 THEN 'same_team' ELSE 'malformed' END
           AS id_status
FROM parsed"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neural network's feature vector for each valid request."""
    valid_requests = with_neutral_margin(
        matchups.valid_matchups(_read_distinct_requests(spark, data_dir))
    )
    team_embeddings = read_table(spark, data_dir, "team_embeddings").filter(
        col("model_name") == NEURAL_NETWORK
    )
    features = embeddings.assemble_features(
        valid_requests, team_embeddings, DEFAULT_EMBEDDING_DIM
    )
    return features.select(
        "request_id", "team1", "team2", "team1_known", "team2_known", "features"
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {parsed_ids_cte("matchup_requests")},
vectors AS (SELECT team_id, embedding::DOUBLE[] AS vector FROM team_embeddings WHERE model_name = 'neural_network')
SELECT DISTINCT request_id, team1, team2, a.vector IS NOT NULL AS team1_known, b.vector IS NOT NULL AS team2_known,
       list_resize(coalesce(a.vector, []), 16, 0) || list_resize(coalesce(b.vector, []), 17, 0) AS features
FROM valid_rows LEFT JOIN vectors a ON a.team_id = team1 LEFT JOIN vectors b ON b.team_id = team2"""


def predict_matchups_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved neural network's submission for every pair of teams."""
    teams = distinct_teams(read_table(spark, data_dir, "games"))
    models = read_models(spark, data_dir, [NEURAL_NETWORK])
    return predict.predict_all_matchups(
        teams, models, scratch_folder(spark, "submissions")
    ).drop("model_name")


PREDICT_MATCHUPS_NEURAL_SQL = f"""
WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE}, {predictions("pairs", "m.model_name = 'neural_network'")}
SELECT matchup_id, pred FROM predictions"""


def predict_matchups_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved linear model's submission for every pair of teams."""
    teams = distinct_teams(read_table(spark, data_dir, "games"))
    models = read_models(spark, data_dir, LINEAR_MODELS)
    return predict.predict_all_matchups(
        teams, models, scratch_folder(spark, "submissions")
    )


PREDICT_MATCHUPS_LINEAR_SQL = f"""
WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE}, {predictions("pairs", "m.model_name <> 'neural_network'")}
SELECT model_name, matchup_id, pred FROM predictions"""


def blend_current_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the saved models into a submission for the latest season's teams and report each prediction range."""
    games = read_table(spark, data_dir, "games")
    teams = distinct_teams(
        games.filter(col("season") == games.select(F.max("season")).scalar())
    )
    return predict.blend_models(
        teams, read_models(spark, data_dir), scratch_folder(spark, "blend")
    )


BLEND_CURRENT_MATCHUPS_SQL = f"""
WITH {APPEARANCES_CTE},
playing AS (SELECT DISTINCT team_id FROM appearances WHERE season = (SELECT max(season) FROM games)),
{PAIRS_CTE}, {predictions("pairs")}
SELECT matchup_id, avg(predictions.pred) AS pred, min(predictions.pred) AS min_pred, max(predictions.pred) AS max_pred
FROM predictions GROUP BY matchup_id"""


def fill_submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model's submission for the requested matchups only."""
    requests = read_table(spark, data_dir, "matchup_requests")
    return predict.fill_template(
        requests, read_models(spark, data_dir), scratch_folder(spark, "template")
    )


FILL_SUBMISSION_TEMPLATE_SQL = f"""
WITH {parsed_ids_cte("(SELECT DISTINCT matchup_id FROM matchup_requests)")}, {predictions("valid_rows")}
SELECT model_name, matchup_id, pred FROM predictions"""


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest forecast for each matchup as one submission per season."""
    submission_rows = read_table(spark, data_dir, "submission_rows")
    return predict.publish_latest_forecasts(
        submission_rows, scratch_folder(spark, "submissions")
    )


WRITE_SUBMISSION_SQL = f"""
WITH {parsed_ids_cte("submission_rows")}
SELECT matchup_id, season, pred FROM valid_rows WHERE pred BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY matchup_id ORDER BY submitted_at DESC, pred DESC) = 1"""


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entry's invalid IDs, invalid probabilities, duplicates and missing matchups."""
    return entries.validate_entries(read_table(spark, data_dir, "submission_rows"))


VALIDATE_SUBMISSIONS_SQL = f"""
WITH {parsed_ids_cte("submission_rows")},
named AS (SELECT entry_id, season, unnest([team1, team2]) AS team_id FROM valid_rows),
fields AS (SELECT entry_id, count(DISTINCT team_id) AS n_teams FROM named GROUP BY entry_id, season),
expected AS (SELECT entry_id, sum(n_teams * (n_teams - 1) // 2)::BIGINT AS n_pairs FROM fields GROUP BY entry_id)
SELECT entry_id, count(*) AS n_rows, count(*) - count(*) FILTER (team1 < team2) AS n_bad_ids,
       count(*) - count(*) FILTER (pred BETWEEN 0 AND 1) AS n_bad_preds,
       count(*) FILTER (team1 < team2) - count(DISTINCT matchup_id) FILTER (team1 < team2) AS n_repeats,
       coalesce(min(n_pairs), 0) - count(DISTINCT matchup_id) FILTER (team1 < team2) AS n_missing,
       n_bad_ids + n_bad_preds + n_repeats + n_missing = 0 AS accepted
FROM parsed LEFT JOIN expected USING (entry_id) GROUP BY entry_id"""


def grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries by their Brier score on completed games."""
    return entries.score_entries(
        read_table(spark, data_dir, "submission_rows"),
        read_table(spark, data_dir, "games"),
    )


GRADE_SUBMISSIONS_SQL = f"""
WITH {parsed_ids_cte("submission_rows")},
forecasts AS (
    SELECT * FROM valid_rows WHERE pred BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY entry_id, matchup_id ORDER BY submitted_at DESC, pred DESC) = 1
),
grades AS (
    SELECT entry_id, count(DISTINCT matchup_id) AS n_forecasts, count(game_id) AS n_games,
           avg(pow(pred - (w_team_id = team1)::INT, 2)) AS brier
    FROM forecasts f LEFT JOIN games g
      ON f.season = g.season AND team1 = least(w_team_id, l_team_id) AND team2 = greatest(w_team_id, l_team_id)
    GROUP BY entry_id
)
SELECT *, if(brier IS NULL, NULL, rank() OVER (ORDER BY round(brier, 9) NULLS LAST)) AS place FROM grades"""


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "matchup_requests")
        .select("request_id", "matchup_id")
        .distinct()
    )
