"""Batch scoring and diagnostic queries for saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models import audits
from hoopcast.models.model import (
    LINEAR_MODELS,
    MODEL_NAMES,
    NEURAL_NETWORK,
    WinProbabilityModel,
    score_long,
)
from hoopcast.operators.embeddings import nearest_teams, project_embeddings
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.operators.teams import distinct_teams, with_team_names
from hoopcast.plans.evaluate import evaluate_models, summary_metrics
from hoopcast.queries.sql_parts import (
    EXAMPLES_CTE,
    PAIRS_CTE,
    PLAYING_TEAMS_CTE,
    predictions,
)
from hoopcast.session import scratch_folder
from hoopcast.sources import saved_models
from hoopcast.sources.tables import read_table


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model to its own directory, reload it and return all reloaded weights."""
    models_dir = scratch_folder(spark, "models")
    saved_models.save_models(saved_models.read_models(spark, data_dir), models_dir)
    return saved_models.weights_to_dataframe(
        [saved_models.load_model(spark, models_dir, name) for name in MODEL_NAMES]
    )


SAVE_MODEL_SQL = """
WITH tensors AS (
    SELECT model_name, 'embedding' AS tensor, team_id, embedding AS weights FROM team_embeddings
    UNION ALL
    SELECT model_name, tensor, -1, weights
    FROM (
        UNPIVOT (SELECT * EXCLUDE (metadata_json) REPLACE ([out_bias] AS out_bias) FROM saved_models)
        ON COLUMNS(* EXCLUDE (model_name)) INTO NAME tensor VALUE weights
    )
)
SELECT model_name, tensor, team_id, (generate_subscripts(weights, 1) - 1)::INT AS pos, unnest(weights) AS weight
FROM tensors"""


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metadata with defaults applied, reporting type mismatches and teams without embeddings."""
    return audits.model_inventory(
        saved_models.read_models(spark, data_dir), _read_distinct_teams(spark, data_dir)
    )


LOAD_MODEL_SQL = f"""
WITH {PLAYING_TEAMS_CTE}
SELECT model_name,
       if(metadata_json IS NULL, (SELECT max(team_id) + 1 FROM playing), (metadata_json ->> 'num_teams')::BIGINT)
           AS num_teams,
       coalesce((metadata_json ->> 'embedding_dim')::INT, 16) AS embedding_dim,
       metadata_json ->> 'model_type' AS model_type, coalesce(model_type <> model_name, false) AS type_mismatch,
       (SELECT count(*) FROM team_embeddings e WHERE e.model_name = m.model_name) AS n_embeddings,
       (SELECT count(*) FROM playing
        WHERE team_id NOT IN (SELECT team_id FROM team_embeddings e WHERE e.model_name = m.model_name))
           AS n_unknown_teams
FROM saved_models m"""


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical examples with both linear models."""
    return _score_history(
        spark, data_dir, saved_models.read_models(spark, data_dir, LINEAR_MODELS)
    )


SCORE_LINEAR_SQL = f"""
WITH {EXAMPLES_CTE}, {predictions("examples", "m.model_name <> 'neural_network'")}
SELECT model_name, game_id, team1, team2, outcome, pred FROM predictions"""


def score_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical examples with the neural network."""
    models = saved_models.read_models(spark, data_dir, [NEURAL_NETWORK])
    return _score_history(spark, data_dir, models).drop("model_name")


SCORE_NEURAL_NET_SQL = f"""
WITH {EXAMPLES_CTE}, {predictions("examples", "m.model_name = 'neural_network'")}
SELECT game_id, team1, team2, outcome, pred FROM predictions"""


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's diagnostics on the held-out season and return the summary metrics."""
    games_df = _read_games(spark, data_dir)
    models = saved_models.read_models(spark, data_dir)
    return summary_metrics(
        evaluate_models(games_df, models, scratch_folder(spark, "evaluation"))
    )


def margin_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage from the margin feature inflates each model's validation performance."""
    return audits.margin_leakage_report(
        _read_games(spark, data_dir), saved_models.read_models(spark, data_dir)
    )


MARGIN_LEAK_REPORT_SQL = f"""
WITH {EXAMPLES_CTE},
variants AS (
    SELECT team1, team2, outcome, unnest(['scaled', 'truncated', 'none']) AS margin_mode,
           unnest([scaled, examples.score_diff, 0]) AS score_diff
    FROM examples WHERE NOT trains
), {predictions("variants")}
SELECT model_name, margin_mode, count(*) AS n_examples, avg(pow(pred - outcome, 2)) AS brier,
       avg(((pred >= 0.5)::INT = outcome)::INT) AS accuracy
FROM predictions GROUP BY model_name, margin_mode"""


def team_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual wins by model, season and team to identify overrated and underrated teams."""
    return audits.team_prediction_errors(
        _read_games(spark, data_dir), saved_models.read_models(spark, data_dir)
    )


TEAM_PREDICTION_ERRORS_SQL = f"""
WITH {EXAMPLES_CTE}, neutral AS (SELECT *, 0 AS score_diff FROM mirrored), {predictions("neutral")}
SELECT model_name, season, team1 AS team_id, count(*) AS n_examples, sum(outcome)::BIGINT AS wins,
       sum(pred) AS expected_wins, avg(pow(pred - outcome, 2)) AS brier
FROM predictions GROUP BY model_name, season, team1"""


def matchup_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's prediction asymmetry when the teams in a matchup are swapped."""
    return audits.matchup_symmetry(
        _read_distinct_teams(spark, data_dir), saved_models.read_models(spark, data_dir)
    )


MATCHUP_SYMMETRY_SQL = f"""
WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE},
both_orders AS (SELECT * FROM pairs UNION ALL SELECT team2, team1, matchup_id, 0 FROM pairs),
{predictions("both_orders")},
gaps AS (
    SELECT model_name, abs(sum(pred) - 1) AS gap, min(pred) > 0.5 OR max(pred) < 0.5 AS contradicts
    FROM predictions GROUP BY model_name, matchup_id
)
SELECT model_name, count(*) AS n_pairs, avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (contradicts) AS n_contradictions
FROM gaps GROUP BY model_name"""


def team_power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by mean win probability against all other teams, for each model."""
    return audits.team_power_ranking(
        _read_distinct_teams(spark, data_dir), saved_models.read_models(spark, data_dir)
    )


TEAM_POWER_RANKING_SQL = f"""
WITH {PLAYING_TEAMS_CTE}, {PAIRS_CTE}, {predictions("pairs")},
chances AS (SELECT model_name, unnest([team1, team2]) AS team_id, unnest([pred, 1 - pred]) AS chance FROM predictions)
SELECT model_name, team_id, avg(chance) AS mean_chance,
       row_number() OVER (PARTITION BY model_name ORDER BY round(avg(chance), 9) DESC, team_id) AS place
FROM chances GROUP BY model_name, team_id"""


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each model's team embeddings onto two principal components and add team names."""
    projected_df = project_embeddings(read_table(spark, data_dir, "team_embeddings"))
    enriched_df = with_team_names(projected_df, read_table(spark, data_dir, "teams"))
    return enriched_df.select(
        "model_name", "team_id", "team_name", "pc1", "pc2", "explained_variance"
    )


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's five nearest neighbours in each model's embedding space, among teams in the games table."""
    embeddings_df = read_table(spark, data_dir, "team_embeddings")
    return nearest_teams(
        embeddings_df.join(
            _read_distinct_teams(spark, data_dir), "team_id", "left_semi"
        )
    )


SIMILAR_TEAMS_SQL = f"""
WITH {PLAYING_TEAMS_CTE},
vectors AS (SELECT *, embedding::DOUBLE[] AS vector FROM team_embeddings JOIN playing USING (team_id)),
distances AS (
    SELECT a.model_name, a.team_id, b.team_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM vectors a JOIN vectors b ON a.model_name = b.model_name AND a.team_id <> b.team_id
)
SELECT model_name, team_id,
       (row_number() OVER (PARTITION BY model_name, team_id ORDER BY distance, neighbour_id))::INT AS place,
       neighbour_id, distance
FROM distances QUALIFY place <= 5"""


def _read_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_teams(_read_games(spark, data_dir))


def _score_history(
    spark: SparkSession, data_dir: str, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    games_df = _read_games(spark, data_dir)
    scored_df = score_long(SeasonSplit.fit(games_df).examples(games_df), models)
    return scored_df.select(
        "model_name", "game_id", "team1", "team2", "outcome", "pred"
    )


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")
