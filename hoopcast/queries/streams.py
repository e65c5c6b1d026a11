"""Queries that backfill a streaming job from a stored table in micro-batches and return its final output.

Each job writes its checkpoint and outputs to `location`, which defaults to a new scratch directory. Pass the location
of a previous run to resume from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopcast.functions.games import RESULT_COLUMNS, TEAM_COLUMNS
from hoopcast.models.model import LOG_REG, NEURAL_NETWORK
from hoopcast.operators.profile import TREND_COLUMNS
from hoopcast.queries.games import SEASON_TRENDS_SQL
from hoopcast.queries.ingest import UPSERT_GAMES_SQL
from hoopcast.queries.sql_parts import (
    COMPLETE_GAMES_CTE,
    GRADABLE_CTE,
    parsed_ids_cte,
    predictions,
)
from hoopcast.queries.submissions import GRADE_SUBMISSIONS_SQL
from hoopcast.session import scratch_folder
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.tables import STREAM_SCHEMAS, read_table, table_path
from hoopcast.streaming import appenders, learning, monitors, totals
from hoopcast.streaming.runner import Job, backfill, replay


def stream_season_trends(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the season trends as games arrive."""
    location = _backfill(
        spark,
        data_dir,
        location,
        monitors.monitor_season_trends,
        "games",
        TREND_COLUMNS,
    )
    return monitors.read_figures(spark, location)


STREAM_SEASON_TRENDS_SQL = SEASON_TRENDS_SQL


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update each model's daily Brier score, accuracy and calibration as scored rows arrive."""
    columns = ["model_name", "outcome", "pred", "scored_at"]
    location = _backfill(
        spark,
        data_dir,
        location,
        monitors.monitor_daily_metrics,
        "scored_rows",
        columns,
    )
    return monitors.read_figures(spark, location)


STREAM_DAILY_METRICS_SQL = f"""
WITH {GRADABLE_CTE}
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, count(*) AS n_rows, avg(error) AS brier,
       avg(((pred >= 0.5)::INT = outcome)::INT) AS accuracy, avg(pred) AS mean_pred, avg(outcome) AS positive_rate
FROM gradable GROUP BY model_name, scored_on"""


def stream_examples(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append training examples as games arrive, deduplicating redelivered rows."""
    return appenders.read_examples(
        spark, _backfill(spark, data_dir, location, appenders.append_examples, "games")
    )


STREAM_EXAMPLES_SQL = f"""
WITH {COMPLETE_GAMES_CTE}
SELECT game_id, season, unnest([w_team_id, l_team_id]) AS team1, unnest([l_team_id, w_team_id]) AS team2,
       unnest([w_score - l_score, l_score - w_score]) AS margin, unnest([1, 0]) AS outcome
FROM (SELECT DISTINCT * FROM complete_games)"""


def stream_score_requests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score incoming matchup requests with the saved neural network."""
    job = partial(
        appenders.answer_requests,
        model=read_models(spark, data_dir, [NEURAL_NETWORK])[0],
    )
    return appenders.read_predictions(
        spark, _backfill(spark, data_dir, location, job, "matchup_requests")
    ).accepted


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {parsed_ids_cte("(SELECT DISTINCT * FROM matchup_requests)")},
{predictions("valid_rows", "m.model_name = 'neural_network'")}
SELECT request_id, matchup_id, pred FROM predictions"""


def stream_team_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update each team's win-loss record as games and corrections arrive."""
    location = _backfill(
        spark,
        data_dir,
        location,
        totals.track_team_records,
        "games",
        totals.RECORD_COLUMNS,
    )
    return totals.read_team_records(spark, location)


STREAM_TEAM_RECORDS_SQL = f"""
SELECT team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, wins / count(*) AS win_pct
FROM (SELECT unnest([w_team_id, l_team_id]) AS team_id, unnest([true, false]) AS won FROM ({UPSERT_GAMES_SQL}))
WHERE team_id IS NOT NULL GROUP BY team_id"""


def stream_grade_submissions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update each submission's Brier score as games arrive."""
    job = partial(
        totals.track_entry_scores,
        submission_rows=read_table(spark, data_dir, "submission_rows"),
    )
    location = _backfill(
        spark, data_dir, location, job, "games", ["season", *TEAM_COLUMNS]
    )
    return totals.read_entry_scores(spark, location)


STREAM_GRADE_SUBMISSIONS_SQL = (
    f"SELECT entry_id, n_games, brier FROM ({GRADE_SUBMISSIONS_SQL}) WHERE n_games > 0"
)


def stream_update_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally train the saved logistic regression model as games arrive and return each version's Brier score."""
    location = location or scratch_folder(spark, "stream")
    games_df = read_table(spark, data_dir, "games")
    job = partial(
        learning.keep_training, model=read_models(spark, data_dir, [LOG_REG])[0]
    )
    replay(
        games_df.select("game_id", *RESULT_COLUMNS, "loaded_at"),
        job,
        "loaded_at",
        location,
    )
    return learning.read_updates(spark, location, LOG_REG)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    job: Job,
    table: str,
    columns: Sequence[str] = (),
) -> str:
    """Run `job` over the given `columns` of `table` (all by default) and return its checkpoint and output location."""
    table_schema = StructType.fromDDL(STREAM_SCHEMAS[table])
    read_schema = StructType(
        [table_schema[name] for name in columns or table_schema.names]
    )
    location = location or scratch_folder(spark, "stream")
    backfill(spark, job, table_path(data_dir, table), read_schema, location)
    return location
