"""Streaming jobs that maintain running totals. The batch ID is used as the load ID, so replays are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hoopcast.functions.games import SCORE_COLUMNS, TEAM_COLUMNS
from hoopcast.operators.entries import MATCHUP_KEYS, entry_errors, latest_forecasts
from hoopcast.operators.teams import win_loss_counts, with_win_pct
from hoopcast.session import with_own_scratch
from hoopcast.sources import versions
from hoopcast.sources.incremental import GameTable, RunningTotals
from hoopcast.streaming.runner import AVAILABLE_NOW, Trigger, start

RECORD_COLUMNS = ("game_id", "loaded_at", *SCORE_COLUMNS, *TEAM_COLUMNS)


def track_team_records(
    games: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain wins and losses per team, counting only the latest version of each game.

    Each micro-batch is upserted into a table of current games. Added rows increment the totals, and replaced rows
    are retracted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df, replaced_df = GameTable(
            batch_df.sparkSession, f"{location}/games"
        ).upsert(batch_df, str(batch_id))
        retractions_df = win_loss_counts(replaced_df).selectExpr(
            "team_id", "-wins AS wins", "-losses AS losses"
        )
        _team_record_totals(batch_df.sparkSession, location).add(
            batch_id, win_loss_counts(added_df).unionByName(retractions_df)
        )

    return start(
        games.sparkSession,
        games.select(*RECORD_COLUMNS).writeStream.foreachBatch(process_batch),
        location,
        trigger,
    )


def read_team_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the current win-loss records, excluding teams with no games left after corrections."""
    return with_win_pct(
        _team_record_totals(spark, location).read().filter("wins + losses > 0")
    )


def track_entry_scores(
    games: DataFrame,
    submission_rows: DataFrame,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each entry's running Brier score.

    Forecasts are snapshotted when the job first starts, so every game is scored against the same forecasts across
    restarts. The snapshot is sorted by matchup so each batch can skip data outside its own matchup ranges.
    """
    spark = games.sparkSession
    if versions.find_current_version(spark, f"{location}/forecasts"):
        forecasts_df = versions.read_current_table(spark, f"{location}/forecasts")
    else:
        sorted_df = latest_forecasts(submission_rows, ["entry_id"]).orderBy(
            *MATCHUP_KEYS, "entry_id"
        )
        forecasts_df = versions.replace_table(sorted_df, f"{location}/forecasts")

    @with_own_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_df = entry_errors(forecasts_df, batch_df, keep_unplayed=False).drop(
            "n_forecasts"
        )
        _scores(batch_df.sparkSession, location).add(batch_id, errors_df)

    return start(
        spark, games.writeStream.foreachBatch(process_batch), location, trigger
    )


def read_entry_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read `n_games` and `brier` for each entry with a forecast for at least one played game."""
    return (
        _scores(spark, location)
        .read()
        .select("entry_id", "n_games", expr("squared_errors / n_games AS brier"))
    )


def _team_record_totals(spark: SparkSession, location: str) -> RunningTotals:
    return RunningTotals(spark, f"{location}/records", ["team_id"])


def _scores(spark: SparkSession, location: str) -> RunningTotals:
    return RunningTotals(spark, f"{location}/scores", ["entry_id"])
