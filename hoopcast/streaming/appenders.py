"""Append-only streaming jobs that process each distinct input row exactly once, however late its duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from hoopcast.functions.games import RESULT_COLUMNS, is_complete
from hoopcast.models.model import WinProbabilityModel
from hoopcast.operators.examples import mirror_games, with_neutral_margin
from hoopcast.operators.matchups import invalid_matchups, valid_matchups
from hoopcast.session import ScratchScope, materialize
from hoopcast.sources.batches import append_batch, read_batches
from hoopcast.sources.quarantine import QuarantineSplit
from hoopcast.streaming.runner import AVAILABLE_NOW, LARGE_STATE_CONF, Trigger, start


def append_examples(
    games: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append two training examples per complete game, skipping exact duplicates of earlier rows.

    The state stores each row's result and a 64-bit hash, which only needs to distinguish versions of the same game.
    """

    def process_batch(new_games_df: DataFrame, batch_id: int) -> None:
        append_batch(mirror_games(new_games_df), f"{location}/examples", batch_id)

    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = expr(
        "xxhash64("
        + ", ".join(f"`{name}`, `{name}` IS NULL" for name in games.columns)
        + ")"
    )
    hashed_df = games.filter(is_complete()).select(
        "game_id", *RESULT_COLUMNS, row_hash.alias("digest")
    )
    return _start_deduplicated_stream(hashed_df, process_batch, location, trigger)


def read_examples(spark: SparkSession, location: str) -> DataFrame:
    schema = "game_id bigint, season bigint, team1 bigint, team2 bigint, margin bigint, outcome int"
    return read_batches(spark, f"{location}/examples", schema)


def answer_requests(
    requests: DataFrame,
    model: WinProbabilityModel,
    location: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Predict the lower-ID team's win probability for each request, quarantining those with invalid matchup IDs."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(batch_df.sparkSession):
            new_df = materialize(batch_df)
            predictions_df = model.score(
                with_neutral_margin(valid_matchups(new_df))
            ).select(*new_df.columns, "pred")
            append_batch(predictions_df, f"{location}/answers", batch_id)
            append_batch(invalid_matchups(new_df), f"{location}/quarantine", batch_id)

    return _start_deduplicated_stream(
        requests.select("request_id", "matchup_id"), score_batch, location, trigger
    )


def read_predictions(spark: SparkSession, location: str) -> QuarantineSplit:
    """Read the scored requests with their `pred` and the quarantined requests with their `id_status`."""
    return QuarantineSplit(
        read_batches(
            spark,
            f"{location}/answers",
            "request_id bigint, matchup_id string, pred double",
        ),
        read_batches(
            spark,
            f"{location}/quarantine",
            "request_id bigint, matchup_id string, id_status string",
        ),
    )


def _start_deduplicated_stream(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    location: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes only rows not seen in earlier micro-batches to `batch_handler`.

    Deduplication uses an aggregation because, unlike streaming `dropDuplicates`, it combines duplicates before the
    shuffle. All rows in a batch share a timestamp, even on replay, so a row is new if `first_seen` equals `last_seen`.
    """
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(*df.columns)
    state_df = grouped.agg(
        F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df.filter("first_seen = last_seen").select(df.columns), batch_id
        )

    writer = state_df.writeStream.outputMode("update").foreachBatch(process_new_rows)
    return start(df.sparkSession, writer, location, trigger, LARGE_STATE_CONF)
