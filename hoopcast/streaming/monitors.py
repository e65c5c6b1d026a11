"""Small stateful streaming aggregations. Each micro-batch replaces the output table, so replays are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopcast.operators.metrics import daily_metrics
from hoopcast.operators.profile import season_trends
from hoopcast.sources.versions import read_current_table, replace_table
from hoopcast.streaming.runner import AVAILABLE_NOW, SMALL_STATE_CONF, Trigger, start


def monitor_season_trends(
    games: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain scoring and shooting trends per season, including late data for past seasons."""
    return _start_monitor(season_trends(games), location, trigger)


def monitor_daily_metrics(
    scored: DataFrame, location: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each model's daily Brier score, accuracy and calibration."""
    return _start_monitor(daily_metrics(scored), location, trigger)


def read_figures(spark: SparkSession, location: str) -> DataFrame:
    """Read a monitor's metrics as of its latest micro-batch."""
    return read_current_table(spark, f"{location}/figures")


def _start_monitor(
    metrics_df: DataFrame, location: str, trigger: Trigger
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_table(batch_df, f"{location}/figures")

    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(metrics_df.sparkSession, writer, location, trigger, SMALL_STATE_CONF)
