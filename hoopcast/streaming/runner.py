"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping
from itertools import filterfalse, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    format_string,
    greatest,
    lit,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hoopcast.session import materialize, session_settings
from hoopcast.sources import files
from hoopcast.streaming import arrivals

# A job takes a streaming DataFrame and a `location` keyword argument.
Job = Callable[..., StreamingQuery]
Trigger = Mapping[str, bool | str]

# Process all available data and stop. Pass {"processingTime": "1 minute"} to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# For per-row state: store it on disk in RocksDB and checkpoint only each batch's changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For per-season or per-day state. Rows are pre-aggregated, so more state store partitions would be idle.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

MIN_BATCHES = 3
MAX_BATCH_BYTES = 256 * 2**30
BATCH_ROWS = 1_000_000_000

# By default Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"
_SECONDS_PER_DAY = 86_400


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in a folder as a stream, regardless of file age.

    Each micro-batch contains as many whole files as fit in `max_batch_bytes`, and at least one.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(folder)


def backfill(
    spark: SparkSession,
    job: Job,
    path: str,
    schema: StructType | str,
    location: str,
    min_batches: int = MIN_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Run a streaming job at `location` over an existing table and block until it finishes.

    Batch size is capped at both `max_batch_bytes` and 1/`min_batches` of the table, unless a single file is larger.
    The table is read in place, unless it initially has fewer than `min_batches` files and is staged into that many.

    Rerunning after an interruption or completion processes only the rows the job has not yet seen.
    """

    def write_batches(df: DataFrame, folder: str) -> None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(folder)

    has_few_files = len(
        list(islice(files.iter_data_files(spark, path), min_batches + 1))
    ) < max(2, min_batches)
    folders = [path]
    if arrivals.list_staged_folders(spark, location) or (
        has_few_files and not files.exists(spark, _checkpoint_path(location))
    ):
        folders = arrivals.stage_new_rows(
            spark.read.schema(schema).parquet(path), location, write_batches
        )
        path = arrivals.build_glob_pattern(folders)
    total_bytes = sum(files.total_bytes(spark, folder) for folder in folders)
    batch_bytes = min(max_batch_bytes, total_bytes // min_batches + 1)
    job(
        read_parquet_stream(spark, path, schema, batch_bytes), location=location
    ).awaitTermination()


def replay(
    source_df: DataFrame,
    job: Job,
    timestamp_col: str,
    location: str,
    min_batches: int = MIN_BATCHES,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Replay a table in arrival order through a streaming job whose result depends on batch boundaries.

    Batches cover whole days of `timestamp_col` and have similar row counts, targeting `batch_rows` or fewer. Batch
    boundaries therefore depend only on the data, not on the file layout.

    Rerunning with the same `location` resumes from the next batch. Rows added since the last run are processed last.
    """
    spark = source_df.sparkSession

    def write_batches(df: DataFrame, folder: str) -> None:
        dated_df = df.withColumn(
            "_day", zeroifnull(floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY))
        )
        total_rows = F.sum("count").over(Window.partitionBy())
        row_offset = F.sum("count").over(Window.orderBy("_day")) - col("count")
        batch_idx = floor(
            row_offset
            / total_rows
            * greatest(ceil(total_rows / batch_rows), lit(min_batches))
        )
        days_df = (
            dated_df.groupBy("_day")
            .count()
            .select("_day", format_string("%09d", batch_idx).alias("batch"))
        )
        dated_df.join(materialize(days_df), "_day").drop("_day").write.partitionBy(
            "batch"
        ).parquet(folder)

    for folder in arrivals.stage_new_rows(source_df, location, write_batches):
        for name in filterfalse(files.is_hidden, files.list_names(spark, folder)):
            stream_df = read_parquet_stream(
                spark,
                arrivals.build_glob_pattern([f"{folder}/{name}"]),
                source_df.schema,
                sys.maxsize,
            )
            job(stream_df, location=location).awaitTermination()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger: Trigger,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query checkpointed under `location`. `conf` applies to the query; the session config is restored."""
    with session_settings(spark, conf or {}):
        return (
            writer.option("checkpointLocation", _checkpoint_path(location))
            .trigger(**trigger)
            .start()
        )


def _checkpoint_path(location: str) -> str:
    return f"{location}/checkpoint"
