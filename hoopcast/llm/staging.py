"""Helpers for materializing and joining intermediate tables that grow with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hoopcast.session import materialize, session_settings

ROWS_PER_SALT = 100_000
# Any key outside the N most frequent accounts for at most 1/N of the rows.
MAX_SALTED_KEYS = 200_000

_LOW_DISK_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Parquet v2 uses delta encoding, which stores sorted integers compactly.
    "parquet.writer.version": "v2",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize_large(df: DataFrame) -> DataFrame:
    """Run `materialize` with low disk usage: compress the output with zstd and clean up shuffle files immediately."""
    with session_settings(df.sparkSession, _LOW_DISK_SPARK_CONF):
        return materialize(df)


def with_join_hint(df: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast join if it is small enough, else a sort-merge join."""
    return broadcast(df) if df.count() <= max_broadcast_rows else df.hint("merge")


def join_with_salt(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Join with a table that is too large to broadcast, salting the hot keys of `df` with a hash of `salt_by`."""
    counts = df.groupBy(join_key).agg(ceil(count("*") / ROWS_PER_SALT).alias("n_salts"))
    hot_keys = broadcast(
        materialize(
            counts.filter("n_salts > 1").orderBy(desc("n_salts")).limit(MAX_SALTED_KEYS)
        )
    )
    n_salts = coalesce("n_salts", lit(1))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts").hint("merge"), [join_key, "salt"])
        .drop("salt")
    )
