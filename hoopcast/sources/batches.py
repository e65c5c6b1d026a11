"""An append-only streaming sink that writes each micro-batch exactly once.

Batch `n` is written to `<location>/batch-n`, so appends never modify earlier batches. Partially written batches are
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.session import create_local_dataframe
from hoopcast.sources import versions


def append_batch(batch_df: DataFrame, location: str, batch_id: int) -> None:
    """Write a micro-batch, unless it is a replay of one that is already committed."""
    batch_location = f"{location}/batch-{batch_id}"
    if versions.find_current_version(batch_df.sparkSession, batch_location):
        # Force evaluation, because Spark only commits a batch's streaming state when its rows are computed.
        batch_df.write.format("noop").mode("append").save()
    else:
        versions.replace_table(batch_df, batch_location)


def read_batches(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read all committed batches."""
    batch_dirs = versions.list_committed_versions_under(spark, location)
    return (
        spark.read.schema(schema).parquet(*batch_dirs)
        if batch_dirs
        else create_local_dataframe(spark, [], schema)
    )
