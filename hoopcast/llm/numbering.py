"""Assign global row numbers to a large DataFrame without moving it to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from hoopcast.session import materialize, create_local_dataframe


def with_ranks(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a zero-based global `rank`: the row's index in its sorted partition plus the sizes of earlier partitions."""
    id_cols = {"part": spark_partition_id(), "id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("id"), count("*")).collect()
    )
    start_ranks = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, start_ranks)
    ]
    joined = sorted_df.join(
        broadcast(
            create_local_dataframe(df.sparkSession, offsets, "part int, shift long")
        ),
        "part",
    )
    return joined.select((col("id") + col("shift")).alias("rank"), *df.columns)
