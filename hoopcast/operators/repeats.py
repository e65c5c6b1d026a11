"""Deduplication and duplicate numbering. Both operators aggregate before the shuffle, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from hoopcast.session import materialize

COPIES_PER_CHUNK = 10_000


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_cols` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tie_break_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *tie_break_cols)).alias("_kept")
    )
    return max_rows.select(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )


def number_duplicates(
    df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Number duplicate rows with a zero-based `copy_no`, giving each row a unique key independent of row order.

    Duplicate counts are materialized and then exploded back into rows. Large groups are chunked across tasks.
    """
    counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("_copies")))
    chunks = counts.withColumn("_start", lit(0))
    large_groups = counts.filter(col("_copies") > copies_per_chunk)
    if not large_groups.isEmpty():
        chunk_starts = expr(
            f"explode(sequence({copies_per_chunk}, _copies - 1, {copies_per_chunk}))"
        )
        n_tasks = df.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.unionByName(
            large_groups.withColumn("_start", chunk_starts).repartition(n_tasks)
        )
    copy_no = expr(
        f"explode(sequence(_start, least(_start + {copies_per_chunk}, _copies) - 1))"
    )
    return chunks.select(*df.columns, copy_no.alias("copy_no"))
