"""Data-skipping filters that prune a scan of a large, sorted table to the key ranges of a small batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

MAX_RANGES = 64


def build_range_filter(
    batch: DataFrame, column: str, values_per_range: int = 1
) -> Column:
    """Build a range predicate covering the batch's values in an integer column; always true beyond `MAX_RANGES`."""
    buckets = batch.filter(col(column).isNotNull()).groupBy(
        expr(f"{column} DIV {values_per_range}")
    )
    ranges = buckets.agg(F.min(column), F.max(column)).limit(MAX_RANGES + 1).collect()
    if len(ranges) > MAX_RANGES:
        return lit(True)
    return expr(
        " OR ".join(
            f"{column} >= {low} AND {column} <= {high}" for _, low, high in ranges
        )
        or "false"
    )
