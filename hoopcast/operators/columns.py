"""Helper for adding an expensive column without re-evaluating its expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` once per row regardless of how the column is used downstream.

    Spark inlines a projected expression into the filters and aggregates that reference it. A single-row generator
    acts as an optimisation barrier that prevents this.
    """
    return (
        df.withColumn("_value", expr)
        .withColumn(name, F.expr("stack(1, _value)"))
        .drop("_value")
    )
