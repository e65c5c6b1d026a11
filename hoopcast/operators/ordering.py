"""Cumulative aggregates over a total order, without shuffling a whole group into one task.

A window function sorts each window partition in a single task. To avoid that, rows are first range-partitioned into
slices. Windows then run within each slice, and the offsets from earlier slices are joined in from a summary with
one row per slice. Small DataFrames have no slice column and use a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    min_by,
    zeroifnull,
)

from hoopcast.session import materialize

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 20_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 40

# Aggregate name -> (aggregate function, function that merges the in-slice value with the offset from earlier slices).
_AGGREGATES = {
    "sum": (F.sum, lambda value, offset: zeroifnull(value) + zeroifnull(offset)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_slices(
    df: DataFrame,
    column: str,
    descending: bool = False,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Materialize `df` and bucket a numeric, non-null column into ordered slices of about `rows_per_slice` rows.

    Boundaries are sample quantiles, so they adapt to skewed data. They only affect load balancing, never results.
    Equal values share a slice, so pre-aggregate heavily repeated values.
    """
    materialized_df = materialize(df)
    n_rows = materialized_df.count()
    n_slices = min(math.ceil(n_rows / rows_per_slice), MAX_SLICES)
    if n_slices <= 1:
        return materialized_df
    keyed_df = materialized_df.withColumn(
        "_position", col(column).cast("double") * (-1 if descending else 1) + 0.0
    )
    fraction = min(1.0, SAMPLES_PER_SLICE * n_slices / n_rows)
    sample = sorted(
        row[0]
        for row in keyed_df.select("_position").sample(fraction, seed=0).collect()
    )
    step = max(1, len(sample) // n_slices)
    splits = sorted({-math.inf, 0.0, *sample[step::step], math.inf})
    return (
        Bucketizer(splits=splits, inputCol="_position", outputCol=SLICE_COLUMN)
        .transform(keyed_df)
        .drop("_position")
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregates: Mapping[str, tuple[str, Column]],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative aggregates over the preceding rows of each group, excluding the current row.

    `aggregates` maps an output column to `("sum" | "min" | "max", value)`. With no preceding rows, a sum is 0 and min
    and max are null. `totals` maps additional output columns to one of those aggregates, computed over the whole
    group. `order_cols` must be unique within a group and consistent with the slice order.
    """
    keys = _slice_keys(df, group_cols)
    agg_exprs = {
        name: _AGGREGATES[op][0](value) for name, (op, value) in aggregates.items()
    }
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = df.withColumns(
        {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
    )

    if SLICE_COLUMN in keys:
        merge_exprs = {
            name: _AGGREGATES[op][0](name) for name, (op, _) in aggregates.items()
        }
        preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_totals = df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        offsets = slice_totals.select(
            *keys,
            *(
                merge_exprs[name].over(preceding_slices).alias(f"_carried_{name}")
                for name in aggregates
            ),
            *(
                merge_exprs[name].over(group_window).alias(total)
                for total, name in (totals or {}).items()
            ),
        )
        result = result.join(offsets, keys, "left")
        offset_cols = {name: col(f"_carried_{name}") for name in aggregates}
    else:
        result = result.withColumns(
            {
                total: agg_exprs[name].over(group_window)
                for total, name in (totals or {}).items()
            }
        )
        offset_cols = dict.fromkeys(aggregates, lit(None))

    combined = {
        name: _AGGREGATES[op][1](col(name), offset_cols[name])
        for name, (op, _) in aggregates.items()
    }
    return result.withColumns(combined).drop(
        *(f"_carried_{name}" for name in aggregates)
    )


def with_lead(
    df: DataFrame, group_cols: Sequence[str], order_col: Column, columns: Sequence[str]
) -> DataFrame:
    """Add `next_<column>`, the per-group lead of each non-null column, by ascending, unique `order_col`."""
    keys = _slice_keys(df, group_cols)
    row_window = Window.partitionBy(*keys).orderBy(order_col)
    result = df.withColumns(
        {f"next_{name}": lead(name).over(row_window) for name in columns}
    )
    if SLICE_COLUMN not in keys:
        return result
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    first_rows = df.groupBy(*keys).agg(
        *(min_by(name, order_col).alias(name) for name in columns)
    )
    leads = first_rows.select(
        *keys,
        *(lead(name).over(slice_window).alias(f"_carried_{name}") for name in columns),
    )
    return (
        result.join(leads, keys, "left")
        .withColumns(
            {
                f"next_{name}": coalesce(f"next_{name}", f"_carried_{name}")
                for name in columns
            }
        )
        .select(result.columns)
    )


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a zero-based bigint row index within each group and drop the slice column."""
    return with_preceding_aggregates(
        df, group_cols, order_cols, {name: ("sum", lit(1))}
    ).drop(SLICE_COLUMN)


def _slice_keys(df: DataFrame, group_cols: Sequence[str]) -> list[str]:
    return [*group_cols, SLICE_COLUMN] if SLICE_COLUMN in df.columns else [*group_cols]
