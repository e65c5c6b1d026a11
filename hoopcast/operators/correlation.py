"""Pearson correlations across many columns, using pairwise-complete observations.

A correlation is null if either column is constant over those rows. Constant columns are detected by min and max,
because rounding error can make their computed variance non-zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns, with `feature_a`, `feature_b`, `n_rows` and `correlation`.

    Hundreds of separate aggregates would disable whole-stage code generation, so each task computes partial moments
    with a few matrix products and Spark merges them (Chan, Golub and LeVeque, 1983).
    """
    schema = "feature_a string, feature_b string, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    moments = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in columns)
    ).mapInArrow(partial(_compute_partition_moments, list(columns)), schema)
    # Add a zero-count row for every pair so that empty input still produces the full matrix.
    moments = moments.union(
        df.sparkSession.createDataFrame(
            pa.Table.from_batches(_compute_partition_moments(columns, []))
        )
    )

    pair_window = Window.partitionBy("feature_a", "feature_b")
    shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    return (
        moments.withColumns(shifts)
        .groupBy("feature_a", "feature_b")
        .agg(
            expr("bigint(sum(n)) AS n_rows"),
            expr(
                """CASE WHEN min(min_a) < max(max_a) AND min(min_b) < max(max_b) THEN try_divide(
                       sum(products + n * (shift_a * shift_b)),
                       sqrt(sum(squares_a + n * (shift_a * shift_a)) * sum(squares_b + n * (shift_b * shift_b))))
                   END AS correlation"""
            ),
        )
    )


def _compute_partition_moments(
    columns: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's centred moments per pair. Matrix entry [a, b] covers column a on rows where b is present."""
    n, sums, squares, products = np.zeros((4, len(columns), len(columns)))
    mins = np.full_like(n, np.inf)
    maxs = np.full_like(n, -np.inf)
    shift = np.zeros((len(columns), 1))
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        mins = np.fmin(mins, _pairwise_extreme(np.fmin, values, is_valid, np.inf))
        maxs = np.fmax(maxs, _pairwise_extreme(np.fmax, values, is_valid, -np.inf))
        # Shift each column by the median of its first batch with values, to preserve precision far from zero.
        for col_idx in np.flatnonzero((n.diagonal() == 0) & is_valid.any(axis=1)):
            shift[col_idx] = np.nanmedian(values[col_idx])
        mask = is_valid.astype(np.float64)
        shifted = np.where(is_valid, values - shift, 0)
        n += mask @ mask.T
        sums += shifted @ mask.T
        products += shifted @ shifted.T
        squares += (shifted * shifted) @ mask.T

    np.fill_diagonal(squares, products.diagonal())
    divisor = np.maximum(n, 1)
    mean = shift + sums / divisor
    squares -= sums * sums / divisor
    products -= sums * sums.T / divisor
    moments = (
        n,
        mean,
        mean.T,
        squares,
        squares.T,
        products,
        mins,
        maxs,
        mins.T,
        maxs.T,
    )
    pair_keys = {
        "feature_a": np.repeat(columns, len(columns)),
        "feature_b": np.tile(columns, len(columns)),
    }
    yield pa.record_batch(
        pair_keys | {name: matrix.ravel() for name, matrix in zip(_MOMENTS, moments)}
    )


def _pairwise_extreme(
    ufunc: np.ufunc, values: np.ndarray, is_valid: np.ndarray, initial: float
) -> np.ndarray:
    """Return the min or max per pair. Complete rows, the common case, are reduced once; the rest per pair."""
    is_complete = is_valid.all(axis=0)
    complete_extrema = ufunc.reduce(
        values.compress(is_complete, axis=1), axis=1, initial=initial
    )
    incomplete_extrema = [
        ufunc.reduce(
            values.compress(mask & ~is_complete, axis=1), axis=1, initial=initial
        )
        for mask in is_valid
    ]
    return ufunc(complete_extrema[:, None], np.stack(incomplete_extrema, axis=1))
