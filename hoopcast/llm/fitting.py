"""Shared training utilities for the small classifiers: size-bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64, zeroifnull


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect distinct rows in hash order, up to `max_rows` rows and `max_bytes` bytes of `text_col`.

    The sample depends only on row content, and duplicate rows count once. Rows whose text exceeds a quarter of
    `max_bytes` are excluded.
    """
    text_bytes = zeroifnull(octet_length(text_col))
    hashed_rows = df.filter(text_bytes <= max_bytes // 4).select(
        xxhash64(*df.columns).alias("draw"), text_bytes.alias("size"), "*"
    )
    candidates = (
        hashed_rows.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_size = np.searchsorted(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64),
        max_bytes,
        side="right",
    )
    is_sampled = (
        col("draw") <= candidates["draw"][sample_size - 1].as_py()
        if sample_size
        else lit(False)
    )
    return (
        hashed_rows.filter(is_sampled)
        .distinct()
        .toArrow()
        .sort_by("draw")
        .select(df.columns)
    )


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    step_size: float,
    lower: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, clipping the parameters to the `lower` bound."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient * gradient - second_moment)
        direction = (first_moment / (1 - 0.8**step)) / (
            np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9
        )
        params = np.maximum(
            params - step_size * (1 - (step - 1) / steps) * direction, lower
        )
    return params
