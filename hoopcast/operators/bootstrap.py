"""Confidence intervals for the Brier score using the Poisson bootstrap (Hanley and MacGibbon, 2006)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from hoopcast.functions.probabilities import is_evaluable, squared_error
from hoopcast.operators.metrics import BY_MODEL
from hoopcast.session import task_count

ERRORS_PER_BLOCK = 30_000
BLOCKS_PER_TASK = (1, 64)

# Error values with up to this many occurrences are sampled row by row; more frequent ones get a single Poisson count.
_MAX_EXPANDED_COPIES = 8


def bootstrap_brier_interval(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
    errors_per_block: int = ERRORS_PER_BLOCK,
) -> DataFrame:
    """Return each group's exact `brier` score and its bootstrap percentile interval, `ci_low` to `ci_high`.

    Each row gets a Poisson(1) weight per resample, so blocks can be resampled independently and their sums merged.
    Block contents and seeds are deterministic and the sums use decimals, so results are exactly reproducible.
    """
    valid_df = scored.filter(is_evaluable())
    n_blocks = max(1, math.ceil(valid_df.count() / errors_per_block))
    error_counts = valid_df.groupBy(*by, squared_error().alias("error")).agg(
        count("*").alias("copies")
    )
    blocks = error_counts.withColumn("block", pmod(xxhash64("error"), lit(n_blocks)))

    def resample(block: pa.Table) -> pa.Table:
        sizes, sums = _resample(block.sort_by("error"), n_resamples, seed)
        keys = {name: pa.repeat(block[name][0], len(sizes)) for name in by}
        return pa.table(
            {
                **keys,
                "resample_no": np.arange(len(sizes)),
                "n_rows": sizes,
                "total": sums,
            }
        )

    schema = valid_df.selectExpr(
        *by, "0L AS resample_no", "0L AS n_rows", "0D AS total"
    ).schema
    means = (
        blocks.repartition(
            task_count(scored.sparkSession, n_blocks, *BLOCKS_PER_TASK), *by, "block"
        )
        .groupBy(*by, "block")
        .applyInArrow(resample, schema.toNullable())
        .groupBy(*by, "resample_no")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("double(sum(cast(total AS decimal(38, 22)))) AS total"),
        )
        .selectExpr("*", "try_divide(total, n_rows) AS mean")
    )
    tail_prob = (1 - confidence) / 2
    return means.groupBy(*by).agg(
        expr("min_by(n_rows, resample_no) AS n_rows"),
        expr("min_by(mean, resample_no) AS brier"),
        expr(f"percentile(if(resample_no > 0, mean, NULL), {tail_prob}D) AS ci_low"),
        expr(
            f"percentile(if(resample_no > 0, mean, NULL), {1 - tail_prob}D) AS ci_high"
        ),
    )


def _resample(
    block: pa.Table, n_resamples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and error sums for the original block (index 0) and each of its resamples."""
    rng = np.random.default_rng([seed, block["block"][0].as_py()])
    errors = block["error"].to_numpy()
    counts = block["copies"].to_numpy()
    is_frequent = counts > _MAX_EXPANDED_COPIES
    expanded = np.repeat(errors[~is_frequent], counts[~is_frequent])
    sampled_counts = rng.poisson(counts[is_frequent], (n_resamples, is_frequent.sum()))
    n_draws = rng.poisson(len(expanded), n_resamples)
    sampled_sums = [
        expanded.take(rng.integers(len(expanded), size=n)).sum() if n else 0.0
        for n in n_draws
    ]
    sizes = np.append(counts.sum(), n_draws + sampled_counts.sum(axis=1))
    return sizes, np.append(
        errors @ counts, sampled_sums + sampled_counts @ errors[is_frequent]
    )
