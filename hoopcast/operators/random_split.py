"""Seeded train/test splits with exact sizes, independent of row order and partitioning.

Each sampling unit (an example or a game) is hashed by its key, and the lowest hashes go to the test set. The cutoff
hash is found by radix selection, counting ever longer hash prefixes, so the rows are never sorted.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hoopcast.operators.repeats import number_duplicates
from hoopcast.session import ScratchScope, materialize

SPLIT_SEED = 42
TEST_SHARE = 0.2

_BITS_PER_PASS = 12
_MAX_LOTS_LISTED = 10_000


class SplitResult(NamedTuple):
    """Examples labeled with `split_name`, and the training row count followed by the requested sums."""

    examples: DataFrame
    train_sums: list[int]


def split_stratified(
    examples: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add `split_name`, assigning `test_share` of the examples (rounded up) to "test", stratified by outcome.

    Duplicate examples are numbered first, unless they already have `copy_no` from `number_duplicates`.
    """
    return split_and_sum(examples, [], test_share, seed).examples


def split_and_sum(
    examples: DataFrame,
    sum_cols: Sequence[Column],
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> SplitResult:
    """Split like `split_stratified` and sum the integer-valued `sum_cols` over the training set in the same passes."""
    numbered_df = (
        examples if "copy_no" in examples.columns else number_duplicates(examples)
    )
    hashed_df = numbered_df.withColumns(_lot(seed, numbered_df.columns))
    is_test, train_sums = _select_stratified_sample(
        hashed_df, expr("outcome <=> 1"), test_share, sum_cols
    )
    return SplitResult(
        hashed_df.select(*examples.columns, _split_name(is_test)), train_sums
    )


def split_by_game(
    examples: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add `split_name`, assigning `test_share` of the game IDs (rounded up) to "test" so no game is in both splits."""
    hash_cols = _lot(seed, ["game_id"])
    with ScratchScope(examples.sparkSession):
        hashed_df = materialize(examples.select("game_id").distinct()).withColumns(
            hash_cols
        )
        is_test, _ = _select_stratified_sample(hashed_df, lit(True), test_share, [])
    return examples.withColumns(hash_cols).select(
        *examples.columns, _split_name(is_test)
    )


def _lot(seed: int, key_cols: list[str]) -> dict[str, Column]:
    """Return two independent hashes of `key_cols`; the second breaks ties when the first collides."""
    return {
        "_lot": xxhash64(lit(seed), *key_cols),
        "_tie_break": xxhash64(lit(~seed), *key_cols),
    }


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train").alias("split_name")


def _proportional_quotas(sizes: Mapping[bool, int], share: float) -> dict[bool, int]:
    """Allocate `share` of the total count, rounded up, across strata using the largest remainder method."""
    if not 0 <= share <= 1:
        raise ValueError(f"The test share must lie in [0, 1], not {share}")
    total = sum(sizes.values())
    sample_size = math.ceil(Fraction(str(share)) * total)
    exact_quotas = {
        stratum: Fraction(sample_size * size, total or 1)
        for stratum, size in sizes.items()
    }
    quotas = {stratum: math.floor(quota) for stratum, quota in exact_quotas.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (quotas[stratum] - exact_quotas[stratum], stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _select_stratified_sample(
    df: DataFrame, stratum: Column, share: float, sum_cols: Sequence[Column]
) -> tuple[Column, list[int]]:
    """Return a predicate selecting each stratum's quota of lowest hashes, and the count and sums of the other rows.

    Each pass counts rows per stratum and bucket. Buckets are hash prefixes, or full hashes in the last pass. A pass
    assigns every bucket to a split except the one containing each stratum's cutoff, which the next pass refines.
    """
    full_hash = struct("_lot", "_tie_break")
    is_pending = lit(True)
    quotas, cutoffs, train_sums, shift, max_size = (
        None,
        {},
        [0] * (1 + len(sum_cols)),
        64,
        math.inf,
    )
    while max_size:
        is_last_pass = max_size <= _MAX_LOTS_LISTED or shift == 0
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket = full_hash if is_last_pass else shiftright("_lot", shift)
        stats = sorted(
            df.filter(is_pending)
            .groupBy(stratum, bucket)
            .agg(count("*"), *map(F.sum, sum_cols))
            .collect()
        )
        strata = {key: list(buckets) for key, buckets in groupby(stats, itemgetter(0))}
        if quotas is None:
            quotas = _proportional_quotas(
                {
                    key: sum(row[2] for row in buckets)
                    for key, buckets in strata.items()
                },
                share,
            )
        is_pending, max_size = lit(False), 0
        for key, buckets in strata.items():
            cumulative_counts = list(accumulate((row[2] for row in buckets), initial=0))
            n_selected = bisect_right(cumulative_counts, quotas[key]) - 1
            quotas[key] -= cumulative_counts[n_selected]
            for row in buckets[n_selected if is_last_pass else n_selected + 1 :]:
                train_sums = [
                    total + int(value or 0) for total, value in zip(train_sums, row[2:])
                ]
            for _, cutoff, size, *_ in buckets[n_selected : n_selected + 1]:
                if is_last_pass:
                    cutoffs[key] = cutoff
                else:
                    is_pending = is_pending | (stratum == key) & (bucket == cutoff)
                    max_size = max(max_size, size)
    is_test = lit(True)
    for key, (bound, tie_break) in cutoffs.items():
        is_test &= (
            (stratum != key)
            | (col("_lot") < bound)
            | (col("_lot") == bound) & (col("_tie_break") < tie_break)
        )
    return is_test, train_sums
