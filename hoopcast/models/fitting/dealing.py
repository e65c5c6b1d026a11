"""Even, deterministic sharding of examples across replicas, based only on the examples' values.

Duplicate examples are shuffled and cached as a single row with a count. Tasks expand them one block at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopcast.models.fitting.task import (
    MAX_BATCH_SIZE,
    SHARD_SCHEMA,
    VALIDATION_BLOCK,
    pack_share,
)
from hoopcast.operators.examples import FEATURE_COLUMNS

EXAMPLES_PER_BLOCK = 500_000
# An example with more copies than this is split across several blocks.
COPIES_PER_ROW = 16

# The replica count is a multiple of eight, except for tiny inputs, which get fewer.
# The row limit also bounds the number of teams per replica.
REPLICAS_PER_SET = 8
ROWS_PER_REPLICA = 250_000
EXAMPLES_PER_REPLICA = (2_000, 4_000_000)

# The default batch size scales up from this minimum to target this many steps per replica per epoch.
MIN_BATCH_SIZE = 64
STEPS_PER_EPOCH = 48


class DatasetStats(NamedTuple):
    """Training example count, distinct training and validation row counts, and a hash of the whole dataset."""

    n_train: int
    train_rows: int
    val_rows: int
    digest: int

    @classmethod
    def of(cls, example_counts: DataFrame) -> DatasetStats:
        count_exprs = ("count_if(NOT validates)", "count_if(validates)")
        return cls(
            *example_counts.selectExpr(
                "sum(if(validates, 0, n))", *count_exprs, "bit_xor(xxhash64(*))"
            ).first()
        )

    def suitable_replicas(self) -> int:
        min_examples, max_examples = EXAMPLES_PER_REPLICA
        min_replicas = max(
            (self.train_rows + self.val_rows) / ROWS_PER_REPLICA,
            self.n_train / max_examples,
        )
        rounded_replicas = REPLICAS_PER_SET * math.ceil(min_replicas / REPLICAS_PER_SET)
        return min(
            rounded_replicas, math.ceil(max(min_replicas, self.n_train / min_examples))
        )


@dataclass(frozen=True)
class ShardedDataset:
    """Examples sharded by replica. `shares` has one row per replica, serialized by `pack_share`."""

    shares: DataFrame
    sizes: DatasetStats
    n_replicas: int

    @property
    def suitable_batch_size(self) -> int:
        return min(
            max(
                MIN_BATCH_SIZE,
                self.sizes.n_train // (STEPS_PER_EPOCH * self.n_replicas),
            ),
            MAX_BATCH_SIZE,
        )


def shard_examples(
    example_counts: DataFrame, stats: DatasetStats, n_replicas: int = 0
) -> ShardedDataset:
    """Assign deduplicated examples, each with a count `n`, to blocks and replicas.

    If `n_replicas` is 0, it is derived from the dataset size. Frequent examples are salted across consecutive blocks,
    which prevents skew between replicas regardless of how often an example repeats.
    """
    if not stats.n_train:
        raise ValueError("There are no examples to train on")
    n_replicas = n_replicas or stats.suitable_replicas()
    n_blocks = n_replicas * math.ceil(stats.n_train / (n_replicas * EXAMPLES_PER_BLOCK))
    rows = (
        example_counts.selectExpr(
            "*",
            f"if(validates, 1, least((n - 1) DIV {COPIES_PER_ROW} + 1, {n_blocks})) AS turns",
        )
        .selectExpr("*", "explode(sequence(0, turns - 1)) AS turn")
        .selectExpr(
            "*",
            f"(pmod(xxhash64({', '.join(FEATURE_COLUMNS)}), {n_blocks}) + turn) % {n_blocks} AS place",
        )
        .selectExpr(
            *FEATURE_COLUMNS,
            "n DIV turns + int(turn < n % turns) AS copies",
            f"if(validates, {VALIDATION_BLOCK}, place) AS block_no",
            f"int(place % {n_replicas}) AS replica",
        )
    )
    shards = (
        rows.repartitionById(n_replicas, "replica")
        .groupBy("replica")
        .applyInArrow(pack_share, SHARD_SCHEMA)
    )
    return ShardedDataset(shards, stats, n_replicas)
