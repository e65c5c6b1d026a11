"""The replica interface used by a training run, independent of how embeddings are distributed."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from hoopcast.models.fitting.dealing import ShardedDataset
from hoopcast.models.fitting.task import (
    TEAM_SCHEMA,
    TaskSpec,
    SolverConfig,
    ReplicaStats,
)
from hoopcast.session import release

# Rows of `TEAM_SCHEMA`, as an Arrow table on the driver or a materialized DataFrame.
Teams = pa.Table | DataFrame

REPLICA_STATS_SIZE = len(ReplicaStats._fields)


class TrainingState(NamedTuple):
    """The state after `n_steps` steps. `head` has three rows: the non-embedding weights and their two Adam moments."""

    head: np.ndarray
    teams: Teams
    n_steps: int = 0

    def release(self) -> None:
        if isinstance(self.teams, DataFrame):
            release(self.teams)


class PassResult(NamedTuple):
    """Result of one pass over the examples: the input state's validation loss and the epoch trained from it, if any."""

    val_loss: float | None
    state: TrainingState | None = None
    n_examples: int = 0
    train_loss: float | None = None


class Replicas(ABC):
    """Base class for data-parallel training on a sharded dataset, reusable across models.

    `playing` has one row per `team_id`, with a `trains` flag marking teams that appear in the training set.
    """

    def __init__(self, dataset: ShardedDataset, teams: DataFrame) -> None:
        self.dealt = dataset
        # Every pass reads the shards from this DataFrame, so the caller should cache it.
        self.shares = dataset.shares
        self.playing = teams
        self.spark = teams.sparkSession

    @abstractmethod
    def hold(self, teams: DataFrame) -> Teams:
        """Collect or materialize team states into the representation that `_run` expects."""

    @abstractmethod
    def _run(self, spec: TaskSpec, teams: Teams) -> tuple[np.ndarray, Teams]:
        """Run each replica with its team states and return the summed reports and averaged team states."""

    def start(
        self, solver: SolverConfig, head: np.ndarray, embeddings: DataFrame | None
    ) -> TrainingState:
        """Build the initial training state.

        Without `embeddings`, teams in the training set are initialized from a standard normal and the rest to zero.
        """
        dim = solver.network.embedding_dim
        if embeddings is None:
            # Apply Box-Muller to two hashes so that a team's initial embedding depends only on the seed and its ID.
            u, v = (
                f"((xxhash64('{solver.seed}', team_id, k, {j}) >>> 12) + 0.5D) / {2**52}"
                for j in (0, 1)
            )
            normal_expr = f"transform(sequence(1, {dim}), k -> float(sqrt(-2 * ln({u})) * cos(2 * pi() * {v})))"
            initialized = self.playing.withColumn(
                "embedding", when(col("trains"), expr(normal_expr))
            )
        else:
            initialized = self.playing.join(embeddings, "team_id", "left")
        state_expr = f"concat(coalesce(embedding, array_repeat(0F, {dim})), array_repeat(0F, {2 * dim}))"
        teams = self.hold(
            initialized.selectExpr(
                "team_id", "trains", f"cast({state_expr} AS array<float>) AS state"
            )
        )
        return TrainingState(
            np.pad(head.astype(np.float32)[None, :], ((0, 2), (0, 0))), teams
        )

    def sweep(
        self,
        solver: SolverConfig,
        state: TrainingState,
        epoch_no: int,
        rate: float | None,
    ) -> PassResult:
        """Validate `state` and, if a learning rate is given, train epoch `epoch_no` from it in the same pass."""
        totals, teams = self._run(
            TaskSpec(solver, state.head, state.n_steps, epoch_no, rate), state.teams
        )
        stats = ReplicaStats(*totals[:REPLICA_STATS_SIZE].tolist())
        val_loss = stats.val_squares / stats.n_val if stats.n_val else None
        if not stats.n_train:
            return PassResult(val_loss)
        head = (
            (totals[REPLICA_STATS_SIZE:] / stats.n_train)
            .astype(np.float32)
            .reshape(state.head.shape)
        )
        new_state = TrainingState(
            head,
            teams,
            state.n_steps + math.ceil(stats.n_batches / self.dealt.n_replicas),
        )
        return PassResult(
            val_loss,
            new_state,
            int(stats.n_train),
            stats.batch_losses / stats.n_batches,
        )

    def embeddings(self, solver: SolverConfig, state: TrainingState) -> DataFrame:
        """Return the `team_id` and `embedding` of teams in the training set. Other teams are never updated."""
        is_dataframe = isinstance(state.teams, DataFrame)
        teams = (
            state.teams
            if is_dataframe
            else self.spark.createDataFrame(state.teams, TEAM_SCHEMA)
        )
        embedding = F.slice("state", 1, solver.network.embedding_dim)
        return teams.filter("trains").select("team_id", embedding.alias("embedding"))
