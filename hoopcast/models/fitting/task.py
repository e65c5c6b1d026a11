"""Validation and training of a single replica on its shard for one epoch.

A team's `state` is its embedding followed by that embedding's two Adam moments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopcast.models.network import EXAMPLE_DTYPE, Network, adamw_step
from hoopcast.operators.examples import FEATURE_COLUMNS
from hoopcast.operators.vectors import from_matrix, to_matrix

# Roughly the number of examples that fit in the CPU cache during a step.
MAX_BATCH_SIZE = 4_000

# Each row of a shard represents `copies` identical examples.
ROW_DTYPE = np.dtype([("example", EXAMPLE_DTYPE), ("copies", "i8"), ("block_no", "i4")])
VALIDATION_BLOCK = -1
SHARD_SCHEMA = "replica int, team_ids array<bigint>, rows binary"

TEAM_SCHEMA = "team_id bigint, trains boolean, state array<float>"


@dataclass(frozen=True)
class SolverConfig:
    """The network and its optimizer hyperparameters."""

    network: Network
    batch_size: int
    weight_decay: float
    max_gradient_norm: float
    seed: int


class TaskSpec(NamedTuple):
    """Pass parameters for all replicas, which validate with `head` and, if `rate` is set, train an epoch from it."""

    solver: SolverConfig
    head: np.ndarray
    n_steps: int
    epoch_no: int
    rate: float | None

    @property
    def report_size(self) -> int:
        """The number of doubles in a replica's report: its stats, plus its head when training."""
        return len(ReplicaStats._fields) + (0 if self.rate is None else self.head.size)


class ReplicaStats(NamedTuple):
    """A replica's validation and training metrics, which can be summed across replicas."""

    n_val: float
    val_squares: float
    n_train: float
    n_batches: float
    batch_losses: float


def pack_share(rows: pa.Table) -> pa.Table:
    """Serialize a replica's rows in a deterministic order, encoding teams as indices into its `team_ids`."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("block_no", *FEATURE_COLUMNS)]
    )
    team_ids, team_indices = np.unique(
        np.column_stack([rows["team1"], rows["team2"]]), return_inverse=True
    )
    packed = np.empty(len(rows), ROW_DTYPE)
    packed["example"]["teams"] = team_indices.reshape(-1, 2)
    packed["example"]["score_diff"], packed["example"]["outcome"] = (
        rows["score_diff"],
        rows["outcome"],
    )
    packed["copies"], packed["block_no"] = rows["copies"], rows["block_no"]
    team_ids_array = from_matrix(team_ids[None, :])
    return pa.table(
        {
            "replica": rows["replica"][:1],
            "team_ids": team_ids_array,
            "rows": [packed.tobytes()],
        }
    )


def run_replica(spec: TaskSpec, shard: pa.Table, teams: pa.Table) -> pa.Table:
    """Run `spec` on one shard. `teams` must hold the `state` of every team in the shard, sorted by `team_id`.

    Returns one row with the `report`, and one row per trained team with its example count (`weight`) and new `state`.
    """
    team_ids = shard["team_ids"][0].values.to_numpy()
    rows = np.frombuffer(shard["rows"][0].as_buffer(), ROW_DTYPE)
    states = to_matrix(
        teams["state"].take(np.searchsorted(teams["team_id"].to_numpy(), team_ids)),
        np.float32,
    )
    by_moment = states.reshape(len(states), 3, -1).swapaxes(0, 1)
    params = np.hstack([spec.head, by_moment.reshape(3, -1)])

    val_rows, train_rows = np.split(
        rows, [np.searchsorted(rows["block_no"], VALIDATION_BLOCK, side="right")]
    )
    train_rows = train_rows[:0] if spec.rate is None else train_rows
    stats = ReplicaStats(
        *_validate(spec.solver.network, params[0], val_rows),
        *_train(spec, params, train_rows),
    )

    head, team_params = np.hsplit(params, [spec.head.shape[1]])
    new_states = (
        team_params.reshape(by_moment.shape).swapaxes(0, 1).reshape(states.shape)
    )
    weights = np.bincount(
        train_rows["example"]["teams"].ravel(),
        train_rows["copies"].repeat(2),
        len(states),
    ).astype(float)
    report = np.append(
        np.array(stats, np.float64), stats.n_train * head.astype(np.float64)
    )
    results = [
        pa.table({"report": [report[: spec.report_size].tobytes()]}),
        pa.table(
            {"team_id": team_ids, "weight": weights, "state": from_matrix(new_states)}
        ).filter(weights > 0),
    ]
    combined = pa.concat_tables(results, promote_options="default")
    return combined.add_column(
        0, "replica", pa.repeat(shard["replica"][0], len(combined))
    )


def _validate(
    network: Network, params: np.ndarray, rows: np.ndarray
) -> tuple[float, float]:
    weights = network.tensors(params.astype(np.float64))
    sse = 0.0
    for start in range(0, len(rows), MAX_BATCH_SIZE):
        batch = rows[start : start + MAX_BATCH_SIZE]
        sse += (
            np.square(
                network.predict(weights, batch["example"]) - batch["example"]["outcome"]
            )
            @ batch["copies"]
        )
    return rows["copies"].sum(), sse


def _train(
    spec: TaskSpec, params: np.ndarray, rows: np.ndarray
) -> tuple[int, int, float]:
    """Train block by block, updating `params` in place. Return the example count, batch count and summed batch loss."""
    solver, _, n_steps, epoch_no, rate = spec
    network = solver.network
    gradient = np.zeros_like(params[0])
    weights = network.tensors(params[0])
    grad_tensors = network.tensors(gradient)
    trainable = params[:, network.trainable], gradient[network.trainable]
    n_batches, total_loss = 0, 0.0
    block_numbers, starts = np.unique(rows["block_no"], return_index=True)
    for block_no, block in zip(block_numbers.tolist(), np.split(rows, starts[1:])):
        rng = np.random.default_rng([solver.seed, epoch_no, block_no])
        examples = block["example"].take(
            rng.permutation(np.arange(len(block)).repeat(block["copies"]))
        )
        # Use near-equal batch sizes, because a tiny final batch would produce meaningless batch norm statistics.
        for batch in np.array_split(
            examples, math.ceil(len(examples) / solver.batch_size)
        ):
            n_batches += 1
            total_loss += network.backpropagate(
                weights, batch, network.dropout_gate(rng, len(batch)), grad_tensors
            )
            adamw_step(
                *trainable,
                n_steps + n_batches,
                rate,
                solver.weight_decay,
                solver.max_gradient_norm,
            )
    return rows["copies"].sum(), n_batches, total_loss
