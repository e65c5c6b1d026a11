"""Weighted averaging of team states across replicas.

Replica results are summed with a binary tree reduction ordered by replica ID. The sums are therefore bitwise identical
whether a subtree is reduced in the task that trained it or after a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa

from hoopcast.operators.vectors import from_matrix, to_matrix

# A team with this many examples on a replica appears in roughly every training step.
_SATURATION_EXAMPLES = 48
_REPLICA_BITS = 31


def to_weighted_sums(results: pa.Table) -> pa.Table:
    """Convert team results to partial aggregates: `sums` holds the weight, squared weight and weighted state."""
    weights = results["weight"].to_numpy()[:, None]
    sums = np.hstack(
        [weights, weights * weights, weights * to_matrix(results["state"])]
    )
    return results.select(["replica", "team_id"]).append_column(
        "sums", from_matrix(sums)
    )


def tree_sum(branches: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Tree-reduce tables of `sums`, yielding the total, or nothing if there are no tables.

    Tables must be non-empty and arrive in ascending `replica` order. Only a few are held in memory at a time.
    """
    return reduce(_sum_tree_level, range(1, _REPLICA_BITS + 1), branches)


def average_states(teams: pa.Table, sums: pa.Table) -> pa.Table:
    """Return the mean `state` of each team in `sums`, weighted by example count.

    `teams` holds the previous states and must be sorted by `team_id`.

    A team's Adam update grows roughly with the square root of its example count on a replica, so spreading a rare team
    across many replicas would slow its training. To compensate, its update is scaled up to match that of a single
    replica holding all of its examples, capped at `_SATURATION_EXAMPLES`.
    """
    sums = sums.sort_by("replica")
    _, starts, lengths = np.unique(
        sums["replica"], return_index=True, return_counts=True
    )
    (total,) = tree_sum(map(sums.slice, starts, lengths))
    n_examples, squared_weights, weighted_states = np.hsplit(
        to_matrix(total["sums"]), [1, 2]
    )
    means = weighted_states / n_examples
    examples_per_replica = squared_weights / n_examples
    scale = np.sqrt(
        np.maximum(
            np.minimum(n_examples, _SATURATION_EXAMPLES) / examples_per_replica, 1
        )
    )

    prev_states = to_matrix(
        teams["state"].take(np.searchsorted(teams["team_id"], total["team_id"]))
    )
    embedding_cols = slice(prev_states.shape[1] // 3)
    means[:, embedding_cols] += (scale - 1) * (
        means[:, embedding_cols] - prev_states[:, embedding_cols]
    )
    return pa.table(
        {"team_id": total["team_id"], "state": from_matrix(means.astype(np.float32))}
    )


def update_states(teams: pa.Table, updates: pa.Table) -> pa.Table:
    """Return `teams` with `state` replaced for each team in `updates`. `teams` must be sorted by `team_id`."""
    if not len(updates):
        return teams
    states = to_matrix(teams["state"], np.float32)
    states[np.searchsorted(teams["team_id"], updates["team_id"])] = to_matrix(
        updates["state"], np.float32
    )
    return teams.drop_columns("state").append_column("state", from_matrix(states))


def _sum_tree_level(branches: Iterable[pa.Table], level: int) -> Iterator[pa.Table]:
    for _, pair in groupby(
        branches, lambda branch: branch["replica"][0].as_py() >> level
    ):
        yield reduce(_merge_sums, pair)


def _merge_sums(first: pa.Table, second: pa.Table) -> pa.Table:
    team_ids = np.union1d(first["team_id"], second["team_id"])
    sums = np.zeros((len(team_ids), len(first["sums"][0])))
    for branch in (first, second):
        sums[np.searchsorted(team_ids, branch["team_id"])] += to_matrix(branch["sums"])
    replica = pa.repeat(first["replica"][0], len(team_ids))
    return pa.table(
        {"replica": replica, "team_id": team_ids, "sums": from_matrix(sums)}
    )
