"""Team strengths from a Bradley-Terry model with a unit ridge penalty, fitted to convergence.

The penalty makes the minimum unique and finite, even for an undefeated team. If the strength vector is small enough
to broadcast, the solver is L-BFGS (Nocedal, 1980). Otherwise the strengths stay in a DataFrame and nonlinear conjugate
gradient (Polak and Ribière, 1969) runs as joins. Both solvers are preconditioned with the Hessian diagonal to
compensate for differences in the number of games per team.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from hoopcast.models.network import sigmoid
from hoopcast.operators.teams import pair_results
from hoopcast.operators.vectors import sum_over_partitions
from hoopcast.session import cached, materialize, release, task_count

# Limits the strength vector broadcast in each pass to 16 MB.
MAX_BROADCAST_TEAMS = 2_000_000
PAIRS_PER_TASK = (5_000, 2_000_000)
MAX_PASSES = 2_000
LBFGS_HISTORY_SIZE = 20

# Rounding error allowed in a team's gradient for each game played.
ROUNDING_TOLERANCE_PER_GAME = 1e-14

_PAIR_DTYPE = np.dtype(
    [
        ("team1", np.int32),
        ("team2", np.int32),
        ("n_games", np.float64),
        ("team1_wins", np.float64),
    ]
)


class _Iterate(NamedTuple):
    strengths: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_team_strengths(games: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return `n_games`, `wins` and `rating` for each team with an opponent. A beats B with probability A / (A + B).

    The games are scanned once and aggregated into wins per pair, which every solver pass reuses. `tolerance` bounds
    each team's gradient and, because of the penalty, the relative error of each rating.
    """
    spark = games.sparkSession
    pairs = materialize(pair_results(games))
    stacked = pairs.selectExpr(
        "stack(2, team1, team1_wins, team2, n_games - team1_wins) AS (team_id, wins)",
        "n_games",
    )
    records = stacked.groupBy("team_id").agg(
        expr("sum(n_games) AS n_games"),
        expr("sum(wins) AS wins"),
        expr("count(*) AS n_opponents"),
    )
    teams = records.limit(MAX_BROADCAST_TEAMS + 1).toArrow().sort_by("team_id")
    if len(teams) > MAX_BROADCAST_TEAMS:
        rated_teams = records.join(
            _minimize_with_joins(pairs, records, tolerance), "team_id"
        )
        return rated_teams.select(
            "team_id", "n_games", "wins", exp("strength").alias("rating")
        )

    n_pairs = int(teams["n_opponents"].to_numpy().sum()) // 2
    n_tasks = task_count(spark, n_pairs, *PAIRS_PER_TASK)
    packed = pairs.repartition(n_tasks).mapInArrow(
        partial(_pack_pairs, teams["team_id"].to_numpy()), "pairs binary"
    )
    with cached(packed):
        gradient_tolerance = (
            tolerance + ROUNDING_TOLERANCE_PER_GAME * teams["n_games"].to_numpy()
        )
        strengths = _minimize(
            partial(_evaluate_objective, packed, n_tasks), gradient_tolerance
        )
    release(pairs)
    return spark.createDataFrame(
        teams.drop_columns("n_opponents").append_column("rating", [np.exp(strengths)])
    )


def _minimize_with_joins(
    pairs: DataFrame, records: DataFrame, tolerance: float
) -> DataFrame:
    """Fit `strength` per `team_id` by conjugate gradient, collecting only scalar aggregates to the driver."""

    def compute_pair_residuals(teams: DataFrame) -> DataFrame:
        team1_df, team2_df = (
            teams.selectExpr(f"team_id team{k}", f"strength s{k}", f"direction d{k}")
            for k in "12"
        )
        joined = (
            pairs.join(team1_df, "team1")
            .join(team2_df, "team2")
            .withColumn("p", expr("1 / (1 + exp(s2 - s1))"))
        )
        return joined.selectExpr(
            "*",
            "n_games * p - team1_wins AS excess",
            "n_games * p * (1 - p) AS variance",
        )

    teams = materialize(
        records.selectExpr(
            "team_id", "n_games", "0D strength", "0D direction", "0D last_gradient"
        )
    )
    materialized, prev_grad_norm_sq = teams, math.inf
    for _ in range(MAX_PASSES):
        stacked = compute_pair_residuals(teams).selectExpr(
            "stack(2, team1, excess, team2, -excess) AS (team_id, excess)", "variance"
        )
        derivatives = stacked.groupBy("team_id").agg(
            expr("sum(excess) AS excess"), expr("1 + sum(variance) AS curvature")
        )
        teams = materialize(
            teams.join(derivatives, "team_id").withColumn(
                "gradient", expr("excess + strength")
            )
        )
        release(materialized)
        materialized = teams
        n_unconverged, mean_scaled_grad, grad_norm_sq, grad_dot_prev, prev_slope = (
            teams.selectExpr(
                f"count_if(abs(gradient) > {tolerance}D + {ROUNDING_TOLERANCE_PER_GAME}D * n_games)",
                "avg(gradient / curvature)",
                "sum(gradient * gradient / curvature)",
                "sum(last_gradient * gradient / curvature)",
                "sum(gradient * direction)",
            ).first()
        )
        if not n_unconverged:
            return teams.select("team_id", "strength")

        beta = max(0.0, (grad_norm_sq - grad_dot_prev) / prev_grad_norm_sq)
        teams = teams.withColumn(
            "direction",
            beta * col("direction") + mean_scaled_grad - expr("gradient / curvature"),
        )
        curvature, max_diff = (
            compute_pair_residuals(teams)
            .selectExpr("sum(variance * (d1 - d2) * (d1 - d2))", "max(abs(d1 - d2))")
            .first()
        )
        newton_step = (grad_norm_sq - beta * prev_slope) / (
            curvature + teams.selectExpr("sum(direction * direction)").first()[0]
        )
        # Damp the Newton step so that it cannot overshoot on the log loss (Sun and Tran-Dinh, 2019).
        step_size = (
            math.copysign(
                math.log1p(abs(newton_step) * max_diff) / max_diff, newton_step
            )
            if max_diff
            else newton_step
        )
        strength = (col("strength") + step_size * col("direction")).alias("strength")
        teams = teams.select(
            "team_id",
            "n_games",
            strength,
            "direction",
            col("gradient").alias("last_gradient"),
        )
        prev_grad_norm_sq = grad_norm_sq
    raise RuntimeError(f"The strengths did not converge in {MAX_PASSES} passes")


def _minimize(
    evaluate: Callable[[np.ndarray], _Iterate], gradient_tolerance: np.ndarray
) -> np.ndarray:
    current = evaluate(np.zeros(len(gradient_tolerance)))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        if np.all(np.abs(current.gradient) <= gradient_tolerance):
            return current.strengths
        step = step_size * _search_direction(current, history)
        trial = evaluate(current.strengths + step)
        if trial.loss > current.loss * (1 + 1e-13) + 1e-4 * (current.gradient @ step):
            step_size /= 2
            continue
        if (trial.gradient - current.gradient) @ step > 0:
            history.append((step, trial.gradient - current.gradient))
        current, step_size = trial, 1.0
    raise RuntimeError(f"The strengths did not converge in {MAX_PASSES} passes")


def _search_direction(
    current: _Iterate, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the L-BFGS direction, centred because the likelihood is shift-invariant and the optimum has zero mean."""
    direction, alphas = -current.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / current.curvature
    direction -= direction.mean()
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _evaluate_objective(
    packed: DataFrame, n_tasks: int, strengths: np.ndarray
) -> _Iterate:
    strengths_bc = packed.sparkSession.sparkContext.broadcast(strengths)
    try:
        totals = sum_over_partitions(
            packed,
            lambda batches: _likelihood_terms(batches, strengths_bc.value),
            n_tasks,
            1 + 2 * len(strengths),
        )
    finally:
        strengths_bc.destroy()
    gradient, curvature = np.split(totals[1:], 2)
    return _Iterate(
        strengths,
        totals[0] + strengths @ strengths / 2,
        gradient + strengths,
        curvature + 1,
    )


def _pack_pairs(
    team_ids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.empty(len(batch), _PAIR_DTYPE)
        pairs["team1"], pairs["team2"] = (
            np.searchsorted(team_ids, batch[side]) for side in ("team1", "team2")
        )
        pairs["n_games"], pairs["team1_wins"] = batch["n_games"], batch["team1_wins"]
        yield pa.record_batch({"pairs": [pairs.tobytes()]})


def _likelihood_terms(
    batches: Iterator[pa.RecordBatch], strengths: np.ndarray
) -> np.ndarray:
    """Return a partition's negative log-likelihood, gradient and Hessian diagonal, concatenated in that order."""
    loss = 0.0
    gradient = np.zeros_like(strengths)
    curvature = np.zeros_like(strengths)
    for pairs in (
        np.frombuffer(blob, _PAIR_DTYPE)
        for batch in batches
        for blob in batch["pairs"].to_pylist()
    ):
        team1, team2, n_games, wins = (pairs[name] for name in _PAIR_DTYPE.names)
        logit = strengths[team1] - strengths[team2]
        win_prob = sigmoid(logit)
        loss += wins @ np.logaddexp(0, -logit) + (n_games - wins) @ np.logaddexp(
            0, logit
        )
        residual = n_games * win_prob - wins
        variance = n_games * win_prob * (1 - win_prob)
        for team, sign in ((team1, 1), (team2, -1)):
            np.add.at(gradient, team, sign * residual)
            np.add.at(curvature, team, variance)
    return np.concatenate([[loss], gradient, curvature])
