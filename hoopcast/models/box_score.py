"""Game prediction from both teams' pre-game form: logistic regression with a unit L2 penalty and no intercept."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hoopcast.functions.probabilities import sigmoid
from hoopcast.models import network
from hoopcast.operators.form import FORM_FEATURES, with_form_diff
from hoopcast.operators.vectors import sum_over_partitions, to_matrix
from hoopcast.session import cached, materialize, task_count, with_own_scratch

ROWS_PER_TASK = (20_000, 2_000_000)
MAX_STEPS = 100

_N_FEATURES = len(FORM_FEATURES)
# Equal means can differ by this much due to floating-point error, which feature scaling must not amplify.
_ROUNDING_TOLERANCE = 1e-12


class BoxScoreModel(NamedTuple):
    """Fitted model holding each feature's scaling divisor and the weight applied after scaling."""

    features: list[str]
    divisors: list[float]
    weights: list[float]

    def score(self, games: DataFrame, form: DataFrame) -> DataFrame:
        """Add `pred`, the pre-game win probability of `w_team_id`."""
        coefficients = enumerate(np.divide(self.weights, self.divisors).tolist())
        logit = sum(
            col("edge")[index] * coefficient for index, coefficient in coefficients
        )
        return (
            with_form_diff(games, form).withColumn("pred", sigmoid(logit)).drop("edge")
        )


@with_own_scratch
def fit_box_score_model(
    games: DataFrame, form: DataFrame, tolerance: float = 1e-9
) -> BoxScoreModel:
    """Minimise total log loss plus half the squared weight norm using Newton's method, with one data pass per step.

    Features are scaled by their root mean square. Games with the same day, winner and loser become one weighted row.
    """
    game_counts = games.groupBy("season", "day_num", "w_team_id", "l_team_id").agg(
        count("*").alias("n")
    )
    examples = materialize(with_form_diff(game_counts, form).select("n", "edge"))
    rms_exprs = (
        f"sqrt(sum(n * edge[{k}] * edge[{k}]) / sum(n))" for k in range(_N_FEATURES)
    )
    n_rows, *rms_values = examples.selectExpr("count(*)", *rms_exprs).first()
    divisors = np.array(
        [rms if rms and rms > _ROUNDING_TOLERANCE else 1.0 for rms in rms_values]
    )

    n_tasks = task_count(games.sparkSession, n_rows, *ROWS_PER_TASK)
    weights = np.zeros(_N_FEATURES)
    step = np.zeros(_N_FEATURES)
    best_loss = np.inf
    with cached(examples.repartition(n_tasks)) as train_df:
        for _ in range(MAX_STEPS):
            trial = weights + step
            sums = sum_over_partitions(
                train_df,
                partial(_sums, trial, divisors),
                n_tasks,
                1 + _N_FEATURES + _N_FEATURES**2,
            )
            (loss,), gradient, hessian = np.split(sums, [1, 1 + _N_FEATURES])
            if loss + trial @ trial / 2 > best_loss * (1 + 1e-12):
                step /= 2
                continue
            weights, best_loss = trial, loss + trial @ trial / 2
            step = -np.linalg.solve(
                hessian.reshape(_N_FEATURES, _N_FEATURES) + np.eye(_N_FEATURES),
                gradient + weights,
            )
            if np.abs(step).max() <= tolerance:
                return BoxScoreModel(
                    list(FORM_FEATURES), divisors.tolist(), (weights + step).tolist()
                )
    raise RuntimeError(f"The box score model did not converge in {MAX_STEPS} steps")


def _sums(
    weights: np.ndarray, divisors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return a partition's log loss, gradient and flattened Hessian, concatenated into one array."""
    sums = np.zeros(1 + _N_FEATURES + _N_FEATURES**2)
    for batch in batches:
        n = batch["n"].to_numpy()
        features = to_matrix(batch["edge"]) / divisors
        logits = features @ weights
        residuals = network.sigmoid(-logits)
        hessian = features.T * (n * residuals * (1 - residuals)) @ features
        sums += np.concatenate(
            [
                [n @ np.logaddexp(0, -logits)],
                -(n * residuals) @ features,
                hessian.ravel(),
            ]
        )
    return sums
