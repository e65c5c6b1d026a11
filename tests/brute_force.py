"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd

from hoopcast.queries.sql_parts import EXAMPLES_CTE, GRADABLE_CTE
from tests.comparison import run_sql


def examples(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {EXAMPLES_CTE} FROM examples").to_pandas()


def load_gradable_rows(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {GRADABLE_CTE} FROM gradable").to_pandas()


def to_sorted_tuples(df: pd.DataFrame, columns: list[str] | None = None) -> list[tuple]:
    return sorted(df[columns or list(df.columns)].itertuples(index=False, name=None))


def brier(scored_df: pd.DataFrame, pred_col: str = "pred") -> float:
    return ((scored_df[pred_col] - scored_df.outcome) ** 2).mean()


def win_share_brier(examples_df: pd.DataFrame, season: int) -> float:
    """Return the Brier score of a baseline that predicts `season` from each team's win rate in earlier seasons."""
    win_rate = examples_df[examples_df.season < season].groupby("team1").outcome.mean()
    holdout_df = examples_df[examples_df.season == season]
    win_rate_diff = holdout_df.team1.map(win_rate).fillna(0.5) - holdout_df.team2.map(
        win_rate
    ).fillna(0.5)
    return brier(holdout_df.assign(pred=(1 + win_rate_diff) / 2))


def roc_auc(scored_df: pd.DataFrame) -> float:
    positive_preds, negative_preds = (
        scored_df.pred[scored_df.outcome == outcome].to_numpy() for outcome in (1, 0)
    )
    return (np.sign(positive_preds[:, None] - negative_preds).mean() + 1) / 2


def principal_components(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the projection onto the top two principal components and their explained variance ratio, using SVD."""
    centred = vectors.astype(float) - vectors.astype(float).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    components = np.array(
        [axis if axis[np.abs(axis).argmax()] > 0 else -axis for axis in axes[:2]]
    )
    return (
        centred @ components.T,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def fit_ridge_logistic(
    features: np.ndarray, outcomes: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights by minimising total log loss plus half the squared distance from `prior` with damped Newton steps."""
    weights = prior.astype(float)
    for _ in range(2000):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - outcomes) + weights - prior
        )
        weights = weights - step / max(1, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-12:
            return weights
    raise AssertionError("The brute-force fit did not converge")
