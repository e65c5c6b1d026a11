"""Experiment jobs: hyperparameter tuning, walk-forward backtesting and warm-start training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopcast.models.estimator import WinProbabilityClassifier
from hoopcast.models.model import NEURAL_NETWORK, WinProbabilityModel
from hoopcast.models.schedule import best_epoch
from hoopcast.operators.metrics import final_metrics
from hoopcast.operators.season_split import latest_seasons
from hoopcast.plans.train import fit_on_seasons, build_default_estimator
from hoopcast.session import (
    map_concurrently,
    create_local_dataframe,
    with_own_scratch,
    write_table,
)
from hoopcast.sources.saved_models import load_model, save_models
from hoopcast.sources.versions import replacing


class NetworkConfig(NamedTuple):
    embedding_dim: int
    dropout: float
    learning_rate: float


# Default search grid: a small, strongly regularised network and a larger one, each at two common learning rates.
NETWORK_CONFIGS = (
    NetworkConfig(16, 0.7, 0.01),
    NetworkConfig(16, 0.7, 0.001),
    NetworkConfig(32, 0.4, 0.01),
    NetworkConfig(32, 0.4, 0.001),
)


class BacktestResult(NamedTuple):
    predictions: DataFrame
    metrics: DataFrame


@with_own_scratch
def tune_neural_net(
    games: DataFrame,
    models_root: str,
    configs: Sequence[NetworkConfig] = NETWORK_CONFIGS,
    **overrides: Any,
) -> DataFrame:
    """Fit one network per config, save the one with the lowest validation Brier score, and return all results."""
    estimators = [
        build_default_estimator(
            NEURAL_NETWORK,
            embeddingDim=dim,
            dropout=dropout,
            stepSize=learning_rate,
            **overrides,
        )
        for dim, dropout, learning_rate in configs
    ]
    models, split, _ = fit_on_seasons(games, estimators)
    best_epochs = [best_epoch(model.history) for model in models]
    best_index = min(range(len(models)), key=lambda index: best_epochs[index].val_loss)
    save_models([models[best_index]], models_root)
    return create_local_dataframe(
        games.sparkSession,
        [
            (
                index + 1,
                *config,
                2 * split.n_train_games,
                2 * split.n_val_games,
                epoch.epoch_no,
                epoch.val_loss,
                index == best_index,
            )
            for index, (config, epoch) in enumerate(zip(configs, best_epochs))
        ],
        """config_no int, embedding_dim int, dropout double, learning_rate double, n_train bigint, n_val bigint,
           best_epoch int, brier double, chosen boolean""",
    )


@with_own_scratch
def walk_forward(
    games: DataFrame,
    estimator: WinProbabilityClassifier,
    location: str,
    n_seasons: int = 3,
) -> BacktestResult:
    """Backtest the last `n_seasons`, fitting a new model for each on the prior seasons without the margin feature.

    Writes `predictions` and per-season `metrics`.
    """
    spark = games.sparkSession
    holdout_seasons = latest_seasons(games, n_seasons + 1)[:-1]

    def predict_season(season: int) -> DataFrame:
        (model,), _, validation = fit_on_seasons(
            games.filter(col("season") <= season), [estimator], "none"
        )
        return model.transform(validation).select(*empty_predictions.columns)

    empty_predictions = create_local_dataframe(
        spark,
        [],
        "game_id bigint, season bigint, team1 bigint, team2 bigint, outcome int, pred double",
    )
    predictions = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, predict_season, holdout_seasons),
        empty_predictions,
    )
    with replacing(spark, location) as output_dir:
        saved_predictions = write_table(predictions, f"{output_dir}/predictions")
        return BacktestResult(
            saved_predictions,
            write_table(
                final_metrics(saved_predictions, ["season"]), f"{output_dir}/metrics"
            ),
        )


@with_own_scratch
def warm_start(
    games: DataFrame, model: WinProbabilityModel, models_root: str, **overrides: Any
) -> DataFrame:
    """Continue training a model and save the result, keeping the initial model if no epoch improves on it.

    Returns the validation examples scored by the initial model (`start_pred`) and the saved model (`pred`).
    """
    updated_models, _, validation = fit_on_seasons(
        games, [build_default_estimator(model.name, initial_model=model, **overrides)]
    )
    save_models(updated_models, models_root)
    return load_model(games.sparkSession, models_root, model.name).score(
        model.score(validation, "start_pred")
    )
