"""Queries that train models on the games table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models import strengths
from hoopcast.models.baseline import win_share_predictions
from hoopcast.models.estimator import WinProbabilityClassifier
from hoopcast.models.model import (
    BINARY_CLASSIFICATION,
    LOG_REG,
    MODEL_NAMES,
    NEURAL_NETWORK,
    score_long,
)
from hoopcast.operators.examples import FEATURE_COLUMNS
from hoopcast.operators.metrics import final_metrics
from hoopcast.plans import experiments
from hoopcast.plans.full_run import full_run as run_everything
from hoopcast.plans.train import (
    export_embeddings,
    fit_on_seasons,
    loss_history,
    build_default_estimator,
    train_models,
)
from hoopcast.queries.sql_parts import EXAMPLES_CTE
from hoopcast.session import scratch_folder, create_local_dataframe
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.tables import read_table


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the games, fit and evaluate three models, write their submissions and compare them."""
    return run_everything(
        spark, _read_games(spark, data_dir), scratch_folder(spark, "full-run")
    )


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the neural network, and return its validation predictions."""
    return _train(spark, data_dir, NEURAL_NETWORK)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the logistic model, and return its validation predictions."""
    return _train(spark, data_dir, LOG_REG)


def train_binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the binary classifier, and return its validation predictions."""
    return _train(spark, data_dir, BINARY_CLASSIFICATION)


def train_without_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the neural and logistic models on team IDs only and return their validation predictions."""
    estimators = [build_default_estimator(name) for name in (NEURAL_NETWORK, LOG_REG)]
    models, _, validation = fit_on_seasons(
        _read_games(spark, data_dir), estimators, "none"
    )
    return score_long(validation, models).select(
        "model_name", "game_id", "team1", "team2", "outcome", "pred"
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network's losses and learning rate per epoch, using the estimator's default settings."""
    fit_result = fit_on_seasons(
        _read_games(spark, data_dir), [WinProbabilityClassifier(NEURAL_NETWORK)]
    )
    return loss_history(fit_result.models).drop("model_name", "n_examples")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's losses in an uninterrupted four-epoch run and a run resumed after epoch two."""
    games = _read_games(spark, data_dir)
    state_dir = scratch_folder(spark, "training-state")
    n_epochs, stop_after = 4, 2
    initial_estimators = [
        build_default_estimator(LOG_REG, maxIter=n_epochs),
        build_default_estimator(LOG_REG, maxIter=stop_after, stateDir=state_dir),
    ]
    baseline_model, _ = fit_on_seasons(games, initial_estimators).models
    (resumed_model,) = fit_on_seasons(
        games, [build_default_estimator(LOG_REG, maxIter=n_epochs, stateDir=state_dir)]
    ).models
    n_restored_epochs = resumed_model.training.resumed_after
    return create_local_dataframe(
        spark,
        [
            (
                epoch.epoch_no,
                epoch.n_examples,
                epoch.epoch_no > n_restored_epochs,
                baseline_epoch.val_loss,
                epoch.val_loss,
            )
            for baseline_epoch, epoch in zip(
                baseline_model.history, resumed_model.history, strict=True
            )
        ],
        "epoch_no int, n_examples bigint, after_restart boolean, straight_loss double, resumed_loss double",
    )


def tune_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over two network sizes and two learning rates, and save the best model."""
    return experiments.tune_neural_net(
        _read_games(spark, data_dir), scratch_folder(spark, "models")
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each of the last three seasons with a logistic model trained only on earlier seasons."""
    estimator = build_default_estimator(LOG_REG)
    return experiments.walk_forward(
        _read_games(spark, data_dir), estimator, scratch_folder(spark, "backtest")
    ).predictions


def warm_start_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the saved logistic model and return its validation predictions before and after."""
    (model,) = read_models(spark, data_dir, [LOG_REG])
    predictions = experiments.warm_start(
        _read_games(spark, data_dir), model, scratch_folder(spark, "models")
    )
    return predictions.select("game_id", *FEATURE_COLUMNS, "start_pred", "pred")


def export_trained_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three models and publish their team embeddings with names and a two-dimensional projection."""
    fit_result = fit_on_seasons(
        _read_games(spark, data_dir),
        [build_default_estimator(name) for name in MODEL_NAMES],
    )
    return export_embeddings(
        fit_result.models,
        read_table(spark, data_dir, "teams"),
        scratch_folder(spark, "embeddings"),
    )


def fit_team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a strength rating for each team from head-to-head results."""
    return strengths.fit_team_strengths(_read_games(spark, data_dir))


def win_share_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season metrics for a baseline that uses only the teams' win rates in earlier seasons."""
    return final_metrics(
        win_share_predictions(_read_games(spark, data_dir)), ["season"]
    ).drop("log_loss")


WIN_SHARE_BASELINE_SQL = f"""
WITH {EXAMPLES_CTE},
shares AS (
    SELECT s.season, team1 AS team_id, avg(outcome) AS share
    FROM (SELECT DISTINCT season FROM mirrored) s JOIN mirrored e ON e.season < s.season GROUP BY s.season, team1
),
predicted AS (
    SELECT e.season, outcome, (1 + (coalesce(a.share, 0.5) - coalesce(b.share, 0.5))) / 2 AS pred
    FROM mirrored e
    LEFT JOIN shares a ON a.season = e.season AND a.team_id = team1
    LEFT JOIN shares b ON b.season = e.season AND b.team_id = team2
)
SELECT season, count(*) AS n_rows, avg(pow(pred - outcome, 2)) AS brier,
       avg(((pred >= 0.5)::INT = outcome)::INT) AS accuracy
FROM predicted GROUP BY season"""


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


def _train(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    training_result = train_models(
        spark,
        _read_games(spark, data_dir),
        [build_default_estimator(model_type)],
        scratch_folder(spark, "training"),
    )
    return training_result.report["scored_examples"].select(
        "game_id", *FEATURE_COLUMNS, "pred"
    )
