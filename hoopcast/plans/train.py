"""Training jobs: fit on the earlier seasons, validate on the latest, then save and evaluate."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.games import RESULT_COLUMNS
from hoopcast.models.estimator import WinProbabilityClassifier, fit_estimators
from hoopcast.models.model import WinProbabilityModel, union_embeddings
from hoopcast.models.schedule import EPOCH_SCHEMA
from hoopcast.operators.embeddings import project_embeddings
from hoopcast.operators.examples import MarginMode
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.operators.teams import with_team_names
from hoopcast.operators.training_logs import loss_summary
from hoopcast.plans.evaluate import write_evaluation
from hoopcast.session import (
    map_concurrently,
    run_concurrently,
    create_local_dataframe,
    with_own_scratch,
    write_tables,
)
from hoopcast.sources.games import GamesSource, load_games
from hoopcast.sources.saved_models import load_model, model_location, write_model
from hoopcast.sources.versions import replace_table, replacing

# A standard run uses fewer epochs and a higher learning rate than the estimator's own defaults.
DEFAULT_TRAINING_PARAMS = {"maxIter": 20, "stepSize": 0.01}


class SeasonFit(NamedTuple):
    """Fitted models, the season split used to fit them, and its validation examples."""

    models: list[WinProbabilityModel]
    split: SeasonSplit
    validation: DataFrame


class TrainingResult(NamedTuple):
    """Models reloaded from storage, the season split, and the evaluation and loss tables."""

    models: list[WinProbabilityModel]
    split: SeasonSplit
    report: dict[str, DataFrame]


def build_default_estimator(
    model_type: str, **overrides: Any
) -> WinProbabilityClassifier:
    return WinProbabilityClassifier(model_type, **(DEFAULT_TRAINING_PARAMS | overrides))


def fit_on_seasons(
    games: DataFrame,
    estimators: Sequence[WinProbabilityClassifier],
    margin_mode: MarginMode = "truncated",
    split: SeasonSplit | None = None,
) -> SeasonFit:
    """Fit estimators concurrently, validating each on the latest season. Requires at least two seasons."""
    split = (split or SeasonSplit.fit(games)).require_two_seasons()
    examples = split.examples(games, margin_mode).withColumn(
        "is_validation", split.is_validation()
    )
    configured_estimators = [
        estimator.copy({estimator.validationIndicatorCol: "is_validation"})
        for estimator in estimators
    ]
    return SeasonFit(
        fit_estimators(configured_estimators, examples),
        split,
        split.validation_examples(games, margin_mode),
    )


@with_own_scratch
def train_models(
    spark: SparkSession,
    source: GamesSource,
    estimators: Sequence[WinProbabilityClassifier],
    location: str,
    margin_mode: MarginMode = "truncated",
) -> TrainingResult:
    """Fit, save and evaluate models, overwriting any previous run."""
    games = load_games(spark, source, RESULT_COLUMNS)
    with replacing(spark, location) as output_dir:
        return write_trained_models(
            fit_on_seasons(games, estimators, margin_mode), output_dir
        )


def write_trained_models(fit_result: SeasonFit, output_dir: str) -> TrainingResult:
    """Write `models/<name>`, `loss_history`, `loss_summary` and `evaluation/*` to a new directory.

    Evaluation runs on the reloaded models, so it verifies the saved artifacts as well as the fit.
    """
    spark = fit_result.validation.sparkSession
    models_root = f"{output_dir}/models"

    def save_and_reload(model: WinProbabilityModel) -> WinProbabilityModel:
        write_model(model, model_location(models_root, model.name))
        return load_model(spark, models_root, model.name)

    def write_losses() -> dict[str, DataFrame]:
        history = loss_history(fit_result.models).coalesce(1)
        summary = loss_summary(history.withColumn("run_id", history.model_name)).drop(
            "run_id"
        )
        return write_tables(
            {"loss_history": history, "loss_summary": summary}, output_dir
        )

    models, loss_tables = run_concurrently(
        spark,
        lambda: map_concurrently(spark, save_and_reload, fit_result.models),
        write_losses,
    )
    report = write_evaluation(fit_result.validation, models, f"{output_dir}/evaluation")
    return TrainingResult(models, fit_result.split, report | loss_tables)


def loss_history(models: Sequence[WinProbabilityModel]) -> DataFrame:
    """Return the loss history of newly fitted models, with one row per model and epoch."""
    rows = [(model.name, *epoch) for model in models for epoch in model.history]
    return create_local_dataframe(
        models[0].embeddings.sparkSession, rows, f"model_name string, {EPOCH_SCHEMA}"
    )


@with_own_scratch
def export_embeddings(
    models: Sequence[WinProbabilityModel], team_names: DataFrame, location: str
) -> DataFrame:
    """Export each model's team embeddings with team names and a two-dimensional projection."""
    projected = with_team_names(
        project_embeddings(union_embeddings(models)), team_names
    )
    columns = (
        "model_name",
        "team_id",
        "team_name",
        "embedding",
        "pc1",
        "pc2",
        "explained_variance",
    )
    return replace_table(projected.select(*columns), location)
