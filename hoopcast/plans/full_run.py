"""End-to-end pipeline: profile the games, fit and evaluate the three models, and write their submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.games import DETAILED_COLUMNS, RESULT_COLUMNS
from hoopcast.functions.matchups import FORECAST_SEASON
from hoopcast.models.audits import margin_leakage_report
from hoopcast.models.estimator import WinProbabilityClassifier
from hoopcast.models.model import MODEL_NAMES
from hoopcast.operators.examples import MarginMode
from hoopcast.operators.matchups import TeamRanges
from hoopcast.operators.summary import GameSummary
from hoopcast.plans.predict import write_all_matchups
from hoopcast.plans.profile import write_profile
from hoopcast.plans.train import (
    SeasonFit,
    TrainingResult,
    fit_on_seasons,
    build_default_estimator,
    write_trained_models,
)
from hoopcast.session import (
    materialize,
    run_concurrently,
    with_own_scratch,
    write_table,
)
from hoopcast.sources.games import GamesSource, load_games
from hoopcast.sources.versions import replacing


@with_own_scratch
def full_run(
    spark: SparkSession,
    source: GamesSource,
    location: str,
    estimators: Sequence[WinProbabilityClassifier] | None = None,
    margin_mode: MarginMode = "truncated",
    season: int = FORECAST_SEASON,
    single_file: bool = False,
) -> DataFrame:
    """Write `profile`, the training outputs, `submissions` and `comparison`, and return the model comparison.

    Also writes `margin_leak`, with validation metrics computed without the margin feature. These estimate how the
    submissions will perform. The previous run's outputs are replaced atomically, so they are always consistent.

    The games are scanned four times: for the summary, the correlations, training and the latest season.
    """
    games = load_games(spark, source, DETAILED_COLUMNS)
    estimators = estimators or [build_default_estimator(name) for name in MODEL_NAMES]
    summary = GameSummary.of(games)
    split = summary.season_split().require_two_seasons()
    validation_games = materialize(
        games.filter(split.is_validation()).select("game_id", *RESULT_COLUMNS)
    )

    def run_training(output_dir: str) -> TrainingResult:
        models = fit_on_seasons(games, estimators, margin_mode, split).models
        return write_trained_models(
            SeasonFit(
                models, split, split.validation_examples(validation_games, margin_mode)
            ),
            output_dir,
        )

    def run_profiling(output_dir: str) -> TeamRanges:
        write_profile(games, f"{output_dir}/profile", summary)
        return TeamRanges.of(materialize(summary.team_records()))

    with replacing(spark, location) as output_dir:
        training_result, team_ranges = run_concurrently(
            spark, lambda: run_training(output_dir), lambda: run_profiling(output_dir)
        )
        submissions, _ = run_concurrently(
            spark,
            lambda: write_all_matchups(
                team_ranges,
                training_result.models,
                f"{output_dir}/submissions",
                season,
                single_file,
            ),
            lambda: write_table(
                margin_leakage_report(validation_games, training_result.models, split),
                f"{output_dir}/margin_leak",
            ),
        )
        comparison = (
            training_result.report["metrics"]
            .join(submissions.groupBy("model_name").count(), "model_name", "left")
            .selectExpr(
                "model_name",
                f"{2 * split.n_train_games}L AS n_train",
                "n_rows AS n_val",
                "zeroifnull(count) AS n_matchups",
                "brier",
                "accuracy",
            )
        )
        return write_table(comparison, f"{output_dir}/comparison")
