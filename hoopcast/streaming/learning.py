"""Incrementally train a saved model on streaming results, saving one version per micro-batch."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from hoopcast.functions.probabilities import brier_score
from hoopcast.models.estimator import WinProbabilityClassifier
from hoopcast.models.model import WinProbabilityModel
from hoopcast.operators.examples import MarginMode, MarginScaler, mirror_games
from hoopcast.operators.repeats import deduplicate_by_max
from hoopcast.session import create_local_dataframe, with_own_scratch
from hoopcast.sources import files, versions
from hoopcast.sources.saved_models import load_model, model_location, write_model
from hoopcast.streaming.runner import AVAILABLE_NOW, Trigger, start

# Use just enough epochs to fit each batch's teams without catastrophic forgetting of earlier batches.
INCREMENTAL_FIT_PARAMS = {"maxIter": 2, "stepSize": 0.01}

_UPDATE_FILE = "update.json"


class _UpdateMetrics(NamedTuple):
    """Metrics saved with each model version. The last two fields are cumulative and used to scale the margin."""

    batch_id: int = -1
    n_examples: int = 0
    brier_before: float | None = None
    brier_after: float | None = None
    n_examples_to_date: int = 0
    margin_squares_to_date: float = 0.0


_UPDATE_SCHEMA = """batch_id bigint, n_examples bigint, brier_before double, brier_after double,
                    n_examples_to_date bigint, margin_squares_to_date double"""


def keep_training(
    games: DataFrame,
    model: WinProbabilityModel,
    location: str,
    margin_mode: MarginMode = "truncated",
    trigger: Trigger = AVAILABLE_NOW,
    **overrides: Any,
) -> StreamingQuery:
    """Train on each micro-batch, warm-starting from the latest version `load_model` finds under `<location>/models`.

    Each version records its batch ID, so a batch replayed after a restart is not trained on twice. A batch with no
    complete games creates no version.
    """

    @with_own_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        model_path = model_location(f"{location}/models", model.name)
        latest_folder = versions.find_current_version(spark, model_path)
        prev_metrics = (
            _read_update(spark, latest_folder) if latest_folder else _UpdateMetrics()
        )
        if prev_metrics.batch_id >= batch_id:
            return
        initial_model = (
            load_model(spark, f"{location}/models", model.name)
            if latest_folder
            else model
        )
        estimator = WinProbabilityClassifier(
            model.name, initial_model, **(INCREMENTAL_FIT_PARAMS | overrides)
        )
        if result := _train_on_batch(
            estimator, mirror_games(batch_df), margin_mode, prev_metrics
        ):
            new_model, metrics = result
            with versions.replacing(spark, model_path) as folder:
                write_model(new_model, folder)
                files.write_json(
                    spark,
                    f"{folder}/{_UPDATE_FILE}",
                    metrics._replace(batch_id=batch_id)._asdict(),
                )

    return start(
        games.sparkSession,
        games.writeStream.foreachBatch(process_batch),
        location,
        trigger,
    )


def read_updates(spark: SparkSession, location: str, model_name: str) -> DataFrame:
    """Return one row per saved version, with the Brier score on its batch before and after training.

    Use `brier_before` to measure progress: it is out-of-sample, because the model had not yet seen those games.
    """
    model_path = model_location(f"{location}/models", model_name)
    if latest_folder := versions.find_current_version(spark, model_path):
        metrics_df = spark.read.schema(_UPDATE_SCHEMA).json(
            f"{files.escape_glob(model_path)}/v*/{_UPDATE_FILE}"
        )
        version = (
            regexp_extract("_metadata.file_path", "/v([0-9]+)/[^/]*$", 1)
            .cast("int")
            .alias("version")
        )
        # An uncommitted version is either newer than the latest commit or superseded by a retry of its batch.
        versioned_df = metrics_df.select(version, "*").filter(
            col("version") <= versions.version_number(latest_folder)
        )
        updates_df = deduplicate_by_max(
            versioned_df.dropna(subset="batch_id"), ["batch_id"], ["version"]
        ).orderBy("version")
    else:
        updates_df = create_local_dataframe(spark, [], f"version int, {_UPDATE_SCHEMA}")
    return updates_df.select(lit(model_name).alias("model_name"), "*").drop(
        "margin_squares_to_date"
    )


def _train_on_batch(
    estimator: WinProbabilityClassifier,
    mirrored_df: DataFrame,
    margin_mode: MarginMode,
    prev_metrics: _UpdateMetrics,
) -> tuple[WinProbabilityModel, _UpdateMetrics] | None:
    n_examples, sum_sq = mirrored_df.selectExpr(
        "count(*)", "sum(double(margin) * margin)"
    ).first()
    if not n_examples:
        return None
    n_total = prev_metrics.n_examples_to_date + n_examples
    sum_sq_total = prev_metrics.margin_squares_to_date + sum_sq
    scaler = MarginScaler.from_sums(n_total, 0, int(sum_sq_total))
    examples_df = mirrored_df.withColumn("score_diff", scaler.score_diff(margin_mode))
    model = estimator.fit(examples_df)
    scored_df = model.score(
        estimator.initial_model.score(examples_df, "before"), "after"
    )
    brier_scores = scored_df.agg(brier_score("before"), brier_score("after")).first()
    return model, _UpdateMetrics(
        prev_metrics.batch_id, n_examples, *brier_scores, n_total, sum_sq_total
    )


def _read_update(spark: SparkSession, folder: str) -> _UpdateMetrics:
    return _UpdateMetrics(**files.read_json(spark, f"{folder}/{_UPDATE_FILE}"))
