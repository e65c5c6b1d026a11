"""The evaluation report: the tables behind a model's diagnostic charts, for any number of models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from hoopcast.models.model import WinProbabilityModel, union_embeddings, score_long
from hoopcast.operators import curves, metrics
from hoopcast.operators.embeddings import project_embeddings
from hoopcast.operators.examples import MarginMode
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.session import (
    map_concurrently,
    with_own_scratch,
    write_table,
    write_tables,
)
from hoopcast.sources.versions import replacing

SCORED_COLUMNS = ("game_id", "season", "team1", "team2", "score_diff", "outcome")
SUMMARY_METRICS = (
    "tn",
    "fp",
    "fn",
    "tp",
    "brier",
    "roc_auc",
    "mean_precision",
    "explained_variance",
)


@with_own_scratch
def evaluate_models(
    games: DataFrame,
    models: Sequence[WinProbabilityModel],
    location: str,
    margin_mode: MarginMode = "truncated",
    decimals: int | None = 6,
) -> dict[str, DataFrame]:
    """Evaluate models on the latest season, replacing an earlier report.

    Rounding the predictions keeps the curves' ties, and so their points, the same on any platform.
    """
    examples = SeasonSplit.fit(games).validation_examples(games, margin_mode)
    with replacing(games.sparkSession, location) as folder:
        return write_evaluation(examples, models, folder, decimals)


def write_evaluation(
    examples: DataFrame,
    models: Sequence[WinProbabilityModel],
    folder: str,
    decimals: int | None = None,
) -> dict[str, DataFrame]:
    """Score the examples once and write these tables, each with a `model_name` column, into a new folder.

    `scored_examples`, `metrics`, `confusion`, `calibration`, `histogram`, `density`, `roc_curve`,
    `precision_recall_curve`, `curve_summary`, and `projection`, in which a model without embeddings has no rows.
    """
    scored = score_long(examples.select(*SCORED_COLUMNS), models)
    if decimals is not None:
        scored = scored.withColumn(
            "pred", rint(col("pred") * 10**decimals) / 10**decimals
        )
    scored = write_table(scored, f"{folder}/scored_examples")

    def threshold_tables() -> dict[str, DataFrame]:
        levels = curves.count_by_threshold(scored)
        return {
            "roc_curve": curves.roc_curve(levels),
            "precision_recall_curve": curves.precision_recall_curve(levels),
            "curve_summary": curves.curve_summary(levels),
        }

    # Several of these start with a pass of their own, so they are also built side by side.
    builders = [
        threshold_tables,
        lambda: {"density": metrics.prediction_density(scored)},
        lambda: {"histogram": metrics.prediction_histogram(scored)},
        lambda: {
            "projection": project_embeddings(union_embeddings(models)).drop("embedding")
        },
        lambda: {
            "metrics": metrics.final_metrics(scored),
            "confusion": metrics.classification_metrics(
                metrics.confusion_matrix(scored)
            ),
            "calibration": metrics.calibration_curve(scored),
        },
    ]
    written = map_concurrently(
        examples.sparkSession, lambda build: write_tables(build(), folder), builders
    )
    return {"scored_examples": scored} | {
        name: table for tables in written for name, table in tables.items()
    }


def summary_metrics(report: Mapping[str, DataFrame]) -> DataFrame:
    """One row per model with the numbers that its charts are captioned with."""
    explained = (
        report["projection"]
        .groupBy("model_name")
        .agg(F.max("explained_variance").alias("explained_variance"))
    )
    return (
        report["metrics"]
        .join(report["confusion"].drop("accuracy"), "model_name")
        .join(report["curve_summary"], "model_name")
        .join(explained, "model_name", "left")
        .selectExpr("model_name", "n_rows AS n_examples", *SUMMARY_METRICS)
    )
