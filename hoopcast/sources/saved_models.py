"""Save and load models.

A model's folder contains `embeddings/` (Parquet), `weights.json`, `metadata.json` and, if it was trained by this
library, `training.json`. Models can also be read from two tables: a weights table with one row per model and an
embeddings table with one row per model and team.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hoopcast.models.model import (
    MODEL_NAMES,
    Head,
    ModelMetadata,
    TrainingRecord,
    WinProbabilityModel,
    union_embeddings,
)
from hoopcast.session import map_concurrently, create_local_dataframe, write_table
from hoopcast.sources import files, versions
from hoopcast.sources.tables import read_table

logger = logging.getLogger(__name__)

_EMBEDDINGS_SCHEMA = "team_id bigint, embedding array<float>"


def read_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES
) -> list[WinProbabilityModel]:
    """Read the named models from the `saved_models` and `team_embeddings` tables in `data_dir`."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("saved_models", "team_embeddings")
    )
    return models_from_tables(*tables, names)


def models_from_tables(
    saved_models_df: DataFrame,
    embeddings_df: DataFrame,
    names: Sequence[str] = MODEL_NAMES,
) -> list[WinProbabilityModel]:
    """Build the named models in order. Only weights are collected to the driver; embeddings stay distributed."""
    rows_by_name = {
        row.model_name: row
        for row in saved_models_df.filter(col("model_name").isin(*names)).collect()
    }
    missing_names = [name for name in names if name not in rows_by_name]
    if missing_names:
        raise LookupError(f"There is no saved model named {', '.join(missing_names)}")
    return [
        _build_validated_model(
            name,
            Head.of(rows_by_name[name]),
            embeddings_df.filter(col("model_name") == name).select(
                "team_id", "embedding"
            ),
            ModelMetadata.parse(rows_by_name[name].metadata_json),
        )
        for name in names
    ]


def write_model(model: WinProbabilityModel, folder: str) -> None:
    """Write a model to a new folder, regenerating its metadata to match the model."""
    spark = model.embeddings.sparkSession
    embeddings_df = model.embeddings.selectExpr(
        "bigint(team_id)", "cast(embedding AS array<float>)"
    )
    written_df = write_table(embeddings_df, f"{folder}/embeddings")
    num_teams = model.metadata.num_teams
    if num_teams is None:
        num_teams = written_df.selectExpr("coalesce(max(team_id) + 1, 0)").first()[0]
    weights = {name: tensor.tolist() for name, tensor in model.head._asdict().items()}
    metadata = ModelMetadata(num_teams, model.head.embedding_dim, model.name)
    files.write_json(spark, f"{folder}/weights.json", weights)
    files.write_json(spark, f"{folder}/metadata.json", asdict(metadata))
    if model.training:
        files.write_json(spark, f"{folder}/training.json", model.training._asdict())


def save_models(models: Sequence[WinProbabilityModel], root: str) -> None:
    """Save each model under `<root>/<name>`, replacing its previous version and leaving other models unchanged."""
    spark = models[0].embeddings.sparkSession

    def save_model(model: WinProbabilityModel) -> None:
        with versions.replacing(spark, model_location(root, model.name)) as folder:
            write_model(model, folder)

    map_concurrently(spark, save_model, models)


def load_model(spark: SparkSession, root: str, name: str) -> WinProbabilityModel:
    """Load a model using only the files under `<root>/<name>`. Missing metadata falls back to defaults."""
    location = model_location(root, name)
    folder = versions.find_current_version(spark, location) or location
    if not files.exists(spark, f"{folder}/weights.json"):
        raise FileNotFoundError(f"There is no complete model at {location}")
    has_metadata = files.exists(spark, f"{folder}/metadata.json")
    model = _build_validated_model(
        name,
        Head.of(files.read_json(spark, f"{folder}/weights.json")),
        spark.read.schema(_EMBEDDINGS_SCHEMA).parquet(f"{folder}/embeddings"),
        ModelMetadata.parse(
            files.read_bytes(spark, f"{folder}/metadata.json") if has_metadata else None
        ),
    )
    if files.exists(spark, f"{folder}/training.json"):
        model.training = TrainingRecord(
            **files.read_json(spark, f"{folder}/training.json")
        )
    return model


def model_location(root: str, name: str) -> str:
    """Return a model's path under `root`. The name may come from data, so it is validated to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"{name!r} cannot name a model's folder")
    return f"{root.rstrip('/')}/{name}"


def weights_to_dataframe(models: Sequence[WinProbabilityModel]) -> DataFrame:
    """Return one row per model parameter, with `tensor`, `team_id` (-1 for head weights), `pos` and `weight`."""
    heads_df = create_local_dataframe(
        models[0].embeddings.sparkSession,
        [
            (model.name, name, -1, tensor.tolist())
            for model in models
            for name, tensor in model.head._asdict().items()
        ],
        "model_name string, tensor string, team_id bigint, embedding array<float>",
    )
    tensors_df = heads_df.unionByName(
        union_embeddings(models).withColumn("tensor", lit("embedding"))
    )
    return tensors_df.selectExpr(
        "model_name", "tensor", "team_id", "posexplode(embedding) AS (pos, weight)"
    )


def _build_validated_model(
    name: str, head: Head, embeddings_df: DataFrame, metadata: ModelMetadata
) -> WinProbabilityModel:
    if (
        metadata.model_type not in (None, name)
        or metadata.embedding_dim != head.embedding_dim
    ):
        logger.info(
            "The metadata of %s does not describe its weights, which take precedence: %s",
            name,
            metadata,
        )
    return WinProbabilityModel(name, head, embeddings_df, metadata)
