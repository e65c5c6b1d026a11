"""Operators for team embeddings: rows of `team_id` and `embedding`, one table per `model_name`."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from hoopcast.operators.vectors import to_matrix
from hoopcast.session import materialize, task_count

TEAMS_PER_TILE_SIDE = 512
TILES_PER_TASK = (1, 64)

_SCATTER_SCHEMA = (
    "model_name string, n bigint, mean array<double>, scatter array<double>"
)
_AXES_SCHEMA = "model_name string, axes array<array<double>>, centre array<double>, explained_variance double"
_NEIGHBOUR_SCHEMA = (
    "model_name string, team_id bigint, neighbour_id bigint, distance double"
)


def attach_embeddings(matchups: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Join one model's embeddings on `team1` and `team2` as `embedding1` and `embedding2`; null for unknown teams."""
    joined = matchups
    for side in "12":
        vectors = embeddings.selectExpr(
            f"team_id AS team{side}", f"embedding AS embedding{side}"
        )
        joined = joined.join(vectors, f"team{side}", "left")
    return joined.select(*matchups.columns, "embedding1", "embedding2")


def assemble_features(
    matchups: DataFrame, embeddings: DataFrame, embedding_dim: int
) -> DataFrame:
    """Add the `features` vector: both embeddings (zeros for an unknown team) followed by `score_diff`."""
    zeros = f"array_repeat(0D, {embedding_dim})"
    return attach_embeddings(matchups, embeddings).selectExpr(
        *matchups.columns,
        "embedding1 IS NOT NULL AS team1_known",
        "embedding2 IS NOT NULL AS team2_known",
        f"concat(coalesce(embedding1, {zeros}), coalesce(embedding2, {zeros}), array(double(score_diff))) AS features",
    )


def principal_axes(embeddings: DataFrame) -> DataFrame:
    """Compute each model's top two principal `axes`, the mean's projection onto them and their `explained_variance`.

    Each partition is reduced to one scatter matrix per model, so only those small matrices are shuffled.
    """
    scatters = embeddings.select("model_name", "embedding").mapInArrow(
        _scatter_per_model, _SCATTER_SCHEMA
    )
    return scatters.groupBy("model_name").applyInArrow(_leading_axes, _AXES_SCHEMA)


def project_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add each embedding's centred PCA coordinates `pc1` and `pc2`, and its model's `explained_variance`."""
    pc_sql = "aggregate(zip_with(embedding, axes[{0}], (x, a) -> x * a), -centre[{0}], (total, x) -> total + x)"
    coordinates = expr(pc_sql.format(0)).alias("pc1"), expr(pc_sql.format(1)).alias(
        "pc2"
    )
    with_axes = embeddings.join(
        materialize(principal_axes(embeddings)), "model_name", "left"
    )
    return with_axes.select(*embeddings.columns, *coordinates, "explained_variance")


def nearest_teams(
    embeddings: DataFrame, k: int = 5, tile_side: int = TEAMS_PER_TILE_SIDE
) -> DataFrame:
    """Find each team's exact `k` nearest neighbours per model, ranked (`place`) by Euclidean `distance`, then ID.

    A team is never its own neighbour. The distance matrix is split into tiles of bounded size. Each tile emits only
    its top `k` per team, so the full set of pairs is never materialised.
    """
    teams = materialize(embeddings.select("model_name", "team_id", "embedding"))
    n_models, n_teams = (
        teams.groupBy("model_name").count().selectExpr("count(*)", "max(count)").first()
    )
    n_blocks = math.ceil((n_teams or 1) / tile_side)
    n_tasks = task_count(
        embeddings.sparkSession, n_models * n_blocks**2, *TILES_PER_TASK
    )

    block_sql = f"pmod(xxhash64(team_id), {n_blocks})"
    all_blocks_sql = f"explode(sequence(0L, {n_blocks - 1}))"
    keys = ["model_name", "i", "j"]
    queries, candidates = (
        teams.toDF(*teams.columns)
        .selectExpr("*", f"{i} AS i", f"{j} AS j")
        .repartition(n_tasks, *keys)
        .groupBy(keys)
        for i, j in ((block_sql, all_blocks_sql), (all_blocks_sql, block_sql))
    )
    tile_top_k = queries.cogroup(candidates).applyInArrow(
        partial(_find_k_nearest, k), _NEIGHBOUR_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("model_name", "team_id").orderBy("distance", "neighbour_id")
    )
    ranked = tile_top_k.select(
        "model_name", "team_id", rank.alias("place"), "neighbour_id", "distance"
    )
    return ranked.filter(col("place") <= k)


class _ScatterStats(NamedTuple):
    """Count, mean and scatter matrix (the sum of outer products of deviations from the mean)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray


def _merge_scatter_stats(parts: Sequence[_ScatterStats]) -> _ScatterStats:
    n = sum(part.n for part in parts)
    mean = sum(part.n * part.mean for part in parts) / n
    scatter = sum(
        part.scatter + part.n * np.outer(part.mean - mean, part.mean - mean)
        for part in parts
    )
    return _ScatterStats(n, mean, scatter)


def _scatter_per_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, _ScatterStats] = {}
    for batch in batches:
        for name in batch["model_name"].unique().to_pylist():
            vectors = to_matrix(
                batch["embedding"].filter(pc.equal(batch["model_name"], name))
            )
            deviations = vectors - vectors.mean(axis=0)
            batch_stats = _ScatterStats(
                len(vectors), vectors.mean(axis=0), deviations.T @ deviations
            )
            totals[name] = (
                _merge_scatter_stats([totals[name], batch_stats])
                if name in totals
                else batch_stats
            )
    for name, (n, mean, scatter) in totals.items():
        yield pa.record_batch(
            {
                "model_name": [name],
                "n": [n],
                "mean": [mean],
                "scatter": [scatter.ravel()],
            }
        )


def _leading_axes(parts: pa.Table) -> pa.Table:
    means = to_matrix(parts["mean"])
    scatters = to_matrix(parts["scatter"]).reshape(len(parts), means.shape[1], -1)
    _, mean, scatter = _merge_scatter_stats(
        [_ScatterStats(*part) for part in zip(parts["n"].to_pylist(), means, scatters)]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    # An eigenvector's sign is arbitrary; making its largest loading positive keeps charts stable between runs.
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[:-3:-1]
    ]
    explained_ratio = (
        eigenvalues[-2:].sum() / scatter.trace() if scatter.trace() > 0 else None
    )
    return pa.table(
        {
            "model_name": parts["model_name"][:1],
            "axes": [axes],
            "centre": [[axis @ mean for axis in axes]],
            "explained_variance": pa.array([explained_ratio], pa.float64()),
        }
    )


def _find_k_nearest(k: int, askers: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the `k` nearest candidates per query team in `askers`. Sorts candidates so `argmin` breaks ties by ID."""
    candidates = candidates.sort_by("team_id")
    query_ids = askers["team_id"].to_numpy()
    candidate_ids = candidates["team_id"].to_numpy()
    distances = np.where(query_ids[:, None] == candidate_ids, np.inf, 0.0)
    if distances.size:
        for x, y in zip(
            to_matrix(askers["embedding"]).T.copy(),
            to_matrix(candidates["embedding"]).T.copy(),
        ):
            distances += np.square(x[:, None] - y)
    distances = np.sqrt(distances)

    row_indices = np.arange(len(askers))
    knn_indices = np.zeros((min(k, len(candidates)), len(askers)), np.intp)
    knn_distances = np.zeros(knn_indices.shape)
    for rank in range(len(knn_indices)):
        knn_indices[rank] = distances.argmin(axis=1)
        knn_distances[rank] = distances[row_indices, knn_indices[rank]]
        distances[row_indices, knn_indices[rank]] = np.inf
    valid_mask = np.isfinite(knn_distances)
    top_k = askers.select(["model_name", "team_id"]).take(np.nonzero(valid_mask)[1])
    neighbour_ids = candidate_ids[knn_indices[valid_mask]]
    return top_k.append_column("neighbour_id", [neighbour_ids]).append_column(
        "distance", [knn_distances[valid_mask]]
    )
