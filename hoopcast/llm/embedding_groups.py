"""Detect near-duplicate embeddings using one HNSW graph per shard.

Distinct vectors are hash-partitioned into shards, and one task builds and stores each shard's graph. Each shard is then
queried with its own vectors and those of all earlier shards, so every pair of vectors is considered once and edges are
symmetric. Tasks read the stored shards directly, which avoids shuffling the vectors again.

The beam width is bounded, but a vector can have any number of near-duplicates. Queries that saturate their beams are
clustered, with each cluster lying within the threshold angle of one of its queries. The triangle inequality around the
centroid then resolves most of a cluster's pairs without comparing them. Tasks return edge counts and a spanning forest
rather than all pairs.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hoopcast.llm import task_files
from hoopcast.llm.arrays import iter_equal_runs, sizes_to_offsets
from hoopcast.llm.components import label_connected_components, union_find_roots
from hoopcast.llm.hnsw import Hnsw
from hoopcast.session import ScratchScope, create_scratch_dir, materialize, task_count
from hoopcast.sources import files

# The arrays stored in a shard file: `values`, `nodes`, `copies` and the graph's layers.
SerializedShard = dict[str, np.ndarray]

_DOT_PRODUCTS_PER_BATCH = 1 << 20
# Rounding tolerance for selecting candidates with single-precision scores or the triangle inequality.
_TOLERANCE = 1e-5
# Each centroid is compared with the whole shard, so smaller clusters first retry with a beam widened by the factor below.
_MIN_CLUSTER_SIZE = 32
_BEAM_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the near-duplicate search.

    `shard_values` limits the number of vector elements per shard, and therefore task memory. `audit_size` is the
    number of sampled queries used to estimate the recall of each search.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.99
    audit_size: int = 400
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 16
    min_shards: int = 4
    shard_values: int = 1 << 23


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings(vec_id, embedding)`.

    Two rows are linked if the search finds the pair and their double-precision cosine similarity is at least
    `min_cosine`. `n_links` counts the other rows directly linked to a row, `component_id` is the smallest `vec_id` in
    its connected component, and `kept` marks the row with that ID.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Identical vectors are always linked, including duplicate rows, and every row is returned. A
    null ID never counts as the smallest and is kept only if its component has no other ID. Other columns are ignored,
    and empty input returns an empty result.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    hashes = struct(
        xxhash64(vector).alias("forward"), xxhash64(reverse(vector)).alias("backward")
    )
    dedup_key = when(is_finite & exists(vector, lambda value: value != 0), hashes)
    with ScratchScope(embeddings.sparkSession) as scope:
        keyed_rows = materialize(
            embeddings.select("vec_id", "embedding", dedup_key.alias("key"))
        )
        grouped = keyed_rows.filter(col("key").isNotNull()).groupBy("key", "embedding")
        distinct_vectors = grouped.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        nodes = materialize(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        search_results = materialize(_search_all_shards(nodes, settings))

        degrees = search_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = label_connected_components(
            nodes, search_results.filter("node != other")
        )
        labels = (
            nodes.drop("embedding")
            .join(degrees, "node", "left")
            .join(components, "node", "left")
        )
        component_id = coalesce("component_id", "first_id", "vec_id")
        return scope.keep(
            keyed_rows.join(materialize(labels), "key", "left").select(
                "vec_id",
                (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


class Vectors:
    """Vectors stored as float64 for exact cosine similarity and as float32 unit vectors for search.

    The float64 vectors are scaled by powers of two to prevent overflow when squaring.
    """

    def __init__(self, values: np.ndarray) -> None:
        exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        self.exact = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)

    def __len__(self) -> int:
        return len(self.norms)

    def cosines(
        self,
        indices: np.ndarray | slice,
        other: Vectors,
        other_indices: np.ndarray | slice,
    ) -> np.ndarray:
        return (
            self.exact[indices]
            @ other.exact[other_indices].T
            / np.outer(self.norms[indices], other.norms[other_indices])
        )

    def paired_cosines(
        self, indices: np.ndarray, other: Vectors, other_indices: np.ndarray
    ) -> np.ndarray:
        return np.einsum(
            "ij,ij->i", self.exact[indices], other.exact[other_indices]
        ) / (self.norms[indices] * other.norms[other_indices])

    def angles(self, indices: np.ndarray | slice, centroid: Vectors) -> np.ndarray:
        return np.arccos(self.cosines(indices, centroid, slice(None))[:, 0].clip(-1, 1))


class Edges(NamedTuple):
    """Edges between `queries` and shard `members`: paired element-wise, or their full cross product if `complete`."""

    queries: np.ndarray
    members: np.ndarray
    complete: bool = False


class Shard:
    """A shard's vectors and their HNSW graph."""

    def __init__(
        self, values: np.ndarray, layers: list[np.ndarray], settings: SearchSettings
    ) -> None:
        self.vectors = Vectors(values)
        self.settings = settings
        self.graph = Hnsw(self.vectors.units, layers)

    def audited_beam(self, queries: Vectors) -> int:
        """Choose a beam width by doubling it until the mean per-query recall reaches `min_recall` on two samples.

        One sample is drawn from the queries. Since those may have very few true neighbors, the other consists of
        synthetic probes: shard members rotated by just under the threshold angle.
        """
        rng = np.random.default_rng(0)
        sample_size = self.settings.audit_size
        base_vectors = self.vectors.units[
            rng.permutation(len(self.vectors))[:sample_size]
        ].astype(np.float64)
        orthogonal = rng.normal(size=base_vectors.shape)
        orthogonal -= (
            base_vectors * np.einsum("ij,ij->i", orthogonal, base_vectors)[:, None]
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + _TOLERANCE
        angle = 0.99 * math.acos(self.settings.min_cosine)
        probes = Vectors(math.cos(angle) * base_vectors + math.sin(angle) * orthogonal)

        beam_width = self.settings.first_beam
        for sample in (
            probes,
            Vectors(queries.exact[rng.permutation(len(queries))[:sample_size]]),
        ):
            exact_counts = self._count_links(sample, len(self.vectors))
            min_recall_sum = self.settings.min_recall * np.count_nonzero(exact_counts)
            while (
                beam_width < len(self.vectors)
                and (self._count_links(sample, beam_width) / exact_counts.clip(1)).sum()
                < min_recall_sum
            ):
                beam_width *= 2
        return beam_width

    def links(self, queries: Vectors, beam_width: int) -> Iterator[Edges]:
        """Yield each discovered edge once. The search is exhaustive if `beam_width` is at least the shard size."""
        pending = np.arange(len(queries))
        for width, min_cluster_size in (
            (beam_width, _MIN_CLUSTER_SIZE),
            (_BEAM_GROWTH_FACTOR * beam_width, 2),
        ):
            if width < len(self.vectors) and len(pending):
                edges, saturated_groups, is_stuck = self._search(
                    queries, pending, width
                )
                yield from edges
                unresolved = [pending[is_stuck]]
                for cluster in (
                    cluster
                    for group in saturated_groups
                    for cluster in self._clumps(queries, group)
                ):
                    if len(cluster) < min_cluster_size:
                        unresolved.append(cluster)
                    else:
                        yield from self._around_centre(queries, cluster)
                pending = np.concatenate(unresolved)
        yield from self._compared(queries, pending, np.arange(len(self.vectors)))

    def _search(
        self, queries: Vectors, query_indices: np.ndarray, beam_width: int
    ) -> tuple[list[Edges], list[np.ndarray], np.ndarray]:
        """Run a beam search and return the resolved queries' edges, saturated query groups and a stuck-query mask.

        A query is saturated if every node in its beam is a match; those with overlapping beams are grouped. A query is
        stuck if its beam is mostly near-duplicates of its last node, which may have held the search in a local optimum.
        """
        threshold = self.settings.min_cosine
        edges = []
        saturated_beams = []
        is_stuck = []
        for batch in _split_into_batches(
            query_indices, beam_width * queries.units.shape[1]
        ):
            nodes, scores = self.graph.search(queries.units[batch], beam_width)
            is_candidate = scores >= threshold - _TOLERANCE
            is_near_last = (
                self.graph.similarities(self.vectors.units[nodes[:, -1]], nodes)
                >= threshold
            )
            is_saturated = is_candidate[:, -1]
            is_stuck.append(
                ~is_saturated
                & (
                    (nodes[:, -1] < 0)
                    | (is_near_last.sum(axis=1) > max(1, beam_width // 2))
                )
            )
            row, column = np.nonzero(
                is_candidate & ~(is_saturated | is_stuck[-1])[:, None]
            )
            is_match = (
                queries.paired_cosines(batch[row], self.vectors, nodes[row, column])
                >= threshold
            )
            edges.append(Edges(batch[row[is_match]], nodes[row, column][is_match]))
            saturated_beams.append(
                np.column_stack([batch[is_saturated], nodes[is_saturated]])
            )

        saturated_queries, nodes = np.hsplit(np.vstack(saturated_beams), [1])
        group_ids = union_find_roots(
            len(self.vectors), np.repeat(nodes[:, 0], beam_width), nodes.ravel()
        )[nodes[:, 0]]
        order = np.lexsort((saturated_queries[:, 0], group_ids))
        return (
            edges,
            [
                saturated_queries[order[run], 0]
                for run in iter_equal_runs(group_ids[order])
            ],
            np.concatenate(is_stuck),
        )

    def _clumps(self, queries: Vectors, group: np.ndarray) -> Iterator[np.ndarray]:
        """Greedily split a group, which may be a long chain, into clusters around the first remaining query."""
        while len(group):
            is_near = (
                queries.units[group] @ queries.units[group[0]]
                >= self.settings.min_cosine - _TOLERANCE
            )
            yield group[is_near]
            group = group[~is_near]

    def _around_centre(self, queries: Vectors, cluster: np.ndarray) -> Iterator[Edges]:
        """Yield a cluster's edges, pruning comparisons with the triangle inequality.

        The angle between a query and a member lies between the difference and the sum of their angles to the centroid.
        """
        centroid = Vectors(queries.units[cluster].mean(axis=0, keepdims=True))
        max_angle = math.acos(self.settings.min_cosine)
        query_angles = queries.angles(cluster, centroid)
        member_angles = self.vectors.angles(slice(None), centroid)
        for in_band in (query_angles < max_angle / 2, query_angles >= max_angle / 2):
            if in_band.any():
                radius = query_angles[in_band].max() + _TOLERANCE
                matches_all = member_angles < max_angle - radius
                if matches_all.any():
                    yield Edges(
                        cluster[in_band], np.flatnonzero(matches_all), complete=True
                    )
                yield from self._compared(
                    queries,
                    cluster[in_band],
                    np.flatnonzero(~matches_all & (member_angles < max_angle + radius)),
                )

    def _compared(
        self, queries: Vectors, query_indices: np.ndarray, member_indices: np.ndarray
    ) -> Iterator[Edges]:
        for batch in _split_into_batches(query_indices, max(1, len(member_indices))):
            row, column = np.nonzero(
                queries.cosines(batch, self.vectors, member_indices)
                >= self.settings.min_cosine
            )
            yield Edges(batch[row], member_indices[column])

    def _count_links(self, queries: Vectors, beam_width: int) -> np.ndarray:
        counts = np.zeros(len(queries), np.int64)
        for query_indices, member_indices, complete in self.links(queries, beam_width):
            np.add.at(counts, query_indices, len(member_indices) if complete else 1)
        return counts


def _split_into_batches(rows: np.ndarray, cost_per_row: int) -> list[np.ndarray]:
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // cost_per_row)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _search_all_shards(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return `(node, other, n_links)`: each linked node's local component root and edge count, per shard pair."""
    spark = nodes.sparkSession
    shard_dir = files.qualify_path(spark, create_scratch_dir(spark, "graphs"))

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("backward")
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        graph = Hnsw.build(Vectors(values).units, settings.degree, settings.build_beam)
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *graph.layers,
            values=values,
            nodes=table["node"],
            copies=table["copies"],
        )
        filename = task_files.write_new_file(
            shard_dir, "shard", ".npz", [buffer.getbuffer()]
        )
        return table.select(["length", "shard"])[:1].append_column("file", [[filename]])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            loaded_shards = {
                filename: dict(
                    np.load(io.BytesIO(task_files.read(shard_dir, filename)))
                )
                for filename in set(pair.values())
            }
            yield _search_shard_pair(
                loaded_shards[pair["queries"]], loaded_shards[pair["file"]], settings
            )

    with_length = nodes.select(
        "node", "copies", "embedding", size("embedding").alias("length"), "key.*"
    )
    n_shards = greatest(
        ceil(F.sum("length") / settings.shard_values), lit(settings.min_shards)
    )
    shard_counts = materialize(
        with_length.groupBy("length").agg(n_shards.alias("n_shards"))
    )
    with_shard = with_length.join(shard_counts, "length").withColumn(
        "shard", pmod("forward", "n_shards")
    )
    total_shards, n_pairs = shard_counts.agg(
        F.sum("n_shards"), F.sum(expr("n_shards * (n_shards + 1) DIV 2"))
    ).first()
    shard_groups = with_shard.repartition(
        4 * (total_shards or 1), "length", "shard"
    ).groupBy("length", "shard")
    shards = materialize(
        shard_groups.applyInArrow(build_shard, "length int, shard long, file string")
    )

    query_shard_ids = shards.select(
        "length", "file", explode(sequence(lit(0), "shard")).alias("shard")
    )
    shard_pairs = query_shard_ids.join(
        shards.withColumnRenamed("file", "queries"), ["length", "shard"]
    ).select("queries", "file")
    n_partitions = task_count(spark, n_pairs or 1, fewest=1, most=1)
    return shard_pairs.repartition(n_partitions).mapInArrow(
        search_partition, "node long, other long, n_links long"
    )


def _search_shard_pair(
    query_shard: SerializedShard,
    target_shard: SerializedShard,
    settings: SearchSettings,
) -> pa.RecordBatch:
    """Query `target_shard` with the vectors of `query_shard`, which may be the same shard."""
    layers = [layer for name, layer in target_shard.items() if name.startswith("arr_")]
    shard = Shard(target_shard["values"], layers, settings)
    queries = Vectors(query_shard["values"])
    if query_shard is target_shard:
        member_offset = 0
        nodes = target_shard["nodes"]
        copies = target_shard["copies"]
    else:
        member_offset, nodes, copies = len(queries), *(
            np.append(query_shard[name], target_shard[name])
            for name in ("nodes", "copies")
        )

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for query_indices, member_indices, complete in shard.links(
        queries, shard.audited_beam(queries)
    ):
        # Count a pair only if the query has the smaller index, which is always true across two different shards.
        member_indices = member_indices + member_offset
        if complete:
            query_cumsum = sizes_to_offsets(copies[query_indices])
            member_cumsum = sizes_to_offsets(copies[member_indices])
            n_links[query_indices] += (
                member_cumsum[-1]
                - member_cumsum[
                    np.searchsorted(member_indices, query_indices, side="right")
                ]
            )
            n_links[member_indices] += query_cumsum[
                np.searchsorted(query_indices, member_indices)
            ]
            endpoints = np.stack(
                np.broadcast_arrays(
                    query_indices[0], np.append(query_indices, member_indices)
                )
            )
        else:
            endpoints = np.stack([query_indices, member_indices])[
                :, query_indices < member_indices
            ]
            np.add.at(n_links, endpoints.ravel(), copies[endpoints[::-1]].ravel())
        roots_to_merge = roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
        roots = union_find_roots(len(nodes), *roots_to_merge)[roots]
    is_linked = n_links > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "other": nodes[roots[is_linked]],
            "n_links": n_links[is_linked],
        }
    )
