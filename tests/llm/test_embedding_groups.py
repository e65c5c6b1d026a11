import math
from itertools import product

import numpy as np

from hoopcast.llm.embedding_groups import (
    SearchSettings,
    Shard,
    Vectors,
    find_near_duplicate_vectors,
)
from hoopcast.llm.hnsw import Hnsw
from tests.llm.corpus import make_documents_df, to_sorted_tuples
from tests.llm.graphs import reference_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 16))
    tight_cluster = base_vectors[0] + 0.02 * rng.normal(size=(500, 16))
    loose_cluster = base_vectors[1] + 0.2 * rng.normal(size=(100, 16))
    noisy_copies = base_vectors[2:52] + 0.3 * rng.normal(size=(50, 16))
    chain = np.pad(
        [[math.cos(angle), math.sin(angle)] for angle in np.arange(12) * 0.25],
        ((0, 0), (0, 14)),
    )
    vectors = np.vstack(
        [
            base_vectors,
            tight_cluster,
            loose_cluster,
            noisy_copies,
            chain,
            loose_cluster[:5],
            3 * base_vectors[60:63],
        ]
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, root == n)
        for n, root in enumerate(components)
    ]
    result_df = find_near_duplicate_vectors(
        make_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e290]),
        (None, [1e-300, 0.0]),
    ]
    # Vectors 20 and 21 have a cosine similarity exactly at the threshold (19 / 20).
    rows += [
        (20, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (21, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (22, [18.9, -5.0, -3.0, -2.0, -1.0]),
    ]
    rows += [(30, [2.0]), (31, [5.0]), (None, [-1.0])]
    expected = [(n, 0, n, True) for n in range(8)]
    expected += [(10, 3, 10, True)] * 2 + [(11, 3, 10, False), (None, 3, 10, False)]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    expected += [(30, 1, 30, True), (31, 1, 30, False), (None, 0, None, True)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(make_documents_df(spark, rows, SCHEMA)).collect()
    ) == to_sorted_tuples(expected)


def test_hnsw_finds_nearest_neighbours():
    unit_vectors = Vectors(np.random.default_rng(1).normal(size=(3_200, 24))).units
    graph = Hnsw.build(unit_vectors[:3_000], degree=16, beam=40)
    queries = unit_vectors[3_000:]
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    assert all(
        len(set(row[row >= 0])) == (row >= 0).sum()
        for layer in graph.layers
        for row in layer
    )
    nearest = np.argsort(-queries @ unit_vectors[:3_000].T, axis=1)[:, :10]
    assert (
        graph.search(queries, 64)[0][:, :10, None] == nearest[:, None, :]
    ).sum() / nearest.size > 0.95


def test_recall_audit_increases_beam_width_for_low_quality_index():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(2_000, 48))
    settings = SearchSettings(first_beam=1, min_recall=0.95)
    shard = Shard(
        values, Hnsw.build(Vectors(values).units, degree=4, beam=8).layers, settings
    )
    queries = Vectors(values + 0.2 * rng.normal(size=values.shape))

    def compute_recall(beam_width):
        return sum(
            len(query_ids) for query_ids, _, _ in shard.links(queries, beam_width)
        ) / len(values)

    beam_width = shard.audited_beam(queries)
    assert (
        compute_recall(1) < 0.5
        and beam_width < len(values)
        and compute_recall(beam_width) > 0.93
    )


def find_linked_pairs(shard, queries, beam_width):
    links = shard.links(queries, beam_width)
    return {
        pair
        for query_ids, member_ids, is_biclique in links
        for pair in (product if is_biclique else zip)(query_ids, member_ids)
    }


def test_avoids_all_pairs_comparison_for_anisotropic_vectors(monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(5_000, 64)) + 1.6
    values = np.vstack([values, values[:500], np.repeat(values[:5], 100, axis=0)])
    values = rng.permutation(values + 0.3 * rng.normal(size=values.shape))
    queries = Vectors(values)
    cosines = queries.cosines(slice(None), queries, slice(None))
    assert cosines.mean() > 0.7

    shard = Shard(values, Hnsw.build(queries.units, 16, 40).layers, SearchSettings())
    comparison_counts = []
    beam_width = shard.audited_beam(queries)
    for name in ("cosines", "paired_cosines"):

        def cosine_spy(*args, original_method=getattr(Vectors, name)):
            comparison_counts.append((result := original_method(*args)).size)
            return result

        monkeypatch.setattr(Vectors, name, cosine_spy)
    actual = find_linked_pairs(shard, queries, beam_width)
    expected = set(map(tuple, np.argwhere(cosines >= 0.95)))
    assert actual <= expected and len(expected - actual) <= 0.01 * (
        len(expected) - len(values)
    )
    assert sum(comparison_counts) < 0.02 * cosines.size


def test_finds_mutually_unlinked_neighbours_beyond_beam_width():
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(1, 128))
    values = rng.permutation(
        np.vstack(
            [rng.normal(size=(700, 128)), centre + 0.28 * rng.normal(size=(300, 128))]
        )
    )
    shard = Shard(
        values, Hnsw.build(Vectors(values).units, 16, 40).layers, SearchSettings()
    )
    expected = np.argwhere(
        Vectors(centre).cosines(slice(None), shard.vectors, slice(None)) >= 0.95
    )
    assert len(expected) > 250 and find_linked_pairs(shard, Vectors(centre), 16) == set(
        map(tuple, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_documents_df(spark, [], SCHEMA)).collect()
        == []
    )
