import random
import re

import numpy as np
import pytest
import xxhash

from hoopcast.llm.components import find_component_roots
from hoopcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from hoopcast.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, to_sorted_tuples, random_text
from tests.llm.graphs import reference_component_ids


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)


def random_clustered_fingerprints(seed, count):
    """Generate clusters and chains of fingerprints separated by small Hamming distances."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(fingerprints))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [random_text(rng, 1_500) for _ in range(8)]
    texts += [
        f"{rng.choice(texts[:3])} {random_text(rng, rng.randint(1, 12))}"
        for _ in range(30)
    ]
    texts += [texts[3].upper(), texts[3].replace(" ", "\t\r ")]
    texts += ["Two words", "two\x0bWORDS", "two\xa0words", None, "", " "]
    edge_cases = [
        (None, texts[4]),
        (None, "nobody"),
        (5, texts[5]),
        (6, "the same ID"),
        (99, "again and " * 40_000),
    ]
    return [*enumerate(texts), *edge_cases, *[(100, "a flood of one row")] * 50]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_ids(len(rows), near_pairs(fingerprints, 2))
    member_ids = [
        [
            doc_id
            for (doc_id, _), doc_root in zip(rows, roots)
            if doc_root == root and doc_id is not None
        ]
        for root in roots
    ]
    return [
        (row[0], value, min(ids, default=None), root)
        for row, value, ids, root in zip(rows, fingerprints, member_ids, roots)
    ]


def test_groups_match_brute_force(spark, rows, expected):
    actual = [
        (doc_id, simhash % 2**64, group_id)
        for doc_id, simhash, group_id in find_near_duplicate_groups(
            make_documents_df(spark, rows)
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(row[:3] for row in expected)
    assert len({row[1] for row in expected}) > len({row[3] for row in expected})


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated.select("doc_id").collect()
    ) == to_sorted_tuples(row[:1] for row in {r[2:] for r in expected})


def test_fingerprint_bit_is_zero_on_tie():
    first, second = (
        xxhash.xxh64(shingle, seed=42).intdigest() for shingle in (b"a b c", b"b c d")
    )
    assert fingerprint(b"a b c d") % 2**64 == first & second


@pytest.mark.parametrize(
    "max_distance, n_segments, max_bucket",
    [(2, 2, 1_000), (2, 2, 2), (3, 3, 6), (1, 4, 3)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, n_segments, max_bucket
):
    fingerprints = random_clustered_fingerprints(max_distance, 300)
    nodes = create_local_dataframe(
        spark,
        zip(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "node long",
    )
    edges = (
        build_fingerprint_edges(nodes, max_distance, n_segments, max_bucket)
        .distinct()
        .collect()
    )
    actual = reference_component_ids(
        len(fingerprints),
        [[fingerprints.index(node % 2**64) for node in edge] for edge in edges],
    )
    assert actual == reference_component_ids(
        len(fingerprints), near_pairs(fingerprints, max_distance)
    )


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((499, n) for n in range(200, 300)), (7, 7)]
    edges += [(rng.randrange(300, 499), rng.randrange(300, 499)) for _ in range(120)]
    roots = dict(
        find_component_roots(
            create_local_dataframe(spark, edges, "node long, other long"),
            links_per_task=110,
        ).collect()
    )
    assert [roots.get(node, node) for node in range(500)] == reference_component_ids(
        500, edges
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
