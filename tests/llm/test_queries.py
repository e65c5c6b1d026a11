"""Tests for the named corpus queries, run against the shared test tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd

from hoopcast.llm import queries
from hoopcast.sources import files
from tests.comparison import assert_same_rows, run_sql
from tests.llm.graphs import reference_component_ids
from tests.llm.test_line_runs import reference_deduplicate
from tests.llm.test_mixing import reference_schedule, collect_schedule
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_token_files import BYTE_LEVEL, reference_token_ids


def read_column_by_id(data_dir, table, column):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return dict(zip(pdf.iloc[:, 0], pdf[column]))


def test_toxicity_scores(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels
            ]
        )
        > 0.9
    )


def test_simhash_groups(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    rows = queries.simhash_groups(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    }


def test_embedding_groups(spark, data_dir, tmp_path):
    embeddings = np.stack(
        list(read_column_by_id(data_dir, "embeddings", "embedding").values())
    ).astype(float)
    noise = np.random.default_rng(0).normal(size=(60, embeddings.shape[1]))
    vectors = np.vstack(
        [
            embeddings,
            np.repeat(embeddings[:20], 3, axis=0) + 0.25 * embeddings.std() * noise,
        ]
    )
    pd.DataFrame(enumerate(vectors), columns=["vec_id", "embedding"]).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]
    assert len(set(roots)) <= len(embeddings) + 5
    assert sorted(queries.embedding_groups(spark, str(tmp_path)).collect()) == expected


def test_line_dedup(spark, data_dir):
    texts = dict(sorted(read_column_by_id(data_dir, "documents", "text").items()))
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(texts, reference_deduplicate(texts.values(), 1, 40))
    ]
    assert sorted(queries.line_dedup(spark, data_dir).collect()) == expected


def test_source_mix(spark, data_dir):
    sources = read_column_by_id(data_dir, "documents", "source")
    rows = queries.source_mix(spark, data_dir).collect()
    sizes = Counter(sources.values()).items()
    weights = {name: size**0.5 for name, size in sizes}
    block_counts = {name: -(-size // 8) for name, size in sizes}
    assert sorted(row[:2] for row in rows if row.in_mix) == sorted(sources.items())
    assert collect_schedule(rows) == list(reference_schedule(weights, block_counts))


def test_page_texts(spark, data_dir):
    pages = read_column_by_id(data_dir, "pages", "html")
    for row in queries.page_texts(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
    assert not pages


def test_quality_scores_agree_with_unseen_labels(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
        )
        > 0.95
    )


def test_benchmark_leaks(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    items = read_column_by_id(data_dir, "benchmark", "text")
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert contaminated_ids and contaminated_ids == {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row[1]
    }


def test_phrase_collocations(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.01"))
    actual = queries.phrase_collocations(spark, larger_data_dir).toArrow()
    assert len(actual) > 20
    assert_same_rows(actual, run_sql(larger_data_dir, queries.PHRASE_COLLOCATIONS_SQL))


def test_token_files(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_column_by_id(data_dir, "documents", "text").items()
    ):
        ids = np.array([*reference_token_ids(BYTE_LEVEL, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = sorted(queries.token_files(spark, data_dir).collect())
    assert [row[:4] for row in actual] == expected
    assert all(files.exists(spark, file) for file in {row.file for row in actual})
