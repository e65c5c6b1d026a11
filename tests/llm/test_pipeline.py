import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from hoopcast.session import materialize
from hoopcast.sources.tables import read_table
from tests.llm.corpus import make_documents_df, random_text

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows, benchmark_items):
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_documents_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = random_text(rng, 40)
    clean = [
        (n, random_text(rng, 150), "large" if n < 160 else "small" if n < 200 else None)
        for n in range(240)
    ]
    clean += [(None, random_text(rng, 50_000), "large")]
    junk = [(300 + n, "BUY!! NOW!! " * (20 + n), "large") for n in range(20)] + [
        (320, None, None),
        (321, "", "small"),
    ]
    duplicates = [
        (400, clean[0][1], "small"),
        (401, clean[1][1].replace(" ", "  "), "large"),
        clean[2],
    ]
    contaminated = [
        (
            500,
            f"{random_text(rng, 100)} {benchmark_item} {random_text(rng, 100)}",
            "small",
        )
    ]
    data_dir = write_tables(
        spark, tmp_path, clean + junk + duplicates + contaminated, [benchmark_item]
    )

    input_docs = docs = read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_docs.schema
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    *filtered, mixed, tokens = results
    for actual, expected in zip(
        filtered,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert Counter(row[:3] for row in actual) == Counter(expected)

    assert Counter(row[:3] for row in mixed) == Counter(clean)
    # The square roots of 161, 40 and 40 give weights of 0.501, 0.25 and 0.25; counts deviate by less than a block of 8.
    for n_rows in range(160):
        counts = Counter(row.source for row in mixed[:n_rows])
        assert all(
            abs(counts[name] - n_rows * weight) < 8
            for name, weight in (("large", 0.501), (None, 0.25))
        )
    assert sorted((row.position, row.doc_id) for row in tokens) == list(
        enumerate(row.doc_id for row in mixed)
    )
    tokens.sort(key=lambda row: row.start)
    assert [row.start for row in tokens] == [
        0,
        *accumulate(row.n_tokens for row in tokens[:-1]),
    ]


def test_write_tokens_preserves_order_of_in_memory_rows(spark):
    docs = make_documents_df(spark, [(7, "b"), (None, None), (3, ""), (3, "")])
    tokens = (
        corpus_pipeline.write_tokens(spark, docs, "")
        .orderBy("start")
        .select("doc_id", "position")
    )
    assert tokens.collect() == [(7, 0), (None, 1), (3, 2), (3, 3)]


def test_intermediate_stages_handle_edge_case_rows(spark, tmp_path):
    long_row = (4, random_text(random.Random(1), 100_000), None)
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "alone", "a"),
        (3, "one ID", "a"),
        (3, "two texts", "a"),
        long_row,
        long_row,
    ]
    data_dir = write_tables(spark, tmp_path, rows, ["an item that is not there", None])
    docs = read_table(spark, data_dir, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[1:4], ([rows[0], *rows[2:-1]], rows, rows)
    ):
        actual = stage(spark, docs, data_dir)
        assert actual.columns == docs.columns and Counter(
            row[:3] for row in actual.collect()
        ) == Counter(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        result.columns
        == ["doc_id", "start", "n_tokens", "ids_crc32", "file", "position"]
        and result.isEmpty()
    )
