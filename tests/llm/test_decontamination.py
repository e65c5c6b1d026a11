import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hoopcast.llm.decontamination import (
    MatchRule,
    _with_blocking_keys,
    drop_contaminated,
    find_benchmark_items,
)
from hoopcast.llm.hamming import covering_segments
from hoopcast.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    get_executed_plan,
    random_text,
)
from tests.llm.test_simhash import near_pairs, random_clustered_fingerprints
from tests.test_passes import RowCounter

ITEMS_SCHEMA = "item_id long, text string"


def count_ngrams(words, width):
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def reference_similarities(texts, items):
    """Return the maximum weighted Jaccard similarity over windows for each (text, item) pair scoring at least 0.8."""
    texts, items = (
        [re.findall(r"\w+", text.lower()) for text in corpus]
        for corpus in (texts, items)
    )
    widths = [min(max(len(item) // 12, 1), 5) for item in items]
    item_freqs = Counter(
        shingle
        for item, width in zip(items, widths)
        for shingle in count_ngrams(item, width)
    )

    def sum_weights(shingle_counts):
        return sum(
            n * round(4 * math.log2(1 + len(items) / max(1, item_freqs[shingle])))
            for shingle, n in shingle_counts.items()
        )

    def compute_similarity(window, item, width):
        item_ngrams = count_ngrams(item, min(len(item), 3))
        if (item_ngrams - count_ngrams(window, min(len(item), 3))).total() > (
            max(3, item_ngrams.total() // 4) if len(item) >= 9 else 0
        ):
            return 0
        return sum_weights(
            count_ngrams(window, width) & count_ngrams(item, width)
        ) / sum_weights(count_ngrams(window, width) | count_ngrams(item, width))

    max_similarities = {}
    for doc_id, words in enumerate(texts):
        for item_id, (item, width) in enumerate(zip(items, widths)):
            if 2 * len(set(words) & set(item)) >= len(set(item)):
                windows = (
                    words[i : i + len(item)]
                    for i in range(max(1, len(words) - len(item) + 1))
                )
                max_similarities[doc_id, item_id] = max(
                    compute_similarity(window, item, width) for window in windows
                )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= 0.8
    }


def matches_by_document(matches_df):
    return {row.doc_id: list(map(tuple, row.matches)) for row in matches_df.collect()}


@pytest.mark.parametrize("max_filter_bytes", [1_000_000, 16])
def test_matches_equal_brute_force(spark, monkeypatch, max_filter_bytes):
    monkeypatch.setattr(
        "hoopcast.llm.decontamination.MAX_BROADCAST_SIZE", max_filter_bytes
    )
    monkeypatch.setattr("hoopcast.llm.staging.ROWS_PER_SALT", 2)
    rng = random.Random(0)
    instruction = (
        "Read the following passage with care and then answer the question below it"
    )
    items = [
        f"{instruction} {random_text(rng, rng.randint(10, 90))}" for _ in range(12)
    ]
    items += [random_text(rng, rng.randint(6, 90)) for _ in range(12)]
    items += [
        "solo",
        "two words",
        "just three words",
        "tick tick tock " * 6 + "boom",
        "la " * 30,
    ]
    texts = [f"{random_text(rng, 50)} {instruction} {random_text(rng, 50)}"]
    for item in items * 4:
        words = item.split()
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(max(len(words), 1))
            words[position : position + rng.randint(0, 1)] = ["edited"] * rng.randint(
                0, 1
            )
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.choice([0, 30])),
                    *words,
                    random_text(rng, rng.choice([0, 30])),
                ]
            )
        )

    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_documents_df(spark, enumerate(items), ITEMS_SCHEMA)
    rows = find_benchmark_items(
        docs_df, benchmark_df, MatchRule(), max_filter_bytes
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in rows
        for match in row.matches
    }
    expected = reference_similarities(texts, items)
    assert set(actual) == set(expected) and actual == pytest.approx(expected)
    assert (
        10 < sum(similarity < 1 for similarity in actual.values())
        and len(actual) < len(texts) - 10
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, MatchRule(), max_filter_bytes)
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == set(range(len(texts))) - {
        doc_id for doc_id, _ in actual
    }


def test_matches_items_with_one_edit_but_not_shuffled_or_truncated_items(spark):
    rng = random.Random(2)
    items = [random_text(rng, size).split() for size in range(12, 72)]
    edits = [(0, ["edited"]), (1, ["edited"]), (1, [])]
    edited = [
        [*item[: len(item) // 2], *inserted, *item[len(item) // 2 + n_deleted :]]
        for n_deleted, inserted in edits
        for item in items
    ]
    clean = [rng.sample(item, len(item)) for item in items] + [
        item[: len(item) // 2] for item in items
    ]
    texts = (
        " ".join([random_text(rng, 40), *words, random_text(rng, 40)])
        for words in edited + clean
    )
    row_counter = RowCounter(spark)
    benchmark_df = make_documents_df(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    docs_df = row_counter(
        create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")
    )
    matched_ids = {
        doc_id
        for doc_id, matches in matches_by_document(
            find_benchmark_items(docs_df, benchmark_df)
        ).items()
        if matches
    }
    assert len(matched_ids) >= 0.98 * len(edited) and max(matched_ids) < len(edited)
    assert row_counter.total.value == len(edited + clean)


def test_finds_short_and_cjk_items_inside_documents(spark):
    question = "世界上最高的山峰位于哪两个国家的边界，它有多高？"
    benchmark_df = make_documents_df(
        spark, [(1, "Who wrote Paradise Lost?"), (2, question)], ITEMS_SCHEMA
    )
    texts = [
        "We asked: who wrote Paradise Lost, and when?",
        "Paradise lost, who wrote back?",
        f"今天的题目是{question[:-1]}请回答。",
        f"Quiz{question.replace('两', '几').replace('，', ' ')}",
        "世界上最长的河流流经很多个国家。",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert matches_by_document(find_benchmark_items(docs_df, benchmark_df)) == {
        0: [(1, 10, 33, 1.0)],
        1: [],
        2: [(2, 6, 29, 1.0)],
        3: [(2, 4, 27, 21 / 23)],
        4: [],
    }
    assert "Exchange" not in get_executed_plan(drop_contaminated(docs_df, benchmark_df))


@pytest.mark.parametrize("radius, n_segments", [(2, 2), (5, 4), (17, 6)])
def test_blocking_keys_find_all_same_size_pairs_within_hamming_radius(
    spark, radius, n_segments
):
    fingerprints = np.array(random_clustered_fingerprints(radius, 400), np.uint64)
    rows = [
        (n, n % 3, fingerprint)
        for n, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    ]
    df = create_local_dataframe(spark, rows, "n int, size int, fingerprint long")
    segments = covering_segments(radius, n_segments)
    probes_df = _with_blocking_keys(
        df, [segment._replace(radius=0) for segment in segments]
    ).toDF("m", "own", "key")
    pairs_df = probes_df.join(_with_blocking_keys(df, segments), "key").filter(
        f"bit_count(own ^ fingerprint) <= {radius}"
    )
    expected = [
        (a, b) for a, b in near_pairs(fingerprints, radius).tolist() if a % 3 == b % 3
    ]
    assert sorted(pairs_df.select("m", "n").distinct().collect()) == expected


def test_handles_edge_case_rows(spark):
    item = "Which é of these seven words comes last?"
    reformatted_item = "WHICH É of these,\nseven — words comes last"
    long_text = random_text(random.Random(1), 200_000)
    benchmark_df = make_documents_df(
        spark,
        [(1, item), (1, item), (None, "Yes or no"), (2, None), (3, ""), (4, "?")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (None, f"😀 {reformatted_item}. {item}"),
        (3, "yes or no"),
        (3, "yes or no"),
    ]
    rows += [
        (4, "say yes or"),
        (4, "no more"),
        (5, f"{long_text} {item}"),
        (6, "yes or no " * 5_000),
    ]
    actual = find_benchmark_items(
        make_documents_df(spark, rows).coalesce(1), benchmark_df
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.matches))) for row in actual
    ) == [
        (1, []),
        (2, []),
        (3, [(None, 0, 9, 1.0)]),
        (3, [(None, 0, 9, 1.0)]),
        (4, []),
        (4, []),
        (5, [(1, len(long_text) + 1, len(long_text) + len(item), 1.0)]),
        (6, [(None, 0, 9, 1.0)]),
        (None, [(1, 2, 2 + len(reformatted_item), 1.0)]),
    ]


def test_handles_empty_inputs(spark):
    one_row = [(1, "one two three four five six")]
    no_rows = []
    assert (
        find_benchmark_items(
            make_documents_df(spark, one_row),
            make_documents_df(spark, no_rows, ITEMS_SCHEMA),
        )
        .first()
        .matches
        == []
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, no_rows),
            make_documents_df(spark, one_row, ITEMS_SCHEMA),
        ).collect()
        == []
    )
