import random
import re
from collections import Counter

import pytest

from hoopcast.llm import collocations
from hoopcast.llm.collocations import (
    CollocationRule,
    find_collocations,
    top_collocations,
)
from hoopcast.session import session_settings
from tests.llm.corpus import make_documents_df, to_sorted_tuples

SCHEMA = "text string, lang string"


def reference_collocations(rows, rule):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words)
            sizes = range(1, rule.max_words + 1)
            counts.update(
                (lang, words[i : i + size])
                for size in sizes
                for i in range(len(words) - size + 1)
            )

    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rule.min_count
    }
    fragments = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words)
        and 100 * count >= rule.fragment_percent * counts[lang, words[i:j]]
    }
    for lang, words in candidates.keys() - fragments:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        min_score_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        yield lang, " ".join(words), count, *min_score_split, totals[
            lang
        ], 2_000_000 * count // sum(min_score_split)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    terms = [
        *"a A b é É c\xa0d e f g".split(" "),
        "new york",
        "new york city",
        "ad hoc",
        "as soon as possible now",
    ]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    texts = [
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randint(1, 60))
        )
        for _ in range(300)
    ]
    edge_cases = [
        (None, "en"),
        ("", None),
        ("...", "xx"),
        ("la " * 300_000, "es"),
        *[("ad hoc", "")] * 40,
    ]
    return [
        (text.strip(), rng.choice(["en", "en", "de", "und", None])) for text in texts
    ] + edge_cases


@pytest.mark.parametrize(
    "rule", [CollocationRule(min_count=4), CollocationRule(12, 6, fragment_percent=50)]
)
def test_collocations_match_reference_across_many_blocks(spark, rows, rule):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = find_collocations(
            make_documents_df(spark, rows, SCHEMA).repartition(3), rule, block_bytes=1
        ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_collocations(rows, rule)
    )


def test_long_texts_in_one_block_are_counted_in_multiple_passes(spark, monkeypatch):
    n_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr("hoopcast.llm.frequent_phrases.task_count", lambda *_: n_tasks)
    rows = [
        ("La la " * 60_000, "es"),
        ("Tra LA " * 60_000, "es"),
        ("ad hoc", "es"),
        ("AD HOC", "es"),
    ]
    rule = CollocationRule(min_count=2, max_words=2)
    actual = find_collocations(
        make_documents_df(spark, rows, SCHEMA).coalesce(1), rule
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_collocations(rows, rule)
    )


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    bigram_counts = {"z y": 2, "～ x": 2, "😀 w": 2, "v u": 3, "t s": 2, "t r": 2}
    docs_df = make_documents_df(
        spark,
        [
            (bigram, "en")
            for bigram, count in bigram_counts.items()
            for _ in range(count)
        ],
        SCHEMA,
    )
    top_df = top_collocations(
        docs_df, 5, CollocationRule(min_count=2, max_words=2)
    ).orderBy("rank")
    assert top_df.select("rank", "phrase").collect() == list(
        enumerate(["v u", "z y", "～ x", "😀 w", "t r"], 1)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 3 * 10**17
    split_exprs = [
        f"array({count}L, {count}L) AS heads",
        f"array({count + 1}L, {count + 2}L) AS tails",
    ]
    phrase_df = spark.range(1).selectExpr(f"{count}L AS f", *split_exprs)
    assert phrase_df.selectExpr(collocations._MIN_SCORE_SPLIT_SQL).first()[0] == (
        999_999,
        0,
        count,
        count + 1,
    )


@pytest.mark.parametrize(
    "few", [[], [(None, None), ("", "en"), ("all said once", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, few):
    assert (
        top_collocations(
            make_documents_df(spark, few, SCHEMA), 10, CollocationRule(max_words=3)
        ).collect()
        == []
    )
