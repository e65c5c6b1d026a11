import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, spark_partition_id

from hoopcast.llm.mixing import (
    WILDCARD_SOURCE,
    MixRule,
    mix,
    schedule,
    shares_from_weights,
    shares_from_temperature,
)
from tests.llm.corpus import make_documents_df, get_executed_plan

SCHEMA = "doc_id long, source string, text string"


def reference_schedule(weights, block_counts=None):
    """Yield `(source, block, release, deadline)` per slot in earliest-deadline-first order, using exact fractions.

    If `block_counts` limits the blocks per source, the weight of exhausted sources is redistributed to the rest.
    """
    weights = {source: Fraction(str(weight)) for source, weight in weights.items()}
    block_counts = block_counts or dict.fromkeys(weights, math.inf)

    def compute_window(source, block):
        bounds = ((block + k) / weights[source] for k in (0, 1))
        start, end = (
            sum(min(weight * t, block_counts[name]) for name, weight in weights.items())
            for t in bounds
        )
        return math.ceil(end), source, block, math.floor(start)

    pending, slot = [compute_window(source, 0) for source in weights], 0
    while pending:
        selected = deadline, source, block, release = min(
            window for window in pending if window[3] <= slot
        )
        yield source, block, release, deadline
        pending.remove(selected)
        if block + 1 < block_counts[source]:
            pending.append(compute_window(source, block + 1))
        slot += 1


def make_corpus(spark, sizes):
    return make_documents_df(
        spark,
        [(n, source, "") for source, size in sizes.items() for n in range(size)],
        SCHEMA,
    )


def collect_schedule(rows):
    blocks_by_slot = {
        row.slot: (row.source, row.block, row.release, row.deadline)
        for row in rows
        if row.in_mix
    }
    return [blocks_by_slot[slot] for slot in range(len(blocks_by_slot))]


def assert_proportional_mix(sources, weights):
    counts, total = Counter(), sum(weights.values())
    for n_slots, source in enumerate(sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - weight / total * n_slots) < 1
            for name, weight in weights.items()
        )


def test_stop_policy_is_earliest_deadline_first_and_proportional_on_every_prefix(spark):
    # Sorting by deadline alone would put the large source several blocks ahead of its target here.
    weights = {"web": 0.61, "code": 0.19} | {f"s{n}": 0.04 for n in range(5)}
    sizes = dict.fromkeys(weights, 203) | {"web": 9_000, "code": 1_500}
    docs = make_corpus(spark, sizes)
    shares = shares_from_weights(spark, weights)
    rule = MixRule("stop", block_documents=4)
    all_rows = schedule(docs, shares, rule).collect()
    rows = sorted((row for row in all_rows if row.in_mix), key=lambda row: row.position)
    assert len({row[:2] for row in all_rows}) == len(all_rows) == sum(sizes.values())
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)

    actual = collect_schedule(rows)
    expected = reference_schedule(weights)
    assert actual == [next(expected) for _ in actual]
    exhausted_source = next(expected)[0]
    assert all(row.in_mix for row in all_rows if row.source == exhausted_source)
    assert_proportional_mix([entry[0] for entry in actual], weights)

    # Expect two shuffles: one from this test's repartition and one from mix.
    mixed = mix(docs.repartition(3), shares, rule)
    assert (
        mixed.columns == docs.columns
        and get_executed_plan(mixed).count("- Exchange") == 2
        and "Python" not in get_executed_plan(mixed)
    )
    assert [row[:2] for row in mixed.collect()] == [row[:2] for row in rows]


def test_reweigh_policy_with_multilevel_ranges_matches_sequential_reference(spark):
    weights = {
        "a": 410_123,
        "b": 67_001,
        "c": 19_007,
        "d": math.sqrt(2) * 1_000,
        "e": math.sqrt(3),
        "f": 1e-300,
    }
    sizes = {"a": 500, "b": 300, "c": 7, "d": 40, "e": 3, "f": 2}
    rule = MixRule(block_documents=1, blocks_per_range=1)
    rows = schedule(
        make_corpus(spark, sizes), shares_from_weights(spark, weights), rule
    ).collect()
    assert all(
        row.release <= row.slot < row.deadline and row.epoch == 0 for row in rows
    )
    # The last weight is too small to move another source's window by more than a rounding error.
    del weights["f"]
    assert collect_schedule(rows) == [
        *reference_schedule(weights, sizes),
        ("f", 0, 0, 851),
        ("f", 1, 851, 852),
    ]


def test_repeat_policy_preserves_proportions_across_epochs(spark):
    weights = {"web": 0.67123, "code": 0.18931, "books": 0.13946}
    sizes = {"web": 900, "code": 90, "books": 9}
    docs = make_corpus(spark, sizes)
    shares = shares_from_weights(spark, weights)
    rule = MixRule("repeat", block_documents=2, n_slots=400, blocks_per_range=64)
    rows = sorted(
        (row for row in schedule(docs, shares, rule).collect() if row.in_mix),
        key=lambda row: row.position,
    )
    expected = reference_schedule(weights)
    assert collect_schedule(rows) == [next(expected) for _ in range(400)]
    assert_proportional_mix([entry[0] for entry in collect_schedule(rows)], weights)
    books = [(row.epoch, row.doc_id) for row in rows if row.source == "books"]
    assert sorted(books[:54]) == [
        (epoch, doc_id) for epoch in range(6) for doc_id in range(9)
    ]
    assert [row[:2] for row in mix(docs, shares, rule).collect()] == [
        row[:2] for row in rows
    ]


def test_each_of_7000_sources_stays_within_one_block_of_target(spark):
    docs = spark.range(7_000).selectExpr(
        "string(id) AS source", "explode(sequence(1, if(id % 2 = 0, 4, 40))) doc_id"
    )
    scheduled = schedule(
        docs, shares_from_temperature(docs), MixRule(block_documents=2)
    )
    blocks = scheduled.select("source", "weight", "block", "slot").distinct().toPandas()
    assert scheduled.where("in_mix").count() == 154_000 and sorted(blocks.slot) == list(
        range(77_000)
    )

    small_weight, large_weight = np.sqrt([4, 40]) / (3_500 * np.sqrt([4, 40]).sum())
    is_small = blocks.source.astype(int) % 2 == 0
    exhausted_at = 2 / small_weight
    np.testing.assert_allclose(
        blocks.weight, np.where(is_small, small_weight, large_weight)
    )

    def compute_target(n_slots):
        return (
            blocks.weight * np.minimum(n_slots, exhausted_at)
            + ~is_small * np.maximum(n_slots - exhausted_at, 0) / 3_500
        )

    # A source is furthest behind its target just before one of its slots, and furthest ahead just after it.
    assert (compute_target(blocks.slot) - blocks.block < 1).all() and (
        blocks.block + 1 - compute_target(blocks.slot + 1) < 1
    ).all()


def test_small_source_keeps_full_weight_until_exhausted(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'books', 'web') AS source"
    )
    scheduled = schedule(docs, shares_from_temperature(docs))
    assert scheduled.select("position").dropna().distinct().count() == 100_000
    prefix_rows = scheduled.where("slot < 1360").collect()
    assert {round(row.weight, 3) for row in prefix_rows if row.source == "books"} == {
        0.091
    }
    assert_proportional_mix(
        [entry[0] for entry in collect_schedule(prefix_rows)],
        {"books": math.sqrt(1_000), "web": math.sqrt(99_000)},
    )


def test_partitions_are_balanced_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.mixing.BYTES_PER_TASK", (100_000, 100_000))
    rows = [(n, "books", "x" * 10_000) for n in range(100)] + [
        (n, "posts", "x") for n in range(3_000)
    ]
    mixed = mix(
        make_documents_df(spark, rows, SCHEMA),
        shares_from_weights(spark, {"books": 1, "posts": 1}),
    )
    sizes = (
        mixed.groupBy(spark_partition_id())
        .agg(F.sum(length("text")), count("*"))
        .collect()
    )
    assert max(n_bytes for _, n_bytes, _ in sizes) <= 110_000 and sum(
        n_rows for *_, n_rows in sizes
    ) == len(rows)


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr("hoopcast.llm.mixing.MAX_BROADCAST_ROWS", 0)
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", ""),
        (2, None, "x" * 1_000_000),
        (3, None, ""),
        (4, "off", ""),
    ]
    docs = make_documents_df(spark, [*rows, (5, "unlisted", "")], SCHEMA)
    shares = shares_from_weights(spark, {"a": 1, None: 1, "off": 0, "absent": 2})
    scheduled = schedule(docs, shares, MixRule(block_documents=1)).orderBy(
        "slot", "source"
    )
    excluded = [("off", None, False), ("unlisted", None, False)]
    expected = [
        *excluded,
        (None, 0, True),
        ("a", 1, True),
        (None, 2, True),
        ("a", 3, True),
    ]
    assert scheduled.select("source", "slot", "in_mix").collect() == expected
    assert Counter(row[:3] for row in mix(docs, shares).collect()) == Counter(rows[:-1])


def test_temperature_downweights_large_source(spark):
    assert dict(
        shares_from_temperature(make_corpus(spark, {"large": 9, None: 1})).collect()
    ) == {"large": 3, None: 1}


def test_wildcard_matches_only_unlisted_sources_and_keeps_colliding_ids_distinct(spark):
    docs = make_documents_df(
        spark,
        [(1, "a", ""), (2, "a", ""), (1, "b", ""), (1, None, ""), (1, "off", "")],
        SCHEMA,
    )
    shares = shares_from_weights(spark, {"a": 1, "off": 0, WILDCARD_SOURCE: 1})
    assert [
        row.source for row in mix(docs, shares, MixRule(block_documents=1)).collect()
    ] == [None, "a", "b", "a"]


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": math.nan}, {"a": math.inf}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shares_from_weights(spark, weights)


@pytest.mark.parametrize("policy", ["reweigh", "stop", "repeat"])
def test_empty_input_returns_no_rows(spark, policy):
    docs = make_documents_df(spark, [], SCHEMA)
    assert (
        schedule(docs, shares_from_temperature(docs), MixRule(policy)).collect() == []
    )
