import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.arrays import mix64
from hoopcast.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    synchronising_set,
)
from tests.llm.corpus import make_documents_df, get_executed_plan, random_text


def reference_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by brute force over all periods and positions, keeping the smallest period for each span."""
    symbols = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (symbols[:-period] == symbols[period:]).tobytes()
        for match in re.finditer(b"\x01+", match_mask):
            length = len(match[0]) + period
            if length >= max(min_words, min_repeats * period):
                period_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text, **limits):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    runs = reference_runs(words, **limits)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
        runs,
    )


def random_nested_repeats(rng, depth):
    """Generate nested repeats over a small alphabet, some truncated and some with one symbol substituted."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 3))
        for symbol in random_nested_repeats(rng, rng.randrange(depth))
    ]
    symbols = (unit * 8)[: rng.randint(len(unit), 8 * len(unit))]
    if rng.random() < 0.3:
        symbols[rng.randrange(len(symbols))] = 3
    return symbols


def find_sorted_runs(symbols):
    starts, stops, periods = find_runs(np.array([-1, *symbols]), len(symbols) // 4)
    return sorted(
        zip(starts - 1, stops - starts, periods), key=lambda run: (run[0], run[2])
    )


def test_runs_in_nested_repeats_match_brute_force():
    rng, periods = random.Random(0), set()
    for _ in range(600):
        symbols = random_nested_repeats(rng, 3) + random_nested_repeats(rng, 2)
        expected = reference_runs(symbols, min_words=0)
        assert find_sorted_runs(symbols) == expected
        periods |= {period for _, _, period in expected}
    assert periods >= set(range(1, 34)) and max(periods) > 200


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 1), max_size=40)] * 3, st.integers(-1, 1))
def test_detects_runs_at_four_repeat_boundary(prefix, unit, suffix, length_delta):
    symbols = prefix + (unit * 5)[: 4 * len(unit) + length_delta] + suffix
    assert find_sorted_runs(symbols) == reference_runs(symbols, min_words=0)


@pytest.mark.parametrize("scale", [4, 32, 256])
def test_synchronising_set_is_sparse_and_locally_consistent(scale):
    hashes = mix64(np.arange(20_000))
    selected = synchronising_set(hashes, scale)
    assert (
        len(selected) < 2.5 * len(hashes) / scale and np.diff(selected).max() <= scale
    )
    assert np.array_equal(
        synchronising_set(hashes[777:], scale) + 777, selected[selected >= 777]
    )


@pytest.mark.parametrize("limits", [{}, {"min_words": 20, "min_repeats": 6}])
def test_collapse_matches_reference_including_edge_cases(spark, limits):
    rng = random.Random(1)
    texts = [
        " ".join("aéA😀"[symbol] for symbol in random_nested_repeats(rng, 3))
        for _ in range(60)
    ]
    texts += [
        f"{random_text(rng, 30)} {(random_text(rng, size) + ' ') * 7}{random_text(rng, 5)}"
        for size in (1, 9, 700)
    ]
    texts += [
        None,
        "",
        " \n",
        "x x x",
        "x x x",
        "no\tno\vno\fno\rno",
        "no no\xa0no no no no no no",
    ]
    rows = [*enumerate(texts), (None, "ha " * 6), (0, texts[0])]
    actual = collapse_periodic_runs(make_documents_df(spark, rows), **limits)
    assert "Exchange" not in get_executed_plan(actual)
    assert actual.collect() == [
        (doc_id, *reference_collapse(text, **limits)) for doc_id, text in rows
    ]


def test_handles_very_long_texts(spark):
    passage = " ".join(map(str, range(50_001)))
    rows = [(1, "spam " * 500_000), (2, f"first {(passage + ' ') * 4}last")]
    assert collapse_periodic_runs(make_documents_df(spark, rows)).collect() == [
        (1, "spam", [(0, 500_000, 1)]),
        (2, f"first {passage} last", [(1, 200_004, 50_001)]),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert collapse_periodic_runs(make_documents_df(spark, [])).collect() == []
    assert collapse_periodic_runs(make_documents_df(spark, [(1, None)])).collect() == [
        (1, "", [])
    ]


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=3)
