import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.line_runs import drop_repeated_line_runs
from hoopcast.llm.suffix_array import _scan_intervals, build_suffix_array, with_lcp
from hoopcast.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, to_sorted_tuples


def shared(first, second):
    return len(os.path.commonprefix([first, second]))


def reference_deduplicate(texts, min_lines, min_chars):
    seen_suffixes = []
    for text in texts:
        lines, runs, max_end = text.split("\n"), [], 0
        for start in range(len(lines)):
            end = start + max(
                (shared(lines[start:], suffix) for suffix in seen_suffixes), default=0
            )
            if (
                end > max_end
                and end - start >= min_lines
                and sum(map(len, lines[start:end])) >= min_chars
            ):
                runs.append((start, end))
            seen_suffixes.append(lines[start:])
            max_end = max(max_end, end)
        yield "\n".join(
            line for n, line in enumerate(lines) if not any(a <= n < b for a, b in runs)
        ), runs


def scan_in_slices(sequences, slice_size):
    entries = sorted(
        (seq[offset:], n, offset)
        for n, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    suffixes, sequence_ids, offsets = zip(*entries)
    table = pa.table(
        {
            "rank": range(len(entries)),
            "sequence": sequence_ids,
            "offset": offsets,
            "first": [suffix[0] for suffix in suffixes],
            "lcp": list(map(shared, suffixes, [[], *suffixes])),
            "repeat": [0] * len(entries),
        }
    )
    return pa.concat_tables(
        _scan_intervals(table[i : i + slice_size])
        for i in range(0, len(table), slice_size)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=8), min_size=1, max_size=10
    ),
    st.integers(1, 12),
)
def test_rescanning_only_open_suffixes_matches_brute_force(sequences, slice_size):
    scanned = scan_in_slices(sequences, slice_size)
    open_suffixes = scanned.filter(pc.field("is_open"))
    groups = (
        open_suffixes.filter(pc.field("first") == first)
        for first in open_suffixes["first"].unique()
    )
    rows = pa.concat_tables(
        [scanned.filter(~pc.field("is_open")), *map(_scan_intervals, groups)]
    )
    suffixes = [seq[offset:] for seq in sequences for offset in range(len(seq))]
    expected = [
        max((shared(suffix, other) for other in suffixes[:n]), default=0)
        for n, suffix in enumerate(suffixes)
    ]
    assert (
        rows.sort_by([("sequence", "ascending"), ("offset", "ascending")])[
            "repeat"
        ].to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "lists",
    [
        [[n, 0] for n in range(1, 1_000)],
        [[0, n] for n in range(1, 1_000)],
        [[0] * 1_000],
    ],
    ids=["one footer", "one header", "one line over and over"],
)
def test_frequent_line_leaves_few_open_suffixes_for_second_scan(lists):
    scanned = scan_in_slices(lists, slice_size=250)
    assert len(scanned.filter(pc.field("is_open") & (pc.field("first") == 0))) <= 2 * 4


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(0)
    sequences = [rng.choices([3, 5, 8], k=rng.randint(1, 8)) for _ in range(60)] + [
        [5] * 8,
        [3, 5] * 4,
    ]
    sequences_df = create_local_dataframe(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    actual = sorted(with_lcp(build_suffix_array(sequences_df), sequences_df).collect())
    suffixes = [sequences[row.sequence][row.offset :] for row in actual]
    assert [row.rank for row in actual] == list(range(sum(map(len, sequences))))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in actual] == list(map(shared, suffixes, [[], *suffixes]))


@pytest.mark.parametrize(
    "min_lines, min_chars, slice_size", [(1, 9, 25), (3, 0, 100_000)]
)
def test_deduplication_matches_brute_force(spark, min_lines, min_chars, slice_size):
    rng = random.Random(min_lines)
    lines = ["hot"] * 6 + ["", "}", "a long line é", "b", "c"]
    texts = [
        "\n".join(rng.choices([*lines, f"only in {n}"], k=rng.randint(1, 14)))
        for n in range(60)
    ]
    texts += [texts[0], texts[1] + "\nmore", "\n".join(["hot"] * 16)]
    actual = drop_repeated_line_runs(
        make_documents_df(spark, enumerate(texts)), min_lines, min_chars, slice_size
    ).collect()
    assert [(text, list(map(tuple, runs))) for _, text, runs in sorted(actual)] == list(
        reference_deduplicate(texts, min_lines, min_chars)
    )


def test_handles_edge_case_rows(spark):
    notice = "A notice that many of the documents repeat word for word."
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (None, notice),
        (4, f"own\n{notice}"),
        (4, f"own\n{notice}"),
        (5, notice),
    ]
    rows += [(6, f"{long_text}\n{notice}")]
    expected = [
        (1, None),
        (2, ""),
        (3, ""),
        (None, notice),
        (4, "own"),
        (4, "own"),
        (5, ""),
        (6, long_text),
    ]
    actual = drop_repeated_line_runs(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_line_runs(make_documents_df(spark, [])).collect() == []
