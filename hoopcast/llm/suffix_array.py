"""Generalized suffix array, longest common prefix (LCP) array, and repeat detection for integer sequences.

The input is `sequences(sequence, symbols)`, where `sequence` is a unique number that orders the sequences from earliest
to latest. A suffix is identified by `(sequence, offset)` and extends to the end of its sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from hoopcast.llm.numbering import with_ranks
from hoopcast.operators.columns import with_column_once
from hoopcast.session import materialize

SUFFIXES_PER_SLICE = 200_000

_SCAN_SCHEMA = "rank long, sequence long, offset int, first long, lcp int, repeat int, is_open boolean"


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return every suffix with its lexicographic `rank`, using prefix doubling (Manber and Myers, 1993).

    `names[k]` is the lexicographic name of a suffix's first `2 ** k` symbols. Each iteration pairs a name with the one
    that many symbols later, sorts the distinct pairs and names them in order, so a frequent prefix is sorted only once.
    Fully covered sequences skip the remaining iterations: their suffixes sort before any suffix they are a prefix of.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    suffixes = sequences.select(
        "sequence", size("symbols").alias("size"), posexplode("symbols")
    )
    initial = active = suffixes.select(
        "sequence", "size", col("pos").alias("offset"), array("col").alias("names")
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    finished = initial.filter("size = 1")
    prefix_length = 1
    while prefix_length < max_length:
        name = element_at("names", -1)
        pair = struct(
            name.alias("left"),
            lead(name, prefix_length).over(sequence_window).alias("right"),
        )
        paired = active.filter(col("size") > prefix_length).withColumn("pair", pair)
        names = (
            paired.select("pair")
            .distinct()
            .orderBy("pair")
            .withColumn("name", monotonically_increasing_id())
        )
        renamed = paired.join(names, "pair").withColumn(
            "names", array_append("names", col("name"))
        )
        active = materialize(renamed.select(*initial.columns))
        prefix_length = 2 * prefix_length
        finished = finished.union(active.filter(col("size") <= prefix_length))

    with_preceding = finished.withColumn(
        "preceding", lag(col("names")[0]).over(sequence_window)
    )
    return with_ranks(with_preceding.drop("size"), ["names", "sequence", "offset"])


def with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each suffix's `first` symbol and `lcp`, the length of its common prefix with the previous suffix by rank.

    `suffixes` comes from `build_suffix_array`. If both suffixes are preceded by the same symbol, the LCP is one less
    than at the previous offset. Only the remaining, irreducible pairs are compared, up to the bound implied by their
    names, which is O(n log n) in total (Karkkainen, Manzini and Puglisi, 2009).
    """
    previous = struct("sequence", "offset", "names", "preceding").alias("before")
    pairs = suffixes.join(
        suffixes.select((col("rank") + 1).alias("rank"), previous), "rank", "left"
    )
    n_equal_names = size(
        F.filter(
            zip_with("names", "before.names", lambda a, b: a == b), lambda equal: equal
        )
    )
    neighbours = materialize(
        pairs.select(
            "rank",
            "sequence",
            "offset",
            col("names")[0].alias("first"),
            col("before.sequence").alias("other"),
            col("before.offset").alias("other_offset"),
            when(n_equal_names > 0, F.pow(2, n_equal_names).cast("int"))
            .otherwise(0)
            .alias("bound"),
            coalesce(col("preceding") == col("before.preceding"), lit(False)).alias(
                "follows"
            ),
        )
    )

    def with_prefix(
        df: DataFrame, sequence_column: str, offset_column: str, name: str
    ) -> DataFrame:
        joined = df.join(
            sequences.select(col("sequence").alias(sequence_column), "symbols"),
            sequence_column,
        )
        # A separate projection keeps the slice in generated code, which avoids copying the whole sequence first.
        return with_column_once(
            joined, name, F.slice("symbols", col(offset_column) + 1, col("bound"))
        ).drop("symbols")

    keys = ["rank", "sequence", "offset", "first"]
    needs_comparison = (col("bound") > 0) & ~col("follows")
    prefixes = with_prefix(
        neighbours.filter(needs_comparison), "sequence", "offset", "ours"
    )
    symbol_matches = array_append(
        zip_with("ours", "theirs", lambda a, b: a.eqNullSafe(b)), False
    )
    prefix_pairs = with_prefix(prefixes, "other", "other_offset", "theirs")
    compared = prefix_pairs.select(*keys, array_position(symbol_matches, False) - 1)
    lcps = (
        neighbours.filter(~needs_comparison)
        .select(*keys, when(col("bound") == 0, 0).alias("lcp"))
        .union(compared)
    )
    match_end = last(col("offset") + col("lcp"), ignorenulls=True)
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    return lcps.withColumn(
        "lcp", (match_end.over(sequence_window) - col("offset")).cast("int")
    )


def find_longest_previous_factors(
    sequences: DataFrame, suffixes_per_slice: int = SUFFIXES_PER_SLICE
) -> DataFrame:
    """Return `(sequence, offset, repeat)`, with the length of each suffix's longest prefix that also starts earlier.

    This is the depth of the innermost LCP interval containing both the suffix and an earlier one. Slices of the array
    are scanned independently. For each interval that reaches a slice boundary, only the earliest suffix is rescanned.
    """
    suffixes = with_lcp(build_suffix_array(sequences), sequences).withColumn(
        "repeat", lit(0)
    )
    slices = suffixes.groupBy(expr(f"rank DIV {suffixes_per_slice}"))
    scanned = materialize(slices.applyInArrow(_scan_intervals, _SCAN_SCHEMA))
    rescanned = (
        scanned.filter("is_open")
        .groupBy("first")
        .applyInArrow(_scan_intervals, _SCAN_SCHEMA)
    )
    return (
        scanned.filter("NOT is_open")
        .union(rescanned)
        .select("sequence", "offset", "repeat")
    )


def _scan_intervals(suffixes: pa.Table) -> pa.Table:
    """Increase `repeat` to each suffix's longest earlier match in this table, and set `is_open` if it may still grow.

    A suffix is resolved if, for each boundary, an earlier suffix has at least as long an LCP with that boundary. It
    then has no longer match outside the table, and the earlier suffix covers any match it could provide. A long run of
    identical suffixes therefore leaves only two open. For open suffixes, `lcp` becomes the range minimum across the
    resolved suffixes in between.
    """
    suffixes = suffixes.sort_by("rank")
    sequence, offset, lcp = (
        suffixes[name].to_numpy() for name in ("sequence", "offset", "lcp")
    )
    corpus_order = np.argsort(np.lexsort((offset, sequence)))
    left = _lcp_with_nearest_earlier(corpus_order, lcp)
    right = _lcp_with_nearest_earlier(corpus_order[::-1], np.roll(lcp, -1)[::-1])[::-1]
    lcp_to_start = np.minimum.accumulate(lcp)
    lcp_to_end = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(lcp.dtype).max)[::-1]
    )[::-1]
    is_open = (left < 0) & (right.clip(0) < lcp_to_start) | (right < 0) & (
        left.clip(0) < lcp_to_end
    )
    range_lcp = lcp.copy()
    range_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    repeat = np.maximum.reduce([left, right, suffixes["repeat"].to_numpy()])
    key_columns = {
        name: suffixes[name] for name in ("rank", "sequence", "offset", "first")
    }
    return pa.table(
        {**key_columns, "lcp": range_lcp, "repeat": repeat, "is_open": is_open}
    )


def _lcp_with_nearest_earlier(corpus_order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest lower-ranked suffix that starts earlier, or -1 if there is none."""
    match_lengths, stack = [], []
    for position, depth in zip(corpus_order.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        match_lengths.append(depth if stack else -1)
        stack.append((position, depth))
    return np.array(match_lengths, np.int32)
