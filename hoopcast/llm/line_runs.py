"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    xxhash64,
)

from hoopcast.llm.suffix_array import SUFFIXES_PER_SLICE, find_longest_previous_factors
from hoopcast.session import ScratchScope, materialize

MIN_LINES = 1
MIN_CHARS = 40

# Rebuild the text from the lines outside the removed runs.
_REMAINING_TEXT_SQL = r"""
transform(array(split(text, '\n')), lines -> array_join(flatten(zip_with(
    array_prepend(removed.end, 0), array_append(removed.start, size(lines)),
    (low, high) -> slice(lines, int(low + 1), int(greatest(high - low, 0))))), '\n'))[0]"""


def drop_repeated_line_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    slice_size: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` runs for each row of `docs(doc_id, text)`.

    A run of consecutive lines is removed if the same lines also start earlier, in this document or in one with a
    smaller ID, and it has at least `min_lines` lines and `min_chars` characters excluding line breaks. A short line
    such as a closing brace is therefore only removed as part of a longer duplicate, and the first occurrence of every
    line is always kept. Lines are split on line feeds and compared exactly. `removed` lists the maximal runs as
    zero-based, end-exclusive `(start, end)` line ranges, which may overlap.

    Null and empty texts are unchanged, and long texts are not truncated. Null IDs sort first, and ties on ID are broken
    by text hash. Rows with the same ID and text are treated as one document and get the same result. Other columns are
    ignored, and empty input gives an empty result.
    """
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("content")).alias("document"), "text"
    )
    with ScratchScope(docs.sparkSession) as scope:
        runs = _find_duplicate_runs(
            _find_repeated_spans(keyed_docs, min_lines, min_chars), slice_size
        )
        removable_runs = runs.filter(
            (col("end") - col("start") >= min_lines) & (col("n_chars") >= min_chars)
        )
        sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias(
            "removed"
        )
        removals = scope.keep(removable_runs.groupBy("document").agg(sorted_ranges))
    return keyed_docs.join(removals, "document", "left").selectExpr(
        "document.doc_id",
        f"nvl2(removed, {_REMAINING_TEXT_SQL}, text) AS text",
        "coalesce(removed, array()) AS removed",
    )


def _find_repeated_spans(
    keyed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return `(place, symbols, chars)` per maximal span of repeated lines: its start, line IDs and cumulative lengths.

    A duplicate run cannot contain a unique line, so the suffix array only needs these spans. Lines are keyed by two
    hashes and their length, so their text is never shuffled.
    """
    fingerprint_cols = [
        xxhash64("col").alias("hash"),
        crc32("col").alias("check"),
        length("col").alias("width"),
    ]
    exploded = keyed_docs.select("document", posexplode(split("text", "\n")))
    lines = materialize(exploded.select("document", "pos", *fingerprint_cols))
    line_key = ["hash", "check", "width"]
    repeated_lines = lines.groupBy(*line_key).count().filter("count > 1")
    symbols = materialize(
        repeated_lines.select(*line_key, monotonically_increasing_id().alias("symbol"))
    )

    occurrences = (
        lines.join(symbols, line_key)
        .select("document", "pos", "symbol", "width")
        .distinct()
    )
    span_id = col("pos") - row_number().over(
        Window.partitionBy("document").orderBy("pos")
    )
    cumulative_chars = F.sum("width").over(
        Window.partitionBy("document", "stretch").orderBy("pos")
    )
    sorted_lines = sort_array(collect_list(struct("pos", "symbol", "total"))).alias(
        "lines"
    )
    spans = (
        occurrences.withColumn("stretch", span_id)
        .withColumn("total", cumulative_chars)
        .groupBy("document", "stretch")
    )
    return materialize(
        spans.agg(
            sorted_lines, F.min("pos").alias("line"), F.sum("width").alias("n_chars")
        )
        .filter((F.size("lines") >= min_lines) & (col("n_chars") >= min_chars))
        .selectExpr(
            "struct(document, line) place",
            "lines.symbol symbols",
            "array_prepend(lines.total, 0L) chars",
        )
    )


def _find_duplicate_runs(spans: DataFrame, slice_size: int) -> DataFrame:
    """Return `(document, start, end, n_chars)` for every maximal run of lines that has an earlier occurrence."""

    def build_run_columns(offset: Column, size: Column) -> list[Column]:
        start = col("place.line") + offset
        n_chars = col("chars")[offset + size] - col("chars")[offset]
        return [
            col("place.document"),
            start.alias("start"),
            (start + size).alias("end"),
            n_chars.alias("n_chars"),
        ]

    # Only the first occurrence of each span enters the suffix array. Later ones are duplicates in their entirety.
    distinct_spans = spans.groupBy("symbols", "chars").agg(
        F.min("place").alias("place")
    )
    sequences = materialize(
        distinct_spans.orderBy("place").withColumn(
            "sequence", monotonically_increasing_id()
        )
    )
    originals = sequences.select("symbols", col("place").alias("original"))
    duplicate_spans = (
        spans.join(originals, "symbols")
        .filter("place != original")
        .select(*build_run_columns(lit(0), F.size("symbols")))
    )

    repeats = find_longest_previous_factors(sequences, slice_size).filter("repeat > 0")
    end = col("offset") + col("repeat")
    is_maximal = end > lag(end, default=0).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    maximal_runs = repeats.withColumn("is_maximal", is_maximal).filter("is_maximal")
    return duplicate_spans.union(
        maximal_runs.join(sequences, "sequence").select(
            *build_run_columns(col("offset"), col("repeat"))
        )
    )
