"""Detect benchmark items and their near-duplicates inside documents.

A sliding window with the same word count as an item moves over each document. Its SimHash is joined on Hamming blocks
to those of the items of that size, which returns every item within the radius. Candidates are then verified by exact
weighted Jaccard similarity of their shingles. Shingles shared by many items are down-weighted, so an instruction that
all items repeat does not cause a match. Short items have short shingles, so a match must also contain most of the
item's word trigrams.

A Bloom filter of those trigrams prefilters the corpus to the few passages that could contain a match. The scan needs
this filter rather than the items themselves, so the corpus is scanned once regardless of benchmark size, without
shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from hoopcast.llm.arrays import iter_text_chunks
from hoopcast.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from hoopcast.llm.hamming import BITS, Segment, hamming_ball_masks, covering_segments
from hoopcast.llm.item_windows import (
    RARE_SHINGLE_WEIGHT,
    MatchRule,
    ShingleWeights,
    find_candidate_windows,
    sieve_keys,
    window_fingerprints,
    window_similarities,
)
from hoopcast.llm.staging import join_with_salt
from hoopcast.llm.words import TokenizedTexts
from hoopcast.session import (
    ScratchScope,
    broadcast_with_code,
    materialize,
    run_concurrently,
)

# Broadcast join threshold, in benchmark words plus index entries. Larger benchmarks are joined with hot keys salted.
MAX_BROADCAST_SIZE = 500_000

_WINDOWS_PER_PASSAGE = 1_024
_PASSAGES_SCHEMA = (
    "array<struct<size: int, words: binary, bounds: binary, fingerprints: array<long>>>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "size": pa.int32(),
        "words": pa.binary(),
        "bounds": pa.binary(),
        "fingerprints": pa.list_(pa.int64()),
    }
)
_WINDOW_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "similarity": pa.float64()}
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return `doc_id` and its `matches` against `benchmark(item_id, text)` for each row of `docs(doc_id, text)`.

    Matches are `(item_id, start, end, similarity)` structs, sorted by item. Each gives the code point offsets of the
    window most similar to the item, with ties going to the earliest. Case and punctuation are ignored, and in scripts
    without spaces each character is a word. There is no minimum item length, so filter out items that are too short to
    be meaningful. A document shorter than an item is treated as a single window.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate rows and rows with null IDs each
    get an output row, while benchmark items are deduplicated. Other columns are ignored. An empty benchmark matches
    nothing, and an empty corpus returns an empty result. `max_filter_bytes` caps the size of the broadcast Bloom
    filter and never affects the result.
    """
    with ScratchScope(docs.sparkSession) as scope:
        index = _BenchmarkIndex(benchmark, rule, max_filter_bytes)
        scanned_docs = _materialize_with_row_ids(
            docs.select("doc_id", index.passages())
        )
        with_matches = scanned_docs.join(index.matches(scanned_docs), "number", "left")
        return scope.keep(
            with_matches.select("doc_id", coalesce("matches", array()).alias("matches"))
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows for which `find_benchmark_items` finds no match, preserving all columns.

    Only rows with a candidate passage are materialized for verification. A second scan passes the rest through.
    """
    with ScratchScope(docs.sparkSession) as scope:
        index = _BenchmarkIndex(benchmark, rule, max_filter_bytes)
        candidates = _materialize_with_row_ids(
            docs.select(struct("*").alias("row"), index.passages()).filter(
                "size(passages) > 0"
            )
        )
        unmatched = scope.keep(
            candidates.join(index.matches(candidates), "number", "left_anti").select(
                "row"
            )
        )
    return docs.filter(size(index.passages()) == 0).union(unmatched.select("row.*"))


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Benchmark state broadcast to executors to find and verify candidate passages."""

    rule: MatchRule
    sizes: list[int]
    weighting: ShingleWeights
    sieve: BloomFilter

    def passages(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's runs of candidate windows as (window size, word hashes, code point spans, SimHashes)."""
        words = _tokenize_words(texts)
        hashes = words.hashes()
        passages_by_text = [[] for _ in range(len(texts))]

        @cache
        def get_word_bounds(text_idx: int) -> np.ndarray:
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            return words.code_points(
                text_idx,
                np.column_stack([words.starts[word_slice], words.ends[word_slice]]),
            ).astype(np.int32)

        for window_size, start_ranges in find_candidate_windows(
            hashes, self.sizes, self.sieve
        ):
            for text_idx, start, stop in _merge_passage_ranges(
                start_ranges, window_size, words.offsets
            ):
                passage_hashes = hashes[words.offsets[text_idx] :][start:stop]
                fingerprints = window_fingerprints(
                    passage_hashes, window_size, self.rule, self.weighting
                )
                passages_by_text[text_idx].append(
                    (
                        window_size,
                        passage_hashes.tobytes(),
                        get_word_bounds(text_idx)[start:stop].tobytes(),
                        fingerprints,
                    )
                )
        return passages_by_text

    def best_window(
        self, passage: bytes, bounds: bytes, item: bytes, candidate_starts: list[int]
    ) -> tuple[int, int, float]:
        passage_hashes = np.frombuffer(passage, np.uint64)
        item_hashes = np.frombuffer(item, np.uint64)
        similarities = window_similarities(
            passage_hashes, item_hashes, self.rule, self.weighting
        )
        best_start = max(sorted(candidate_starts), key=similarities.__getitem__)
        spans = np.frombuffer(bounds, np.int32).reshape(-1, 2)[
            best_start : best_start + len(item_hashes)
        ]
        return int(spans[0, 0]), int(spans[-1, 1]), float(similarities[best_start])


class _BenchmarkIndex:
    """A materialized table of deduplicated benchmark items and their broadcast `_BenchmarkScanner`."""

    def __init__(
        self, benchmark: DataFrame, rule: MatchRule, max_filter_bytes: int
    ) -> None:
        def hash_words(texts: pa.Array) -> pa.Array:
            chunks = (
                np.split(words.hashes(), words.offsets[1:-1])
                for words in map(_tokenize_words, iter_text_chunks(texts))
            )
            return pa.array(
                [hashes.tobytes() for chunk in chunks for hashes in chunk], pa.binary()
            )

        distinct_items = benchmark.select(
            col("item_id").cast("long"), "text"
        ).distinct()
        hashed_items = _materialize_with_row_ids(
            distinct_items.select(
                "item_id", arrow_udf(hash_words, "binary")("text").alias("wanted")
            )
        )
        items = hashed_items.selectExpr(
            "number AS item", "item_id", "wanted", "length(wanted) DIV 8 size"
        ).filter("size > 0")
        # The sizes are safe to collect: `n` distinct sizes require at least about `n * n / 2` words.
        n_items, n_words, sizes = items.agg(
            count("*"), F.sum("size"), collect_set("size")
        ).first()
        bloom_keys = items.select(explode(_item_hashes_column(sieve_keys)).alias("key"))
        weights, bloom_filter = run_concurrently(
            benchmark.sparkSession,
            lambda: _compute_shingle_weights(items, n_items, rule),
            lambda: BloomFilter.of(bloom_keys, 2 * (n_words or 0), max_filter_bytes),
        )
        self.items = items
        self.rule = rule
        self.weighting = weights
        self.segments = covering_segments(rule.radius, rule.n_blocks)
        n_entries = n_items * sum(
            len(hamming_ball_masks(segment.width, segment.radius))
            for segment in self.segments
        )
        self.is_small = n_entries + (n_words or 0) <= MAX_BROADCAST_SIZE
        self.scanner = broadcast_with_code(
            benchmark.sparkSession,
            _BenchmarkScanner(rule, sorted(sizes), weights, bloom_filter),
        )

    def passages(self) -> Column:
        scanner = self.scanner

        def find_passages(texts: pa.Array) -> pa.Array:
            passages_by_text = [
                passages
                for chunk in iter_text_chunks(texts)
                for passages in scanner.value.passages(chunk)
            ]
            return pa.array(passages_by_text, pa.list_(_PASSAGE_ARROW_TYPE))

        # Mark the UDF nondeterministic so Spark does not duplicate it in a filter and start a second Python worker.
        return (
            arrow_udf(find_passages, _PASSAGES_SCHEMA)
            .asNondeterministic()("text")
            .alias("passages")
        )

    def matches(self, scanned_docs: DataFrame) -> DataFrame:
        """Return `(number, matches)` for each row of `scanned_docs(number, passages)` with at least one match."""
        scanner = self.scanner

        def find_best_windows(
            passage: pa.Array,
            bounds: pa.Array,
            item: pa.Array,
            candidate_starts: pa.Array,
        ) -> pa.Array:
            columns = (
                column.to_pylist()
                for column in (passage, bounds, item, candidate_starts)
            )
            return pa.array(
                list(map(scanner.value.best_window, *columns)), _WINDOW_ARROW_TYPE
            )

        passages = scanned_docs.select("number", posexplode("passages")).selectExpr(
            "number", "pos AS passage", "col.*"
        )
        candidate_pairs = self._look_up(
            materialize(self._candidates(passages)), self.items, "item"
        )
        candidate_pairs = candidate_pairs.hint("merge").join(
            passages, ["number", "passage"]
        )
        best_window_udf = arrow_udf(
            find_best_windows, "start long, end long, similarity double"
        ).asNondeterministic()
        scored_pairs = candidate_pairs.withColumn(
            "best", best_window_udf("words", "bounds", "wanted", "starts")
        )
        matched_pairs = scored_pairs.filter(
            col("best.similarity") >= self.rule.min_similarity
        )
        best_match = expr(
            "max_by(struct(item_id, best.*), (best.similarity, -best.start)) AS match"
        )
        item_matches = matched_pairs.groupBy("number", "item").agg(best_match)
        return item_matches.groupBy("number").agg(
            sort_array(collect_list("match")).alias("matches")
        )

    def _candidates(self, passages: DataFrame) -> DataFrame:
        """Return the `starts` of the windows within the Hamming radius for each passage and item.

        Items are indexed under every key in each segment's Hamming ball, so windows only need exact-key lookups.
        """
        rule, weights = self.rule, self.weighting
        item_fingerprint = _item_hashes_column(
            lambda item: window_fingerprints(item, len(item), rule, weights)
        )[0]
        index = _with_blocking_keys(
            self.items.select("item", "size", item_fingerprint.alias("fingerprint")),
            self.segments,
        )
        windows = passages.selectExpr(
            "number",
            "passage",
            "size",
            "posexplode(fingerprints) AS (start, fingerprint)",
        )
        probes = _with_blocking_keys(
            windows, [segment._replace(radius=0) for segment in self.segments]
        )
        key_matches = self._look_up(
            probes, index.withColumnRenamed("fingerprint", "target"), "key"
        )
        within_radius = key_matches.filter(
            f"bit_count(fingerprint ^ target) <= {rule.radius}"
        )
        return within_radius.groupBy("number", "passage", "item").agg(
            collect_set("start").alias("starts")
        )

    def _look_up(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return (
            df.join(broadcast(lookup_df), join_key)
            if self.is_small
            else join_with_salt(df, lookup_df, join_key, "number")
        )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.normalized(texts).with_unspaced_scripts_split()


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("number", monotonically_increasing_id()))


def _item_hashes_column(hash_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    def hash_items(items: pa.Array) -> pa.Array:
        hashes = [
            hash_fn(np.frombuffer(item, np.uint64)).view(np.int64)
            for item in items.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    return arrow_udf(hash_items, "array<long>")("wanted")


def _compute_shingle_weights(
    items: DataFrame, n_items: int, rule: MatchRule
) -> ShingleWeights:
    """Compute shingle weights from the number of items that contain each common shingle.

    Regardless of benchmark size, this collects at most `RARE_SHINGLE_WEIGHT` times an average item's shingle count.
    """
    shingles = items.select(
        explode(
            _item_hashes_column(lambda item: np.unique(rule.shingles(item, len(item))))
        )
    )
    shingle_counts = (
        shingles.groupBy("col")
        .count()
        .filter(col("count") > max(1, n_items / RARE_SHINGLE_WEIGHT))
        .toArrow()
    )
    common_shingles = shingle_counts["col"].to_numpy().view(np.uint64)
    return ShingleWeights(
        n_items,
        np.sort(common_shingles),
        shingle_counts["count"].to_numpy()[np.argsort(common_shingles)],
    )


def _with_blocking_keys(df: DataFrame, segments: list[Segment]) -> DataFrame:
    """Replace `size` with a blocking `key`, emitting one row per value within each `fingerprint` segment's radius."""
    key_exprs = ", ".join(
        f"transform(array({', '.join(f'{mask}L' for mask in hamming_ball_masks(segment.width, segment.radius))}), flip -> "
        f"shiftleft(size * {BITS}L + {segment.shift}, 32) | "
        f"(shiftrightunsigned(fingerprint, {segment.shift}) & {segment.mask}L) ^ flip)"
        for segment in segments
    )
    return df.withColumn("key", expr(f"explode(concat({key_exprs}))")).drop("size")


def _merge_passage_ranges(
    start_ranges: np.ndarray, window_size: int, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Clip window start ranges to their texts, merge them, and yield `(text_idx, start, stop)`.

    `start` and `stop` are word offsets within that text.
    """
    texts = np.searchsorted(offsets, start_ranges[1], side="right") - 1
    lengths = np.diff(offsets)[texts]
    lows, highs = (start_ranges - offsets[texts]).clip(
        0, np.maximum(lengths - window_size, 0)
    )
    is_run_start = np.append(
        True, (texts[1:] != texts[:-1]) | (lows[1:] > highs[:-1] + 1)
    )
    for text_idx, length, low, high in zip(
        texts[is_run_start],
        lengths[is_run_start],
        lows[is_run_start],
        highs[np.roll(is_run_start, -1)],
    ):
        step = max(_WINDOWS_PER_PASSAGE, window_size)
        for start in range(low, high + 1, step):
            yield text_idx, start, min(
                min(start + step - 1, high) + window_size, length
            )
