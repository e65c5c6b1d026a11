"""Detect and collapse periodic runs: spans of text in which the same word sequence repeats consecutively.

The search uses string synchronising sets (Kempa and Kociumaka, 2019). At each scale `t` = 4, 8, 16, ..., about one
position in `t / 2` is selected, based only on hashes of the `2 * t` words that follow it. A run therefore has selected
positions at the same offsets in each of its periods. If its period is from `t + 1` to `2 * t`, two of them with equal
contexts lie exactly one period apart, which produces a candidate. Candidates are verified word by word.

Highly periodic regions are excluded from the selection, because all their positions would tie. Periods of up to four
words are detected there by direct comparison, and the runs found so far mark those regions for the next scale.
A text of `n` words takes `log n` scales, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoopcast.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_chunks,
    concatenated_ranges,
    range_coverage_sums,
    sizes_to_offsets,
    mix64,
)
from hoopcast.llm.words import TokenizedTexts

MIN_WORDS = 6
# Number of periods needed to contain two contexts that start in a run's first two periods.
MIN_REPEATS = 4

_INITIAL_SCALE = 4
_EXCLUDED_HASH = np.iinfo(np.uint64).max
_RESULT_SCHEMA = (
    "text string, runs array<struct<start: long, length: long, period: long>>"
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run in `docs(doc_id, text)` to its first period. Return `doc_id`, `text` and `runs` for each row.

    Words are split on ASCII whitespace and compared exactly. A run is `(start, length, period)`, measured in words: a
    maximal span with that smallest period and at least `min_words` words and `min_repeats` periods. Runs may overlap or
    nest, and are ordered by start and then period. A word is removed if it falls within any run after that run's first
    period. The remaining words are joined with single spaces.

    Null and empty texts give an empty text with no runs, and long texts are searched in full. Duplicate rows and null
    IDs are preserved, other columns are ignored, and empty input gives an empty result.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"Only runs of {MIN_REPEATS} periods or more are sure to be found"
        )

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_batch_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_collapse_texts(texts, min_words, min_repeats),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        collapse_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, {_RESULT_SCHEMA}"
    )


def find_runs(symbols: np.ndarray, max_period: int) -> np.ndarray:
    """Find runs of at least `MIN_REPEATS` periods, as rows `start`, `stop` and `period`. `symbols[0]` must be unique."""
    runs = np.zeros((3, 0), np.int64)
    for period in range(1, _INITIAL_SCALE + 1):
        runs = _add_uncovered_runs(runs, _find_short_period_runs(symbols, period))
    hashes, scale = mix64(symbols), 1
    while scale < max_period:
        context_hashes = mix64(hashes[:-scale] * GOLDEN_GAMMA + hashes[scale:])
        if scale >= _INITIAL_SCALE:
            short_period_runs = runs[:, runs[2] * MIN_REPEATS <= scale]
            is_periodic = (
                range_coverage_sums(
                    len(hashes), *_window_starts(short_period_runs, scale)
                )
                > 0
            )
            sync_positions = synchronising_set(
                np.where(is_periodic, _EXCLUDED_HASH, hashes), scale
            )
            positions, periods = _find_run_candidates(
                sync_positions, context_hashes[sync_positions], scale
            )
            if len(positions):
                runs = _add_uncovered_runs(
                    runs, _verify_run_candidates(symbols, positions, periods)
                )
        hashes, scale = context_hashes, 2 * scale
    return runs


def synchronising_set(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Return the positions `i` where the minimum of `hashes` from `i` to `i + scale` inclusive is at either end."""
    rolling_min, width = hashes, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(hashes[:-scale], hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _window_starts(runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of start positions at which a window of `width` fits entirely within a run."""
    starts, stops, _ = runs[:, runs[1] - runs[0] >= width]
    return starts, stops - width + 1


def _find_short_period_runs(symbols: np.ndarray, period: int) -> np.ndarray:
    starts, stops = _find_true_spans(symbols[:-period] == symbols[period:])
    return _filter_by_min_repeats(starts, stops - starts, np.full(len(starts), period))


def _find_run_candidates(
    sync_positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find positions whose context next recurs at a distance in `(scale, 2 * scale]`, sorted by that distance."""
    order = np.argsort(context_hashes, kind="stable")
    positions = sync_positions[order][:-1]
    periods = np.diff(sync_positions[order])
    candidates = np.flatnonzero(
        (np.diff(context_hashes[order]) == 0)
        & (scale < periods)
        & (periods <= 2 * scale)
    )
    candidates = candidates[np.lexsort((positions[candidates], periods[candidates]))]
    return positions[candidates], periods[candidates]


def _verify_run_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Verify candidates by comparing the surrounding symbols with those one period later.

    A run produces a candidate in every period except its last three, so the merged intervals extend past both its ends.
    """
    lower_bounds = np.maximum(positions - periods, 0)
    upper_bounds = np.minimum(positions + 3 * periods, len(symbols) - periods)
    is_new_interval = np.append(
        True, (periods[1:] != periods[:-1]) | (lower_bounds[1:] > upper_bounds[:-1])
    )
    lower_bounds, sizes = (
        lower_bounds[is_new_interval],
        upper_bounds[np.roll(is_new_interval, -1)] - lower_bounds[is_new_interval],
    )
    indices = concatenated_ranges(lower_bounds, sizes)
    period = np.repeat(periods[is_new_interval], sizes)
    is_match = symbols[indices] == symbols[indices + period]
    is_match[sizes_to_offsets(sizes)[:-1]] = False
    starts, stops = _find_true_spans(is_match)
    return _filter_by_min_repeats(indices[starts], stops - starts, period[starts])


def _find_true_spans(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _filter_by_min_repeats(
    starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return np.stack([starts, starts + match_lengths + periods, periods])[
        :, match_lengths >= (MIN_REPEATS - 1) * periods
    ]


def _add_uncovered_runs(runs: np.ndarray, new_runs: np.ndarray) -> np.ndarray:
    """Append new runs not contained in an existing run. A contained run's period is a multiple of a smaller one."""
    starts, stops, _ = runs[:, np.argsort(runs[0])]
    max_stops = np.append(0, np.maximum.accumulate(stops))
    return np.hstack(
        [
            runs,
            new_runs[
                :,
                max_stops[np.searchsorted(starts, new_runs[0], side="right")]
                < new_runs[1],
            ],
        ]
    )


def _collapse_texts(
    texts: pa.Array, min_words: int, min_repeats: int
) -> dict[str, pa.Array]:
    words = TokenizedTexts.between_spaces(texts)
    strings = words.strings()
    boundaries = words.offsets + np.arange(len(words.offsets))
    # Insert a unique sentinel before each text so that runs cannot cross text boundaries.
    symbols = np.insert(
        strings.dictionary_encode().indices.to_numpy(),
        words.offsets,
        -1 - np.arange(len(boundaries)),
    )
    runs = find_runs(symbols, words.counts.max() // min_repeats)
    runs = runs[:, runs[1] - runs[0] >= np.maximum(min_words, min_repeats * runs[2])]
    starts, stops, periods = runs[:, np.lexsort((runs[2], runs[0]))]

    text_starts = boundaries[np.searchsorted(boundaries, starts) - 1] + 1
    run_structs = pa.StructArray.from_arrays(
        [starts - text_starts, stops - starts, periods], ["start", "length", "period"]
    )
    keep_mask = (range_coverage_sums(len(symbols), starts + periods, stops) == 0)[
        symbols >= 0
    ]
    remaining_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[words.offsets],
        strings.filter(keep_mask).cast(pa.string()),
    )
    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, boundaries), run_structs
    )
    return {"text": pc.binary_join(remaining_words, " "), "runs": runs_per_text}
