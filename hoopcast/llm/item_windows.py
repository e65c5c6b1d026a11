"""Match sliding windows of a text against a benchmark item. Texts and items are arrays of word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from hoopcast.llm.arrays import (
    GOLDEN_GAMMA,
    range_coverage_sums,
    sizes_to_offsets,
    mix64,
)
from hoopcast.llm.bloom import BloomFilter
from hoopcast.llm.hamming import BITS

NGRAM_WORDS = 3
# Cap on inverse item frequency: a shingle found in at most one in this many items gets the maximum weight.
RARE_SHINGLE_WEIGHT = 255

# In shorter items, a single changed word already drops word-level similarity below 0.8.
_MIN_WORDS_FOR_FUZZY_MATCH = 9


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy matching settings. Shingle width is `item_size // words_per_step`, clamped to `[1, shingle_words]`.

    A single-word edit therefore changes at most a ninth of the shingles, leaving a similarity of 0.8. At that
    similarity, the Hamming distance between fingerprints averages 9.7 bits and exceeds 17 in one of 150 cases.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6
    words_per_step: int = 12

    def shingles(self, words: np.ndarray, item_size: int) -> np.ndarray:
        return shingle_hashes(
            words, max(1, min(item_size // self.words_per_step, self.shingle_words))
        )


@dataclass(frozen=True)
class ShingleWeights:
    """IDF weights over benchmark items, rounded to integers so that sums are exact. Only common shingles are stored."""

    n_items: int
    common: np.ndarray
    n_holders: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        item_counts = np.ones(len(shingles))
        indices = np.searchsorted(self.common, shingles)
        is_common = np.searchsorted(self.common, shingles, side="right") > indices
        item_counts[is_common] = self.n_holders[indices[is_common]]
        return np.rint(
            4 * np.log2(1 + np.minimum(self.n_items / item_counts, RARE_SHINGLE_WEIGHT))
        ).astype(np.int32)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words[offset : offset + len(hashes)]
    return mix64(hashes)


def ngram_overlap_counts(item_size: int) -> tuple[int, int]:
    """Return an item's trigram count and the minimum overlap a window needs to pass the word-order check.

    A window may miss a quarter of the trigrams, or the three affected by one edit. Items too short for fuzzy matching
    require full overlap. An item with fewer than three words is a single n-gram.
    """
    n_ngrams = max(item_size - NGRAM_WORDS + 1, 1)
    return n_ngrams, n_ngrams - (
        max(NGRAM_WORDS, n_ngrams // 4)
        if item_size >= _MIN_WORDS_FOR_FUZZY_MATCH
        else 0
    )


def sieve_keys(item: np.ndarray) -> np.ndarray:
    """Return an item's Bloom filter keys: each n-gram hash, both on its own and salted with the item's size."""
    ngrams = shingle_hashes(item, min(len(item), NGRAM_WORDS))
    return np.append(ngrams, mix64(ngrams + len(item)))


def find_candidate_windows(
    words: np.ndarray, item_sizes: list[int], bloom_filter: BloomFilter
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield, per item size, the windows with enough n-gram hits in the Bloom filter. `item_sizes` must be ascending.

    Windows are given as inclusive ranges of start positions: one row of lower bounds and one of upper bounds. Other
    windows cannot match, so they need not be fingerprinted.
    """
    for width, same_width_sizes in groupby(
        item_sizes, lambda size: min(size, NGRAM_WORDS)
    ):
        ngrams = shingle_hashes(words, width)
        hits = np.flatnonzero(bloom_filter.holds(ngrams))
        for size_bucket in (
            list(group) for _, group in groupby(same_width_sizes, int.bit_length)
        ):
            span = ngram_overlap_counts(size_bucket[-1])[0]
            min_hits = min(ngram_overlap_counts(size)[1] for size in size_bucket)
            starts = _find_dense_spans(hits, span, min_hits)
            dense_hits = hits[
                range_coverage_sums(len(hits), starts, starts + min_hits) > 0
            ]
            for size in size_bucket if len(dense_hits) else ():
                size_hits, (span, min_hits) = dense_hits[
                    bloom_filter.holds(mix64(ngrams[dense_hits] + size))
                ], ngram_overlap_counts(size)
                if len(starts := _find_dense_spans(size_hits, span, min_hits)):
                    yield size, np.stack(
                        [size_hits[starts + min_hits - 1] - span + 1, size_hits[starts]]
                    )


def window_fingerprints(
    words: np.ndarray, item_size: int, rule: MatchRule, weighting: ShingleWeights
) -> np.ndarray:
    """Compute the weighted SimHash of each item-sized window using prefix sums. A shorter text is a single window."""
    shingles = rule.shingles(words, item_size)
    n_windows = max(len(words) - item_size, 0) + 1
    signs = (
        2 * np.unpackbits(shingles.view(np.uint8)).view(np.int8).reshape(-1, BITS) - 1
    )
    prefix_sums = np.zeros((len(signs) + 1, BITS), np.int32)
    np.cumsum(
        signs * weighting.of(shingles)[:, None],
        axis=0,
        dtype=np.int32,
        out=prefix_sums[1:],
    )
    return np.packbits(prefix_sums[-n_windows:] > prefix_sums[:n_windows]).view(
        np.int64
    )


def window_similarities(
    words: np.ndarray, item: np.ndarray, rule: MatchRule, weighting: ShingleWeights
) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each window's shingles to the item's; 0 if too few n-grams overlap."""
    n_windows = max(len(words) - len(item), 0) + 1
    text_shingles = rule.shingles(words, len(item))
    item_shingles = rule.shingles(item, len(item))
    weights = weighting.of(text_shingles)
    intersection = _multiset_intersection_sizes(
        text_shingles, item_shingles, n_windows, weights
    )
    prefix_sums = sizes_to_offsets(weights)
    similarities = intersection / (
        prefix_sums[-n_windows:]
        - prefix_sums[:n_windows]
        + weighting.of(item_shingles).sum()
        - intersection
    )
    ngrams = (
        shingle_hashes(sequence, min(len(item), NGRAM_WORDS))
        for sequence in (words, item)
    )
    return similarities * (
        _multiset_intersection_sizes(*ngrams, n_windows)
        >= ngram_overlap_counts(len(item))[1]
    )


def _find_dense_spans(positions: np.ndarray, span: int, count: int) -> np.ndarray:
    """Return the indices into sorted `positions` at which `count` consecutive entries fit within `span`."""
    last_positions = positions[count - 1 :]
    return np.flatnonzero(last_positions - positions[: len(last_positions)] < span)


def _multiset_intersection_sizes(
    text_hashes: np.ndarray,
    item_hashes: np.ndarray,
    n_windows: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the size, or total weight, of each window's multiset intersection with `item_hashes`.

    If a value occurs `c` times in the item, an occurrence in the text counts only in windows that start after its
    `c`th previous occurrence.
    """
    order = np.argsort(text_hashes, kind="stable")
    item_hashes = np.sort(item_hashes)
    sorted_hashes = text_hashes[order]
    predecessor_idx = (
        np.arange(len(text_hashes))
        - np.searchsorted(item_hashes, sorted_hashes, side="right")
        + np.searchsorted(item_hashes, sorted_hashes)
    )
    predecessor = np.where(
        predecessor_idx >= np.searchsorted(sorted_hashes, sorted_hashes),
        order.take(predecessor_idx, mode="clip"),
        -1,
    )
    stops = np.minimum(order + 1, n_windows)
    starts = np.minimum(
        np.maximum(predecessor + 1, order - len(text_hashes) + n_windows), stops
    )
    return range_coverage_sums(
        n_windows, starts, stops, None if weights is None else weights[order]
    )
