"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer, a bijection whose output bits appear independent."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_feature_indices(values: np.ndarray, family: int, bits: int) -> np.ndarray:
    """Map each value to an index below `2 ** bits` (the hashing trick), independently for each feature family."""
    salt, multiplier = mix64(np.array([2 * family, 2 * family + 1])) | 1
    return (((values.astype(np.uint64) ^ salt) * multiplier) >> (64 - bits)).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group `values[offsets[i]:offsets[i + 1]]`. Empty groups sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def range_coverage_sums(
    size: int, starts: np.ndarray, stops: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the count or total weight of the ranges `[start, stop)` covering each position below `size`."""
    return np.cumsum(
        np.bincount(starts, weights, size + 1) - np.bincount(stops, weights, size + 1)
    )[:-1]


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive texts in chunks of about `chunk_bytes` to keep intermediate arrays small.

    Individual texts are never split, and nulls become empty strings.
    """
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(array).fill_null(0).to_numpy()
        for run in iter_equal_runs(sizes_to_offsets(sizes)[:-1] // chunk_bytes):
            yield array[run].fill_null("").cast(pa.large_string())


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split the `text` column with `iter_text_chunks` and yield `(rows, texts)` for each chunk."""
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            rows = batch[: len(texts)]
            batch = batch[len(texts) :]
            yield rows, texts


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes` each."""
    buffered_batches, n_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, n_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a chunk from `iter_text_chunks`, and the byte offsets of its texts."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
