"""Sum NumPy vectors across partitions, such as the gradients and weights of iterative solvers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Maximum total size of the vectors summed by a single task or the driver.
MAX_BYTES_ADDED = 64 * 2**20

_SCHEMA = "part bigint, vector binary"


def sum_over_partitions(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    n_partitions: int,
    size: int,
) -> np.ndarray:
    """Apply `map_fn` to each partition and sum the resulting vectors of `size` doubles."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "vector": [map_fn(batches).tobytes()],
            }
        )

    return sum_vectors(rows.mapInArrow(map_partition, _SCHEMA), n_partitions, size)


def sum_vectors(parts: DataFrame, n_parts: int, size: int) -> np.ndarray:
    """Sum vectors from rows with a `part` index below `n_parts` and a serialized `vector` of `size` doubles.

    If there are too many vectors for one process, a tree reduction runs first. Vectors are always summed in `part`
    order, so the result is bitwise reproducible regardless of task completion order.
    """

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"part": group["branch"][:1], "vector": [_sum_parts(group, size).tobytes()]}
        )

    fan_in = vectors_per_sum(size)
    while n_parts > fan_in:
        keyed_df = parts.selectExpr("*", f"part DIV {fan_in} AS branch")
        parts = keyed_df.groupBy("branch").applyInArrow(sum_group, _SCHEMA)
        n_parts = math.ceil(n_parts / fan_in)
    return _sum_parts(parts.toArrow(), size)


def vectors_per_sum(size: int) -> int:
    """Return the tree reduction fan-in: the maximum number of vectors of `size` doubles that one process sums."""
    return max(2, MAX_BYTES_ADDED // (8 * size))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Copy a non-empty Arrow column of equal-length arrays into a matrix with one row per array."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return column.flatten().to_numpy().astype(dtype).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_parts(parts: pa.Table, size: int) -> np.ndarray:
    total = np.zeros(size)
    for vector in parts.sort_by("part")["vector"]:
        total += np.frombuffer(vector.as_buffer())
    return total
