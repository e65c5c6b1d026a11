"""A size-limited Bloom filter for pruning most rows before a join."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, shiftrightunsigned

from hoopcast.session import broadcast_with_code

MAX_FILTER_BYTES = 128 << 20

_BYTES_PER_KEY = 4
# A key's high bits select a 64-bit cell, and the six bits at each of these offsets select a bit within that cell.
_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives. At the size limit, more keys raise the false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(
        cls, hashes: DataFrame, n_keys: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from about `n_keys` 64-bit hashes in the `key` column.

        Hashes are partially aggregated into cells before the shuffle.
        """
        index_bits = max(
            1, min(2 * _BYTES_PER_KEY * n_keys, max_bytes).bit_length() - 4
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        cell_masks = (
            hashes.groupBy(shiftrightunsigned("key", 64 - index_bits))
            .agg(expr(f"bit_or({mask})"))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Check whether each unsigned 64-bit key might be in the filter."""
        cells = self.cells.take(
            (keys >> (65 - len(self.cells).bit_length())).view(np.int64)
        )
        return (
            np.bitwise_and.reduce([cells >> (keys >> shift & 63) for shift in _SHIFTS])
            & 1
            > 0
        )

    def as_function(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Broadcast the filter and return an Arrow UDF that applies `holds` to a column of hashes."""
        broadcast_filter = broadcast_with_code(spark, self)

        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_filter.value.holds(keys.to_numpy().view(np.uint64))
            )

        return arrow_udf(might_contain, "boolean")
