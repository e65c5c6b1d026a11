"""Distributed earliest-deadline-first (EDF) scheduling of blocks, using window functions instead of a loop over slots.

A block can be assigned any one slot from its `release` up to its `deadline`. Each slot goes to the released block with
the earliest deadline. Two properties allow this schedule to be computed in parallel:

- A block is never delayed by lower-priority blocks. A slot therefore serves none of the top `k` blocks if and only if
  their queue is empty, that is, when the running count of slots minus their releases reaches a new maximum. Fifteen
  such counts determine one hexadecimal digit of the rank of each slot's block, and slots that share that digit form a
  smaller subproblem.
- Most blocks are released and due within a single range of slots, and at most one per source can cross a range
  boundary. Crossing blocks compete only for the slots that the others leave idle. This is the same problem over far
  fewer rows, and solving it recursively assigns each crossing block to a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    row_number,
    shiftleft,
    shiftright,
    when,
)

from hoopcast.session import materialize

BLOCKS_PER_RANGE = 1 << 16

_DIGIT_BITS = 4
# Minimum range size in blocks per source, so that only a small fraction of blocks cross range boundaries.
_BLOCKS_PER_SOURCE = 8


def schedule_earliest_deadline_first(
    blocks: DataFrame,
    n_blocks: int,
    n_sources: int,
    blocks_per_range: int = BLOCKS_PER_RANGE,
) -> DataFrame:
    """Add each block's `slot` to `blocks(origin, release, deadline, ...)`, breaking deadline ties by lowest `origin`.

    The blocks must be able to fill slots 0 to `n_blocks - 1` within their windows, and consecutive windows of a source
    must overlap by at most one slot. Proportionate-fair windows satisfy both conditions.
    """
    spark = blocks.sparkSession
    range_capacity = max(blocks_per_range, _BLOCKS_PER_SOURCE * n_sources)
    rank_bits = (min(range_capacity, n_blocks) - 1).bit_length()

    def assign_slots(
        pending: DataFrame, slots: DataFrame, range_width: int
    ) -> DataFrame:
        with_range = pending.withColumn("range", expr(f"release DIV {range_width}"))
        slot_range = expr(f"slot DIV {range_width}")
        n_ranges = n_blocks // range_width + 1
        slots = slots.withColumn("range", slot_range)
        if range_width < n_blocks:
            is_within_range = expr(
                f"release DIV {range_width} = (deadline - 1) DIV {range_width}"
            )
            idle_slots = materialize(
                _find_idle_slots(
                    _build_events(with_range.filter(is_within_range), slots, n_ranges)
                )
            )
            crossing = assign_slots(
                materialize(pending.filter(~is_within_range)),
                idle_slots,
                range_width * (range_capacity // n_sources - 1),
            )
            crossing_with_range = materialize(
                crossing.withColumn("range", slot_range).drop("slot")
            )
            with_range = with_range.filter(is_within_range).unionByName(
                crossing_with_range
            )
        return _match_blocks_to_slots(
            _build_events(with_range, slots, n_ranges), rank_bits
        ).select(*blocks.columns, "slot")

    return assign_slots(blocks, spark.range(n_blocks).toDF("slot"), range_capacity)


def _build_events(blocks: DataFrame, slots: DataFrame, n_ranges: int) -> DataFrame:
    """Union release and slot events and partition by range. All later window functions reuse this one shuffle."""
    events = blocks.unionByName(slots, allowMissingColumns=True).repartitionById(
        n_ranges, col("range").cast("int")
    )
    return events.withColumn("time", expr("coalesce(2 * release, 2 * slot + 1)"))


def _find_idle_slots(events: DataFrame) -> DataFrame:
    return (
        _with_empty_queue_count(events, ["range"], ["true"])
        .filter("n_empty = 1")
        .select("slot")
    )


def _match_blocks_to_slots(events: DataFrame, rank_bits: int) -> DataFrame:
    """Rank each range's blocks by deadline, compute the rank each slot serves digit by digit, and match on rank."""
    deadline_window = Window.partitionBy("range").orderBy(
        asc_nulls_last("deadline"), "origin"
    )
    is_block = col("slot").isNull()
    events = events.withColumn(
        "rank", when(is_block, row_number().over(deadline_window) - 1).otherwise(0)
    )
    for shift in reversed(range(0, rank_bits, _DIGIT_BITS)):
        digit_expr = f"shiftright(rank, {shift}) % {1 << _DIGIT_BITS}"
        queue_predicates = [
            f"{digit_expr} < {bound}"
            for bound in range(1, 1 << min(_DIGIT_BITS, rank_bits - shift))
        ]
        with_prefix = events.withColumn(
            "known", shiftright("rank", shift + _DIGIT_BITS)
        )
        with_counts = _with_empty_queue_count(
            with_prefix, ["range", "known"], queue_predicates
        )
        events = with_counts.withColumn(
            "rank", col("rank") + shiftleft("n_empty", shift)
        ).select(events.columns)
    matched = events.withColumn(
        "slot", F.max("slot").over(Window.partitionBy("range", "rank"))
    )
    return matched.filter(col("release").isNotNull())


def _with_empty_queue_count(
    events: DataFrame, partition_cols: list[str], queue_predicates: list[str]
) -> DataFrame:
    """Add `n_empty`, the number of empty queues at each slot (0 for block rows). Each predicate defines one queue."""
    window_prefix = f"PARTITION BY {', '.join(partition_cols)} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND"
    surplus_exprs = (
        f"sum(if(slot IS NULL, -int({predicate}), 1)) OVER ({window_prefix} CURRENT ROW) AS surplus{k}"
        for k, predicate in enumerate(queue_predicates)
    )
    is_new_max_exprs = (
        f"int(surplus{k} > greatest(0, max(surplus{k}) OVER ({window_prefix} 1 PRECEDING)))"
        for k in range(len(queue_predicates))
    )
    return events.selectExpr("*", *surplus_exprs).select(
        *events.columns, expr(" + ".join(is_new_max_exprs)).alias("n_empty")
    )
