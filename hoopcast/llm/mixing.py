"""Interleave sources at target weights with proportionate-fair scheduling, using only Spark built-in functions.

A source of weight `w` may schedule its zero-based block `j` no earlier than slot `floor(j / w)` and must schedule it
before slot `ceil((j + 1) / w)`. Assigning each slot to the released block with the earliest deadline satisfies all
those windows (Baruah et al., "Proportionate Progress", 1996), so the source's block count in any prefix of `t` slots
differs from `w * t` by less than one. This holds for any weights and any number of sources.

Sources are finite, so `on_exhaustion` controls what happens when one runs out of blocks:

- "reweigh": its weight is redistributed proportionally among the others, and every document is used exactly once;
- "stop": the mixture ends, and the remaining documents are excluded;
- "repeat": the source starts a new epoch, and the mixture ends when it has as many blocks as the corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hoopcast.llm.deadline_order import (
    BLOCKS_PER_RANGE,
    schedule_earliest_deadline_first,
)
from hoopcast.llm.staging import with_join_hint
from hoopcast.operators.ordering import with_preceding_aggregates, with_slices
from hoopcast.session import ScratchScope, materialize, task_count

ExhaustionPolicy = Literal["reweigh", "stop", "repeat"]

# Sources without an explicit share are pooled into one source, which takes the share configured under this name.
WILDCARD_SOURCE = "*"

DOCUMENTS_PER_BUCKET = 2_000
BYTES_PER_TASK = (4 << 20, 32 << 20)
# Spark's limit on the number of shuffle partitions.
MAX_TASKS = 1 << 24
MAX_BROADCAST_ROWS = 500_000

# Estimated size of a row, excluding its text.
_ROW_BYTES = 128
# Windows are narrowed by this much before they are rounded outward, so that floating-point error never widens one.
_TOLERANCE = 1e-12
_MAX_TIME = 2.0**61


@dataclass(frozen=True)
class MixRule:
    """Mixing settings. Each source is shuffled by `seed` and split into blocks of `block_documents`.

    A source's last block may be partial. `n_slots` is the maximum number of blocks in the mixture, or the exact number
    under "repeat". `blocks_per_range` only affects how the work is partitioned, not the result.
    """

    on_exhaustion: ExhaustionPolicy = "reweigh"
    block_documents: int = 8
    n_slots: int | None = None
    seed: int = 0
    blocks_per_range: int = BLOCKS_PER_RANGE

    def __post_init__(self) -> None:
        if (
            self.on_exhaustion not in get_args(ExhaustionPolicy)
            or self.block_documents < 1
        ):
            raise ValueError(
                f"on_exhaustion must be one of {get_args(ExhaustionPolicy)}, and a block must hold a document"
            )


def shares_from_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Build a `(source, share)` DataFrame from weights in any unit, such as fractions or token counts."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    shares_json = json.dumps(
        [
            {"source": source, "share": float(weight)}
            for source, weight in weights.items()
        ]
    )
    return spark.range(1).select(
        inline(
            from_json(lit(shares_json), "array<struct<source: string, share: double>>")
        )
    )


def shares_from_temperature(docs: DataFrame, temperature: float = 2.0) -> DataFrame:
    """Compute `(source, share)` proportional to `rows ** (1 / temperature)`, which downweights dominant sources.

    Every source gets its own share, including null. Duplicate rows are all counted, and empty input gives no shares.
    """
    return docs.groupBy("source").agg(
        F.pow(F.count("*"), 1 / temperature).alias("share")
    )


def schedule(
    docs: DataFrame, shares: DataFrame, rule: MixRule = MixRule()
) -> DataFrame:
    """Assign positions in the mixture to `docs(doc_id, source)` according to `shares(source, share)`.

    Returns `doc_id`, `source`, the target `weight`, the `block` with its `release`, `deadline` and `slot`, the source's
    `epoch`, the sort key `position`, and `in_mix`. A document has one row for each time it is used. An unused document
    has a single row, with null scheduling columns and `in_mix` set to false.

    Null is treated as a separate source. Sources without a positive, finite share are excluded, and shares without
    documents are ignored. Deadline ties are broken by ascending source name. Rows are deduplicated on source and ID,
    including null IDs. Text and other columns are never read, and empty input gives an empty result.
    """
    with ScratchScope(docs.sparkSession) as scope:
        mixture = _Mixture.of(docs.select("doc_id", "source").distinct(), shares, rule)
        assignments = mixture.places("left")
        excluded_docs = mixture.members.join(
            mixture.sources, "origin", "left_anti"
        ).select("doc_id", "source")
        columns = (
            "doc_id",
            "source",
            "weight",
            "block",
            "release",
            "deadline",
            "slot",
            "epoch",
            "position",
        )
        all_docs = assignments.select(*columns).unionByName(
            excluded_docs, allowMissingColumns=True
        )
        return scope.keep(all_docs.withColumn("in_mix", col("slot").isNotNull()))


def mix(docs: DataFrame, shares: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """Return the rows that `schedule` includes in the mixture, in scheduled order and with all their columns.

    Nulls and ties are handled as in `schedule`. Duplicate rows stay adjacent, texts of any length pass through
    unchanged, and empty input gives an empty result.

    Each task produces a range of positions of bounded byte size, which maps to a range of each source's `draw` keys.
    Rows are routed by a small lookup table of those ranges, and are shuffled only once as long as it can be broadcast.
    """
    row_bytes = lit(_ROW_BYTES) + (
        zeroifnull(octet_length("text")) if "text" in docs.columns else 0
    )
    mixture = _Mixture.of(
        docs.groupBy("doc_id", "source").agg(F.sum(row_bytes).alias("n_bytes")),
        shares,
        rule,
    )
    with ScratchScope(docs.sparkSession) as scope:
        scheduled_docs = mixture.places("inner").select(
            "origin", "bucket", "draw", "position", "n_bytes"
        )
        assignments, n_tasks = _assign_tasks(scheduled_docs)
        assignments = scope.keep(assignments)
    draw_bounds = expr("min(draw) AS low"), expr("max(draw) AS high")
    routes = with_join_hint(
        materialize(assignments.groupBy("origin", "bucket", "task").agg(*draw_bounds)),
        MAX_BROADCAST_ROWS,
    )

    keyed_docs = mixture.shuffled(
        _with_origin(
            docs.select("doc_id", "source", struct("*").alias("row")), mixture.listed
        )
    )
    routed = (
        keyed_docs.join(routes, ["origin", "bucket"])
        .filter("draw BETWEEN low AND high")
        .select("task", "draw", "row")
    )
    # Match rows to their positions with a union and a window, because a join would shuffle them again.
    combined = routed.unionByName(
        assignments.select("task", "draw", "position"), allowMissingColumns=True
    )
    positions = collect_list("position").over(Window.partitionBy("task", "draw"))
    positioned = (
        combined.repartitionById(n_tasks, "task")
        .withColumn("positions", positions)
        .filter(col("row").isNotNull())
    )
    return (
        positioned.select("row", explode("positions"))
        .sortWithinPartitions("col")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Mixture:
    """Scheduler inputs: configured shares (`listed`), distinct documents (`members`) and the `sources` with both."""

    listed: DataFrame
    members: DataFrame
    sources: DataFrame
    n_sources: int
    n_blocks: int
    rule: MixRule

    @classmethod
    def of(cls, docs: DataFrame, shares: DataFrame, rule: MixRule) -> _Mixture:
        summed_shares = shares.groupBy(
            _source_join_key(col("source")).alias("origin")
        ).agg(expr("sum(double(share)) AS share"))
        source_shares = with_join_hint(materialize(summed_shares), MAX_BROADCAST_ROWS)
        members = materialize(_with_origin(docs, source_shares))
        source_sizes = members.groupBy("origin").agg(
            ceil(F.count("*") / rule.block_documents).alias("n_blocks"),
            ceil(least(F.count("*") / DOCUMENTS_PER_BUCKET, sqrt(F.count("*")))).alias(
                "n_buckets"
            ),
        )
        sources = materialize(
            source_sizes.join(
                source_shares.filter((col("share") > 0) & (col("share") < math.inf)),
                "origin",
            )
        )
        n_sources, n_blocks, total_share = sources.agg(
            F.count("*"), F.sum("n_blocks"), F.sum("share")
        ).first()
        weighted_sources = sources.withColumn(
            "weight", greatest(col("share") / lit(total_share), lit(1e-200))
        )
        return cls(
            source_shares,
            members,
            with_join_hint(weighted_sources, MAX_BROADCAST_ROWS),
            n_sources,
            n_blocks or 0,
            rule,
        )

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Join rows to their sources and add a hash `bucket` and a `draw` sort key, which together order a source."""
        doc_hash = xxhash64(lit(self.rule.seed), "doc_id")
        sort_cols = {
            "bucket": pmod(doc_hash, col("n_buckets")),
            "draw": struct(doc_hash.alias("lot"), "doc_id", "source"),
        }
        return df.join(self.sources, "origin").withColumns(sort_cols)

    def places(self, join_type: str) -> DataFrame:
        """Join each document to its block's slot in every epoch and compute its `position`."""
        block_size = self.rule.block_documents
        ranked = _rank_within_source(self.shuffled(self.members)).withColumn(
            "turn", expr(f"rank DIV {block_size}")
        )
        slots = self._slots().selectExpr(
            "* EXCEPT (n_blocks)", "block % n_blocks turn", "block DIV n_blocks epoch"
        )
        assignments = ranked.join(materialize(slots), ["origin", "turn"], join_type)
        return assignments.withColumn(
            "position", col("slot") * block_size + col("rank") % block_size
        )

    def _slots(self) -> DataFrame:
        """Return the blocks included in the mixture, with their scheduling windows and slots."""
        policy = self.rule.on_exhaustion
        slot_limit = self.rule.n_slots
        if policy == "reweigh":
            windows = _reweighted_windows(self.sources, self.n_blocks)
        elif policy == "repeat":
            slot_limit = self.n_blocks if slot_limit is None else slot_limit
            windows = _fixed_weight_windows(self.sources, slot_limit)
        else:
            exhaustion_deadline = self.sources.agg(
                F.min(_deadline_slot(expr("(n_blocks + 1) / weight")))
            ).first()[0]
            windows = _fixed_weight_windows(self.sources, exhaustion_deadline or 0)

        blocks = materialize(windows)
        slots = schedule_earliest_deadline_first(
            blocks, blocks.count(), self.n_sources, self.rule.blocks_per_range
        )
        if policy == "stop":
            slots = materialize(slots)
            slots = slots.filter(
                col("slot")
                < slots.filter("block = n_blocks").agg(F.min("slot")).scalar()
            )
        return slots if slot_limit is None else slots.filter(col("slot") < slot_limit)


def _fixed_weight_windows(sources: DataFrame, n_slots: int) -> DataFrame:
    """Compute scheduling windows for the blocks released in the first `n_slots`, assuming no source is exhausted."""
    blocks = _explode_blocks(sources, ceil(col("weight") * n_slots) + 1)
    release = _release_slot(expr("block / weight"))
    deadline = _deadline_slot(expr("(block + 1) / weight"))
    return blocks.select("origin", "n_blocks", "block", release, deadline).filter(
        col("release") < n_slots
    )


def _reweighted_windows(sources: DataFrame, n_blocks: int) -> DataFrame:
    """Compute scheduling windows for all blocks, redistributing each source's weight once it is exhausted.

    In the ideal schedule, a source has emitted `weight * progress` blocks, capped at its block count. Time is the sum
    of this over all sources. A block's ideal completion time is both its deadline and the next block's release time.
    """
    block_ends = _explode_blocks(sources, col("n_blocks")).withColumn(
        "progress", expr("(block + 1) / weight")
    )
    is_last = col("block") + 1 == col("n_blocks")
    active_source_aggs = {
        f"lasting_{name}": ("sum", when(is_last, col(name)))
        for name in ("n_blocks", "weight")
    }
    running_totals = with_preceding_aggregates(
        with_slices(block_ends, "progress", descending=True),
        [],
        [desc("progress"), "origin"],
        active_source_aggs,
    )
    time = expr(f"{n_blocks} - lasting_n_blocks + progress * lasting_weight")
    stacked_bounds = stack(
        lit(2),
        "block",
        lit(0).cast("long"),
        _deadline_slot(time),
        col("block") + 1,
        _release_slot(time),
    )
    bounds = running_totals.select(
        "origin", "n_blocks", stacked_bounds.alias("block", "release", "deadline")
    ).filter("block < n_blocks")
    bound_aggs = (F.max(name).alias(name) for name in ("release", "deadline"))
    return bounds.groupBy("origin", "n_blocks", "block").agg(*bound_aggs)


def _release_slot(time: Column) -> Column:
    return floor(least(time * (1 + _TOLERANCE), lit(_MAX_TIME))).alias("release")


def _deadline_slot(time: Column) -> Column:
    return ceil(least(time * (1 - _TOLERANCE), lit(_MAX_TIME))).alias("deadline")


def _explode_blocks(sources: DataFrame, count: Column) -> DataFrame:
    """Explode each source into `count` rows with a zero-based `block`. Large sources are split across tasks."""
    block_counts = sources.select("origin", "n_blocks", "weight", count.alias("count"))
    range_starts = block_counts.withColumn(
        "first", expr(f"explode(sequence(0L, count - 1, {BLOCKS_PER_RANGE}))")
    )
    repartitioned = range_starts.repartition(
        sources.sparkSession.sparkContext.defaultParallelism
    )
    blocks = expr(
        f"explode(sequence(first, least(first + {BLOCKS_PER_RANGE}, count) - 1)) AS block"
    )
    return repartitioned.select("origin", "n_blocks", "weight", blocks)


def _assign_tasks(scheduled_docs: DataFrame) -> tuple[DataFrame, int]:
    """Partition positions into ranges of equal byte size. Return the rows with a `task` column, and the task count."""
    sliced = with_slices(scheduled_docs, "position")
    n_bytes = sliced.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = min(
        task_count(scheduled_docs.sparkSession, n_bytes, *BYTES_PER_TASK), MAX_TASKS
    )
    running_totals = with_preceding_aggregates(
        sliced, [], ["position"], {"before": ("sum", col("n_bytes"))}
    )
    return (
        running_totals.selectExpr(
            *scheduled_docs.columns, f"int(before DIV {n_bytes // n_tasks + 1}) AS task"
        ),
        n_tasks,
    )


def _source_join_key(source: Column) -> Column:
    """Wrap the source name in a struct to make a null-safe join key."""
    return struct(source.cast("string").alias("source"))


def _with_origin(df: DataFrame, source_shares: DataFrame) -> DataFrame:
    """Add the `origin` join key: the row's source if it has a configured share, otherwise `WILDCARD_SOURCE`."""
    joined = df.join(
        source_shares.select("origin"),
        _source_join_key(col("source")) == col("origin"),
        "left",
    )
    return joined.withColumn(
        "origin", coalesce("origin", _source_join_key(lit(WILDCARD_SOURCE)))
    )


def _rank_within_source(bucketed_docs: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each source. Buckets are ranked separately, so no task gets a whole source."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed_docs.groupBy("origin", "bucket")
        .count()
        .select("origin", "bucket", bucket_offset.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("origin", "bucket").orderBy("draw")
    )
    return bucketed_docs.join(offsets, ["origin", "bucket"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
