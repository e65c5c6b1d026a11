"""Per-task aggregation of replica results, and merging of the partial sums across tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, lit, pmod, when, xxhash64

from hoopcast.models.fitting.averaging import tree_sum, average_states, to_weighted_sums
from hoopcast.models.fitting.dealing import REPLICAS_PER_SET
from hoopcast.models.fitting.task import TaskSpec, run_replica
from hoopcast.operators.vectors import vectors_per_sum

# Replicas per task, including this limit, must be a power of two so that they form one subtree of `tree_sum`.
MAX_REPLICAS_PER_TASK = 16

# Each row holds either a report or a team.
_KEY_FIELDS = {"replica": pa.int32(), "report": pa.binary(), "team_id": pa.int64()}
SUMS_SCHEMA = pa.schema(_KEY_FIELDS | {"sums": pa.list_(pa.float64())})
MERGED_SCHEMA = pa.schema(_KEY_FIELDS | {"state": pa.list_(pa.float32())})


def replicas_per_task(n_replicas: int, n_cores: int) -> int:
    """Return the smallest power of two that gives at most one task per core, capped at `MAX_REPLICAS_PER_TASK`."""
    per_core = math.ceil(n_replicas / max(n_cores, REPLICAS_PER_SET))
    return min(1 << (per_core - 1).bit_length(), MAX_REPLICAS_PER_TASK)


def run_task(
    spec: TaskSpec, shards: Iterable[pa.RecordBatch], teams: pa.Table
) -> pa.Table:
    """Run a task's replicas and return one report per replica plus the weighted sums of their team states.

    `shards` must be sorted by `replica` and `teams` by `team_id`.
    """
    reports = []

    def iter_weighted_sums() -> Iterable[pa.Table]:
        for shard in (
            pa.table(batch[row : row + 1])
            for batch in shards
            for row in range(len(batch))
        ):
            results = run_replica(spec, shard, teams)
            reports.append(_get_reports(results))
            if len(updates := results.drop_columns("report").drop_null()):
                yield to_weighted_sums(updates)

    sums = list(tree_sum(iter_weighted_sums()))
    return concat_with_schema(SUMS_SCHEMA, reports + sums)


def team_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("team_id"), lit(n_buckets))


def merge_bucket(spec: TaskSpec, n_buckets: int) -> Column:
    """Return the grouping key for `SUMS_SCHEMA` rows: `team_bucket` for teams, or a negative bucket for reports."""
    report_bucket = expr(f"-1 - replica DIV {vectors_per_sum(spec.report_size)}")
    return when(isnull("team_id"), report_bucket).otherwise(team_bucket(n_buckets))


def merge(rows: pa.Table, teams: pa.Table) -> pa.Table:
    """Merge partial results into one summed report and one averaged state for each team in `rows`."""
    parts = []
    if len(reports := _get_reports(rows)):
        parts.append(
            pa.table(
                {
                    "replica": reports["replica"][:1],
                    "report": [sum_reports(reports).tobytes()],
                }
            )
        )
    if len(sums := rows.drop_columns("report").drop_null()):
        parts.append(average_states(teams, sums))
    return concat_with_schema(MERGED_SCHEMA, parts)


def get_updated_teams(merged: pa.Table) -> pa.Table:
    return merged.select(["team_id", "state"]).drop_null()


def sum_reports(rows: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(report.as_buffer()) for report in _get_reports(rows)["report"]
    )


def concat_with_schema(schema: pa.Schema, tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="default"
    ).combine_chunks()


def _get_reports(rows: pa.Table) -> pa.Table:
    return rows.select(["replica", "report"]).drop_null().sort_by("replica")
