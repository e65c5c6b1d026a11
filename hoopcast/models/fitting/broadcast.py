"""Replicas for team tables small enough for the driver to broadcast and collect once per pass."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from hoopcast.models.fitting.averaging import update_states
from hoopcast.models.fitting.dealing import ShardedDataset
from hoopcast.models.fitting.replicas import Replicas
from hoopcast.models.fitting.sums import (
    MERGED_SCHEMA,
    SUMS_SCHEMA,
    sum_reports,
    merge,
    merge_bucket,
    get_updated_teams,
    replicas_per_task,
    run_task,
)
from hoopcast.models.fitting.task import TaskSpec

# Partial sums up to this size are collected directly to avoid a shuffle. Larger results are merged by bucket first.
MAX_UNMERGED_BYTES = 2 * 2**20
BYTES_PER_GROUP = 8 * 2**20


class BroadcastReplicas(Replicas):
    """Runs several replicas per task and pre-aggregates their team states, then averages the partial sums."""

    def __init__(self, dataset: ShardedDataset, teams: DataFrame) -> None:
        super().__init__(dataset, teams)
        per_task = replicas_per_task(
            dataset.n_replicas, self.spark.sparkContext.defaultParallelism
        )
        self.n_tasks = math.ceil(dataset.n_replicas / per_task)
        if per_task > 1:
            task_id = expr(f"int(replica DIV {per_task})")
            self.shares = dataset.shares.repartitionById(
                self.n_tasks, task_id
            ).sortWithinPartitions("replica")

    def hold(self, teams: DataFrame) -> pa.Table:
        return teams.toArrow().sort_by("team_id")

    def _run(self, spec: TaskSpec, teams: pa.Table) -> tuple[np.ndarray, pa.Table]:
        teams_bc = self.spark.sparkContext.broadcast(teams)
        sums = self.shares.mapInArrow(
            lambda shards: iter(run_task(spec, shards, teams_bc.value).to_batches()),
            from_arrow_schema(SUMS_SCHEMA),
        )
        team_bytes = 0 if spec.rate is None else 2 * teams.nbytes
        n_bytes = (
            self.n_tasks * team_bytes + self.dealt.n_replicas * 8 * spec.report_size
        )
        try:
            if n_bytes <= MAX_UNMERGED_BYTES:
                merged = merge(sums.toArrow(), teams)
            else:
                buckets = sums.groupBy(
                    merge_bucket(spec, math.ceil(n_bytes / BYTES_PER_GROUP))
                )
                merged = buckets.applyInArrow(
                    lambda rows: merge(rows, teams_bc.value),
                    from_arrow_schema(MERGED_SCHEMA),
                ).toArrow()
        finally:
            teams_bc.destroy()
        return sum_reports(merged), update_states(teams, get_updated_teams(merged))
