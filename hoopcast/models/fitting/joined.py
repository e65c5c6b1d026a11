"""Replicas for any number of teams. Embeddings stay in a materialized table and are joined to each task's teams."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr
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
    concat_with_schema,
    team_bucket,
)
from hoopcast.models.fitting.task import TaskSpec
from hoopcast.session import materialize, transfer_table_ownership, release

# Above this team count, each replica gets its own task, since several replicas' teams might not fit in one.
MAX_TEAMS_PER_TASK = 100_000

_AVERAGED_SCHEMA = MERGED_SCHEMA.append(pa.field("trains", pa.bool_()))


class JoinedReplicas(Replicas):
    """Collects only reports to the driver. Each team is sent to a task at most once, which avoids hot keys."""

    def __init__(self, dataset: ShardedDataset, teams: DataFrame, n_teams: int) -> None:
        super().__init__(dataset, teams)
        n_cores = self.spark.sparkContext.defaultParallelism
        per_task = (
            replicas_per_task(dataset.n_replicas, n_cores)
            if n_teams <= MAX_TEAMS_PER_TASK
            else 1
        )
        self.n_tasks = math.ceil(dataset.n_replicas / per_task)
        # Co-partition the cached examples with their teams so that each pass shuffles only the teams.
        shards = dataset.shares.withColumn("task", expr(f"int(replica DIV {per_task})"))
        self.shares = shards.repartitionById(self.n_tasks, "task").sortWithinPartitions(
            "task"
        )

    def hold(self, teams: DataFrame) -> DataFrame:
        return materialize(teams)

    def _run(self, spec: TaskSpec, teams: DataFrame) -> tuple[np.ndarray, DataFrame]:
        team_keys = self.shares.select(
            col("task").alias("owner"), explode("team_ids").alias("team_id")
        ).distinct()
        # Force a sort-merge join. Spark would otherwise broadcast the teams through the driver on every pass.
        task_teams = team_keys.join(teams.hint("merge"), "team_id").repartitionById(
            self.n_tasks, "owner"
        )
        with_teams = self.shares.groupBy("task").cogroup(task_teams.groupBy("owner"))
        rows = with_teams.applyInArrow(
            lambda a, b: _run_sorted_task(spec, a, b), from_arrow_schema(SUMS_SCHEMA)
        )
        if spec.rate is not None:
            sums = rows.groupBy(merge_bucket(spec, self.n_tasks))
            with_sums = teams.groupBy(team_bucket(self.n_tasks)).cogroup(sums)
            rows = with_sums.applyInArrow(
                _average_group, from_arrow_schema(_AVERAGED_SCHEMA)
            )
        results = materialize(rows)
        totals = sum_reports(
            results.where("team_id IS NULL").select("replica", "report").toArrow()
        )
        if spec.rate is None:
            release(results)
            return totals, teams
        return totals, transfer_table_ownership(
            results, results.where("team_id IS NOT NULL").select(*teams.columns)
        )


def _run_sorted_task(spec: TaskSpec, shards: pa.Table, teams: pa.Table) -> pa.Table:
    ordered = (
        batch
        for row in np.argsort(shards["replica"].to_numpy())
        for batch in shards.slice(row, 1).to_batches()
    )
    return run_task(spec, ordered, teams.sort_by("team_id"))


def _average_group(before: pa.Table, sums: pa.Table) -> pa.Table:
    """Return one merged report for a report bucket, or all teams (including unchanged ones) for a team bucket."""
    before = before.sort_by("team_id")
    merged = merge(sums, before)
    reports = merged.select(["replica", "report"]).drop_null()
    return concat_with_schema(
        _AVERAGED_SCHEMA, [reports, update_states(before, get_updated_teams(merged))]
    )
