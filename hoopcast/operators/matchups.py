"""Generate matchups for a set of teams and parse matchup IDs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoopcast.functions.matchups import parse_matchup_id
from hoopcast.operators.columns import with_column_once
from hoopcast.operators.teams import with_team_index
from hoopcast.session import materialize, task_count

TEAMS_PER_BLOCK = 256
PAIRS_PER_TASK = (5_000, 4_000_000)

# Tiles are hash-partitioned, so each task needs many of them to avoid skew.
MIN_TILES_PER_TASK = 32


def all_matchups(teams: DataFrame, teams_per_block: int = TEAMS_PER_BLOCK) -> DataFrame:
    """Generate every pair of the distinct `team_id`s, with `team1` < `team2`.

    A submission requires all T(T-1)/2 pairs, so none can be pruned. To distribute them evenly, teams are hashed into
    blocks and each pair of blocks (a tile) forms one equi-join key. Each task receives only the teams in its tiles,
    and only the teams are shuffled, never the pairs.
    """
    team_ids = materialize(teams.select("team_id"))
    n_teams = team_ids.count()
    n_tasks = task_count(teams.sparkSession, math.comb(n_teams, 2), *PAIRS_PER_TASK)
    n_blocks = max(
        math.ceil(n_teams / teams_per_block),
        math.isqrt(2 * MIN_TILES_PER_TASK * n_tasks),
    )

    team_blocks = team_ids.selectExpr(
        "team_id", f"pmod(xxhash64(team_id), {n_blocks}) AS block"
    )
    left = team_blocks.selectExpr(
        "team_id AS a", "block AS i", f"explode(sequence(block, {n_blocks - 1})) AS j"
    )
    right = team_blocks.selectExpr(
        "team_id AS b", "explode(sequence(0, block)) AS i", "block AS j"
    )
    # Fix the partition count and join strategy so Spark does not plan the join based on its small input.
    joined = left.repartition(n_tasks, "i", "j").join(
        right.repartition(n_tasks, "i", "j").hint("shuffle_hash"), ["i", "j"]
    )
    return joined.filter("i < j OR a < b").selectExpr(
        "least(a, b) AS team1", "greatest(a, b) AS team2"
    )


@dataclass(frozen=True)
class TeamRanges:
    """Range partitioning of team IDs as `teams(team_id, task)`, roughly balanced by each range's pairs as `team1`."""

    teams: DataFrame
    n_tasks: int
    id_bound: int | None

    @classmethod
    def of(cls, teams: DataFrame) -> TeamRanges:
        indexed = with_team_index(teams.select("team_id"))
        n_teams, id_bound = indexed.selectExpr("count(*)", "max(team_id) + 1").first()
        n_pairs = math.comb(n_teams, 2)
        n_tasks = task_count(teams.sparkSession, n_pairs, *PAIRS_PER_TASK)
        pair_offset_sql = f"team_no * ({2 * n_teams - 1} - team_no) DIV 2"
        assignments = indexed.selectExpr(
            "team_id", f"int({pair_offset_sql} DIV {n_pairs // n_tasks + 1}) AS task"
        )
        return cls(assignments, n_tasks, id_bound)

    def pair(self, left_teams: DataFrame, right_teams: DataFrame) -> DataFrame:
        """Generate every pair with `team1` < `team2`, range-partitioned by `team1`. Only teams are shuffled.

        `left_teams` and `right_teams` are `self.teams` plus any extra columns to include for `team1` and `team2`.
        """
        left = left_teams.withColumnRenamed("team_id", "team1").repartitionById(
            self.n_tasks, "task"
        )
        right = right_teams.withColumnRenamed("team_id", "team2").withColumn(
            "task", expr("explode(sequence(0, task))")
        )
        pairs = left.join(
            right.repartitionById(self.n_tasks, "task").hint("shuffle_hash"), "task"
        )
        return pairs.filter("team1 < team2").drop("task")


def with_matchup_teams(df: DataFrame) -> DataFrame:
    """Parse `matchup_id` into `season`, `team1` and `team2`, and add its `id_status`.

    The status is "valid", "reversed", "same_team" or "malformed" (all three fields null). Supports streaming input.
    """
    parsed = with_column_once(df, "_numbers", parse_matchup_id(col("matchup_id")))
    teams = parsed.selectExpr(
        "*", "_numbers[0] AS season", "_numbers[1] AS team1", "_numbers[2] AS team2"
    )
    status = """CASE WHEN team1 < team2 THEN 'valid' WHEN team1 > team2 THEN 'reversed'
                     WHEN team1 = team2 THEN 'same_team' ELSE 'malformed' END"""
    return teams.drop("_numbers").withColumn("id_status", expr(status))


def valid_matchups(df: DataFrame) -> DataFrame:
    """Return rows with a valid `matchup_id`, adding the parsed `season`, `team1` and `team2`."""
    return with_matchup_teams(df).filter("id_status = 'valid'").drop("id_status")


def invalid_matchups(df: DataFrame) -> DataFrame:
    """Return rows with an invalid `matchup_id`, with the reason in `id_status`."""
    return (
        with_matchup_teams(df)
        .filter("id_status <> 'valid'")
        .select(*df.columns, "id_status")
    )
