"""Exact probabilities of each team advancing past each round of a seeded single-elimination tournament."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct, when

from hoopcast.models.model import (
    WinProbabilityModel,
    score_pairs_wide,
    with_all_model_terms,
)
from hoopcast.operators.examples import with_neutral_margin
from hoopcast.operators.matchups import PAIRS_PER_TASK, TEAMS_PER_BLOCK
from hoopcast.operators.ordering import with_row_index, with_slices
from hoopcast.operators.teams import team_records
from hoopcast.session import materialize, release, create_local_dataframe, task_count


def seed_teams(games: DataFrame) -> DataFrame:
    """Assign the latest season's teams a 1-based `seed_no` by descending win percentage, breaking ties by lowest ID."""
    records = team_records(
        games.filter(col("season") == games.agg(F.max("season")).first()[0])
    )
    sliced = with_slices(
        records.select("team_id", "win_pct"), "win_pct", descending=True
    )
    ranked = with_row_index(sliced, [], [desc("win_pct"), "team_id"], "n_ahead")
    return ranked.selectExpr("team_id", "n_ahead + 1 AS seed_no")


def tournament_odds(
    seeds: DataFrame,
    models: Sequence[WinProbabilityModel],
    teams_per_block: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Return the cumulative probability (`chance`) of advancing past each `round_no`, per model and team.

    The top seed plays the bottom seed, the second plays the second to last and so on; missing seeds are byes. For two
    zero-based seeds, the lowest differing bit of their Gray codes gives the number of rounds left after they meet.
    """
    teams = seeds.withColumn("code", expr("(seed_no - 1) ^ ((seed_no - 1) >> 1)"))
    teams = materialize(
        with_all_model_terms(
            with_all_model_terms(teams, models, "team_id", 0), models, "team_id", 1
        )
    )
    n_rounds = max(teams.count() - 1, 0).bit_length()
    model_names = [model.name for model in models]

    schema = (
        "model_name string, team_id bigint, round_no int, seed_no bigint, chance double"
    )
    team_probs = teams.withColumns(dict.fromkeys(model_names, lit(1.0)))
    round_dfs = [create_local_dataframe(seeds.sparkSession, [], schema)]
    for round_no in range(1, n_rounds + 1):
        win_probs = _round_win_probabilities(
            team_probs, models, round_no, n_rounds, teams_per_block
        )
        advance_probs = {
            name: col(name) * coalesce(col("wins")[name], lit(1.0))
            for name in model_names
        }
        team_probs = materialize(
            team_probs.join(win_probs, "team_id", "left")
            .withColumns(advance_probs)
            .drop("wins")
        )
        round_df = team_probs.unpivot(
            ["team_id", "seed_no"], model_names, "model_name", "chance"
        )
        round_dfs.append(round_df.withColumn("round_no", lit(round_no)))
    release(teams)
    return reduce(DataFrame.unionByName, round_dfs)


def _round_win_probabilities(
    team_probs: DataFrame,
    models: Sequence[WinProbabilityModel],
    round_no: int,
    n_rounds: int,
    teams_per_block: int,
) -> DataFrame:
    """Return `wins`, each model's probability that a team wins the round given that it reaches it. Byes are omitted.

    Each pair of teams is scored once across all rounds, in blocks that are partially aggregated within their partition.
    """
    model_names = [model.name for model in models]
    rounds_left = n_rounds - round_no
    n_opponents = 2 ** (round_no - 1)
    n_blocks = math.ceil(n_opponents / teams_per_block)
    n_tasks = task_count(
        team_probs.sparkSession, 2 ** (n_rounds - 1) * n_opponents, *PAIRS_PER_TASK
    )
    join_keys = ["match_no", "first_half", "block1", "block2"]

    def build_join_side(side: int) -> DataFrame:
        return team_probs.select(
            col("team_id").alias(f"team{side}"),
            struct(*model_names).alias(f"there{side}"),
            team_probs.colRegex(f"`_terms_{side - 1}_.*`"),
            expr(f"code % {2**rounds_left} AS match_no"),
            expr(f"((code >> {rounds_left}) + {side}) % 2 AS first_half"),
            expr(f"(code >> {rounds_left + 1}) % {n_blocks} AS block{side}"),
            expr(f"explode(sequence(0L, {n_blocks - 1})) AS block{3 - side}"),
        ).repartition(n_tasks, *join_keys)

    pairs = (
        build_join_side(1)
        .join(build_join_side(2).hint("shuffle_hash"), join_keys)
        .filter("team1 < team2")
    )
    scored = score_pairs_wide(with_neutral_margin(pairs), models)
    stacked = scored.selectExpr(
        "*",
        "stack(2, team1, there2, true, team2, there1, false) AS (team_id, met, is_lower)",
    )
    matchup_probs = {
        name: when(col("is_lower"), col(name)).otherwise(1 - col(name))
        for name in model_names
    }
    win_probs = struct(
        *(
            F.sum(matchup_probs[name] * col("met")[name]).alias(name)
            for name in model_names
        )
    )
    return stacked.groupBy("team_id").agg(win_probs.alias("wins"))
