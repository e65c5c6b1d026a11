"""Diagnostics for fitted models: team coverage, prediction errors and implied team rankings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from hoopcast.functions.probabilities import accuracy, brier_score
from hoopcast.models.model import WinProbabilityModel, union_embeddings, score_wide
from hoopcast.operators.entries import RANK_DECIMALS
from hoopcast.operators.examples import MARGIN_MODES, mirror_games, with_neutral_margin
from hoopcast.operators.matchups import all_matchups
from hoopcast.operators.ordering import with_row_index, with_slices
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.session import materialize, create_local_dataframe


def model_inventory(
    models: Sequence[WinProbabilityModel], teams: DataFrame
) -> DataFrame:
    """Return each loaded model's metadata, with defaults filled in, and its embedding coverage of the given teams.

    `type_mismatch` flags metadata that names another model, as happens when several models share one metadata file.
    """
    teams = materialize(teams.select("team_id"))
    n_teams, id_bound = teams.selectExpr("count(*)", "max(team_id) + 1").first()
    metadata = create_local_dataframe(
        teams.sparkSession,
        [(model.name, *astuple(model.metadata.spanning(id_bound))) for model in models],
        "model_name string, num_teams bigint, embedding_dim int, model_type string",
    )
    coverage = (
        union_embeddings(models)
        .join(teams.withColumn("plays", lit(True)), "team_id", "left")
        .groupBy("model_name")
        .agg(count("*").alias("n_embeddings"), count("plays").alias("n_known_teams"))
    )
    return metadata.join(coverage, "model_name", "left").select(
        *metadata.columns,
        expr("coalesce(model_type <> model_name, false) AS type_mismatch"),
        zeroifnull("n_embeddings").alias("n_embeddings"),
        (n_teams - zeroifnull("n_known_teams")).alias("n_unknown_teams"),
    )


def margin_leakage_report(
    games: DataFrame,
    models: Sequence[WinProbabilityModel],
    split: SeasonSplit | None = None,
) -> DataFrame:
    """Return the validation Brier score and accuracy per model and `margin_mode`.

    Any improvement over the "none" mode is due to target leakage.
    """
    split = split or SeasonSplit.fit(games)
    wide = split.validation_examples(games).withColumns(
        {mode: split.scale.score_diff(mode) for mode in MARGIN_MODES}
    )
    examples = wide.unpivot(
        ["team1", "team2", "outcome"], list(MARGIN_MODES), "margin_mode", "score_diff"
    )
    metrics = {
        model.name: {"brier": brier_score(model.name), "accuracy": accuracy(model.name)}
        for model in models
    }
    shared_aggs = {"n_examples": count("*")}
    return _aggregate_per_model(
        score_wide(examples, models), ["margin_mode"], shared_aggs, metrics
    )


def team_prediction_errors(
    games: DataFrame, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    """Return actual wins, expected wins and Brier score per team, season and model, scored with a neutral margin."""
    scored = score_wide(
        with_neutral_margin(mirror_games(games)), models
    ).withColumnRenamed("team1", "team_id")
    metrics = {
        model.name: {
            "expected_wins": F.sum(model.name),
            "brier": brier_score(model.name),
        }
        for model in models
    }
    shared_aggs = {"n_examples": count("*"), "wins": F.sum("outcome")}
    return _aggregate_per_model(scored, ["season", "team_id"], shared_aggs, metrics)


def matchup_symmetry(
    teams: DataFrame, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    """Measure how far P(A beats B) + P(B beats A) deviates from 1 for each model.

    A contradiction is a pair in which both teams, or neither, are predicted to win.
    """
    scored = score_wide(with_neutral_margin(all_matchups(teams)), models)
    metrics = {}
    for model in models:
        scored = model.score(scored, f"{model.name}_swapped", teams=("team2", "team1"))
        prob = col(model.name)
        swapped_prob = col(f"{model.name}_swapped")
        gap = F.abs(prob + swapped_prob - 1)
        is_contradiction = (prob - 0.5) * (swapped_prob - 0.5) > 0
        metrics[model.name] = {
            "mean_gap": avg(gap),
            "max_gap": F.max(gap),
            "n_contradictions": count_if(is_contradiction),
        }
    return _aggregate_per_model(scored, [], {"n_pairs": count("*")}, metrics).filter(
        "n_pairs > 0"
    )


def team_power_ranking(
    teams: DataFrame, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    """Return each team's mean win probability against all others (`mean_chance`) and rank (`place`) per model.

    As in a submission, each pair is scored once, with the lower team ID first.
    """
    scored = score_wide(with_neutral_margin(all_matchups(teams)), models)
    team_rows = scored.selectExpr(
        "*", "stack(2, team1, true, team2, false) AS (team_id, is_lower)"
    )
    metrics = {
        model.name: {
            "mean_chance": avg(
                when(col("is_lower"), col(model.name)).otherwise(1 - col(model.name))
            )
        }
        for model in models
    }
    probs = _aggregate_per_model(team_rows, ["team_id"], {}, metrics)
    sliced = with_slices(
        probs.withColumn("level", F.round("mean_chance", RANK_DECIMALS)),
        "level",
        descending=True,
    )
    ranked = with_row_index(
        sliced, ["model_name"], [desc("level"), "team_id"], "n_ahead"
    )
    return ranked.selectExpr(
        "model_name", "team_id", "mean_chance", "n_ahead + 1 AS place"
    )


def _aggregate_per_model(
    scored: DataFrame,
    group_cols: Sequence[str],
    shared_aggs: dict[str, Column],
    metrics: dict[str, dict[str, Column]],
) -> DataFrame:
    """Aggregate all models' `metrics` in one pass over wide-format scores, then unpivot to rows per model."""
    aggregated = scored.groupBy(*group_cols).agg(
        *(column.alias(name) for name, column in shared_aggs.items()),
        *(
            struct(
                *(column.alias(name) for name, column in model_metrics.items())
            ).alias(model_name)
            for model_name, model_metrics in metrics.items()
        ),
    )
    unpivoted = aggregated.unpivot(
        [*group_cols, *shared_aggs], list(metrics), "model_name", "figures"
    )
    return unpivoted.select("model_name", *group_cols, *shared_aggs, "figures.*")
