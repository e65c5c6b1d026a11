"""Submission jobs. Each overwrites its previous output and returns the rows read back from storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_min, col, lit

from hoopcast.functions.matchups import FORECAST_SEASON, matchup_id
from hoopcast.models.model import (
    WinProbabilityModel,
    score_pairs_wide,
    with_all_model_terms,
)
from hoopcast.operators.entries import MATCHUP_KEYS, latest_forecasts
from hoopcast.operators.examples import with_neutral_margin
from hoopcast.operators.matchups import TeamRanges, invalid_matchups, valid_matchups
from hoopcast.session import (
    cached,
    map_concurrently,
    materialize,
    run_concurrently,
    with_own_scratch,
    write_table,
)
from hoopcast.sources import files
from hoopcast.sources.saved_models import model_location
from hoopcast.sources.submissions import read_submission, write_submission
from hoopcast.sources.versions import replacing


@with_own_scratch
def predict_all_matchups(
    teams: DataFrame,
    models: Sequence[WinProbabilityModel],
    location: str,
    season: int = FORECAST_SEASON,
    single_file: bool = False,
) -> DataFrame:
    """Write one submission per model with the lower-ID team's win probability for every team pair.

    Model metadata is written to `models.json` alongside the submissions.
    """
    spark = teams.sparkSession
    team_ranges = TeamRanges.of(teams)
    with replacing(spark, location) as output_dir:
        metadata = {
            model.name: asdict(model.metadata.spanning(team_ranges.id_bound))
            for model in models
        }
        files.write_json(spark, f"{output_dir}/models.json", metadata)
        return write_all_matchups(team_ranges, models, output_dir, season, single_file)


def write_all_matchups(
    team_ranges: TeamRanges,
    models: Sequence[WinProbabilityModel],
    output_dir: str,
    season: int,
    single_file: bool = False,
) -> DataFrame:
    """Write one sorted submission per model to a new directory. Each pair is scored once, within its write task."""

    def predict(model: WinProbabilityModel) -> DataFrame:
        return (
            _score_all_pairs(team_ranges, [model])
            .withColumnRenamed(model.name, "pred")
            .withColumn("season", lit(season))
        )

    return _write_model_submissions(models, predict, output_dir, single_file)


@with_own_scratch
def fill_template(
    requests: DataFrame,
    models: Sequence[WinProbabilityModel],
    location: str,
    single_file: bool = False,
) -> DataFrame:
    """Write predictions for the requested `matchup_id`s to `submissions/<model>`, and invalid requests to `quarantine`.

    Templates do not require a global sort, so rows are sorted only within each file.
    """
    spark = requests.sparkSession
    with replacing(spark, location) as output_dir:
        matchups, _ = run_concurrently(
            spark,
            lambda: with_neutral_margin(
                materialize(valid_matchups(requests).select(*MATCHUP_KEYS).distinct())
            ),
            lambda: write_table(
                invalid_matchups(requests).distinct(), f"{output_dir}/quarantine"
            ),
        )
        return _write_model_submissions(
            models,
            lambda model: model.score(matchups),
            f"{output_dir}/submissions",
            single_file,
        )


@with_own_scratch
def blend_models(
    teams: DataFrame,
    models: Sequence[WinProbabilityModel],
    location: str,
    season: int = FORECAST_SEASON,
    single_file: bool = False,
) -> DataFrame:
    """Write each pair's mean prediction across models to `submission`, and the mean, min and max to `spread`.

    Each pair is scored once and never shuffled.
    """
    pred_columns = [col(model.name) for model in models]
    blend = _score_all_pairs(TeamRanges.of(teams), models).select(
        lit(season).alias("season"),
        "team1",
        "team2",
        (reduce(add, pred_columns) / len(pred_columns)).alias("pred"),
        array_min(array(*pred_columns)).alias("min_pred"),
        array_max(array(*pred_columns)).alias("max_pred"),
    )
    with replacing(teams.sparkSession, location) as output_dir, cached(blend):
        spread = write_table(blend, f"{output_dir}/spread")
        write_submission(
            blend, f"{output_dir}/submission", single_file=single_file, shuffle=False
        )
    return spread.select(
        matchup_id(col("season")).alias("matchup_id"), "pred", "min_pred", "max_pred"
    )


def publish_latest_forecasts(
    submission_rows: DataFrame, location: str, single_file: bool = False
) -> DataFrame:
    """Write one submission per season with the latest valid forecast for each matchup across all entries."""
    spark = submission_rows.sparkSession
    with replacing(spark, location) as output_dir:
        write_submission(
            latest_forecasts(submission_rows),
            output_dir,
            per_season=True,
            single_file=single_file,
        )
    return read_submission(spark, output_dir, per_season=True).select(
        "matchup_id", "season", "pred"
    )


def _score_all_pairs(
    team_ranges: TeamRanges, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    """Return all team pairs with one prediction column per model, range-partitioned by `team1`."""
    pairs = team_ranges.pair(
        *(
            with_all_model_terms(team_ranges.teams, models, "team_id", side)
            for side in (0, 1)
        )
    )
    return score_pairs_wide(with_neutral_margin(pairs), models)


def _write_model_submissions(
    models: Sequence[WinProbabilityModel],
    predict_fn: Callable[[WinProbabilityModel], DataFrame],
    output_dir: str,
    single_file: bool,
) -> DataFrame:
    """Write each model's predictions without a shuffle. Returns `model_name`, `matchup_id` and `pred`."""
    spark = models[0].embeddings.sparkSession

    def write_model_submission(model: WinProbabilityModel) -> DataFrame:
        path = model_location(output_dir, model.name)
        write_submission(
            predict_fn(model), path, single_file=single_file, shuffle=False
        )
        return read_submission(spark, path).select(
            lit(model.name).alias("model_name"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, write_model_submission, models)
    )
