"""Training set preparation: mirror games into examples, split them, standardise the margin and list the teams."""

from __future__ import annotations

import logging
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.functions.games import RESULT_COLUMNS
from hoopcast.operators.examples import MarginMode, MarginScaler, mirror_games
from hoopcast.operators.random_split import (
    SPLIT_SEED,
    TEST_SHARE,
    split_and_sum,
    split_by_game,
)
from hoopcast.operators.repeats import number_duplicates
from hoopcast.operators.season_split import (
    SeasonSplit,
    season_range_from_totals,
    season_totals,
)
from hoopcast.operators.teams import distinct_teams
from hoopcast.session import (
    materialize,
    run_concurrently,
    with_own_scratch,
    write_tables,
)
from hoopcast.sources import files
from hoopcast.sources.games import GamesSource, load_games
from hoopcast.sources.versions import replacing

logger = logging.getLogger(__name__)


class TrainingSet(NamedTuple):
    """The saved `examples` and `teams` tables, with the split and scaling metadata from `split.json`."""

    examples: DataFrame
    teams: DataFrame
    split: dict


@with_own_scratch
def prepare_season_split(
    spark: SparkSession,
    source: GamesSource,
    location: str,
    margin_mode: MarginMode = "truncated",
) -> TrainingSet:
    """Hold out the latest season as the "val" split to simulate forecasting the next season."""
    games = load_games(spark, source, RESULT_COLUMNS)
    totals = materialize(season_totals(games))
    split, season_range = run_concurrently(
        spark,
        lambda: SeasonSplit.from_totals(totals),
        season_range_from_totals(totals).first,
    )
    split_metadata = season_range.asDict() | {"scale": asdict(split.scale)}
    logger.info(
        "Seasons %(first_train_season)s to %(last_train_season)s train and %(val_season)s validates",
        split_metadata,
    )
    return _write_training_set(
        split.examples(games, margin_mode), games, split_metadata, location
    )


@with_own_scratch
def prepare_random_split(
    spark: SparkSession,
    source: GamesSource,
    location: str,
    margin_mode: MarginMode = "truncated",
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    by_game: bool = False,
) -> TrainingSet:
    """Hold out a random fraction as "test". Unless `by_game` is set, a game's two examples may be in different splits."""
    games = load_games(spark, source, RESULT_COLUMNS)
    if by_game:
        examples = split_by_game(mirror_games(games), test_share, seed)
        scaler = MarginScaler.fit(examples.filter("split_name = 'train'"))
    else:
        # Number duplicates before mirroring to shuffle half as many rows. `w_score` distinguishes two records
        # of the same game that have the same margin.
        numbered_examples = mirror_games(
            number_duplicates(games), keep=["game_id", "season", "w_score", "copy_no"]
        )
        margin = col("margin").cast("double")
        split_result = split_and_sum(
            numbered_examples, [margin, margin * margin], test_share, seed
        )
        examples = split_result.examples.drop("w_score", "copy_no")
        scaler = MarginScaler.from_sums(*split_result.train_sums)
    split_metadata = {
        "test_share": test_share,
        "seed": seed,
        "by_game": by_game,
        "scale": asdict(scaler),
    }
    return _write_training_set(
        examples.withColumn("score_diff", scaler.score_diff(margin_mode)),
        games,
        split_metadata,
        location,
    )


def _write_training_set(
    examples: DataFrame, games: DataFrame, split_metadata: dict, location: str
) -> TrainingSet:
    with replacing(games.sparkSession, location) as output_dir:
        tables = write_tables(
            {"examples": examples, "teams": distinct_teams(games)}, output_dir
        )
        files.write_json(games.sparkSession, f"{output_dir}/split.json", split_metadata)
    return TrainingSet(**tables, split=split_metadata)
