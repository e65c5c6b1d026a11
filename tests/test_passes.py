"""Tests for how many times jobs scan their largest inputs."""

import itertools
import math
import uuid
from pathlib import Path

import pytest

from hoopcast.models.model import WinProbabilityModel
from hoopcast.operators.profile import score_distributions, season_trends
from hoopcast.operators.season_split import SeasonSplit
from hoopcast.operators.summary import GameSummary
from hoopcast.operators.teams import team_records
from hoopcast.plans import full_run, ingest, predict, prepare, profile
from hoopcast.plans.train import build_default_estimator
from hoopcast.session import session_settings
from hoopcast.sources import versions
from hoopcast.sources.csv_files import CsvFiles, write_csv_files
from hoopcast.sources.saved_models import read_models
from hoopcast.sources.tables import read_table
from tests.comparison import assert_same_rows


class RowCounter:
    """Wraps DataFrames to count every row Spark reads from them, using an accumulator."""

    def __init__(self, spark):
        self.total = spark.sparkContext.accumulator(0)

    def __call__(self, rows):
        total = self.total

        def count_rows(batches):
            for batch in batches:
                total.add(len(batch))
                yield batch

        return rows.mapInArrow(count_rows, rows.schema)


def one_epoch_run(spark, games, location):
    return full_run.full_run(
        spark, games, location, [build_default_estimator("log_reg", maxIter=1)]
    )


@pytest.mark.parametrize(
    ("job", "n_passes"),
    [
        (lambda _, games, location: ingest.validate_games(games, location), 2),
        (prepare.prepare_season_split, 3),
        (prepare.prepare_random_split, 2),
        (profile.profile_games, 2),
        (one_epoch_run, 4),
    ],
)
def test_games_scan_count(spark, odd_games, tmp_path, monkeypatch, job, n_passes):
    monkeypatch.setattr(
        "hoopcast.session.scratch_folder",
        lambda *_: f"{tmp_path}/scratch/{uuid.uuid4()}",
    )
    counter = RowCounter(spark)
    job(spark, counter(odd_games), str(tmp_path / "output"))
    assert counter.total.value == n_passes * odd_games.count()
    assert not list(tmp_path.glob("scratch/*"))


def test_shared_summary_matches_separate_aggregations(spark, any_dir):
    games = read_table(spark, any_dir, "games")
    summary = GameSummary.of(games)
    assert summary.season_split() == SeasonSplit.fit(games)
    for aggregate in (team_records, score_distributions, season_trends):
        assert_same_rows(
            getattr(summary, aggregate.__name__)().toArrow(), aggregate(games).toArrow()
        )


def test_result_files_are_scanned_once_after_reading_headers(
    spark, odd_dir, tmp_path, monkeypatch
):
    write_csv_files(read_table(spark, odd_dir, "csv_lines"), str(tmp_path / "files"))
    csv = CsvFiles.open(spark, str(tmp_path / "files"))
    counter = RowCounter(spark)
    monkeypatch.setattr(
        CsvFiles, "open", lambda *_: CsvFiles(counter(csv.lines), csv.headers)
    )
    ingest.ingest_result_files(spark, str(tmp_path / "files"), str(tmp_path / "output"))
    assert counter.total.value == csv.lines.count()


@pytest.mark.parametrize(
    "job, output",
    [
        (predict.predict_all_matchups, "neural_network"),
        (predict.blend_models, "submission"),
    ],
)
def test_each_pair_is_scored_once_per_model_and_written_in_order(
    spark, odd_dir, tmp_path, monkeypatch, job, output
):
    counter = RowCounter(spark)
    score_terms = WinProbabilityModel.score_terms
    monkeypatch.setattr(
        WinProbabilityModel, "score_terms", lambda *args: counter(score_terms(*args))
    )
    teams = spark.range(0, 1_400, 7).toDF("team_id")
    models = read_models(spark, odd_dir, ["neural_network", "log_reg"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(teams, models, str(tmp_path))

    assert counter.total.value == 2 * math.comb(200, 2)
    part_files = sorted(
        Path(versions.require_current_version(spark, str(tmp_path))).glob(
            f"{output}/*.csv"
        )
    )
    ids = [
        [line.split(",")[0] for line in part_file.read_text().splitlines()[1:]]
        for part_file in part_files
    ]
    assert sum(ids, []) == [
        f"2025_{low}_{high}"
        for low, high in itertools.combinations(range(0, 1_400, 7), 2)
    ]
    assert len(ids) > 1 and max(map(len, ids)) < 1.2 * min(map(len, ids))


def test_all_submission_types_support_single_file_output(spark, odd_dir, tmp_path):
    models = read_models(spark, odd_dir, ["log_reg"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        predict.blend_models(
            spark.range(30).toDF("team_id"),
            models,
            str(tmp_path / "blend"),
            single_file=True,
        )
        predict.fill_template(
            read_table(spark, odd_dir, "matchup_requests"),
            models,
            str(tmp_path / "template"),
            True,
        )
        predict.publish_latest_forecasts(
            read_table(spark, odd_dir, "submission_rows"),
            str(tmp_path / "latest"),
            True,
        )
    output_dirs = [path.parent for path in tmp_path.rglob("*.csv")]
    assert len(output_dirs) == len(set(output_dirs)) == 5
