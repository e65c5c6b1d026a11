"""Tests for streaming jobs restarted after losing the checkpoint commit of their last micro-batch."""

import json
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopcast.operators.entries import entry_errors, latest_forecasts
from hoopcast.queries import streams
from hoopcast.queries.catalog import get_reference_sql
from hoopcast.session import write_table
from hoopcast.sources.saved_models import load_model, read_models
from hoopcast.sources.tables import STREAM_SCHEMAS, read_table, table_path
from hoopcast.streaming import appenders, learning, monitors, totals
from hoopcast.streaming.runner import (
    AVAILABLE_NOW,
    backfill,
    read_parquet_stream,
    start,
)
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.sample_tables import BAD_IDS, LATE_TEAMS, TEAMS
from tests.test_execution import get_query_plan


def write_with_mtime(arrow_table, path, year):
    pq.write_table(arrow_table, path)
    os.utime(path, ((year - 1970) * 365 * 86_400,) * 2)


@pytest.fixture(scope="module")
def aged_dir(odd_dir, tmp_path_factory):
    """Split the edge-case tables into part files with modification times years apart and out of filename order."""
    output_dir = tmp_path_factory.mktemp("aged")
    for table_file in Path(odd_dir).glob("*.parquet"):
        rows = pq.read_table(table_file)
        (output_dir / table_file.name).mkdir()
        for k, year in enumerate((2024, 1990, 2010, 1970)):
            write_with_mtime(
                rows[k::4], output_dir / table_file.name / f"part-{k}.parquet", year
            )
    return str(output_dir)


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path):
    """Run a job on half a table, delete its checkpoint commits, then restart it with the rest in a backdated file."""

    def run_with_restart(job, table_name):
        rows = pq.read_table(table_path(odd_dir, table_name))
        source_dir = tmp_path / "arrivals"
        location = str(tmp_path / "job")
        source_dir.mkdir()

        def write_and_process(file_name, part, year):
            write_with_mtime(part, source_dir / file_name, year)
            query = job(
                read_parquet_stream(spark, str(source_dir), STREAM_SCHEMAS[table_name]),
                location,
            )
            query.awaitTermination()
            return [progress.batchId for progress in query.recentProgress]

        assert write_and_process(
            "first.parquet", rows[: len(rows) // 2], year=2024
        ) == [0]
        for commit in Path(location, "checkpoint", "commits").iterdir():
            commit.unlink()
        assert write_and_process(
            "second.parquet", rows[len(rows) // 2 :], year=2004
        ) == [0, 1]
        return location

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "read", "sql"),
    [
        (
            monitors.monitor_season_trends,
            "games",
            monitors.read_figures,
            streams.STREAM_SEASON_TRENDS_SQL,
        ),
        (
            monitors.monitor_daily_metrics,
            "scored_rows",
            monitors.read_figures,
            streams.STREAM_DAILY_METRICS_SQL,
        ),
        (
            appenders.append_examples,
            "games",
            appenders.read_examples,
            streams.STREAM_EXAMPLES_SQL,
        ),
        (
            totals.track_team_records,
            "games",
            totals.read_team_records,
            streams.STREAM_TEAM_RECORDS_SQL,
        ),
    ],
    ids=["season_trends", "daily_metrics", "examples", "team_records"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_dir, interrupted, job, table, read, sql
):
    assert_same_rows(
        read(spark, interrupted(job, table)).toArrow(), run_sql(odd_dir, sql)
    )


def test_requests_are_scored_or_quarantined_exactly_once(spark, odd_dir, interrupted):
    (model,) = read_models(spark, odd_dir, ["neural_network"])
    location = interrupted(
        lambda requests, path: appenders.answer_requests(requests, model, path),
        "matchup_requests",
    )
    predictions, quarantined = appenders.read_predictions(spark, location)
    assert_same_rows(
        predictions.toArrow(), run_sql(odd_dir, streams.STREAM_SCORE_REQUESTS_SQL)
    )
    assert dict(quarantined.groupBy("matchup_id").count().collect()) == dict.fromkeys(
        BAD_IDS, 2
    )


def test_entries_are_graded_exactly_once_per_game(spark, odd_dir, interrupted):
    entries = read_table(spark, odd_dir, "submission_rows")
    location = interrupted(
        lambda games, path: totals.track_entry_scores(games, entries, path), "games"
    )
    assert_same_rows(
        totals.read_entry_scores(spark, location).toArrow(),
        run_sql(odd_dir, streams.STREAM_GRADE_SUBMISSIONS_SQL),
    )
    manifests = [
        json.loads(path.read_text())
        for path in sorted(Path(location).glob("scores/*/_manifest.json"))
    ]
    assert [(manifest["loads"], manifest["last_number"]) for manifest in manifests] == [
        ([], 0),
        ([], 1),
    ]


def test_small_batch_pushes_range_filters_down_to_forecast_scan(
    spark, odd_dir, odd_games, tmp_path
):
    entries = read_table(spark, odd_dir, "submission_rows")
    forecasts = write_table(
        latest_forecasts(entries, ["entry_id"]), str(tmp_path / "forecasts")
    )
    batch_df = odd_games.filter("season = 2020 AND least(w_team_id, l_team_id) = 9")
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_query_plan(entry_errors(forecasts, batch_df, keep_unplayed=False)),
        )
    )
    assert (
        "LessThanOrEqual(season,2020)" in pushed_filters
        and "GreaterThanOrEqual(team1,9)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_season_trends,
        streams.stream_daily_metrics,
        streams.stream_examples,
        streams.stream_score_requests,
        streams.stream_team_records,
        streams.stream_grade_submissions,
    ],
)
def test_files_are_read_regardless_of_modification_time(spark, aged_dir, query):
    assert_same_rows(
        query(spark, aged_dir).toArrow(), run_sql(aged_dir, get_reference_sql(query))
    )


def test_model_updates_are_independent_of_file_layout(spark, odd_dir, aged_dir):
    updates = streams.stream_update_model(spark, aged_dir).collect()
    assert sum(update.n_examples for update in updates) == len(
        brute_force.examples(odd_dir)
    )
    for update, single_file_update in zip(
        updates, streams.stream_update_model(spark, odd_dir).collect(), strict=True
    ):
        assert update[1:] == pytest.approx(single_file_update[1:], rel=1e-12)


def test_model_trains_once_per_batch_and_adds_new_team_embeddings(
    spark, odd_dir, interrupted
):
    (model,) = read_models(spark, odd_dir, ["log_reg"])
    location = interrupted(
        lambda games, path: learning.keep_training(games, model, path), "games"
    )
    updates = (
        learning.read_updates(spark, location, "log_reg").orderBy("version").collect()
    )
    assert [(update.version, update.batch_id) for update in updates] == [(1, 0), (2, 1)]
    assert updates[-1].n_examples_to_date == len(brute_force.examples(odd_dir))
    latest_model = load_model(spark, f"{location}/models", "log_reg")
    assert sorted(row.team_id for row in latest_model.embeddings.collect()) == sorted(
        {*TEAMS, *LATE_TEAMS, 77}
    )


def test_each_update_lowers_brier_score_on_its_batch(spark, data_dir):
    updates = streams.stream_update_model(spark, data_dir).collect()
    assert len(updates) >= 3 and all(
        update.brier_after < update.brier_before < 0.25 for update in updates
    )


@pytest.mark.parametrize("n_files", [1, 4, 9])
def test_backfill_processes_rows_exactly_once_across_multiple_batches(
    spark, tmp_path, n_files
):
    spark.range(0, 90, 1, n_files).write.parquet(str(tmp_path / "table"))
    batches = []

    def record_batches(stream, location):
        writer = stream.writeStream.foreachBatch(
            lambda df, _: batches.append([row.id for row in df.collect()])
        )
        return start(spark, writer, location, AVAILABLE_NOW)

    backfill(
        spark,
        record_batches,
        str(tmp_path / "table"),
        "id bigint",
        str(tmp_path / "job"),
    )
    assert len(batches) >= 3 and sorted(sum(batches, [])) == list(range(90))
