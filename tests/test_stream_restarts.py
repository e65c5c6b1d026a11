"""Tests that registered streaming jobs recover from a mid-run failure, on single-file and multi-file tables."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hoopcast.cli import main
from hoopcast.queries.catalog import all_queries, get_reference_sql
from hoopcast.queries.games import SEASON_TRENDS_SQL
from hoopcast.streaming import arrivals
from hoopcast.streaming.monitors import read_figures
from hoopcast.streaming.runner import AVAILABLE_NOW, backfill, replay, start
from tests import sample_tables
from tests.comparison import assert_same_rows, run_sql

STREAMING_QUERIES = [
    query for name, query in all_queries().items() if name.startswith("stream_")
]


@pytest.fixture(scope="module")
def one_file_dir(tmp_path_factory):
    """Write the edge-case tables with the games' load timestamps spread over three days."""
    tables = sample_tables.edge_case_tables()
    games = tables["games"]
    delays = (
        (games["game_id"].to_numpy() % 3)
        .astype("timedelta64[D]")
        .astype("timedelta64[us]")
    )
    tables["games"] = games.drop_columns("loaded_at").append_column(
        "loaded_at", pc.add(games["loaded_at"], delays)
    )
    return sample_tables.write(tables, tmp_path_factory.mktemp("one_file"))


@pytest.fixture(scope="module")
def many_files_dir(one_file_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("many_files")
    for table_file in Path(one_file_dir).glob("*.parquet"):
        (output_dir / table_file.name).mkdir()
        for k in range(3):
            pq.write_table(
                pq.read_table(table_file)[k::3],
                output_dir / table_file.name / f"part-{k}.parquet",
            )
    return str(output_dir)


@contextmanager
def stopped_in_batch(number):
    """Inject a failure after batch `number` writes its output but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == number:
                raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        yield


@cache
def unbroken_result(spark, query, data_dir):
    return (
        run_sql(data_dir, get_reference_sql(query))
        if get_reference_sql(query)
        else query(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("layout", ["one_file_dir", "many_files_dir"])
@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_restarted_job_matches_uninterrupted_run(
    spark, one_file_dir, request, tmp_path, query, layout
):
    data_dir = request.getfixturevalue(layout)
    with stopped_in_batch(1):
        query(spark, data_dir, str(tmp_path))
    assert_same_rows(
        query(spark, data_dir, str(tmp_path)).toArrow(),
        unbroken_result(spark, query, one_file_dir),
    )

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    query(spark, data_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_cli_resumes_stream_after_failure(spark, one_file_dir, tmp_path):
    command = ["stream", "season_trends", one_file_dir, str(tmp_path)]
    with stopped_in_batch(0):
        main(command)
    main(command)
    assert_same_rows(
        read_figures(spark, str(tmp_path)).toArrow(),
        run_sql(one_file_dir, SEASON_TRENDS_SQL),
    )


class BatchRecorder:
    """Streaming job that records the row IDs in each micro-batch."""

    def __init__(self):
        self.batches = {}

    def __call__(self, stream, location):
        def record_batch(batch_df, batch_id):
            self.batches[batch_id] = sorted(row.id for row in batch_df.collect())

        return start(
            stream.sparkSession,
            stream.writeStream.foreachBatch(record_batch),
            location,
            AVAILABLE_NOW,
        )


def test_backfill_processes_rows_exactly_once_as_table_grows_to_multiple_files(
    spark, tmp_path
):
    table_dir = str(tmp_path / "table")
    job = BatchRecorder()
    for start_id, n_files in ((0, 1), (20, 4)):
        spark.range(start_id, start_id + 30, 1, n_files).write.mode("append").parquet(
            table_dir
        )
        backfill(spark, job, table_dir, "id bigint", str(tmp_path / "job"))
    assert sorted(sum(job.batches.values(), [])) == sorted([*range(30), *range(20, 50)])


def test_replay_processes_late_arriving_rows_in_a_new_batch(spark, tmp_path):
    job = BatchRecorder()
    for start_id in (1, 0):
        events = spark.range(start_id, 7).selectExpr(
            "id", "timestamp_seconds(86400 * id) AS seen"
        )
        replay(events, job, "seen", str(tmp_path))
    assert job.batches == {0: [1, 2], 1: [3, 4], 2: [5, 6], 3: [0]}


def test_backfill_ignores_partially_staged_data(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    location = str(tmp_path / "job")
    job = BatchRecorder()
    spark.range(0, 9, 1, 1).write.parquet(table_dir)

    def write_partial_and_fail(df, staging_dir):
        df.limit(4).write.parquet(staging_dir)
        raise OSError("stopped on purpose")

    with pytest.raises(OSError):
        arrivals.stage_new_rows(
            spark.read.parquet(table_dir), location, write_partial_and_fail
        )
    backfill(spark, job, table_dir, "id bigint", location)
    assert sorted(sum(job.batches.values(), [])) == list(range(9))
