"""Tests for versioned outputs and incremental tables: atomic overwrites, idempotency and failure recovery."""

import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from hoopcast.plans.ingest import refresh_team_records
from hoopcast.queries.ingest import UPSERT_GAMES_SQL
from hoopcast.sources import files, versions
from hoopcast.sources.incremental import GameTable
from tests.comparison import assert_same_rows, run_sql


class SimulatedFailure(Exception):
    pass


def split_into_loads(games, n_loads):
    return [
        games.filter(pmod(xxhash64("loaded_at", "w_score", "w_pf"), lit(n_loads)) == k)
        for k in range(n_loads)
    ]


def test_output_is_replaced_atomically(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.require_current_version(spark, location)
    versions.replace_table(spark.range(1), location)
    with pytest.raises(SimulatedFailure), versions.replacing(
        spark, location
    ) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise SimulatedFailure
    assert versions.read_current_table(spark, location).count() == 1
    versions.replace_table(spark.range(3), location)
    assert versions.read_current_table(spark, location).count() == 3


def test_upsert_is_independent_of_batching_load_order_and_compaction(
    spark, odd_dir, odd_games, tmp_path
):
    bulk = GameTable(spark, str(tmp_path / "a"))
    incremental = GameTable(spark, str(tmp_path / "b"), max_layers=3)
    bulk.upsert(odd_games)
    for load in reversed(split_into_loads(odd_games, 5)):
        incremental.upsert(load)
    expected = run_sql(odd_dir, UPSERT_GAMES_SQL)
    assert incremental.read().columns == odd_games.columns
    assert_same_rows(incremental.read().toArrow(), bulk.read().toArrow())
    assert_same_rows(
        incremental.read().select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("n_games", [40, 300], ids=["few ranges", "too many ranges"])
def test_upsert_applies_corrections_to_sparse_game_ids(spark, tmp_path, n_games):
    table = GameTable(spark, str(tmp_path))
    games = spark.range(n_games).selectExpr(
        "(id - 20) * 1000000007 AS game_id", "timestamp_seconds(0) AS loaded_at"
    )
    table.upsert(games)
    corrections = games.filter("game_id % 2 = 0").withColumn(
        "loaded_at", expr("timestamp_seconds(1)")
    )
    assert table.upsert(corrections).replaced.count() == n_games // 2
    assert table.read().count() == n_games


def test_upsert_is_idempotent_and_recovers_from_failed_commit(
    spark, odd_games, tmp_path, monkeypatch
):
    table, (first_load, second_load) = GameTable(
        spark, str(tmp_path)
    ), split_into_loads(odd_games, 2)
    n_added = table.upsert(first_load, "first").added.count()
    snapshot = table.read().toArrow()
    assert table.upsert(first_load, "first").added.count() == n_added == len(snapshot)
    assert [df.count() for df in table.upsert(first_load)] == [0, 0]

    def fail_write(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "write_json", fail_write)
        table.upsert(second_load)
    assert_same_rows(table.read().toArrow(), snapshot)
    table.upsert(second_load)
    assert table.read().count() == odd_games.select("game_id").distinct().count()


def test_refresh_team_records_is_idempotent(odd_games, tmp_path):
    historical_games, new_games = split_into_loads(odd_games, 2)
    refresh_team_records(historical_games, "history", str(tmp_path))
    expected = refresh_team_records(new_games, "new", str(tmp_path)).toArrow()
    assert_same_rows(
        refresh_team_records(new_games, "new", str(tmp_path)).toArrow(), expected
    )
    assert_same_rows(
        refresh_team_records(historical_games, "history", str(tmp_path)).toArrow(),
        expected,
    )
