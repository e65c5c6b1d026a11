"""Tests for CSV and game readers, and for model and submission round trips. All file contents are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hoopcast.functions.csv_cells import split_cells
from hoopcast.functions.games import RESULT_COLUMNS
from hoopcast.models.model import ModelMetadata
from hoopcast.plans.ingest import ingest_result_files
from hoopcast.queries.ingest import LOAD_DATASET_SQL, READ_GAMES_SQL
from hoopcast.session import session_settings, create_local_dataframe
from hoopcast.sources import versions
from hoopcast.sources.csv_files import (
    CsvFiles,
    write_csv_files,
    list_datasets,
    load_dataset,
)
from hoopcast.sources.games import load_games
from hoopcast.sources.saved_models import (
    load_model,
    model_location,
    read_models,
    save_models,
)
from hoopcast.sources.submissions import read_submission, write_submission
from hoopcast.sources.tables import MissingColumnsError, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.sample_tables import csv_files


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_cells_round_trip_through_csv(spark, quoting):
    rng, buffer = random.Random(3), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a1," $\\é', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ]
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = create_local_dataframe(
        spark, enumerate(buffer.getvalue().splitlines()), "line_no int, line string"
    )
    parsed_rows = lines.orderBy("line_no").select(split_cells(col("line"))).collect()
    assert [cells for (cells,) in parsed_rows] == [
        [cell.strip(" ") for cell in row] for row in rows
    ]


def test_multipart_files_read_the_same_as_single_files(spark, odd_dir, tmp_path):
    root = str(tmp_path / "downloads")
    write_csv_files(read_table(spark, odd_dir, "csv_lines"), root, lines_per_part=3)
    assert sorted(list_datasets(spark, root)) == sorted(csv_files())
    assert_same_rows(
        CsvFiles.open(spark, root).describe().toArrow(),
        run_sql(odd_dir, LOAD_DATASET_SQL),
    )
    assert (
        load_dataset(spark, root, "a 100% [reversed]+.csv")
        .filter("""Notes = 'a, "b", c'""")
        .count()
        == 1
    )


def test_ingest_reads_across_input_splits_and_quarantines_bad_lines_and_files(
    spark, odd_dir, tmp_path
):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    for name, lines in csv_files().items():
        (downloads / name).write_text(
            "\n".join(lines), encoding="utf-8-sig", newline="\r\n"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        games, bad_lines, rejected_files = ingest_result_files(
            spark, str(downloads), str(tmp_path / "out")
        )

    assert_same_rows(games.toArrow(), run_sql(odd_dir, READ_GAMES_SQL))
    assert sorted(bad_lines.collect()) == sorted(
        ("results.csv", line) for line in csv_files()["results.csv"][11:] if line
    )
    missing_columns = dict(rejected_files.collect())
    assert set(missing_columns) == {"lower_case.csv", "007"} and missing_columns[
        "lower_case.csv"
    ] == ["Season"]


def test_dataset_is_loaded_by_name_with_inferred_types(spark, tmp_path):
    (tmp_path / "teams.csv").write_text(
        'TeamID,Name,Rating\n1,"Øst, ""A""",0.5\n\n2, B ,NA\n3\n'
    )
    (tmp_path / "twice.csv").write_text("ID\n1\nID\n")
    teams = load_dataset(spark, str(tmp_path), "teams.csv")
    assert teams.dtypes == [
        ("TeamID", "bigint"),
        ("Name", "string"),
        ("Rating", "double"),
    ]
    assert sorted(teams.collect()) == [
        (1, 'Øst, "A"', 0.5),
        (2, "B", None),
        (3, None, None),
    ]
    assert sorted(load_dataset(spark, str(tmp_path), "twice.csv").collect()) == [
        ("1",),
        ("ID",),
    ]
    with pytest.raises(FileNotFoundError, match=str(tmp_path / "absent.csv")):
        load_dataset(spark, str(tmp_path), "absent.csv")


def test_load_games_is_consistent_across_dataframe_parquet_and_csv(
    spark, odd_games, tmp_path
):
    odd_games.repartition(2).write.csv(str(tmp_path / "as_csv"), header=True)
    odd_games.write.partitionBy("season").parquet(str(tmp_path / "as_parquet"))
    expected = odd_games.select("game_id", *RESULT_COLUMNS).toArrow()
    for source in (odd_games, str(tmp_path / "as_csv"), str(tmp_path / "as_parquet")):
        assert_same_rows(load_games(spark, source, RESULT_COLUMNS).toArrow(), expected)


def test_load_games_generates_missing_game_ids(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text(
        "LScore,WLoc,Season,WTeamID,LTeamID,WScore\n60,H,2022,1,2,70\n61,N,2022,1,2,70\n"
    )
    rows = load_games(spark, str(path), RESULT_COLUMNS).collect()
    assert sorted(row[1:] for row in rows) == [
        (2022, 1, 2, 70, 60),
        (2022, 1, 2, 70, 61),
    ]
    assert len({row.game_id for row in rows}) == 2


def test_invalid_game_sources_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Season,WTeamID,LTeamID,WScore\n2022,1,2,70\n")
    (tmp_path / "garbled.csv").write_text(
        "Season,WTeamID,LTeamID,WScore,LScore\n2022,1,2,seventy,60\n"
    )
    with pytest.raises(MissingColumnsError, match="short.csv lacks .* LScore"):
        load_games(spark, str(tmp_path / "short.csv"), RESULT_COLUMNS)
    with pytest.raises(
        Exception, match="garbled.csv cannot be read: 2022,1,2,seventy,60"
    ):
        load_games(spark, str(tmp_path / "garbled.csv"), RESULT_COLUMNS)
    with pytest.raises(FileNotFoundError, match="absent"):
        load_games(spark, str(tmp_path / "absent"), RESULT_COLUMNS)


def test_overwriting_one_model_leaves_others_unchanged(spark, odd_dir, tmp_path):
    root, (neural, logistic, binary) = str(tmp_path), read_models(spark, odd_dir)
    save_models([neural, logistic, binary], root)
    logistic.embeddings = logistic.embeddings.filter("team_id = 77")
    save_models([logistic], root)

    assert load_model(spark, root, "log_reg").embeddings.count() == 1
    assert sorted(load_model(spark, root, neural.name).embeddings.collect()) == sorted(
        neural.embeddings.collect()
    )
    assert load_model(spark, root, neural.name).metadata == ModelMetadata(
        5_000_000_000, 16, "neural_network"
    )
    metadata_file = (
        Path(versions.require_current_version(spark, model_location(root, binary.name)))
        / "metadata.json"
    )
    assert json.loads(metadata_file.read_text()) == {
        "num_teams": 2**53 + 2,
        "embedding_dim": 16,
        "model_type": binary.name,
    }
    metadata_file.unlink()
    assert load_model(spark, root, binary.name).metadata == ModelMetadata(
        None, 16, None
    )


def test_missing_models_and_unsafe_names_raise(spark, odd_dir, tmp_path):
    with pytest.raises(LookupError, match="forest"):
        read_models(spark, odd_dir, ["forest"])
    with pytest.raises(FileNotFoundError, match="log_reg"):
        load_model(spark, str(tmp_path), "log_reg")
    with pytest.raises(ValueError, match="cannot name"):
        load_model(spark, str(tmp_path), "../log_reg")


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("per_season", [False, True])
def test_submission_files_have_header_and_are_sorted_numerically(
    spark, tmp_path, per_season, single_file
):
    forecasts = spark.range(600).selectExpr(
        "2024 + id % 2 AS season",
        "id % 23 AS team1",
        "90 + id % 29 AS team2",
        "pow(sin(id), 20) AS pred",
    )
    output_dir = tmp_path / "submission"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_submission(forecasts, str(output_dir), per_season, single_file)

    parts = [
        path.read_text().splitlines() for path in sorted(output_dir.rglob("*.csv"))
    ]
    expected = [
        (f"{season}_{team1}_{team2}", pred)
        for season, team1, team2, pred in sorted(forecasts.collect())
    ]
    assert {part[0] for part in parts} == {"ID,Pred"} and (
        len(parts) == 1 + per_season
    ) == single_file
    assert [line.split(",")[0] for part in parts for line in part[1:]] == [
        matchup_id for matchup_id, _ in expected
    ]
    assert sorted(
        row[:2] for row in read_submission(spark, str(output_dir), per_season).collect()
    ) == sorted(expected)


def test_bare_carriage_return_is_preserved_in_cell(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'ID,Note\r\n1,"a\rb"\r\n\r\n2,c\n')
    assert sorted(load_dataset(spark, str(tmp_path), "notes.csv").collect()) == [
        (1, "a\rb"),
        (2, "c"),
    ]
