"""Ingestion queries for result files and incremental game loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopcast.functions.games import BOX_SCORE_COLUMNS, DETAILED_COLUMNS, RESULT_COLUMNS
from hoopcast.plans import ingest
from hoopcast.queries.sql_parts import APPEARANCES_CTE
from hoopcast.session import scratch_folder
from hoopcast.sources.csv_files import CsvFiles, write_csv_files, list_datasets
from hoopcast.sources.games import CSV_HEADERS
from hoopcast.sources.incremental import GameTable
from hoopcast.sources.tables import read_table

# Games loaded before this cutoff form the historical load; the rest form the incremental load.
NEW_LOAD_FROM = datetime(2024, 1, 1, tzinfo=UTC)


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the downloaded CSV files and ingest their games into a single typed table."""
    return ingest.ingest_result_files(
        spark, _stage_downloads(spark, data_dir), scratch_folder(spark, "games")
    ).games


_CSV_CELLS = """
split_lines AS (
    SELECT file_name, line_no,
           list_transform(
               list_transform(regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
                              lambda c: trim(c, ' ')),
               lambda c: if(c LIKE '"%"', trim(replace(c[2:-2], '""', '"'), ' '), c)) AS cells
    FROM csv_lines WHERE line_text <> ''
),
headers AS (SELECT file_name, cells AS header FROM split_lines WHERE line_no = 1),
body AS (SELECT * FROM split_lines WHERE line_no > 1)"""

READ_GAMES_SQL = f"""
WITH {_CSV_CELLS},
bound AS (
    SELECT file_name,
           list_transform({[CSV_HEADERS[name] for name in DETAILED_COLUMNS]},
                          lambda name: cells[list_position(header, name)]) AS wanted
    FROM body JOIN headers USING (file_name) WHERE len(cells) = len(header)
)
SELECT file_name,
       {", ".join(f"try_cast(wanted[{i}] AS BIGINT) AS {name}" for i, name in enumerate(DETAILED_COLUMNS, 1))}
FROM bound WHERE len(list_filter(wanted, lambda c: regexp_full_match(c, '|NA|-?[0-9]{{1,18}}'))) = 29"""


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the downloaded CSV files, load each dataset by name and profile its columns."""
    staging_dir = _stage_downloads(spark, data_dir)
    return CsvFiles.open(
        spark, staging_dir, list_datasets(spark, staging_dir)
    ).describe()


LOAD_DATASET_SQL = rf"""
WITH {_CSV_CELLS},
named AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no FROM headers
),
present AS (SELECT *, nullif(nullif(cells[column_no], ''), 'NA') AS cell FROM named LEFT JOIN body USING (file_name))
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'long'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS column_type,
       count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing
FROM present GROUP BY file_name, column_no, column_name"""


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split games into valid and invalid rows and return the violation count for each validation rule."""
    return ingest.validate_games(
        read_table(spark, data_dir, "games"), scratch_folder(spark, "validated")
    ).report


VALIDATE_GAMES_SQL = f"""
WITH verdicts AS (
    SELECT list_count([season, w_team_id, l_team_id, w_score, l_score]) < 5 AS incomplete,
           w_team_id = l_team_id AS self_game,
           w_score <= l_score AS winner_not_ahead,
           list_count(box_score) < 24 AS box_score_missing,
           list_min(box_score || [w_score, l_score]) < 0 AS negative_count,
           w_fgm > w_fga OR w_fgm3 > w_fga3 OR w_ftm > w_fta OR l_fgm > l_fga OR l_fgm3 > l_fga3 OR l_ftm > l_fta
               AS made_over_attempted,
           count(*) OVER (PARTITION BY game_id) > 1 AS repeated_game_id
    FROM (SELECT *, [{", ".join(BOX_SCORE_COLUMNS)}] AS box_score FROM games)
),
with_clean AS (SELECT *, list_bool_or([*COLUMNS(*)]) = false AS clean FROM verdicts)
UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM with_clean) ON COLUMNS(*) INTO NAME rule_name VALUE n_rows"""


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical load, then the incremental load, and return the latest result for each game."""
    table = GameTable(spark, scratch_folder(spark, "current-games"))
    for load_df in _split_loads(spark, data_dir).values():
        table.upsert(load_df)
    return table.read().select("game_id", *RESULT_COLUMNS, "loaded_at")


UPSERT_GAMES_SQL = """
SELECT game_id, season, w_team_id, l_team_id, w_score, l_score, loaded_at FROM games
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id
    ORDER BY loaded_at DESC, w_score DESC NULLS LAST, l_score DESC NULLS LAST, w_team_id DESC NULLS LAST,
             l_team_id DESC NULLS LAST, season DESC NULLS LAST)"""


def refresh_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write win-loss records per season and team from the historical load, then apply the incremental load."""
    location = scratch_folder(spark, "team-records")
    loads = _split_loads(spark, data_dir)
    ingest.refresh_team_records(loads["history"], "history", location)
    return ingest.refresh_team_records(loads["new"], "new", location)


REFRESH_TEAM_RECORDS_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, wins / count(*) AS win_pct,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS n_added
FROM appearances WHERE season IS NOT NULL GROUP BY season, team_id"""


def _stage_downloads(spark: SparkSession, data_dir: str) -> str:
    staging_dir = scratch_folder(spark, "downloads")
    write_csv_files(read_table(spark, data_dir, "csv_lines"), staging_dir)
    return staging_dir


def _split_loads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    games_df = read_table(spark, data_dir, "games")
    is_new = col("loaded_at") >= NEW_LOAD_FROM
    return {"history": games_df.filter(~is_new), "new": games_df.filter(is_new)}
