"""Load games from a DataFrame, Parquet files or CSV result files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    expr,
    lit,
    transform,
    try_element_at,
    when,
)

from hoopcast.functions.csv_cells import (
    INTEGER_PATTERN,
    NULL_VALUES,
    matches,
    split_cells,
)
from hoopcast.functions.games import DETAILED_COLUMNS, SIDES
from hoopcast.operators.columns import with_column_once
from hoopcast.session import materialize
from hoopcast.sources import files
from hoopcast.sources.csv_files import CsvFiles
from hoopcast.sources.tables import MissingColumnsError, require_columns

GamesSource = DataFrame | str

# CSV header names for the per-team columns, without the W or L prefix.
_TEAM_HEADERS = {
    "team_id": "TeamID",
    "score": "Score",
    "fgm": "FGM",
    "fga": "FGA",
    "fgm3": "FGM3",
    "fga3": "FGA3",
    "ftm": "FTM",
    "fta": "FTA",
    "or": "OR",
    "dr": "DR",
    "ast": "Ast",
    "to": "TO",
    "stl": "Stl",
    "blk": "Blk",
}
CSV_HEADERS = {
    "game_id": "GameID",
    "season": "Season",
    **{
        f"{side}_{name}": side.upper() + header
        for side in SIDES
        for name, header in _TEAM_HEADERS.items()
    },
}


class ParsedGames(NamedTuple):
    """The result of parsing games from CSV files.

    Attributes:
        lines: The `file_name` and values of each line in the accepted files. `is_header` is true if the line equals
            its file's first line. Unparseable lines, including headers, have null values and their text in `bad_line`.
        rejected_files: The `file_name` and `missing_columns` of each rejected file.
        first_lines: The name and header line of each accepted file.
    """

    lines: DataFrame
    rejected_files: DataFrame
    first_lines: DataFrame

    def repeated_headers(self, header_lines: DataFrame) -> DataFrame:
        """Return the `file_name` and `bad_line` of the materialized header lines, excluding each file's first."""
        return header_lines.select("file_name", "bad_line").exceptAll(self.first_lines)


def parse_games(
    csv: CsvFiles, column_aliases: Mapping[str, Sequence[str]] | None = None
) -> ParsedGames:
    """Resolve each file's columns by header name, regardless of order, and parse them as bigints.

    `column_aliases` maps each required column to its accepted header names, and defaults to all 29 result columns
    with their standard headers. A line is malformed if its cell count differs from its header's, or if a required
    cell is anything other than empty, `NA` or an integer.
    """
    column_aliases = column_aliases or {
        name: [CSV_HEADERS[name]] for name in DETAILED_COLUMNS
    }
    position_exprs = [
        "int(greatest(0, "
        + ", ".join(f"array_position(header, '{header}')" for header in headers)
        + "))"
        for headers in column_aliases.values()
    ]
    labels = ", ".join(
        "'" + " or ".join(headers) + "'" for headers in column_aliases.values()
    )
    layouts = csv.headers.selectExpr(
        "path",
        "file_name",
        "line AS header_line",
        "size(header) AS width",
        f"array({', '.join(position_exprs)}) AS positions",
    ).withColumn(
        "missing_columns",
        expr(f"filter(array({labels}), (label, k) -> positions[k] = 0)"),
    )
    rejected_files = (
        layouts.filter("size(missing_columns) > 0")
        .select("file_name", "missing_columns")
        .distinct()
    )
    accepted_files = layouts.filter("size(missing_columns) = 0")
    parsed_lines = _with_parsed_numbers(
        csv.lines.join(accepted_files, "path")
    ).selectExpr(
        "file_name",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(column_aliases)),
        "if(numbers IS NULL, line, NULL) AS bad_line",
        "line = header_line AS is_header",
    )
    return ParsedGames(
        parsed_lines, rejected_files, accepted_files.select("file_name", "header_line")
    )


def load_games(
    spark: SparkSession, source: GamesSource, columns: Sequence[str]
) -> DataFrame:
    """Load `game_id` and the given columns from a DataFrame or a path to Parquet or CSV files.

    A missing column raises an error before any game is processed. CSV headers may use the table's column names or
    the standard result file names (`WTeamID`). A malformed CSV line fails the job; `plans.ingest` quarantines such
    lines instead. If the source has no `game_id` column, it is generated by hashing the given columns.
    """
    if not isinstance(source, DataFrame):
        path = str(source)
        source = (
            spark.read.parquet(path)
            if _is_parquet(spark, path)
            else _read_csv(spark, path, columns)
        )
    games = require_columns(source, columns, "The games table")
    game_id_expr = (
        "game_id"
        if "game_id" in games.columns
        else f"xxhash64({', '.join(columns)}) AS game_id"
    )
    return games.selectExpr(
        game_id_expr, *(f"bigint({name}) AS {name}" for name in columns)
    )


def _with_parsed_numbers(lines: DataFrame) -> DataFrame:
    """Parse the cells at `positions` into `numbers`. Missing cells are null; malformed lines get a null array."""

    def get_cell_or_null(position: Column) -> Column:
        cell = try_element_at("cells", position)
        return when(~cell.isin(*NULL_VALUES), cell)

    split_lines = with_column_once(lines, "cells", split_cells(col("line")))
    # Cells never contain newlines, so concatenate the required cells with newlines and validate them in one match.
    all_integers = matches(
        concat_ws("\n", "wanted", lit("")), f"(?:{INTEGER_PATTERN}\n)*+"
    )
    numbers = when(
        expr("size(cells) = width") & all_integers, col("wanted").cast("array<bigint>")
    )
    return split_lines.withColumn(
        "wanted", transform("positions", get_cell_or_null)
    ).withColumn("numbers", numbers)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    first_file = next(files.iter_data_files(spark, path), None)
    if first_file is None:
        raise FileNotFoundError(f"There are no games at {path}")
    return files.read_bytes(spark, first_file, limit=4) == b"PAR1"


def _read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    csv = CsvFiles.open(spark, path)
    if csv.headers.filter(
        ~arrays_overlap("header", lit([CSV_HEADERS["game_id"], "game_id"]))
    ).isEmpty():
        columns = ["game_id", *columns]
    parsed = parse_games(csv, {name: [CSV_HEADERS[name], name] for name in columns})
    if rejected_file := parsed.rejected_files.first():
        raise MissingColumnsError(
            rejected_file.file_name, rejected_file.missing_columns
        )
    # Jobs scan the games several times, so materialize the lines to parse the text only once.
    lines = materialize(parsed.lines)
    malformed_lines = lines.filter("bad_line IS NOT NULL AND NOT is_header").select(
        "file_name", "bad_line"
    )
    if malformed_row := malformed_lines.union(
        parsed.repeated_headers(lines.filter("is_header"))
    ).first():
        raise ValueError(
            f"A line of {malformed_row.file_name} cannot be read: {malformed_row.bad_line}"
        )
    return lines.filter("NOT is_header").select(*columns)
