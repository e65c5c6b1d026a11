"""Ingestion jobs: load raw result files, validate games, and incrementally update team records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from hoopcast.functions.games import DETAILED_COLUMNS
from hoopcast.operators.teams import win_loss_counts, with_win_pct
from hoopcast.operators.validation import count_rule_violations, with_rule_violations
from hoopcast.session import run_concurrently, with_own_scratch, write_table
from hoopcast.sources.csv_files import CsvFiles
from hoopcast.sources.games import parse_games
from hoopcast.sources.incremental import RunningTotals
from hoopcast.sources.quarantine import (
    STATUS,
    QuarantineSplit,
    with_status,
    write_with_quarantine,
)
from hoopcast.sources.tables import require_columns
from hoopcast.sources.versions import replacing


class IngestResult(NamedTuple):
    games: DataFrame
    bad_lines: DataFrame
    rejected_files: DataFrame


class ValidationResult(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame
    report: DataFrame


@with_own_scratch
def ingest_result_files(
    spark: SparkSession, csv_folder: str, location: str
) -> IngestResult:
    """Load a directory of result CSVs into a typed table, quarantining malformed lines and rejecting invalid files.

    Writes `games/status=accepted`, `games/status=quarantined` and `rejected_files`. Lines that match their file's
    header are written to `games/status=header` in the same pass, and all but one per file are then also quarantined.
    """
    parsed = parse_games(CsvFiles.open(spark, csv_folder))
    flagged_lines = with_status(parsed.lines, col("bad_line").isNotNull())
    flagged_lines = flagged_lines.withColumn(
        STATUS, expr(f"if(is_header, 'header', {STATUS})")
    ).drop("is_header")
    with replacing(spark, location) as output_dir:
        _, rejected_files = run_concurrently(
            spark,
            lambda: flagged_lines.write.partitionBy(STATUS).parquet(
                f"{output_dir}/games"
            ),
            lambda: write_table(parsed.rejected_files, f"{output_dir}/rejected_files"),
        )
        reader = spark.read.schema(flagged_lines.schema)
        duplicate_headers = parsed.repeated_headers(
            reader.parquet(f"{output_dir}/games").filter(col(STATUS) == "header")
        )
        quarantined_headers = flagged_lines.limit(0).unionByName(
            with_status(duplicate_headers, lit(True)), allowMissingColumns=True
        )
        quarantined_headers.write.mode("append").partitionBy(STATUS).parquet(
            f"{output_dir}/games"
        )
    lines = QuarantineSplit.of(reader.parquet(f"{output_dir}/games"))
    return IngestResult(
        lines.accepted.drop("bad_line"),
        lines.quarantined.select("file_name", "bad_line"),
        rejected_files,
    )


@with_own_scratch
def validate_games(games: DataFrame, location: str) -> ValidationResult:
    """Quarantine games that violate a validation rule, and report row counts per rule.

    Writes `games/status=accepted` and `games/status=quarantined`. Each quarantined row lists its `broken_rules`.
    """
    flagged_games = with_rule_violations(
        require_columns(games, ["game_id", *DETAILED_COLUMNS], "The games table")
    )
    with replacing(games.sparkSession, location) as output_dir:
        accepted, quarantined = write_with_quarantine(
            flagged_games, size("broken_rules") > 0, f"{output_dir}/games"
        )
    clean = accepted.drop("broken_rules")
    clean_count = clean.selectExpr("'clean' AS rule_name", "count(*) AS n_rows")
    return ValidationResult(
        clean, quarantined, count_rule_violations(quarantined).unionByName(clean_count)
    )


def refresh_team_records(
    new_games: DataFrame, load_id: str, location: str
) -> DataFrame:
    """Merge a batch of games into the stored win-loss records per season and team, and return the updated records.

    The update is incremental and idempotent: earlier games are not rescanned, and reapplying a `load_id` is a no-op.
    `n_added` counts the wins and losses added by the latest load.
    """
    records = RunningTotals(new_games.sparkSession, location, ["season", "team_id"])
    counts = win_loss_counts(new_games.filter("season IS NOT NULL"), ["season"])
    records.add(
        load_id,
        counts.withColumn("n_added", expr("wins + losses")),
        latest_only=["n_added"],
    )
    return with_win_pct(records.read()).select(
        "season", "team_id", "wins", "losses", "win_pct", "n_added"
    )
