"""Read Parquet tables from a data folder and validate required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hoopcast.functions.games import BOX_SCORE_STATS, SIDES

# Explicit schemas for tables that are also read as streams, where schema inference is unavailable.
STREAM_SCHEMAS = {
    "games": ", ".join(
        [
            "game_id bigint, season bigint, day_num bigint",
            "w_team_id bigint, w_score bigint, l_team_id bigint, l_score bigint, w_loc string, num_ot bigint",
            *(
                f"{side}_{stat} bigint"
                for side in SIDES
                for stat in (*BOX_SCORE_STATS, "pf")
            ),
            "loaded_at timestamp",
        ]
    ),
    "matchup_requests": "request_id bigint, matchup_id string, requested_at timestamp",
    "scored_rows": "example_id bigint, model_name string, outcome int, pred double, scored_at timestamp",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]) -> None:
        self.columns = list(columns)
        super().__init__(f"{source} lacks the column(s) {', '.join(self.columns)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of part files."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return `df` unchanged, or raise an error listing all missing columns. Only the schema is inspected."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(source, missing_cols)
    return df
