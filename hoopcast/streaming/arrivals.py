"""Stage a table for streaming when its own file layout would not produce the required micro-batches.

Checkpoints track input by file name, so staged files are kept next to the checkpoint in `<location>/arrivals` and each
row is staged only once. A restarted job therefore sees the same files under the same names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from hoopcast.session import ScratchScope, materialize
from hoopcast.sources import files, versions


def list_staged_folders(spark: SparkSession, location: str) -> list[str]:
    """List the committed staging folders of the job at `location`, oldest first."""
    return versions.list_committed_versions(spark, f"{location}/arrivals")


def stage_new_rows(
    df: DataFrame, location: str, write_fn: Callable[[DataFrame, str], None]
) -> list[str]:
    """Write unstaged rows to a new folder with `write_fn(df, folder)` and return all staging folders.

    Partial writes are never read, and their rows are staged again on retry. Duplicate rows are preserved.
    """
    spark = df.sparkSession
    folders = list_staged_folders(spark, location)
    with ScratchScope(spark):
        if folders:
            staged_df = (
                spark.read.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(build_glob_pattern(folders))
            )
            if (
                _compute_checksum(staged_df) == _compute_checksum(df)
                or (df := materialize(df.exceptAll(staged_df))).isEmpty()
            ):
                return folders
        with versions.replacing(spark, f"{location}/arrivals") as folder:
            write_fn(df, folder)
    return [*folders, folder]


def build_glob_pattern(folders: Sequence[str]) -> str:
    """Build a glob pattern matching exactly these folders, which must share a parent."""
    parents, _, names = zip(*(folder.rpartition("/") for folder in folders))
    return f"{files.escape_glob(parents[0])}/{{{','.join(names)}}}"


def _compute_checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum without shuffling the rows."""
    return df.agg(
        count("*"), F.sum(xxhash64(struct("*").cast("string")).cast("decimal(20)"))
    ).first()
