"""Atomically replace outputs using versioned folders.

An output location contains numbered folders (`v000001`, `v000002`, ...). The current version is the highest one with
a `_COMPLETE` commit marker. An interrupted job writes no marker, so readers keep seeing the previous version.
Cleanup of superseded versions is left to the storage retention policy, because a reader may still be using them.
Concurrent writers to the same location are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hoopcast.session import write_table
from hoopcast.sources import files

_COMMIT_MARKER = "_COMPLETE"
_LATEST_VERSION_CACHE: dict[str, int] = {}


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the block exits without an error."""
    folder = version_folder(location, _latest_version_number(spark, location) + 1)
    yield folder
    files.write_bytes(spark, f"{folder}/{_COMMIT_MARKER}", b"")


def list_committed_versions(spark: SparkSession, location: str) -> list[str]:
    """List the committed version folders of a location, oldest first."""
    folders = (
        version_folder(location, version)
        for version in range(1, _latest_version_number(spark, location) + 1)
    )
    return [
        folder
        for folder in folders
        if files.exists(spark, f"{folder}/{_COMMIT_MARKER}")
    ]


def list_committed_versions_under(spark: SparkSession, parent: str) -> list[str]:
    """List the committed version folders of every location directly under `parent`."""
    markers = files.glob_paths(
        spark, f"{files.escape_glob(parent)}/*/v*/{_COMMIT_MARKER}"
    )
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def find_current_version(spark: SparkSession, location: str) -> str | None:
    """Return the latest committed version folder, or None if there is none."""
    folders = (
        version_folder(location, version)
        for version in range(_latest_version_number(spark, location), 0, -1)
    )
    return next(
        (
            folder
            for folder in folders
            if files.exists(spark, f"{folder}/{_COMMIT_MARKER}")
        ),
        None,
    )


def require_current_version(spark: SparkSession, location: str) -> str:
    """Return the latest committed version folder, or raise `FileNotFoundError` if there is none."""
    folder = find_current_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"Nothing has been completely written to {location}")
    return folder


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Atomically replace the Parquet table at `location` and read it back."""
    with replacing(df.sparkSession, location) as folder:
        return write_table(df, folder)


def read_current_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(require_current_version(spark, location))


def version_folder(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/v{version:06d}"


def version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


def _latest_version_number(spark: SparkSession, location: str) -> int:
    """Return the highest version, committed or not. A cache avoids relisting the location on each streaming write."""
    version = _LATEST_VERSION_CACHE.get(location, 0)
    if not version or not files.exists(spark, version_folder(location, version)):
        names = (
            name
            for name in files.list_names(spark, location)
            if re.fullmatch("v[0-9]{6,}", name)
        )
        version = max((int(name[1:]) for name in names), default=0)
    while files.exists(spark, version_folder(location, version + 1)):
        version += 1
    if version > 1:
        _LATEST_VERSION_CACHE[location] = version
    return version
