"""Spark session utilities: shared scratch storage, caching and concurrent actions."""

from __future__ import annotations

import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopcast.sources import files

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()
_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session. On a cluster, use the session configured by `spark-submit` instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hoopcast")
        .config("spark.driver.memory", memory)
        # For batch jobs, throughput matters more than short GC pauses.
        .config(
            "spark.driver.extraJavaOptions", "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
        )
        # Compile generated classes once and cache them, instead of recompiling per class loader.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path below `spark.checkpoint.dir`, which every executor can reach and which outlives any of them."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/hoopcast/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='hoopcast-')}"


class ScratchScope:
    """Context manager that tracks the intermediate tables created inside it and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: list[str] = []

    def __enter__(self) -> ScratchScope:
        self._outside = copy_context()
        self._token = _SCOPE.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _SCOPE.reset(self._token)
        for scratch_dir in self.folders:
            files.remove(self.spark, scratch_dir)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the enclosing context so that it outlives this scope."""
        return self._outside.copy().run(materialize, rows)


def with_own_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to run in its own `ScratchScope`. Its result must read only from its outputs, not scratch data."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with ScratchScope(SparkSession.active()):
            return job(*args, **kwargs)

    return wrapper


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Allocate a scratch directory, deleted when the enclosing `ScratchScope` exits or otherwise at application exit."""
    scratch_dir = scratch_folder(spark, prefix)
    scope = _SCOPE.get()
    if scope is None:
        files.create_temp_dir(spark, scratch_dir)
    else:
        scope.folders.append(scratch_dir)
    return scratch_dir


def task_count(spark: SparkSession, n_units: int, fewest: int, most: int) -> int:
    """Choose a task count for work that Spark cannot size from its input.

    Targets one task per core, adjusted so that each task gets roughly `fewest` to `most` units of work.
    """
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_units / fewest)
    )
    return max(1, target_parallelism, math.ceil(n_units / most))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python task on each later action."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to `<output_dir>/<name>` using `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_tables))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The planner knows the stored size, so a later join broadcasts the table only if it is below
    `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles with adaptive skew handling. The table has the
    lifetime of a directory from `create_scratch_dir`, unless it is passed to `release` earlier.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "rows")
    table = write_table(rows, f"{scratch_dir}/table")
    _TABLE_FOLDERS[table] = scratch_dir
    return table


def transfer_table_ownership(table: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Make `derived_df` the owner of a materialized table's files, so that releasing it deletes them."""
    _TABLE_FOLDERS[derived_df] = _TABLE_FOLDERS.pop(table)
    return derived_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _TABLE_FOLDERS:
            files.remove(table.sparkSession, _TABLE_FOLDERS.pop(table))


def broadcast_with_code(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object with its class definitions, so that executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A lock prevents threads from restoring each other's settings."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to use idle cores. Results are returned in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's scratch scope, job group and other local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument jobs using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
