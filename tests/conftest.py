from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from hoopcast.sources.tables import read_table
from tests import sample_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        # Reduce compilation overhead, which dominates the runtime of thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of the shared test tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables in which a third of the rows are duplicates of one row."""
    return sample_tables.write(
        sample_tables.edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def league_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the edge-case tables plus enough regular games to train a model."""
    return sample_tables.write(
        sample_tables.league_tables(), tmp_path_factory.mktemp("league")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every table except `saved_models` is empty."""
    tables = {
        name: table if name == "saved_models" else table[:0]
        for name, table in sample_tables.edge_case_tables().items()
    }
    return sample_tables.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


@pytest.fixture(scope="session")
def odd_games(spark: SparkSession, odd_dir: str) -> DataFrame:
    return read_table(spark, odd_dir, "games")


@pytest.fixture
def fetched_rows(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each Arrow table collected to the driver during a test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df: DataFrame) -> pa.Table:
        table = original_to_arrow(df)
        row_counts.append(len(table))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return row_counts
