"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from probelake.settings import apply_default_settings
from tests.builders import write_dataset
from tests.odd_rows import generate_edge_case_tables

# The tests run many short jobs, for which the JVM's slower C2 JIT compiler does not pay off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST. No result may depend on the time zone."""
    session = (
        apply_default_settings(SparkSession.builder.master("local[*]"))
        .appName("probelake-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory that contains the sample datasets."""
    if not (samples_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return samples_dir


@pytest.fixture(scope="session")
def sample_data(samples: str) -> str:
    """Return the path of the sample dataset with about 10,000 measurements."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_data(samples: str) -> str:
    """Return the path of a sample dataset large enough to evaluate estimates and models."""
    return f"{samples}/sf0.1"


@pytest.fixture
def answer(spark: SparkSession, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a query on a dataset of only the rows given for each table."""
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset of mostly nulls, duplicates, ties and boundary values."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
