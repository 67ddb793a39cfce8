import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import FileStreamSource, write_tables
from tillflow.sources.tables import SHOP_MESSAGES, TILL_RECORDS

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behavior.

    Tasks get two attempts to mimic retries on a cluster. Compilation dominates runtime on these tiny
    tables, so the JVM uses only the fast C1 compiler and streaming queries share generated code.
    """
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample tables in three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    """Return a file stream source of message envelopes that tests populate one batch at a time."""
    return FileStreamSource(spark, tmp_path / "topic", SHOP_MESSAGES)


@pytest.fixture
def tills(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    """Return a file stream source of till records that tests populate one batch at a time."""
    return FileStreamSource(spark, tmp_path / "tills", TILL_RECORDS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
