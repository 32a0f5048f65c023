import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendmill.sources.warehouse import Warehouse
from tests import awkward
from tests.support import NOW, TENANCY, write_extract

# On inputs this small, the JVM's optimizing compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session", autouse=True)
def extract_facts() -> Iterator[None]:
    """Set the tenancy and snapshot timestamp shared by all test extracts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("SPENDMILL_EXTRACT_ROOT_ID", TENANCY.root_id)
        patch.setenv("SPENDMILL_EXTRACT_REGION", TENANCY.region)
        patch.setenv("SPENDMILL_EXTRACT_TAKEN_AT", NOW.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide an untuned SparkSession that retries failed tasks once to mimic a cluster.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with session:
        yield session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the sample, edge-case and empty extracts."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty")),
    }
