"""Shared fixtures for the Spark session and test data deliveries."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.deliveries import EdgeCaseDelivery, Rows, write_delivery
from tests.frames import settings
from wardflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session whose time zone (half-hour offset, DST) must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast or to sort in a single task."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample deliveries", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, Rows]:
    """Return the rows of a small edge-case delivery, keyed by table name."""
    return EdgeCaseDelivery(seed=2).tables()


@pytest.fixture(scope="session")
def awkward(
    tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict[str, Rows]
) -> str:
    """Write the edge-case delivery and return its directory."""
    return write_delivery(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a delivery of empty tables and return its directory."""
    return write_delivery(tmp_path_factory.mktemp("empty"))
