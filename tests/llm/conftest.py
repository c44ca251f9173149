"""Spark config fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.frames import settings


@pytest.fixture
def interpreted(spark: SparkSession) -> Iterator[None]:
    """Disable codegen, which costs more than it saves for dozens of stages over a few rows."""
    no_codegen_conf = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings(spark, no_codegen_conf):
        yield
