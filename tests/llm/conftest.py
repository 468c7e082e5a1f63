from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def corpus(test_data: str) -> str:
    return f"{test_data}/sf0.01"


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups and documents span multiple batches within a task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
