"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, 3)
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
