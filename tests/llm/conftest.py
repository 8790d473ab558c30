"""Use few shuffle partitions, because these tests run many tiny stages on Python workers."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
