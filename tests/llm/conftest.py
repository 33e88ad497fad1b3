"""Spark session fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import SparkSession

from costloom.llm.frames import MAX_BROADCAST_ROWS_KEY


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths: no broadcasts, and groups split across Arrow batches."""
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_session.conf.set("spark.sql.shuffle.partitions", "3")
    spark_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    spark_session.conf.set(MAX_BROADCAST_ROWS_KEY, "0")
    return spark_session
