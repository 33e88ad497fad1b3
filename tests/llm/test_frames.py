"""Test the helpers that limit how much data is sent to a single task or broadcast to executors."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from costloom.llm.frames import bounded_sample, broadcast_if_small
from costloom.sources.scratch import materialize
from tests.comparing import rows


@pytest.mark.parametrize(
    ("count", "most_rows"), [(0, 5), (3, 5), (200_000, 1), (200_000, 5000)]
)
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, count, most_rows):
    df = spark.range(count, numPartitions=7)
    expected_df = df.orderBy(xxhash64(lit("sample"), "id")).limit(most_rows)
    assert rows(bounded_sample(df, "id", most_rows)) == rows(expected_df)


def test_bounded_sample_sorts_few_extra_rows_with_many_partitions(spark):
    sample_df = bounded_sample(spark.range(200_000, numPartitions=40), "id", 5000)
    assert len(sample_df.collect()) == 5000
    plan_node = sample_df._jdf.queryExecution().executedPlan()
    while not plan_node.metrics().contains("numOutputRows"):
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() < 6000


def test_broadcasts_only_tables_within_size_limit(spark, strained):
    within_limit_df, over_limit_df = (
        materialize(session.range(10)) for session in (spark, strained)
    )
    assert (
        "broadcast"
        in broadcast_if_small(within_limit_df)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert broadcast_if_small(over_limit_df) is over_limit_df
