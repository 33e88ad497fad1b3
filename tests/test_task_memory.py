"""Tests for per-task memory usage during provider costing and linking."""

import re

import pytest

from costloom.operators import quantiles, rollup
from costloom.operators.alike import deduplicate_rates
from costloom.session import INPUT_BYTES_PER_PARTITION, get_shuffle_partitions
from costloom.sources.inputs import Inputs
from tests.building import make_df, line, rate, write_market
from tests.comparing import rows
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    ("share", "expected"),
    [(0, [7, 1, 1]), (0.25, [7, 2, 1.5]), (0.5, [7, 3, 2]), (1, [7, 5, 9])],
)
def test_single_quantile_is_computed_without_hash_aggregation(
    spark, share, expected, capsys
):
    values = [("a", 7), ("b", 5), ("b", 1), (None, 9), (None, 1), (None, 2)]
    summary_df = quantiles.summarize(
        make_df(spark, values, "key string, x double"), ["key"], "x", {"at": share}
    )
    assert "Aggregate" not in get_query_plan(summary_df, capsys)
    group_stats = [("a", 1, 7, 7, 7), ("b", 2, 1, 5, 3), (None, 3, 1, 9, 4)]
    assert set(map(tuple, summary_df.collect())) == {
        (*row, quantile) for row, quantile in zip(group_stats, expected)
    }


def test_alternative_groups_are_combined_without_hash_aggregation(spark, capsys):
    groups = [("a", 1, 9, 4, 3, 2), ("a", 3, 8, 8, 6, 1), ("b", 0, 5, 5, 5, 5)]
    schema = "key string, weight double, max double, avg double, med double, min double"
    df = rollup.aggregate_alternative_groups(make_df(spark, groups, schema), ["key"])
    assert "Aggregate" not in get_query_plan(df, capsys)
    assert rows(df, "key", "max", "avg", "w_avg", "med", "min") == [
        ("a", 9, 6, 7, 4.5, 1),
        ("b", 5, 5, None, 5, 5),
    ]


def test_range_partitions_of_large_rate_file_are_not_coalesced(spark, tmp_path):
    input_dir = write_market(
        tmp_path, [rate(5, npi=npi) for npi in range(2000)], [line("A")]
    )
    (rates_file,) = (tmp_path / "negotiated_rates.parquet").iterdir()
    session = spark.newSession()
    session.conf.set(INPUT_BYTES_PER_PARTITION, rates_file.stat().st_size // 10)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    distinct_df = deduplicate_rates(Inputs(session, input_dir).rates)
    assert distinct_df.rdd.getNumPartitions() == get_shuffle_partitions(session) == 10
