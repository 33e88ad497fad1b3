"""Tests for the physical plan properties that jobs rely on at scale."""

import re

from pyspark.sql.functions import expr

from costloom.operators.joins import prepare_for_skew_join
from costloom.plans.provider_costs import provider_variation_costs
from costloom.plans.stages import Stages
from costloom.quality.rates import audit_sample, conflicting_rates
from costloom.session import apply_defaults
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize_partitioned
from costloom.sources.warehouse import Warehouse
from tests.building import rate


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_reports_prune_unused_columns(spark, sample, capsys):
    assert "description" not in get_query_plan(conflicting_rates(spark, sample), capsys)


def test_provider_cost_aggregations_share_one_shuffle(spark, sample, capsys):
    plan = get_query_plan(Stages(Inputs(spark, sample)).own_variation_costs, capsys)
    assert len(re.findall(r"hashpartitioning\(.*\bnpi#", plan)) == 1


def test_published_provider_cost_tables_share_one_shuffle(
    spark, sample, capsys, monkeypatch
):
    captured_dfs = {}
    original_publish = Warehouse.publish

    def spy_publish(warehouse, table, df, **options):
        captured_dfs[table] = df
        return original_publish(warehouse, table, df, **options)

    def spy_materialize(df, keys):
        captured_dfs["provider_services"] = df
        return materialize_partitioned(df, keys)

    monkeypatch.setattr(Warehouse, "publish", spy_publish)
    monkeypatch.setattr(
        "costloom.plans.stages.materialize_partitioned", spy_materialize
    )
    provider_variation_costs(spark, sample)
    levels = ("services", "code_stats", "group_costs", "variation_costs")
    plans = [
        get_query_plan(captured_dfs[f"provider_{level}"], capsys) for level in levels
    ]
    assert "Window" not in plans[1] + plans[2]
    assert [len(re.findall(r"hashpartitioning\(.*\bnpi#", plan)) for plan in plans] == [
        1,
        0,
        0,
        0,
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, sample, capsys):
    assert "row_number(), 20, Partial" in get_query_plan(
        audit_sample(spark, sample), capsys
    )


def test_skewed_partition_is_split_when_aggregate_is_joined_back(spark, capsys):
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id % 1000, 0) AS key"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").agg(expr("max(id) AS last"))),
        "key",
    )
    max_id_df = joined_df.filter("id >= last")
    assert len(max_id_df.collect()) == 1000
    assert "skew=true" in get_query_plan(max_id_df, capsys)


def test_costs_are_shuffled_before_linking_fan_out(spark, sample, capsys):
    plan = get_query_plan(Stages(Inputs(spark, sample)).linked_encounter_costs, capsys)
    exchange_inputs = re.findall(r"\) Exchange\n(Input .*)", plan)
    assert any("npi#" in columns for columns in exchange_inputs)
    assert not any("prof_med#" in columns for columns in exchange_inputs)
