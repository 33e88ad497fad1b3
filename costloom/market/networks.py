"""Payer network analysis: provider coverage, ownership and narrow network selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE, STATE
from costloom.functions.rates import IS_GLOBAL
from costloom.functions.text import normalize_place_name
from costloom.operators import providers
from costloom.operators.graph import connected_components
from costloom.operators.joins import prepare_for_skew_join
from costloom.operators.set_cover import greedy_cover
from costloom.plans.stages import Stages
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize

# Theta sketches with 2^13 entries are exact up to that cardinality and have about 1% error beyond it.
_SKETCH_SIZE_LOG2 = 13


def network_reach(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the share of registered providers with a usable rate, per state and specialty classification."""
    inputs = Inputs(spark, input_dir)
    registered_df = (
        providers.explode_specialties(
            inputs.registry,
            inputs.taxonomy,
            [f"{normalize_place_name(STATE)} AS state"],
        )
        .filter("classification IS NOT NULL")
        .selectExpr("npi", "state", "classification")
        .distinct()
    )
    priced_df = (
        inputs.usable_rates(rules).selectExpr("npi", "true AS priced").distinct()
    )
    return (
        registered_df.join(priced_df, "npi", "left")
        .groupBy("state", "classification")
        .agg(expr("count(*) AS providers"), expr("count(priced) AS priced_providers"))
        .selectExpr("*", "priced_providers / providers AS share")
    )


def approx_provider_counts(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Estimate the number of distinct providers with a rate per code and state, per code, and per state.

    The rates are scanned once. The rollup levels merge the finest-grained sketches, and the estimates are
    unaffected by row order or duplicates.
    """
    inputs = Inputs(spark, input_dir)
    rates_df = providers.with_state(
        inputs.usable_rates(rules).filter("billing_code IS NOT NULL"), inputs.registry
    )
    sketches_df = rates_df.groupBy("billing_code", "state").agg(
        expr("count(*) AS rates"),
        expr(f"theta_sketch_agg(npi, {_SKETCH_SIZE_LOG2}) AS sketch"),
    )
    levels = sketches_df.groupingSets(
        [["billing_code", "state"], ["billing_code"], ["state"]],
        "billing_code",
        "state",
    )
    return levels.agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'code_state' WHEN 1 THEN 'code' ELSE 'state' END AS level"
        ),
        expr("sum(rates) AS rate_rows"),
        expr(
            f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_SIZE_LOG2})) AS providers"
        ),
    ).selectExpr("level", "billing_code", "state", "rate_rows", "providers")


def market_concentration(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the Herfindahl index (from each TIN's share of providers) and mean rate per service and state."""
    inputs = Inputs(spark, input_dir)
    rates_df = inputs.usable_rates(rules).filter(
        f"tin_value IS NOT NULL AND billing_code IS NOT NULL AND {IS_GLOBAL}"
    )
    max_rates_df = rates_df.groupBy("npi", "tin_value", "billing_code").agg(
        expr(f"max({RATE}) AS rate")
    )
    per_tin_df = (
        providers.with_state(max_rates_df, inputs.registry)
        .filter("state IS NOT NULL")
        .groupBy("state", "billing_code", "tin_value")
        .agg(expr("count(*) AS members"), expr("sum(rate) AS rate_sum"))
    )
    return per_tin_df.groupBy("state", "billing_code").agg(
        expr("count(*) AS tins"),
        expr("sum(pow(members, 2)) / pow(sum(members), 2) AS concentration"),
        expr("min(struct(-members, tin_value)).tin_value AS top_tin"),
        expr("max(members) / sum(members) AS top_share"),
        expr("sum(rate_sum) / sum(members) AS mean_rate"),
    )


def billing_networks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group providers into health systems: the connected components of providers linked by shared TINs."""
    inputs = Inputs(spark, input_dir)
    provider_tins_df = (
        inputs.rates.filter("tin_value != ''").selectExpr("npi", "tin_value").distinct()
    )
    provider_tins_df = materialize(
        providers.with_registry(provider_tins_df, inputs.registry)
    )
    # Represent each TIN by its lowest NPI (`anchor`) and each provider by its lowest anchor (`home`). Only
    # providers with multiple TINs then add edges, from each of their anchors to their home.
    anchors_df = materialize(
        provider_tins_df.groupBy("tin_value").agg(expr("min(npi) AS anchor"))
    )
    links_df = provider_tins_df.join(anchors_df, "tin_value")
    provider_nodes_df = materialize(
        links_df.groupBy("npi").agg(
            expr("min(anchor) AS home"), expr("count_if(npi = anchor) AS anchored_tins")
        )
    )
    components_df = connected_components(
        links_df.join(provider_nodes_df, "npi").selectExpr("anchor", "home").distinct()
    )
    members_df = provider_nodes_df.join(
        prepare_for_skew_join(components_df), expr("home = node"), "left"
    ).selectExpr("npi", "coalesce(root, home) AS network_id", "anchored_tins")
    networks_df = members_df.groupBy("network_id").agg(
        expr("count(*) AS network_providers"),
        expr("sum(anchored_tins) AS network_tins"),
    )
    return members_df.join(prepare_for_skew_join(networks_df), "network_id").selectExpr(
        "npi", "network_id", "network_providers", "network_tins"
    )


def narrow_network_selection(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Select a small set of TINs per state that covers every encounter code offered there, using greedy set cover."""
    inputs = Inputs(spark, input_dir)
    code_sets_df = (
        providers.with_state(Stages(inputs, rules).clean_rates, inputs.registry)
        .filter("state IS NOT NULL AND tin_value IS NOT NULL")
        .groupBy(expr("tin_value AS owner"), expr("state AS region"))
        .agg(expr("collect_set(billing_code) AS items"))
    )
    return greedy_cover(code_sets_df).toDF(
        "state", "pick", "tin_value", "new_codes", "covered_codes"
    )
