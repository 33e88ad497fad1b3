"""Compute generic (market-wide) encounter costs.

To process several markets at once, such as a payer's plans, pass the columns that identify a market as ``within``.
The rates and the covered specification must then include those columns, and they come first in every result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from costloom.columns import (
    GLOBAL,
    GROUP_COST_COLUMNS,
    NO_BILLING_SIDE,
    RATE,
    BILLING_SIDE_COLUMNS,
    CONTRACT_TERM_COLUMNS,
    VARIATION_COLUMNS,
    VARIATION_CODE_COLUMNS,
    VARIATION_COST_COLUMNS,
)
from costloom.operators import quantiles, rollup, spec
from costloom.operators.rates import join_spec_lines, explode_modifiers

KEY = (*VARIATION_COLUMNS, *BILLING_SIDE_COLUMNS, *CONTRACT_TERM_COLUMNS)
COLUMNS = (
    *VARIATION_COLUMNS,
    *BILLING_SIDE_COLUMNS,
    *VARIATION_COST_COLUMNS,
    *CONTRACT_TERM_COLUMNS,
)

# Partitioning by these columns co-locates the rows for every rollup level.
_PARTITION_COLUMNS = ("encounter_variation_code", "service_codes")

SERVICE_KEY = (
    "billing_code",
    "modifier",
    "billing_code_type",
    "name",
    "entity_type_code",
    *CONTRACT_TERM_COLUMNS,
)
_GROUP_COLUMNS = (
    *VARIATION_COLUMNS,
    "encounter_group_code",
    *BILLING_SIDE_COLUMNS,
    "priority",
    "weight",
)
GROUP_KEY = (*_GROUP_COLUMNS, *CONTRACT_TERM_COLUMNS)
_CODE_KEY = (
    *VARIATION_COLUMNS,
    "encounter_group_code",
    "billing_code_type",
    "billing_code",
    "modifier",
    "name",
    *BILLING_SIDE_COLUMNS,
    "priority",
    "weight",
    *CONTRACT_TERM_COLUMNS,
)


def code_stats(
    rates: DataFrame,
    covered_spec: DataFrame,
    median_error: float = 0.0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute market-wide rate statistics for each specification line.

    A service has the same rates in every encounter that uses it, so rates are aggregated once per
    service and only the aggregates are joined to the specification lines.

    Args:
        rates: Rates that passed component validation.
        covered_spec: The covered specification.
        median_error: Maximum relative error of the median value; 0 for exact medians.
    """
    covered_rates = explode_modifiers(rates).join(
        covered_spec, [*within, "billing_code", "modifier"], "left_semi"
    )
    service_key = (*within, *SERVICE_KEY)
    if median_error:
        service_stats = quantiles.summarize_approx(
            covered_rates, service_key, RATE, {"med": 0.5}, median_error
        )
    else:
        partition_columns = (
            *within,
            "billing_code",
            "entity_type_code",
            "service_codes",
        )
        service_stats = quantiles.summarize(
            covered_rates,
            service_key,
            RATE,
            {"med": 0.5},
            partition_columns,
            source=rates,
        )
    # Lines that differ only in internal code collapse into one row, whose record count includes the rates once per line.
    grouped_lines = (
        join_spec_lines(service_stats, covered_spec, within)
        .repartition(*within, *_PARTITION_COLUMNS)
        .groupBy(*within, *_CODE_KEY)
    )
    return grouped_lines.agg(
        *(expr(f"max({cost}) AS {cost}") for cost in GROUP_COST_COLUMNS),
        expr("sum(count) AS record_cnt"),
    )


def group_costs(
    code_costs: DataFrame, covered_spec: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Sum code costs by group, returning each group once per billing block that it fully prices."""
    # Sort first so that the floating-point sums are deterministic: equal code costs give bit-identical totals.
    sorted_costs = code_costs.repartition(
        *within, *_PARTITION_COLUMNS
    ).sortWithinPartitions(*GROUP_COST_COLUMNS)
    group_totals = rollup.sum_group_costs(sorted_costs, (*within, *GROUP_KEY))
    blocks = rollup.get_billing_blocks(
        covered_spec, "internal_service_code", within=within
    )
    return group_totals.join(blocks, blocks.columns).selectExpr(
        *within, *_GROUP_COLUMNS, *GROUP_COST_COLUMNS, *CONTRACT_TERM_COLUMNS
    )


def variation_costs(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate group costs into a cost for each billing side of each variation."""
    return rollup.aggregate_alternative_groups(groups, (*within, *KEY)).selectExpr(
        *within, *COLUMNS
    )


def clamp_costs(
    costs: DataFrame, covered_spec: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Clamp each cost to its variation's bounds, applying the cap and then the floor. Null costs stay null."""
    costs_with_bounds = costs.join(
        spec.get_cost_bounds(covered_spec, within),
        [*within, *VARIATION_CODE_COLUMNS],
        "left",
    )
    return costs_with_bounds.selectExpr(
        *within,
        *VARIATION_COLUMNS,
        *BILLING_SIDE_COLUMNS,
        *(
            f"if({cost} IS NULL, NULL, greatest(least({cost}, cost_cap), cost_floor)) AS {cost}"
            for cost in VARIATION_COST_COLUMNS
        ),
        *CONTRACT_TERM_COLUMNS,
    )


def filter_complete_variations(
    costs: DataFrame, covered_spec: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep global costs, and per-side costs at places of service where every required billing side is priced."""
    variation_key = [*within, "encounter_variation_code"]
    complete_places = (
        costs.filter(f"aggregation_type != {GLOBAL}")
        .groupBy(*variation_key, "service_codes")
        .agg(expr("size(collect_set(entity_type_code)) AS side_count"))
        .join(
            spec.count_sides(covered_spec, within),
            [*variation_key, "side_count"],
            "left_semi",
        )
        .selectExpr(*variation_key, "explode(service_codes) AS place")
        .groupBy(*variation_key)
        .agg(expr("collect_set(place) AS complete_places"))
    )
    return (
        costs.join(complete_places, variation_key, "left")
        .filter(
            f"aggregation_type = {GLOBAL} OR arrays_overlap(service_codes, complete_places)"
        )
        .selectExpr(*within, *COLUMNS)
    )


def sum_contributing_costs(contributing: DataFrame) -> DataFrame:
    """Sum the contributing costs for each variation."""
    cost_columns = ("min", "max", "average", "median")
    return contributing.groupBy(*VARIATION_COLUMNS).agg(
        *(expr(f"sum({cost}) AS {cost}") for cost in cost_columns)
    )


def with_contributing_rows(
    costs: DataFrame, contributing: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Append each variation's contributing total as a third billing side, for each of its sets of contract terms."""
    contract_terms = costs.selectExpr(
        *within, "encounter_variation_code", *CONTRACT_TERM_COLUMNS
    )
    contributing_rows = contributing.join(
        contract_terms, "encounter_variation_code"
    ).selectExpr(
        *within,
        *VARIATION_COLUMNS,
        f"'{NO_BILLING_SIDE}' AS entity_type_code",
        f"{NO_BILLING_SIDE} AS aggregation_type",
        "max",
        "average AS avg",
        "average AS w_avg",
        "median AS med",
        "min",
        *CONTRACT_TERM_COLUMNS,
    )
    return (
        costs.unionByName(contributing_rows)
        .repartition(*within, *_PARTITION_COLUMNS)
        .distinct()
    )


def sort_listing(listing: DataFrame) -> DataFrame:
    """Sort by place of service, variation and billing side, with nulls last."""
    # Spark sorts null array elements first, so prefix each element with a null flag.
    places_sort_key = expr(
        "transform(service_codes, place -> struct(place IS NULL, place))"
    )
    return listing.orderBy(
        *map(
            asc_nulls_last,
            (places_sort_key, "encounter_variation_code", *BILLING_SIDE_COLUMNS),
        )
    )


def build_report(
    listing: DataFrame, covered_spec: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Sum each variation's billing sides by cost type (combo or global), repeating the totals per internal code."""
    cost_type = expr(f"if(aggregation_type = {GLOBAL}, 'global', 'combo') AS cost_type")
    totals = listing.groupBy(
        *within, *VARIATION_COLUMNS, *CONTRACT_TERM_COLUMNS, cost_type
    ).agg(*(expr(f"sum({cost}) AS {cost}") for cost in VARIATION_COST_COLUMNS))
    # Consumers expect the last five characters of '000' + code, which is not the same as left-padding to five.
    internal_codes = covered_spec.selectExpr(
        *within,
        *VARIATION_CODE_COLUMNS,
        "right(concat_ws('', '000', internal_service_code), 5) AS internal_code",
    )
    return totals.join(
        internal_codes.distinct(), [*within, *VARIATION_CODE_COLUMNS]
    ).selectExpr(
        *within,
        *VARIATION_COLUMNS,
        *VARIATION_COST_COLUMNS,
        *CONTRACT_TERM_COLUMNS,
        "cost_type",
        "internal_code",
    )
