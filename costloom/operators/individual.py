"""Compute individual (per-provider) encounter costs.

All three rollup levels share a single shuffle of the rates, by provider, TIN and places of service. The fan-out
to specification lines happens after that shuffle, and provider names and addresses are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.columns import (
    GROUP_COST_COLUMNS,
    RATE,
    BILLING_SIDE_COLUMNS,
    CONTRACT_TERM_COLUMNS,
    VARIATION_COLUMNS,
    VARIATION_COST_COLUMNS,
)
from costloom.operators import quantiles, rollup
from costloom.operators.rates import join_spec_lines, explode_modifiers

KEY = (
    *VARIATION_COLUMNS,
    "internal_code",
    "npi",
    "tin_value",
    *BILLING_SIDE_COLUMNS,
    *CONTRACT_TERM_COLUMNS,
)

PRICE_LIST_KEY = ("npi", "tin_value", "service_codes")
SERVICE_KEY = (
    "npi",
    "billing_code",
    "modifier",
    "tin_value",
    "tin_type",
    "billing_code_type",
    "entity_type_code",
    *CONTRACT_TERM_COLUMNS,
)
_PROVIDER_GROUP_COLUMNS = (
    *VARIATION_COLUMNS,
    "internal_code",
    "encounter_group_code",
    "npi",
    "tin_value",
)
_CODE_COLUMNS = ("tin_type", "billing_code_type", "billing_code", "modifier")
GROUP_KEY = (
    *_PROVIDER_GROUP_COLUMNS,
    *BILLING_SIDE_COLUMNS,
    "weight",
    *CONTRACT_TERM_COLUMNS,
)


def compute_service_stats(rates: DataFrame, covered_spec: DataFrame) -> DataFrame:
    """Compute rate statistics per provider for each service in the specification."""
    covered_rates = explode_modifiers(rates).join(
        covered_spec, ["billing_code", "modifier"], "left_semi"
    )
    return quantiles.summarize(
        covered_rates,
        SERVICE_KEY,
        RATE,
        {"med": 0.5},
        partition_by=PRICE_LIST_KEY,
        source=rates,
    )


def code_stats(
    service_stats: DataFrame, covered_spec: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join the output of :func:`compute_service_stats` to specification lines, passing through ``carry`` columns."""
    return join_spec_lines(service_stats, covered_spec).selectExpr(
        *_PROVIDER_GROUP_COLUMNS,
        *_CODE_COLUMNS,
        *BILLING_SIDE_COLUMNS,
        "priority",
        "weight",
        *CONTRACT_TERM_COLUMNS,
        *GROUP_COST_COLUMNS,
        *carry,
    )


def group_costs(code_costs: DataFrame, covered_spec: DataFrame) -> DataFrame:
    """Sum each provider's code costs by group, keeping only groups that fully price a billing block."""
    group_totals = rollup.sum_group_costs(code_costs, GROUP_KEY)
    complete_groups = group_totals.join(
        rollup.get_billing_blocks(covered_spec), rollup.BLOCK_JOIN_KEY, "left_semi"
    )
    return complete_groups.selectExpr(*GROUP_KEY, *GROUP_COST_COLUMNS)


def variation_costs(groups: DataFrame, use_max: bool = False) -> DataFrame:
    """Compute each provider's cost per variation. If ``use_max`` is set, use only each group's maximum price."""
    costs = groups.selectExpr(
        *KEY,
        "weight",
        *(f"{'max' if use_max else cost} AS {cost}" for cost in GROUP_COST_COLUMNS),
    )
    # Sorting is fastest with the most selective column first.
    keys = ("npi", *(column for column in KEY if column != "npi"))
    return rollup.aggregate_alternative_groups(costs, keys).selectExpr(
        *KEY, *VARIATION_COST_COLUMNS
    )
