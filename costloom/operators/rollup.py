"""Roll up costs from billing codes to groups to variations, at either market or provider level.

Codes in a group are billed together, so their costs are summed. Groups in a variation are
alternatives, so their costs are averaged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.columns import (
    GROUP_COST_COLUMNS,
    VARIATION_COLUMNS,
    VARIATION_CODE_COLUMNS,
)
from costloom.functions.providers import ENTITY_TYPE
from costloom.operators.ordered import get_row_at_quantile
from costloom.operators.quantiles import quantile_row_expr

# A group of priced codes is complete if it matches a specification block on this join key.
BLOCK_JOIN_KEY = [
    *VARIATION_CODE_COLUMNS,
    "encounter_group_code",
    "entity_type",
    "aggregation_type",
    "line_count",
]

_VARIATION_AGGREGATES = {
    "highest": "max(max)",
    "lowest": "min(min)",
    "highest_avg": "max(avg)",
    "lowest_avg": "min(avg)",
    "mean_avg": "avg(avg)",
    "weighted_sum": "sum(avg * weight)",
    "total_weight": "sum(weight)",
}


def sum_group_costs(code_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum billing code costs by ``keys`` and add the columns needed to join on ``BLOCK_JOIN_KEY``."""
    return code_stats.groupBy(*keys).agg(
        *(expr(f"sum({column}) AS {column}") for column in GROUP_COST_COLUMNS),
        expr("count(*) AS line_count"),
        expr(f"{ENTITY_TYPE} AS entity_type"),
    )


def get_billing_blocks(
    covered_spec: DataFrame, *extra_keys: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``BLOCK_JOIN_KEY`` columns for each block, a set of lines that one side bills together."""
    keys = (
        *VARIATION_COLUMNS,
        "encounter_group_code",
        "submission_format",
        "entity_type",
        "aggregation_type",
    )
    line_counts = covered_spec.groupBy(*within, *keys, *extra_keys).agg(
        expr("count(*) AS line_count")
    )
    return line_counts.selectExpr(*within, *BLOCK_JOIN_KEY)


def aggregate_alternative_groups(
    group_costs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each variation's max, mean, weighted mean, median and min cost across its groups.

    The specification allows only a few groups per variation. Sorting for the median also makes the summation order
    deterministic, so identical group costs give bit-identical variation costs and later steps can detect duplicates.
    """
    return get_row_at_quantile(
        group_costs, keys, ["med", "avg", "weight"], 0.5, _VARIATION_AGGREGATES
    ).selectExpr(
        *keys,
        "highest AS max",
        "greatest(lowest_avg, least(highest_avg, mean_avg)) AS avg",
        "try_divide(weighted_sum, total_weight) AS w_avg",
        f"{quantile_row_expr('med')} AS med",
        "lowest AS min",
    )
