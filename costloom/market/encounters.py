"""Total encounter costs compared across locations, providers, billing methods, rules and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import FACILITY, GLOBAL, PROFESSIONAL, VARIATION_COLUMNS
from costloom.concurrency import run_concurrently
from costloom.operators import changes, generic, quantiles
from costloom.operators.joins import null_safe_join
from costloom.operators.ordered import top_n_per_group
from costloom.plans.stages import Stages
from costloom.plans.updated_stages import UpdatedStages
from costloom.rules import BASE, REVISED, Rules
from costloom.sources.inputs import Inputs


def cheapest_providers_by_city(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE, top: int = 5
) -> DataFrame:
    """Return each city's ``top`` cheapest professionals and facilities per variation, with the city's median price."""
    group_cols = ["encounter_variation_code", "side", "state", "city"]
    prices_df = Stages(Inputs(spark, input_dir), rules).provider_encounter_prices
    city_prices_df = prices_df.filter("state IS NOT NULL AND city IS NOT NULL")
    return (
        top_n_per_group(city_prices_df, group_cols, ["price", "npi"], top)
        .join(
            quantiles.summarize(
                city_prices_df, group_cols, "price", {"market_median": 0.5}
            ),
            group_cols,
        )
        .selectExpr(
            *group_cols,
            "rank AS price_rank",
            "npi",
            "price",
            "count AS market_providers",
            "market_median",
        )
    )


def regional_encounter_costs(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the range and quartiles of provider prices per variation at the city, state and market levels."""
    group_cols = ("encounter_variation_code", "side", "level", "state", "city")
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    levels_expr = """
        stack(3,
            'market', true, string(NULL), string(NULL),
            'state', state IS NOT NULL, state, NULL,
            'city', state IS NOT NULL AND city IS NOT NULL, state, city
        ) AS (level, located, state, city)
    """
    prices_df = Stages(Inputs(spark, input_dir), rules).provider_encounter_prices
    per_level_df = prices_df.selectExpr(
        "encounter_variation_code", "side", "price", levels_expr
    ).filter("located")
    return quantiles.summarize(per_level_df, group_cols, "price", quartiles).selectExpr(
        *group_cols, "count AS providers", "min AS lowest", *quartiles, "max AS highest"
    )


def provider_price_index(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute a price index per provider and TIN across all variations it prices; 1 is the market level."""
    stages = Stages(Inputs(spark, input_dir), rules)
    market_df = stages.generic_variation_costs.selectExpr(
        *generic.KEY, "med AS market_med"
    )
    pairs_df = null_safe_join(stages.own_variation_costs, market_df, generic.KEY)
    return pairs_df.groupBy("npi", "tin_value").agg(
        expr("count(*) AS pairs"),
        expr("exp(avg(ln(med / market_med))) AS price_index"),
        expr("min(med / market_med) AS lowest_ratio"),
        expr("max(med / market_med) AS highest_ratio"),
    )


def global_versus_combo(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compare each variation's global market cost with its separately billed professional and facility costs.

    A ratio below 1 means global billing is cheaper.
    """
    join_keys = (*VARIATION_COLUMNS, "service_codes")
    costs_df = Stages(Inputs(spark, input_dir), rules).generic_variation_costs
    global_costs_df = costs_df.filter(f"aggregation_type = {GLOBAL}")
    comparison_df = global_costs_df.selectExpr(
        *join_keys, "entity_type_code", "med AS global_med"
    )
    for side, entity_type in (("professional", PROFESSIONAL), ("facility", FACILITY)):
        component_df = costs_df.filter(
            f"aggregation_type != {GLOBAL} AND entity_type_code = '{entity_type}'"
        )
        comparison_df = null_safe_join(
            comparison_df,
            component_df.selectExpr(*join_keys, f"med AS {side}"),
            join_keys,
        )
    return comparison_df.selectExpr(
        "* EXCEPT (professional, facility)",
        "professional + facility AS combo_med",
        "global_med / (professional + facility) AS ratio",
    )


def rule_revision_impact(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    new_rules: Rules = REVISED,
) -> DataFrame:
    """Preview which market costs would be added, removed or changed by adopting ``new_rules``."""
    inputs = Inputs(spark, input_dir)
    return _compare_costs(Stages(inputs, rules), Stages(inputs, new_rules))


def generic_cost_drift(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Return the market costs that were added, removed or changed by the published rate updates."""
    before = Stages(Inputs(spark, input_dir), rules)
    return _compare_costs(before, UpdatedStages(before))


def _compare_costs(before: Stages, after: Stages) -> DataFrame:
    old_df, new_df = run_concurrently(
        before.inputs.spark,
        lambda: before.bounded_generic_costs,
        lambda: after.bounded_generic_costs,
    )
    return changes.compare_costs(
        old_df, new_df, generic.KEY, ["avg", "med"]
    ).selectExpr(
        *generic.KEY, "old_avg", "old_med", "avg AS new_avg", "med AS new_med", "change"
    )
