"""The market-wide pipeline for many plans at once. Every step is also keyed by plan, so more plans add no Spark jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from costloom.columns import CONTRACT_TERM_COLUMNS, VARIATION_COLUMNS
from costloom.concurrency import run_concurrently
from costloom.functions.rates import ACCEPTED, is_usable
from costloom.operators import (
    components,
    documents,
    generic,
    providers,
    quantiles,
    rates,
    spec,
)
from costloom.operators.joins import null_safe_join, prepare_for_skew_join
from costloom.plans.stages import COST_INPUTS, COSTING_COLUMNS
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize, scope
from costloom.sources.warehouse import Warehouse

_PLAN_KEY = ("file_name",)

# Costs are comparable across plans when they match on these columns.
_COMPARISON_KEY = (
    *VARIATION_COLUMNS,
    *CONTRACT_TERM_COLUMNS,
    "cost_type",
    "internal_code",
)


def plan_encounter_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Publish each plan's encounter costs from its nested rate file, along with the median across plans.

    A plan is identified by the ``file_name`` of its rate documents. Its rows match the market-wide report run on its
    rates alone, so plans never affect each other's costs. ``plans`` counts the plans with a comparable cost.
    ``unreadable_documents`` quarantines truncated payloads and type mismatches, and ``plan_row_counts`` has each plan's
    row counts for flat rates, clean rates and costs.
    """
    inputs = Inputs(spark, input_dir).require(
        "rate_documents", *set(COST_INPUTS) - {"negotiated_rates"}
    )
    warehouse = Warehouse(spark, output_dir).section(rules.name)
    with scope():
        parsed = materialize(documents.parse_payloads(inputs.rate_documents))
        flat = materialize(documents.flatten(parsed))
        costs = materialize(compute_costs_per_plan(flat, inputs, rules))
        row_counts = _count_rows_per_plan(
            parsed, rates.with_outcome(flat, inputs.spec, rules), costs
        )
        published, *_ = run_concurrently(
            spark,
            lambda: warehouse.publish(
                "plan_encounter_costs", _with_cross_plan_stats(costs)
            ),
            lambda: warehouse.publish(
                "unreadable_documents", documents.quarantine(parsed)
            ),
            lambda: warehouse.publish("plan_row_counts", row_counts),
        )
    return published


def compute_costs_per_plan(flat: DataFrame, inputs: Inputs, rules: Rules) -> DataFrame:
    """Build the market-wide cost report for each ``file_name`` in the ``flat`` rates."""
    clean_rates = rates.filter_required_codes(flat, inputs.spec).filter(
        is_usable(rules)
    )
    performed_services = providers.get_performed_services(
        inputs.specialty_map, rules.trim_map_billing_codes
    )
    matches = providers.match_specialties(
        clean_rates, inputs.registry, inputs.taxonomy, performed_services
    )
    matches = materialize(matches.select(*_PLAN_KEY, *COSTING_COLUMNS))
    costed_rates = components.drop_invalid_components(
        matches, materialize(components.split_codes(matches, _PLAN_KEY))
    )
    covered = materialize(
        spec.get_covered_lines_by_market(
            spec.classify_lines(inputs.spec), costed_rates, _PLAN_KEY
        )
    )

    group_costs = generic.group_costs(
        generic.code_stats(costed_rates, covered, within=_PLAN_KEY), covered, _PLAN_KEY
    )
    variation_costs = materialize(generic.variation_costs(group_costs, _PLAN_KEY))
    if rules.clamp_generic_costs:
        variation_costs = generic.clamp_costs(variation_costs, covered, _PLAN_KEY)
    complete = generic.filter_complete_variations(variation_costs, covered, _PLAN_KEY)
    itemized = generic.with_contributing_rows(
        complete, generic.sum_contributing_costs(inputs.contributing), _PLAN_KEY
    )
    return generic.build_report(itemized, covered, _PLAN_KEY)


def _with_cross_plan_stats(costs: DataFrame) -> DataFrame:
    medians = quantiles.summarize(
        costs.filter("med IS NOT NULL"), _COMPARISON_KEY, "med", {"plans_med": 0.5}
    )
    plan_counts = costs.groupBy(*_COMPARISON_KEY).agg(expr("count(*) AS plans"))
    stats = null_safe_join(
        plan_counts,
        medians.select(*_COMPARISON_KEY, "plans_med"),
        _COMPARISON_KEY,
        "left",
    )
    return null_safe_join(costs, prepare_for_skew_join(stats), _COMPARISON_KEY)


def _count_rows_per_plan(
    parsed: DataFrame, validated: DataFrame, costs: DataFrame
) -> DataFrame:
    """Count the flat rates, clean rates and costs per plan, including plans with no rows."""
    flags = (
        parsed.selectExpr(
            *_PLAN_KEY, "false AS flat_rates", "false AS clean_rates", "false AS costs"
        )
        .union(
            validated.selectExpr(*_PLAN_KEY, "true", f"outcome = '{ACCEPTED}'", "false")
        )
        .union(costs.selectExpr(*_PLAN_KEY, "false", "false", "true"))
    )
    return flags.groupBy(*_PLAN_KEY).agg(
        *(count_if(stage).alias(stage) for stage in flags.drop(*_PLAN_KEY).columns)
    )
