"""Jobs that compute market-wide encounter costs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import generic, spec
from costloom.plans.stages import COST_INPUTS, Stages
from costloom.rules import BASE, REVISED, Rules
from costloom.sources.inputs import Inputs

log = logging.getLogger(__name__)


def generic_code_stats(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute market rate statistics (min, max, mean, median and count) per group and billing code."""
    return Stages(Inputs(spark, input_dir), rules).generic_code_stats


def generic_group_costs(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Sum market code costs per group. Partially priced groups are excluded, as they would understate the cost."""
    return Stages(Inputs(spark, input_dir), rules).generic_group_costs


def generic_variation_costs(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Aggregate group costs into a market cost for each billing side of a variation."""
    return Stages(Inputs(spark, input_dir), rules).generic_variation_costs


def approx_generic_variation_costs(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    median_error: float = 0.005
) -> DataFrame:
    """Compute market variation costs with approximate medians, to avoid sorting very large rate files.

    Medians have a relative error of at most ``median_error``; all other costs are exact.
    """
    stages = Stages(Inputs(spark, input_dir), rules)
    code_stats = generic.code_stats(
        stages.costed_rates, stages.covered_spec, median_error
    )
    return generic.variation_costs(generic.group_costs(code_stats, stages.covered_spec))


def clamped_generic_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = REVISED
) -> DataFrame:
    """Publish market costs clamped to the bounds specified for each variation.

    If a variation's lines specify different bounds, the tightest apply. Those variations are
    published as ``bound_conflicts`` for the specification's maintainers to resolve.
    """
    stages = Stages(Inputs(spark, input_dir), rules, output_dir)
    stages.warehouse.publish(
        "bound_conflicts", spec.get_cost_bounds(stages.covered_spec).filter("disagree")
    )
    conflicts = stages.warehouse.current("bound_conflicts")
    if conflicts.rows:
        log.warning(
            "%s variations have conflicting cost bounds; see %s",
            conflicts.rows,
            conflicts.path,
        )
    clamped = generic.clamp_costs(stages.generic_variation_costs, stages.covered_spec)
    return stages.warehouse.publish("bounded_generic_costs", clamped)


def complete_generic_variations(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Select the market costs that cover a complete encounter, either globally or with every billing side priced."""
    return Stages(Inputs(spark, input_dir), rules).complete_generic_variations


def contributing_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum contributing costs, such as drugs and supplies, per variation."""
    return Stages(Inputs(spark, input_dir)).contributing_rollup


def generic_cost_listing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE
) -> DataFrame:
    """Publish itemized market costs, sorted by encounter."""
    inputs = Inputs(spark, input_dir).require(*COST_INPUTS)
    return Stages(
        inputs, rules, output_dir, publish=["generic_cost_listing"]
    ).generic_cost_listing


def generic_cost_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE
) -> DataFrame:
    """Run the market-wide pipeline and publish each variation's total cost, billed by component or globally.

    Code, group and variation costs are also published, so that a total can be traced back to its rates.
    """
    inputs = Inputs(spark, input_dir).require(*COST_INPUTS)
    output_tables = [
        "generic_code_stats",
        "generic_group_costs",
        "generic_variation_costs",
        "generic_cost_report",
    ]
    return Stages(inputs, rules, output_dir, output_tables).generic_cost_report


def revised_generic_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the market-wide pipeline under the revised rules, and publish the bounded costs and their listing."""
    inputs = Inputs(spark, input_dir).require(*COST_INPUTS)
    output_tables = ["bounded_generic_costs", "generic_cost_listing"]
    return Stages(inputs, REVISED, output_dir, output_tables).generic_cost_listing
