"""Sensitivity analysis of market costs: their reliability and the influence of each billing organization."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import sensitivity
from costloom.plans.stages import Stages
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs


def generic_cost_sensitivity(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the provider count and leave-one-TIN-out range of each market-wide average.

    ``avg_low`` and ``avg_high`` are the minimum and maximum average when one TIN's rates are excluded at a time.
    ``top_tin`` has the largest effect; ties go to the first TIN in sort order, nulls last. Where a TIN is the
    ``sole_source`` of a code's rates, that code keeps its cost, so the range understates the uncertainty.
    """
    return sensitivity.summarize_by_cost(
        _load_evidence(Inputs(spark, input_dir), rules)
    )


def tin_cost_influence(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    least_share: float = 0.05
) -> DataFrame:
    """Count the market-wide averages that each TIN's rates raise or lower by more than ``least_share``.

    ``mean_factor`` is the mean ratio of those averages to their values without the TIN. When market costs look
    wrong, check the contracts of the most influential TINs first.
    """
    return sensitivity.summarize_by_tin(
        _load_evidence(Inputs(spark, input_dir), rules), least_share
    )


def generic_cost_standard_errors(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE, most_error: float = 0.3
) -> DataFrame:
    """Compute the standard error of each market-wide average, and flag those too uncertain to publish.

    The error is estimated by leaving out one TIN at a time, so all providers on one contract count as a single
    observation. ``reliability`` is unreliable if the relative standard error exceeds ``most_error``, and unknown if
    one TIN is the ``sole_source`` of a code's rates.
    """
    return sensitivity.compute_standard_errors(
        _load_evidence(Inputs(spark, input_dir), rules), most_error
    )


def _load_evidence(inputs: Inputs, rules: Rules) -> sensitivity.CostLineage:
    stages = Stages(inputs, rules)
    return sensitivity.build_cost_lineage(stages.costed_rates, stages.covered_spec)
