"""Jobs that compute encounter costs per provider."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import expiry
from costloom.plans.stages import Stages
from costloom.rules import BASE, REVISED, Rules
from costloom.sources.inputs import Inputs


def provider_code_stats(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute rate statistics (min, max, mean and median) per provider, group and billing code."""
    return Stages(Inputs(spark, input_dir), rules).provider_code_stats


def provider_group_costs(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Sum code costs per provider and group, keeping only groups where the provider has a rate for every code."""
    return Stages(Inputs(spark, input_dir), rules).provider_group_costs


def provider_variation_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE
) -> DataFrame:
    """Run the provider-level pipeline and publish each provider's cost for its billing side of each variation.

    Code and group costs are also published, so that a cost can be traced back to its rates.
    """
    output_tables = [
        "provider_code_stats",
        "provider_group_costs",
        "provider_variation_costs",
    ]
    return (
        Stages(Inputs(spark, input_dir), rules, output_dir, output_tables)
        .run()
        .provider_variation_costs
    )


def revised_provider_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the provider-level pipeline under the revised rules, which use each group's maximum price."""
    return provider_variation_costs(spark, input_dir, output_dir, rules=REVISED)


def encounter_price_expiry(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute, per provider and variation, the earliest rate expiration and the last date a complete group is valid.

    Null means no expiration. Rates whose expiration date is missing or not a valid yyyy-mm-dd are treated as never
    expiring, and ``has_undated`` flags the prices that depend on such a rate.
    """
    stages = Stages(Inputs(spark, input_dir), rules, carry=["expiration_date"])
    return expiry.compute_price_expiry(stages.costed_rates, stages.covered_spec)
