"""Data quality reports on rates dropped because of missing or mismatched provider registry data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import FACILITY, PROFESSIONAL
from costloom.functions.providers import TAXONOMY_CODES
from costloom.operators import providers
from costloom.operators.joins import prepare_for_skew_join
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs


def unmatched_providers(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """List providers whose valid rates are dropped for missing registry data, with the reason and affected counts."""
    inputs = Inputs(spark, input_dir)
    specialty_counts = (
        providers.explode_specialties(
            inputs.registry, inputs.taxonomy, ["entity_type_code"], how="left"
        )
        .groupBy("npi", "entity_type_code")
        .agg(expr("count(code) AS specialties"))
    )
    reason_expr = f"""
        CASE WHEN specialties IS NULL THEN 'not_registered'
        WHEN (entity_type_code IN ('{PROFESSIONAL}', '{FACILITY}')) IS NOT TRUE THEN 'no_entity_type'
        WHEN specialties = 0 THEN 'no_specialty' END
    """
    rate_counts = (
        _count_valid_rates(inputs, rules)
        .join(specialty_counts, "npi", "left")
        .selectExpr("*", f"{reason_expr} AS reason")
    )
    unmatched_counts = rate_counts.filter("reason IS NOT NULL")
    return unmatched_counts.groupBy("npi", "reason").agg(
        expr("sum(count) AS rate_rows"),
        expr("count(DISTINCT billing_code) AS codes"),
        expr("count(DISTINCT tin_value) AS tins"),
    )


def off_specialty_rate_share(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the fraction of each TIN's rates that are for services outside the provider's specialties.

    Only billing codes present in the specialty map are included.
    """
    inputs = Inputs(spark, input_dir)
    performed_services = providers.get_performed_services(
        inputs.specialty_map, trim_billing_codes=True
    )
    specialties_by_code = performed_services.groupBy("billing_code").agg(
        expr("collect_set(specialty) AS performers")
    )
    rate_counts = providers.with_registry(
        _count_valid_rates(inputs, rules),
        inputs.registry,
        f"{TAXONOMY_CODES} AS specialties",
    )
    return (
        rate_counts.join(prepare_for_skew_join(specialties_by_code), "billing_code")
        .groupBy("tin_value")
        .agg(
            expr("count(DISTINCT npi) AS providers"),
            expr("sum(count) AS rate_rows"),
            expr(
                "sum(if(arrays_overlap(specialties, performers), 0, count)) AS off_specialty_rows"
            ),
        )
        .selectExpr("*", "off_specialty_rows / rate_rows AS share")
    )


def _count_valid_rates(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the ``count`` of valid rates per provider, TIN and billing code."""
    return (
        inputs.usable_rates(rules)
        .filter("npi IS NOT NULL")
        .groupBy("npi", "tin_value", "billing_code")
        .count()
    )
