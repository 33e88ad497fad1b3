"""Data quality checks for the manually maintained tables, and their coverage gaps against provider rates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.columns import VARIATION_COLUMNS
from costloom.operators import associations, generic
from costloom.operators.providers import get_performed_services, build_specialty_lists
from costloom.operators.rates import join_spec_lines, explode_modifiers
from costloom.plans.stages import Stages
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse


def _varies_expr(*columns: str, within: str = "encounter_variation_code") -> str:
    """Build a SQL predicate for whether ``columns`` vary within a ``within`` partition. Null counts as a value."""
    value = f"struct({', '.join(columns)})"
    window = f"OVER (PARTITION BY {within})"
    return f"min({value}) {window} != max({value}) {window}"


_GROUP_KEY = "encounter_variation_code, encounter_group_code"

# Maps each problem to a SQL predicate on a deduplicated spec line, where ``copies`` is its occurrence count.
_CONFLICT_CHECKS = {
    "repeated_row": "copies > 1",
    "mixed_weight": f"encounter_group_code IS NOT NULL AND {_varies_expr('weight', within=_GROUP_KEY)}",
    "mixed_priority": f"encounter_group_code IS NOT NULL AND {_varies_expr('priority', within=_GROUP_KEY)}",
    "several_names": _varies_expr(*VARIATION_COLUMNS),
    "several_internal_codes": _varies_expr("internal_service_code"),
    "several_bounds": _varies_expr("min_cost", "max_cost"),
    "inverted_bounds": "min_cost > min(max_cost) OVER (PARTITION BY encounter_variation_code)",
    "missing_value": "encounter_group_code IS NULL OR billing_code IS NULL OR modifier IS NULL",
    "unknown_format": "(submission_format IN ('Professional', 'Facility')) IS NOT TRUE",
}


def spec_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per variation, the specification errors that silently drop, duplicate or distort costs."""
    spec = Inputs(spark, input_dir).spec
    distinct_lines = spec.groupBy(*spec.columns).agg(F.expr("count(*) AS copies"))
    flagged_lines = distinct_lines.selectExpr(
        "encounter_variation_code",
        "copies",
        *(f"{expr} AS {check}" for check, expr in _CONFLICT_CHECKS.items()),
    )
    variation_flags = flagged_lines.groupBy("encounter_variation_code").agg(
        F.expr("sum(copies) AS spec_rows"),
        *(F.expr(f"bool_or({check}) AS {check}") for check in _CONFLICT_CHECKS),
    )
    return (
        variation_flags.unpivot(
            ["encounter_variation_code", "spec_rows"],
            list(_CONFLICT_CHECKS),
            "problem",
            "found",
        )
        .filter("found")
        .selectExpr("encounter_variation_code", "problem", "spec_rows")
    )


def specialty_map_gaps(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """List required billing codes that have no valid specialty mapping, and count the clean rates dropped.

    The ``reason`` column says what to fix: the code is absent (``not_in_map``), appears only with extra whitespace
    or different casing (``misspelled_code``), or maps only to specialties not in the taxonomy (``unknown_specialty``).
    """
    inputs = Inputs(spark, input_dir)
    mappings = get_performed_services(
        inputs.specialty_map, rules.trim_map_billing_codes
    ).join(inputs.taxonomy, F.expr("specialty = code"), "left")
    spec_codes = inputs.spec.selectExpr("billing_code AS needed").dropna().distinct()
    join_expr = " = ".join(
        rf"upper(regexp_replace({column}, r'\s', ''))"
        for column in ("needed", "billing_code")
    )
    reason = """
        CASE WHEN count(billing_code) = 0 THEN 'not_in_map'
        WHEN NOT bool_or(billing_code = needed) THEN 'misspelled_code'
        WHEN NOT bool_or(billing_code = needed AND code IS NOT NULL) THEN 'unknown_specialty' END
    """
    classified = (
        spec_codes.join(mappings, F.expr(join_expr), "left")
        .groupBy("needed")
        .agg(F.expr(f"{reason} AS reason"))
    )
    gaps = materialize(
        classified.filter("reason IS NOT NULL").withColumnRenamed(
            "needed", "billing_code"
        )
    )
    dropped_counts = (
        Stages(inputs, rules)
        .clean_rates.join(gaps, "billing_code", "left_semi")
        .groupBy("billing_code")
        .agg(
            F.expr("count(*) AS rate_rows"), F.expr("count(DISTINCT npi) AS providers")
        )
    )
    return gaps.join(dropped_counts, "billing_code", "left").fillna(0)


def mine_specialty_services(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    min_tins: int = 3,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find high-lift specialty-service pairs, and propose those missing from the specialty map.

    A pair needs clean rates from at least ``min_tins`` TINs, and the specialty's providers must price the code
    ``min_lift`` times as often as providers overall. Pairs that are not ``mapped`` are published as
    ``specialty_map_proposals``, whose first three columns match the map's schema. The map itself is not modified.
    """
    inputs = Inputs(spark, input_dir)
    clean_rates = Stages(inputs, rules).clean_rates
    specialties = build_specialty_lists(inputs.registry, inputs.taxonomy)
    pairs = associations.find_specialty_associations(
        clean_rates, specialties, min_tins, min_lift
    )
    mappings = get_performed_services(
        inputs.specialty_map, rules.trim_map_billing_codes
    )
    warehouse = Warehouse(spark, output_dir).section(rules.name)
    specialty_services = warehouse.publish(
        "specialty_services", associations.with_mapped_flag(pairs, mappings)
    )
    warehouse.publish(
        "specialty_map_proposals",
        associations.propose_mappings(specialty_services, inputs.taxonomy),
    )
    return specialty_services


def specialty_proposal_gains(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    min_tins: int = 3,
    min_lift: float = 2.0,
) -> DataFrame:
    """Count the dropped rates and providers that each proposed specialty mapping would recover.

    The proposals are the same as in :func:`mine_specialty_services`. A high-lift proposal may recover nothing if its
    providers already perform the service under another of their specialties. Review the proposals with the most
    ``exclusive_rates`` first, since no other proposal recovers those rates.
    """
    inputs = Inputs(spark, input_dir)
    clean_rates = Stages(inputs, rules).clean_rates
    specialties = materialize(
        build_specialty_lists(inputs.registry, inputs.taxonomy).select(
            "npi", "nucc_list"
        )
    )
    mappings = get_performed_services(
        inputs.specialty_map, rules.trim_map_billing_codes
    )
    pairs = associations.with_mapped_flag(
        associations.find_specialty_associations(
            clean_rates, specialties, min_tins, min_lift
        ),
        mappings,
    )
    return associations.compute_mapping_gains(
        materialize(pairs), clean_rates, specialties, mappings
    )


def variation_attrition(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Count each variation's groups at every stage, to explain why it is missing from the market-wide costs.

    ``lost_at`` is the first stage with no rows for the variation, or null if the variation is reported.
    """
    stages = Stages(Inputs(spark, input_dir), rules)
    code_costs = materialize(stages.generic_code_stats)
    group_costs = materialize(generic.group_costs(code_costs, stages.covered_spec))
    dfs_by_metric = {
        "specified_groups": stages.inputs.spec,
        "covered_groups": stages.covered_spec,
        "rated_groups": code_costs,
        "priced_groups": group_costs,
    }
    tagged_dfs = (
        df.selectExpr(
            "encounter_variation_code", "encounter_group_code", f"'{metric}' AS counted"
        ).distinct()
        for metric, df in dfs_by_metric.items()
    )
    group_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .dropna(subset="encounter_variation_code")
        .groupBy("encounter_variation_code")
        .agg(
            *(
                F.expr(f"count_if(counted = '{metric}') AS {metric}")
                for metric in dfs_by_metric
            )
        )
    )
    complete_variations = generic.filter_complete_variations(
        generic.variation_costs(group_costs), stages.covered_spec
    )
    reported_variations = complete_variations.selectExpr(
        "encounter_variation_code", "true AS reported"
    ).distinct()
    lost_at = """
        CASE WHEN covered_groups = 0 THEN 'covered_spec' WHEN rated_groups = 0 THEN 'generic_code_stats'
        WHEN priced_groups = 0 THEN 'generic_group_costs' WHEN reported IS NULL THEN 'complete_generic_variations' END
    """
    attrition = group_counts.join(
        reported_variations, "encounter_variation_code", "left"
    )
    return attrition.selectExpr(*group_counts.columns, f"{lost_at} AS lost_at")


def provider_group_gaps(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """List the missing codes that exclude a partially priced group from a provider's costs."""
    stages = Stages(Inputs(spark, input_dir), rules)
    price_list_keys = ("npi", "tin_value", "service_codes", "entity_type_code")
    group_keys = [
        "encounter_variation_code",
        "encounter_group_code",
        "entity_type",
        "aggregation_type",
    ]
    # Both collected sets are bounded by the number of lines in one specification group.
    code_set_expr = "collect_set(struct(billing_code, modifier))"
    required_codes = stages.covered_spec.groupBy(*group_keys).agg(
        F.expr(f"{code_set_expr} AS needs")
    )
    services = explode_modifiers(stages.costed_rates).selectExpr(
        *price_list_keys, "billing_code", "modifier"
    )
    priced_codes = (
        join_spec_lines(
            services.distinct().repartition(*price_list_keys), stages.covered_spec
        )
        .groupBy(*price_list_keys, *group_keys)
        .agg(F.expr(f"{code_set_expr} AS has"))
    )
    return priced_codes.join(required_codes, group_keys).selectExpr(
        "npi",
        "tin_value",
        "service_codes",
        "encounter_variation_code",
        "encounter_group_code",
        "entity_type_code",
        "aggregation_type",
        "inline(array_except(needs, has))",
        "size(needs) AS needed",
        "size(has) AS priced",
    )
