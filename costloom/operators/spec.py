"""Classify encounter specification lines and check which of them are covered by rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.columns import (
    FACILITY,
    GLOBAL,
    NO_BILLING_SIDE,
    PROFESSIONAL,
    VARIATION_CODE_COLUMNS,
)


def classify_lines(spec: DataFrame) -> DataFrame:
    """Add ``entity_type`` (the billing side) and ``aggregation_type``, which also marks global lines.

    A line without a modifier requires a global rate if its code appears with a component modifier (TC or 26)
    elsewhere in the specification.
    """
    split_codes = (
        spec.filter("modifier IN ('TC', '26')")
        .selectExpr("billing_code", "true AS split")
        .distinct()
    )
    side_expr = f"""
        CASE submission_format WHEN 'Professional' THEN {PROFESSIONAL} WHEN 'Facility' THEN {FACILITY}
        ELSE {NO_BILLING_SIDE} END
    """
    return spec.join(split_codes, "billing_code", "left").selectExpr(
        *spec.columns,
        f"{side_expr} AS entity_type",
        f"if(split AND modifier = '', {GLOBAL}, {side_expr}) AS aggregation_type",
    )


def compute_coverage(mapping: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per distinct line and code type with rates. Unmatched lines appear once, with nulls."""
    priced_codes = rates.selectExpr(
        "billing_code AS matched_code", "billing_code_type"
    ).distinct()
    return mapping.distinct().join(
        priced_codes, expr("billing_code = matched_code"), "left"
    )


def filter_covered_lines(line_coverage: DataFrame) -> DataFrame:
    """Drop every group that has a line without rates, since a group's codes must be billed together."""
    group_is_priced = "bool_and(matched_code IS NOT NULL) OVER (PARTITION BY encounter_group_code) AS priced"
    covered = line_coverage.selectExpr("*", group_is_priced).filter(
        "priced OR encounter_group_code IS NULL"
    )
    return covered.drop("matched_code", "billing_code_type", "priced")


def get_covered_lines_by_market(
    mapping: DataFrame, rates: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return the covered lines that affect each market's costs, with markets keyed by the ``within`` columns.

    To avoid a cross join of markets and lines, coverage is checked by comparing a group's priced and total line counts.
    Ungrouped lines add no cost but count as billing sides, so they are included for variations with a covered group.
    """
    lines = mapping.distinct()
    group_col = "encounter_group_code"
    grouped = lines.filter(f"{group_col} IS NOT NULL").selectExpr(
        "*", f"count(*) OVER (PARTITION BY {group_col}) AS needed"
    )
    code_types = rates.select(*within, "billing_code", "billing_code_type").distinct()
    covered = (
        grouped.join(
            code_types.groupBy(*within, "billing_code").count(), "billing_code"
        )
        .selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY {', '.join((*within, group_col))}) AS priced",
        )
        .filter("priced = needed")
    )
    lines_per_code_type = covered.selectExpr("*", "explode(sequence(1, count))").select(
        *within, *mapping.columns
    )
    variations = covered.select(*within, "encounter_variation_code").distinct()
    return lines_per_code_type.unionByName(
        variations.join(
            lines.filter(f"{group_col} IS NULL"), "encounter_variation_code"
        )
    )


def count_sides(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the distinct entity types that bill each variation."""
    return (
        lines.filter("encounter_variation_code IS NOT NULL")
        .groupBy(*within, "encounter_variation_code")
        .agg(expr("size(collect_set(entity_type)) AS side_count"))
    )


def get_cost_bounds(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the tightest ``cost_floor`` and ``cost_cap`` per variation; ``disagree`` flags conflicting bounds."""
    return lines.groupBy(*within, *VARIATION_CODE_COLUMNS).agg(
        expr("max(min_cost) AS cost_floor"),
        expr("min(max_cost) AS cost_cap"),
        expr(
            "min(struct(min_cost, max_cost)) != max(struct(min_cost, max_cost)) AS disagree"
        ),
    )
