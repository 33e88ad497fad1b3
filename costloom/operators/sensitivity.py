"""Leave-one-out sensitivity of market average costs to individual billing organizations (TINs).

A variation's average is computed by averaging rates per code, summing codes per group and averaging the groups. For a
fixed set of groups, it is therefore a weighted sum of service means. Excluding a TIN shifts each mean by an amount
derived from sums and counts, and shifts the average by the weighted sum of those shifts. No cost has to be
recomputed, and each TIN is joined only to the costs that its rates contribute to.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from costloom.columns import RATE
from costloom.operators import generic
from costloom.operators.joins import null_safe_join, prepare_for_skew_join
from costloom.operators.rates import explode_modifiers
from costloom.sources.scratch import materialize

# Shifts whose magnitudes differ by at most this amount are treated as ties.
_TIE_TOLERANCE = 1e-6


class CostLineage(NamedTuple):
    """Materialized tables that trace market averages back to their source rates.

    Attributes:
        costs: The key and ``avg`` of each market-wide variation cost, with the surrogate key ``cost``.
        weights: The ``weight`` of each ``service`` mean in each ``cost``.
        rates: The count (``rates``) and sum (``amount``) of rates per ``service``, provider and TIN.
    """

    costs: DataFrame
    weights: DataFrame
    rates: DataFrame


def build_cost_lineage(rates: DataFrame, covered_spec: DataFrame) -> CostLineage:
    """Trace market costs back to the component-checked ``rates``, excluding groups that are not fully priced."""
    code_stats = materialize(generic.code_stats(rates, covered_spec))
    group_costs = materialize(generic.group_costs(code_stats, covered_spec))
    averages = group_costs.groupBy(*generic.KEY).agg(
        expr("avg(avg) AS avg"), expr("count(*) AS groups")
    )
    costs = _with_surrogate_key(averages, "cost")
    group_cost_ids = null_safe_join(
        group_costs.select(*generic.GROUP_KEY), costs.drop("avg"), generic.KEY
    )
    by_service = null_safe_join(code_stats, group_cost_ids, generic.GROUP_KEY).groupBy(
        *generic.SERVICE_KEY
    )
    # The collected list is bounded: at most one entry per specification line and block.
    services = _with_surrogate_key(
        by_service.agg(
            expr("collect_list(struct(cost, 1 / groups AS weight)) AS uses")
        ),
        "service",
    )
    weights = services.selectExpr("service", "inline(uses)").groupBy("service", "cost")
    service_rates = null_safe_join(
        explode_modifiers(rates), services.drop("uses"), generic.SERVICE_KEY
    )
    totals = service_rates.groupBy("service", "npi", "tin_value").agg(
        expr("count(*) AS rates"), expr(f"sum({RATE}) AS amount")
    )
    return CostLineage(
        costs.drop("groups"),
        materialize(weights.agg(expr("sum(weight) AS weight"))),
        materialize(totals),
    )


def compute_leave_one_out_shifts(lineage: CostLineage) -> DataFrame:
    """Compute the ``shift`` in each ``cost`` when each contributing TIN is excluded.

    ``sole_source`` flags a TIN that supplies all rates for one of the cost's services; that service's mean is left
    unchanged. A null TIN is treated as a regular key value.
    """
    tin_totals = lineage.rates.groupBy("service", "tin_value").agg(
        expr("sum(rates) AS own"), expr("sum(amount) AS paid")
    )
    service_means = tin_totals.groupBy("service").agg(
        expr("sum(own) AS total"), expr("sum(paid) / sum(own) AS mean")
    )
    return (
        tin_totals.join(prepare_for_skew_join(service_means), "service")
        # Repartition before the next join fans out, while each TIN still has only one row per service.
        .repartition("tin_value")
        .join(lineage.weights, "service")
        .groupBy("cost", "tin_value")
        .agg(
            expr(
                "sum(weight * zeroifnull(try_divide(own * mean - paid, total - own))) AS shift"
            ),
            expr("bool_or(own = total) AS sole_source"),
        )
    )


def summarize_by_cost(lineage: CostLineage) -> DataFrame:
    """Return each cost with its provider and TIN counts, leave-one-out range and most influential TIN."""
    shifts = materialize(compute_leave_one_out_shifts(lineage))
    shift_ranges = shifts.groupBy("cost").agg(
        expr("count(*) AS tins"),
        expr("bool_or(sole_source) AS sole_source"),
        expr("min(shift) AS lowest"),
        expr("max(shift) AS highest"),
    )
    top_tins = (
        shifts.drop("sole_source")
        .join(prepare_for_skew_join(shift_ranges), "cost")
        .filter(f"greatest(-lowest, highest) - abs(shift) <= {_TIE_TOLERANCE}")
        .groupBy(*shift_ranges.columns)
        .agg(expr("min(tin_value) AS top_tin"))
    )
    cost_providers = (
        lineage.rates.select("service", "npi")
        .distinct()
        .repartition("npi")
        .join(lineage.weights, "service")
    )
    provider_counts = (
        cost_providers.select("cost", "npi")
        .distinct()
        .groupBy("cost")
        .agg(expr("count(*) AS providers"))
    )
    return (
        lineage.costs.join(provider_counts, "cost")
        .join(top_tins, "cost")
        .selectExpr(
            *(*generic.KEY, "avg", "providers", "tins", "sole_source"),
            *("avg + lowest AS avg_low", "avg + highest AS avg_high", "top_tin"),
        )
    )


def summarize_by_tin(lineage: CostLineage, min_effect: float) -> DataFrame:
    """Count the costs each TIN contributes to, and those it raises or lowers by a fraction above ``min_effect``."""
    relative_effect = "(-shift / (avg + shift))"
    return (
        compute_leave_one_out_shifts(lineage)
        .join(lineage.costs.select("cost", "avg"), "cost")
        .groupBy("tin_value")
        .agg(
            expr("count(*) AS costs"),
            expr("count_if(sole_source) AS sole_source_costs"),
            expr(
                f"count_if({relative_effect} > {min_effect + _TIE_TOLERANCE}D) AS raised_costs"
            ),
            expr(
                f"count_if({relative_effect} < -{min_effect + _TIE_TOLERANCE}D) AS lowered_costs"
            ),
            expr(f"1 + avg({relative_effect}) AS mean_factor"),
        )
    )


def compute_standard_errors(
    lineage: CostLineage, max_relative_error: float
) -> DataFrame:
    """Return each cost with the jackknife ``standard_error`` of its average (Tukey, 1958) and its ``reliability``.

    One contract sets the rates for all providers under a TIN, so the jackknife excludes whole TINs. A cost is
    unreliable if its relative standard error exceeds ``max_relative_error``. For ``sole_source`` costs, the error omits
    the uncertainty of the affected service mean, so reliability is unknown. With only one TIN, the error is null.
    """
    standard_errors = (
        compute_leave_one_out_shifts(lineage)
        .groupBy("cost")
        .agg(
            expr("count(*) AS tins"),
            expr("bool_or(sole_source) AS sole_source"),
            expr("sqrt(nullif(count(*) - 1, 0) * var_pop(shift)) AS spread"),
        )
        .selectExpr(
            "* EXCEPT (spread)",
            f"if(spread <= {_TIE_TOLERANCE}, 0, spread) AS standard_error",
        )
    )
    reliability_expr = f"""CASE
        WHEN sole_source THEN 'unknown'
        WHEN standard_error > avg * {max_relative_error + _TIE_TOLERANCE}D THEN 'unreliable'
        ELSE 'reliable'
    END AS reliability"""
    return lineage.costs.join(standard_errors, "cost").selectExpr(
        "* EXCEPT (cost)", reliability_expr
    )


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a numeric surrogate for a wide key, materializing the result to keep the generated IDs stable."""
    return materialize(df.withColumn(key_col, monotonically_increasing_id()))
