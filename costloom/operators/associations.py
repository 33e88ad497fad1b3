"""Association rules between specialties and services, by support and lift (Brin, Motwani, Ullman and Tsur, 1997)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.sources.scratch import materialize, measures

_PAIR_KEY = ["specialty_code", "billing_code"]


def find_specialty_associations(
    rates: DataFrame, specialties: DataFrame, min_tins: int, min_lift: float
) -> DataFrame:
    """Find the (specialty, billing code) pairs that meet the minimum support and lift.

    Only providers with both rates and specialties are counted. ``share`` is the fraction of the specialty's providers
    that price the code, and ``lift`` is its ratio to the same fraction across all providers. Support is the number
    of distinct non-null ``tins``, since providers in one practice usually share a fee schedule. Lift is compared
    as an exact fraction so that rounding error cannot affect a pair exactly at the threshold.

    Args:
        rates: Rows of ``npi``, ``tin_value`` and a non-null ``billing_code``. Duplicates are ignored.
        specialties: One row per ``npi``, with its distinct specialties as ``nucc_list``.
        min_tins: The minimum support.
        min_lift: The minimum lift, interpreted as an exact decimal.
    """
    provider_codes = rates.select("npi", "billing_code", "tin_value").distinct()
    with_specialties = provider_codes.join(
        specialties.filter("size(nucc_list) > 0").select("npi", "nucc_list"), "npi"
    )
    # Null means any specialty or any code, so one aggregation yields the pair counts, both marginals and the total.
    counts = materialize(
        with_specialties.selectExpr(
            "*", "explode(array_append(nucc_list, NULL)) AS specialty_code"
        )
        .withColumn("billing_code", expr("explode(array(billing_code, NULL))"))
        .groupBy(*_PAIR_KEY)
        .agg(
            expr("count(DISTINCT npi) AS providers"),
            expr("count(DISTINCT tin_value) AS tins"),
        ),
        everyone=expr("coalesce(max(providers), 0)"),
    )
    specialty_totals = counts.filter("billing_code IS NULL").selectExpr(
        "specialty_code", "providers AS specialists"
    )
    code_totals = counts.filter("specialty_code IS NULL").selectExpr(
        "billing_code", "providers AS pricing"
    )
    observed = f"CAST(providers AS DECIMAL(19)) * {measures(counts)['everyone']}"
    expected = "CAST(specialists AS DECIMAL(19)) * pricing"
    threshold = Fraction(str(min_lift))
    return (
        counts.filter(f"tins >= {min_tins}")
        .join(specialty_totals, "specialty_code")
        .join(code_totals, "billing_code")
        .filter(
            f"{observed} * {threshold.denominator} >= {expected} * {threshold.numerator}"
        )
        .selectExpr(
            *counts.columns,
            "providers / specialists AS share",
            f"double({observed}) / double({expected}) AS lift",
        )
    )


def with_mapped_flag(pairs: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """Add ``mapped``: whether the pair is in the specialty map returned by ``providers.get_performed_services``."""
    mapped_pairs = specialty_map.selectExpr(
        "specialty AS specialty_code", "billing_code", "true AS mapped"
    ).distinct()
    return pairs.join(mapped_pairs, _PAIR_KEY, "left").fillna({"mapped": False})


def propose_mappings(pairs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the unmapped pairs in the specialty map's schema, followed by their association metrics."""
    names = taxonomy.selectExpr("code AS specialty_code", "display_name AS name")
    proposed = pairs.filter("NOT mapped").join(names, "specialty_code", "left")
    metric_columns = ("providers", "tins", "share", "lift")
    return proposed.selectExpr(
        "specialty_code", "billing_code AS service_code", "name", *metric_columns
    )


def compute_mapping_gains(
    pairs: DataFrame, rates: DataFrame, specialties: DataFrame, specialty_map: DataFrame
) -> DataFrame:
    """Compute the coverage gained by adding each unmapped pair in ``pairs`` to the specialty map.

    ``gained_rates`` counts the rows of ``rates``, including duplicates, that the pair would cover and that none of
    their provider's specialties covers now. ``exclusive_rates`` counts those that no other proposal would cover.
    ``new_providers`` counts the ``gaining_providers`` with no covered rates yet. Proposals with no gain have zeros.

    Rates are pre-aggregated by provider and code, which bounds a window to a provider's codes times its specialties.
    """
    proposed = pairs.filter("NOT mapped").select(*_PAIR_KEY, "lift")
    rate_counts = rates.groupBy("npi", "billing_code").agg(expr("count(*) AS rates"))
    provider_pairs = rate_counts.join(
        specialties.selectExpr("npi", "explode(nucc_list) AS specialty_code"), "npi"
    )
    gains = (
        with_mapped_flag(provider_pairs, specialty_map)
        .join(proposed, _PAIR_KEY, "left")
        .selectExpr(
            "*",
            "bool_or(mapped) OVER (PARTITION BY npi) AS is_listed",
            "bool_or(mapped) OVER (PARTITION BY npi, billing_code) AS is_admitted",
            "count(lift) OVER (PARTITION BY npi, billing_code) AS remedies",
        )
        .filter("lift IS NOT NULL AND NOT is_admitted")
        .groupBy(*_PAIR_KEY)
        .agg(
            expr("sum(rates) AS gained_rates"),
            expr("sum(if(remedies = 1, rates, 0)) AS exclusive_rates"),
            expr("count(*) AS gaining_providers"),
            expr("count_if(NOT is_listed) AS new_providers"),
        )
    )
    return proposed.join(gains, _PAIR_KEY, "left").fillna(0)
