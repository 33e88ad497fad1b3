"""Match professionals to the facilities where they are likely to work.

A professional and a facility match when they share a join key: the same variation and place of service, and the same
TIN or city. A key can have thousands of each, so individual pairs are never generated. The best facility is chosen
from the few cheapest offers per key. To count facilities, the providers on each side are grouped by their exact set
of keys (hashed as ``circle``). Each facility is in only one group, so the sizes of the matched groups can be summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, zeroifnull

from costloom.columns import FACILITY, GLOBAL, PROFESSIONAL, VARIATION_CODE_COLUMNS
from costloom.operators import spec
from costloom.operators.joins import salted_join, prepare_for_skew_join
from costloom.sources.scratch import materialize

# The match key for each affiliation type, in priority order. Null keys never match.
AFFILIATIONS = {
    "tin": "if(tin_value != '', array(tin_value), NULL)",
    "city": "if(state != '' AND city != '', array(state, city), NULL)",
}

_PRICE_DIGITS = 4

# Added to the relative tolerance so that rounding error cannot affect an estimate exactly at the threshold.
_PRICE_TOLERANCE = 1e-6

_MARKET_KEY = (*VARIATION_CODE_COLUMNS, "tier")
_AFFILIATION_JOIN_KEY = [*_MARKET_KEY, "tie", "place"]


def find_best_partners(
    provider_costs: DataFrame, contributing: DataFrame, covered_spec: DataFrame
) -> DataFrame:
    """Return one row per professional and two-sided variation, with the cheapest facility in its closest affiliation.

    ``price`` is the sum of both providers' medians and the lowest contributing median. Ties on the rounded price are
    broken by the lowest facility NPI. ``facilities`` counts the matching facilities of that affiliation type, and is
    0 for a professional with no match.

    Args:
        provider_costs: Variation costs per provider, with normalized ``state`` and ``city``.
        contributing: Contributing totals per variation.
        covered_spec: The covered specification, used to count each variation's sides.
    """
    two_sided = spec.count_sides(covered_spec).filter("side_count = 2")
    costs = materialize(
        provider_costs.join(two_sided, "encounter_variation_code", "left_semi")
        .filter(
            f"aggregation_type != {GLOBAL} AND entity_type_code IN ('{PROFESSIONAL}', '{FACILITY}')"
        )
        .selectExpr(
            *("npi", *VARIATION_CODE_COLUMNS, "service_codes", "med"),
            f"entity_type_code = '{FACILITY}' AS is_facility",
            f"array({', '.join(AFFILIATIONS.values())}) AS ties",
        )
    )
    candidates = materialize(_get_costs_at_shared_keys(costs))
    per_tier = _get_cheapest_offers(candidates, contributing).join(
        _count_facilities(candidates), ["npi", *_MARKET_KEY]
    )
    best = per_tier.groupBy("npi", *VARIATION_CODE_COLUMNS).agg(
        expr("min(struct(tier, offer, facilities)) AS best")
    )
    professionals = (
        costs.filter("NOT is_facility")
        .select("npi", *VARIATION_CODE_COLUMNS)
        .distinct()
    )
    return professionals.join(best, ["npi", *VARIATION_CODE_COLUMNS], "left").select(
        col("npi").alias("prof_npi"),
        *VARIATION_CODE_COLUMNS,
        get(lit(list(AFFILIATIONS)), "best.tier").alias("affiliation"),
        "best.offer.facility_npi",
        "best.offer.price",
        zeroifnull("best.facilities").alias("facilities"),
    )


def compute_market_proxy_errors(
    partners: DataFrame, linked_costs: DataFrame, tolerance: float
) -> DataFrame:
    """Compare estimates based on the market facility cost with actual pair prices, per variation and affiliation.

    ``professionals`` counts those with a partner, and ``estimated`` those that also have a linked cost, the lowest of
    which is their estimate. Means and errors cover only the latter, and are null if there are none.

    Args:
        partners: The result of :func:`find_best_partners`.
        linked_costs: The professionals' linked costs for two-sided encounters.
        tolerance: The relative error allowed before an estimate counts as an overestimate or underestimate.
    """
    key = ["prof_npi", *VARIATION_CODE_COLUMNS]
    estimate = f"round(min(prof_med + facility_med + coalesce(contributing_med, 0)), {_PRICE_DIGITS}) AS estimate"
    compared = partners.filter("affiliation IS NOT NULL").join(
        linked_costs.groupBy(*key).agg(expr(estimate)), key, "left"
    )
    return compared.groupBy(*VARIATION_CODE_COLUMNS, "affiliation").agg(
        expr("count(*) AS professionals"),
        expr("count(estimate) AS estimated"),
        expr(
            f"count_if(estimate - price > price * {tolerance + _PRICE_TOLERANCE}D) AS overestimated"
        ),
        expr(
            f"count_if(price - estimate > price * {tolerance + _PRICE_TOLERANCE}D) AS underestimated"
        ),
        expr("avg(price) FILTER (WHERE estimate IS NOT NULL) AS mean_price"),
        expr("avg(estimate) AS mean_estimate"),
        expr("avg(abs(estimate - price)) AS mean_error"),
        expr("max(abs(estimate - price)) AS largest_error"),
    )


def _get_costs_at_shared_keys(costs: DataFrame) -> DataFrame:
    """Return each provider's lowest ``med`` and the ``cheapest`` facility median per join key found on both sides."""
    exploded = (
        costs.selectExpr("*", "posexplode(ties) AS (tier, tie)")
        .selectExpr("*", "explode(array_distinct(service_codes)) AS place")
        .dropna(subset=_AFFILIATION_JOIN_KEY)
    )
    shared_keys = (
        exploded.groupBy(*_AFFILIATION_JOIN_KEY)
        .agg(
            expr("min(med) FILTER (WHERE is_facility) AS cheapest"),
            expr("bool_and(is_facility) AS unsought"),
        )
        .filter("cheapest IS NOT NULL AND NOT unsought")
    )
    candidates = exploded.join(materialize(shared_keys), _AFFILIATION_JOIN_KEY)
    return candidates.groupBy(
        *_AFFILIATION_JOIN_KEY, "is_facility", "npi", "cheapest"
    ).agg(expr("min(med) AS med"))


def _get_cheapest_offers(candidates: DataFrame, contributing: DataFrame) -> DataFrame:
    """Return each professional's best ``offer`` per tier. Only facilities within rounding of the cheapest qualify."""
    offers = (
        candidates.filter(f"is_facility AND med <= cheapest + 2e-{_PRICE_DIGITS}")
        .groupBy(*_AFFILIATION_JOIN_KEY, col("med").alias("facility_med"))
        .agg(expr("min(npi) AS facility_npi"))
    )
    extra_costs = contributing.groupBy(*VARIATION_CODE_COLUMNS).agg(
        expr("min(coalesce(median, 0)) AS extra")
    )
    price = f"round(med + facility_med + coalesce(extra, 0), {_PRICE_DIGITS}) AS price"
    return (
        candidates.filter("NOT is_facility")
        .join(
            prepare_for_skew_join(
                offers.join(extra_costs, list(VARIATION_CODE_COLUMNS), "left")
            ),
            _AFFILIATION_JOIN_KEY,
        )
        .groupBy("npi", *_MARKET_KEY)
        .agg(expr(f"min(struct({price}, facility_npi)) AS offer"))
    )


def _count_facilities(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``facilities`` that match each professional in each tier."""
    providers = (
        candidates.groupBy("npi", *_MARKET_KEY, "is_facility")
        .agg(expr("sort_array(collect_list(struct(tie, place))) AS points"))
        .selectExpr("*", "unhex(md5(to_json(points))) AS circle")
    )
    group_sizes = providers.groupBy(
        *_MARKET_KEY, "is_facility", "circle", "points"
    ).count()
    groups = materialize(group_sizes.selectExpr("* EXCEPT (points)", "inline(points)"))
    professional_groups = groups.filter("NOT is_facility").select(
        *_AFFILIATION_JOIN_KEY, "circle"
    )
    facility_groups = groups.filter("is_facility").selectExpr(
        *_AFFILIATION_JOIN_KEY, "circle AS facility_circle", "count"
    )
    matches = (
        salted_join(professional_groups, facility_groups, _AFFILIATION_JOIN_KEY)
        .drop("tie", "place")
        .distinct()
    )
    counts = matches.groupBy(*_MARKET_KEY, "circle").agg(
        expr("sum(count) AS facilities")
    )
    with_counts = providers.filter("NOT is_facility").join(
        prepare_for_skew_join(counts), [*_MARKET_KEY, "circle"]
    )
    return with_counts.select("npi", *_MARKET_KEY, "facilities")
