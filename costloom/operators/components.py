"""Component rate validation: a component rate must not exceed the same provider's global rate.

Rates are compared only if they share a place of service and match on ``PEER_KEY``: provider, TIN, billing code,
negotiation arrangement and negotiated type. The rule applies to billing codes that any provider bills with
a technical component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.columns import RATE
from costloom.errors import IntegrityError
from costloom.functions.rates import IS_COMPONENT, IS_GLOBAL, IS_TECHNICAL
from costloom.operators.joins import salted_join
from costloom.sources.scratch import materialize

PEER_KEY = (
    "npi",
    "tin_value",
    "billing_code",
    "negotiation_arrangement",
    "negotiated_type",
)

_CHUNK_SIZE = 10_000


def split_codes(rates: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct billing codes with a technical component, per market as identified by ``within``."""
    return rates.filter(IS_TECHNICAL).select(*within, "billing_code").distinct()


def drop_invalid_components(rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Drop components that exceed a peer global rate, and peer components that share a place of service with them.

    One invalid component makes the overlapping ones unreliable, so they are dropped too. Only components are joined;
    all other rates pass through unchanged. If ``codes`` spans several markets, rates are compared within each market.
    """
    violations = _find_violating_place_lists(rates, codes).distinct().alias("offender")
    join_condition = expr(
        " AND ".join(
            f"part.{column} = offender.{column}" for column in _get_peer_key(codes)
        )
        + " AND arrays_overlap(part.service_codes, offender.service_codes)"
    )
    valid_components = (
        rates.filter(IS_COMPONENT)
        .alias("part")
        .join(violations, join_condition, "left_anti")
    )
    return rates.filter(f"NOT {IS_COMPONENT}").unionByName(
        materialize(valid_components)
    )


def verify_no_violations(rates: DataFrame, codes: DataFrame) -> None:
    """Raise :class:`IntegrityError` if a component rate for any of ``codes`` exceeds a peer global rate."""
    violation = _find_violating_place_lists(rates, codes).first()
    if violation is not None:
        raise IntegrityError(
            f"a component rate above its global rate is left: {violation.asDict()}"
        )


def find_violations(rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per global rate and distinct peer component that exceeds it."""
    comparable_rates = _filter_comparable_rates(rates, codes)
    global_rates = (
        comparable_rates.filter(IS_GLOBAL)
        .selectExpr(
            *PEER_KEY,
            f"{RATE} AS global_rate",
            "billing_code_modifier AS global_modifiers",
            "service_codes AS global_places",
        )
        .groupBy(*PEER_KEY, "global_rate", "global_modifiers", "global_places")
        .agg(expr("count(*) AS copies"))
    )
    component_rates = comparable_rates.filter(IS_COMPONENT).selectExpr(
        *PEER_KEY,
        f"{RATE} AS component_rate",
        "billing_code_modifier AS component_modifiers",
        "service_codes AS component_places",
    )
    pairs = find_undercut_pairs(global_rates, component_rates.distinct(), PEER_KEY)
    # Restore duplicate rows with a two-stage explode to avoid building one array as long as the duplicate count.
    chunks = pairs.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_CHUNK_SIZE})) AS copies_left"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(1, least(copies_left, {_CHUNK_SIZE})))"
    ).selectExpr(
        "npi",
        "tin_value",
        "billing_code",
        "global_rate",
        "component_rate",
        "global_modifiers",
        "component_modifiers",
        "negotiation_arrangement",
        "negotiated_type",
        "component_places AS service_codes",
    )


def find_undercut_pairs(
    global_rates: DataFrame, component_rates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each global rate to the higher component rates that match on ``keys`` and share a place of service.

    ``global_rates`` must have ``global_rate`` and ``global_places``; ``component_rates`` must have
    ``component_rate`` and ``component_places``. Rows are pre-filtered by the minimum global and maximum component
    rate per place of service, so only those with at least one match reach the pairwise join.
    """
    join_keys = [*keys, "place"]
    global_rates = global_rates.selectExpr(
        "*", "explode(array_distinct(global_places)) AS place"
    )
    component_rates = component_rates.selectExpr(
        "*", "explode(array_distinct(component_places)) AS place"
    )
    all_rates = global_rates.unionByName(component_rates, allowMissingColumns=True)
    violating_keys = materialize(
        all_rates.groupBy(*join_keys)
        .agg(
            expr("min(global_rate) AS cheapest"), expr("max(component_rate) AS dearest")
        )
        .filter("cheapest < dearest")
    )
    candidates = materialize(
        all_rates.join(violating_keys, join_keys).filter(
            "global_rate < dearest OR component_rate > cheapest"
        )
    )
    global_candidates = candidates.filter("global_rate IS NOT NULL").selectExpr(
        *global_rates.columns
    )
    component_candidates = candidates.filter("component_rate IS NOT NULL").selectExpr(
        *component_rates.columns
    )
    # Two rates may share several places of service; match only on the smallest to avoid duplicate pairs.
    pair_condition = "global_rate < component_rate AND place = array_min(array_intersect(global_places, component_places))"
    return (
        salted_join(global_candidates, component_candidates, join_keys)
        .filter(pair_condition)
        .drop("place")
    )


def _get_peer_key(codes: DataFrame) -> tuple[str, ...]:
    return (*PEER_KEY, *(column for column in codes.columns if column not in PEER_KEY))


def _filter_comparable_rates(rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the global and component rates for ``codes`` that have no nulls in the peer key."""
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in PEER_KEY)
    candidates = rates.filter(f"{keys_not_null} AND ({IS_GLOBAL} OR {IS_COMPONENT})")
    return candidates.join(codes, codes.columns, "left_semi")


def _find_violating_place_lists(rates: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the peer key and ``service_codes`` of the violating components. The result may contain duplicates.

    This avoids a pairwise join: a ``service_codes`` list is in violation if its maximum component rate exceeds the
    minimum global rate at any of its places. The window processes one row per distinct list, regardless of rate count.
    """
    peer_key = _get_peer_key(codes)
    rate_bounds = (
        _filter_comparable_rates(rates, codes)
        .groupBy(*peer_key, "service_codes")
        .agg(
            expr(f"min({RATE}) FILTER (WHERE {IS_GLOBAL}) AS global_rate"),
            expr(f"max({RATE}) FILTER (WHERE {IS_COMPONENT}) AS component_rate"),
        )
    )
    return (
        rate_bounds.selectExpr("*", "explode(array_distinct(service_codes)) AS place")
        .filter("place IS NOT NULL")
        .selectExpr(
            "*",
            f"min(global_rate) OVER (PARTITION BY {', '.join(peer_key)}, place) AS cheapest",
        )
        .filter("component_rate > cheapest")
        .selectExpr(*peer_key, "service_codes")
    )
