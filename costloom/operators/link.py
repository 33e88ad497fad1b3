"""Link provider costs with market and contributing costs to price the full encounter.

The data does not map professionals to facilities, so the side that a provider does not bill is
priced at the market cost. All billing cases are linked in a single pass over the provider costs.
"""

from collections.abc import Callable, Collection, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom import columns
from costloom.columns import (
    FACILITY,
    GLOBAL,
    PROFESSIONAL,
    VARIATION_COLUMNS,
    VARIATION_CODE_COLUMNS,
    VARIATION_COST_COLUMNS,
)
from costloom.functions.text import is_in, normalize_place_name
from costloom.operators import spec
from costloom.operators.ordered import top_n_per_group, split_large_groups
from costloom.session import repartition_for_fanout


class Case(Enum):
    """How an encounter is billed. Each value is a SQL predicate on a provider cost row."""

    TWO_SIDED = f"own.aggregation_type != {GLOBAL} AND side_count <=> 2"
    ONE_SIDED = f"own.aggregation_type != {GLOBAL} AND side_count <=> 1"
    GLOBAL_RATE = f"own.aggregation_type = {GLOBAL}"


ALL_CASES = tuple(Case)
BOTH_SIDES = (PROFESSIONAL, FACILITY)

_ADDRESS_COLUMNS = {
    "address1": columns.ADDRESS_1,
    "address2": columns.ADDRESS_2,
    "city": columns.CITY,
    "state": columns.STATE,
    "zip": columns.POSTAL_CODE,
}

# Per billing side: column prefix, name columns (output to source), and placeholder name for a market-priced side.
_SIDES = {
    PROFESSIONAL: (
        "prof",
        {"last_name": "last_name", "first_name": "first_name"},
        "Generic",
    ),
    FACILITY: (
        "facility",
        {
            "facility_name": columns.ORGANIZATION_NAME,
            "facility_other_name": columns.OTHER_ORGANIZATION_NAME,
        },
        "Generic Facility",
    ),
}
_CONTRIBUTING_COLUMNS = {"max": "max", "avg": "average", "med": "median", "min": "min"}
_CONTRACT_COLUMNS = ("negotiation_arrangement", "negotiated_type")


def link_costs(
    provider_costs: DataFrame,
    generic_costs: DataFrame | None,
    contributing: DataFrame,
    covered_spec: DataFrame,
    cases: Collection[Case] = ALL_CASES,
    entity_types: Collection[int] = BOTH_SIDES,
) -> DataFrame:
    """Build the professional, facility and contributing cost columns for each provider cost.

    The result may contain duplicates, since market rows can have identical costs. It has no names or addresses yet.

    Args:
        provider_costs: Variation costs per provider.
        generic_costs: Market-wide variation costs, required only for two-sided encounters.
        contributing: Contributing totals per variation.
        covered_spec: The covered specification, used to count each variation's billing sides.
        cases: The billing cases to include.
        entity_types: The provider entity types to include.
    """
    if generic_costs is None:
        generic_costs = provider_costs.limit(0)
    filtered_costs = (
        provider_costs.alias("own")
        .join(spec.count_sides(covered_spec), "encounter_variation_code", "left")
        .filter(
            is_in(
                "own.entity_type_code",
                [str(entity_type) for entity_type in entity_types],
            )
        )
        .filter(" OR ".join(f"({case.value})" for case in cases))
    )
    market_costs = generic_costs.filter(f"aggregation_type != {GLOBAL}").selectExpr(
        "*",
        f"""CASE entity_type_code WHEN '{PROFESSIONAL}' THEN '{FACILITY}' WHEN '{FACILITY}' THEN '{PROFESSIONAL}'
            END AS completes""",
    )
    market_join_condition = " AND ".join(
        [
            Case.TWO_SIDED.value,
            "own.entity_type_code = completes",
            *(
                f"own.{column} = market.{column}"
                for column in (*VARIATION_CODE_COLUMNS, *_CONTRACT_COLUMNS)
            ),
            "arrays_overlap(own.service_codes, market.service_codes)",
        ]
    )
    variation_join_condition = " AND ".join(
        f"own.{column} = extra.{column}" for column in VARIATION_CODE_COLUMNS
    )
    joined = (
        filtered_costs.join(
            market_costs.alias("market"), expr(market_join_condition), "left"
        )
        .filter(f"completes IS NOT NULL OR NOT ({Case.TWO_SIDED.value})")
        .join(contributing.alias("extra"), expr(variation_join_condition), "left")
    )
    return joined.selectExpr(
        *(f"own.{column}" for column in (*VARIATION_COLUMNS, "internal_code")),
        "own.npi",
        "own.tin_value",
        "own.entity_type_code",
        "completes IS NOT NULL AS has_market_side",
        *(
            f"if(own.entity_type_code = '{entity_type}', own.{cost}, if(completes IS NULL, 0D, market.{cost}))"
            f" AS {prefix}_{cost}"
            for entity_type, (prefix, *_) in _SIDES.items()
            for cost in VARIATION_COST_COLUMNS
        ),
        *(
            f"extra.{source} AS contributing_{cost}"
            for cost, source in _CONTRIBUTING_COLUMNS.items()
        ),
        *(f"own.{column}" for column in _CONTRACT_COLUMNS),
        # A two-sided encounter uses the places of service of its professional side.
        f"if(completes = '{FACILITY}', market.service_codes, own.service_codes) AS service_codes",
    )


def get_cheapest_market_costs(generic_costs: DataFrame) -> DataFrame:
    """Return per-side market costs, each restricted to the places of service where it has the lowest median.

    The total price is non-decreasing in the market cost, so linking against this subset gives each provider cost the
    same minimum median price as the full set, using at most one market cost per place instead of one per place list.
    """
    side_costs = generic_costs.filter(f"aggregation_type != {GLOBAL}")
    costs_by_place = side_costs.selectExpr(
        "* EXCEPT (service_codes)", "explode(service_codes) AS place"
    )
    group_keys = (
        *VARIATION_CODE_COLUMNS,
        "entity_type_code",
        *_CONTRACT_COLUMNS,
        "place",
    )
    return (
        top_n_per_group(costs_by_place, group_keys, ["coalesce(med, 0)"], 1)
        .groupBy(*side_costs.drop("service_codes").columns)
        .agg(expr("sort_array(collect_set(place)) AS service_codes"))
    )


def linked_costs(
    provider_costs: DataFrame,
    link_fn: Callable[[DataFrame], DataFrame],
    provider_details: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``link_fn``, a wrapper around :func:`link_costs`, then deduplicate and join the provider details.

    Linking fans out the costs, so they are repartitioned by provider first, and the deduplication and details join
    reuse that shuffle. If a provider has too many rows for one task, in ``provider_costs`` or in the stored
    ``source`` that they derive from, the costs are also partitioned by TIN and variation.
    """
    partition_columns = _choose_partition_columns(provider_costs, source)
    return with_provider_details(
        deduplicate_linked_rows(
            link_fn(repartition_for_fanout(provider_costs, partition_columns)),
            partition_columns,
        ),
        provider_details,
    )


def compute_linked_prices(
    provider_costs: DataFrame,
    link_fn: Callable[[DataFrame], DataFrame],
    provider_details: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Link costs as in :func:`linked_costs` and aggregate them with :func:`compute_encounter_prices`.

    Deduplication is skipped because duplicates do not affect prices. The costs are repartitioned by provider before
    linking fans them out. Costing and linking then run in separate tasks, and the linked rows need no further shuffle
    to join ``provider_details``, even when it is too large to broadcast.
    """
    costs = repartition_for_fanout(
        provider_costs, _choose_partition_columns(provider_costs, source)
    )
    return compute_encounter_prices(
        with_provider_details(link_fn(costs), provider_details)
    )


def deduplicate_linked_rows(
    linked: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate linked rows. Spark skips the shuffle if they are already partitioned by ``partition_columns``.

    Cost columns are left out of the partition key: a retried task could round a cost differently and
    send its row to a partition that has already been read.
    """
    return repartition_for_fanout(linked, partition_columns).distinct()


def with_provider_details(linked: DataFrame, provider_details: DataFrame) -> DataFrame:
    """Join ``provider_details`` and populate the ID, name and address columns of each provider's billing side."""

    def build_side_columns(entity_type: int) -> list[str]:
        def when_provider_side(column: str, otherwise: str = "NULL") -> str:
            return f"if(entity_type_code = '{entity_type}', {column}, {otherwise})"

        prefix, name_columns, placeholder_name = _SIDES[entity_type]
        (name, name_source), (second_name, second_name_source) = name_columns.items()
        fallback_name = f"if(has_market_side, '{placeholder_name}', NULL)"
        return [
            f"{when_provider_side('npi')} AS {prefix}_npi",
            f"{when_provider_side('tin_value')} AS {prefix}_tin",
            *(f"{prefix}_{cost}" for cost in VARIATION_COST_COLUMNS),
            f"{when_provider_side(name_source, fallback_name)} AS {name}",
            f"{when_provider_side(second_name_source)} AS {second_name}",
            *(
                f"{when_provider_side(source)} AS {prefix}_{field}"
                for field, source in _ADDRESS_COLUMNS.items()
            ),
        ]

    return linked.join(provider_details, "npi").selectExpr(
        *VARIATION_COLUMNS,
        "internal_code",
        *build_side_columns(PROFESSIONAL),
        *build_side_columns(FACILITY),
        *(f"contributing_{cost}" for cost in _CONTRIBUTING_COLUMNS),
        *_CONTRACT_COLUMNS,
        "service_codes",
    )


def compute_encounter_prices(linked: DataFrame) -> DataFrame:
    """Compute one total price per provider and variation, with its lower and upper bounds."""

    def build_total_expr(cost: str) -> str:
        return " + ".join(
            f"coalesce({prefix}_{cost}, 0)"
            for prefix in ("prof", "facility", "contributing")
        )

    totals = linked.selectExpr(
        "coalesce(prof_npi, facility_npi) AS npi",
        "encounter_variation_code",
        "if(prof_npi IS NULL, 'facility', 'professional') AS side",
        f"{normalize_place_name('coalesce(prof_state, facility_state)')} AS state",
        f"{normalize_place_name('coalesce(prof_city, facility_city)')} AS city",
        *(
            f"{build_total_expr(cost)} AS total_{cost}"
            for cost in ("med", "min", "max")
        ),
    )
    return totals.groupBy(
        "npi", "encounter_variation_code", "side", "state", "city"
    ).agg(
        expr("round(min(total_med), 4) AS price"),
        expr("min(total_min) AS price_low"),
        expr("max(total_max) AS price_high"),
    )


def _choose_partition_columns(
    provider_costs: DataFrame, source: DataFrame | None
) -> list[str]:
    _, large_groups = split_large_groups(provider_costs, ["npi"], source)
    return (
        ["npi"]
        if large_groups is None
        else ["npi", "tin_value", "encounter_variation_code"]
    )
