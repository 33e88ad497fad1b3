"""Jobs that link provider costs with the remaining cost components to price complete encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import (
    CITY,
    FACILITY,
    ORGANIZATION_NAME,
    PROFESSIONAL,
    PROVIDER_DETAIL_COLUMNS,
    STATE,
    VARIATION_COLUMNS,
    VARIATION_COST_COLUMNS,
)
from costloom.concurrency import run_concurrently
from costloom.functions.text import to_partition_name, normalize_place_name
from costloom.operators import affiliation, generic, providers
from costloom.operators.link import Case, link_costs, linked_costs
from costloom.plans.stages import COST_INPUTS, Stages
from costloom.rules import BASE, REVISED, Rules
from costloom.sources import schemas
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

_VARIATION_COSTS_SCHEMA: schemas.Schema = {
    **dict.fromkeys(
        (
            *VARIATION_COLUMNS,
            "entity_type_code",
            "negotiation_arrangement",
            "negotiated_type",
        ),
        "string",
    ),
    **dict.fromkeys(VARIATION_COST_COLUMNS, "double"),
    "aggregation_type": "int",
    "service_codes": "array<string>",
}

LINK_TABLES: dict[str, schemas.Schema] = {
    "provider_variation_costs": {
        **_VARIATION_COSTS_SCHEMA,
        **dict.fromkeys(
            ("internal_code", "tin_value", *PROVIDER_DETAIL_COLUMNS), "string"
        ),
        "npi": "bigint",
    },
    "generic_variation_costs": _VARIATION_COSTS_SCHEMA,
    "contributing_rollup": schemas.CONTRIBUTING_COSTS,
    "covered_spec": {
        **schemas.ENCOUNTER_STRUCTURE,
        "entity_type": "int",
        "aggregation_type": "int",
    },
}


def link_professional_generic_facility(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Price two-sided encounters per professional, using the market cost as a proxy for the facility."""
    return Stages(Inputs(spark, input_dir), rules).linked_costs(
        [Case.TWO_SIDED], [PROFESSIONAL]
    )


def link_facility_generic_professional(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Price two-sided encounters per facility, using the market cost as a proxy for the professional."""
    return Stages(Inputs(spark, input_dir), rules).linked_costs(
        [Case.TWO_SIDED], [FACILITY]
    )


def link_one_sided(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Price encounters billed by only a professional or only a facility; the other side has no cost."""
    return Stages(Inputs(spark, input_dir), rules).linked_costs([Case.ONE_SIDED])


def link_global(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Price encounters billed at a global rate, which covers both billing sides."""
    return Stages(Inputs(spark, input_dir), rules).linked_costs([Case.GLOBAL_RATE])


def linked_encounter_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Publish the professional, facility and contributing costs per encounter and provider.

    The four upstream tables are published first, so :func:`link_published_tables` can rerun the
    linking step without the rate file.
    """
    inputs = Inputs(spark, input_dir).require(*COST_INPUTS)
    stages = Stages(inputs, rules, output_dir, publish=LINK_TABLES).run()
    linked = link_tables(
        *(getattr(stages, table) for table in LINK_TABLES),
        stages.provider_details,
        rules,
    )
    return stages.warehouse.publish("linked_encounter_costs", linked)


def revised_linked_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish linked costs under the revised rules, which use maximum provider prices and bounded market costs."""
    return linked_encounter_costs(spark, input_dir, output_dir, rules=REVISED)


def link_published_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Publish linked costs from the four tables written by an upstream job, after validating their schemas.

    ``input_dir`` is the table directory of one rule set, such as ``<output>/base``. The linked costs are written
    to the same directory unless ``output_dir`` is set.
    """
    source = Warehouse(spark, input_dir)
    tables = [
        schemas.enforce_schema(source.read(table), schema, table)
        for table, schema in LINK_TABLES.items()
    ]
    details = materialize(tables[0].select("npi", *PROVIDER_DETAIL_COLUMNS).distinct())
    target = Warehouse(spark, output_dir or input_dir)
    return target.publish(
        "linked_encounter_costs", link_tables(*tables, details, rules)
    )


def link_tables(
    own: DataFrame,
    market: DataFrame,
    contributing: DataFrame,
    covered_spec: DataFrame,
    details: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Compute linked costs from the four stored ``LINK_TABLES`` and ``details``, which has one row per provider."""
    if rules.clamp_generic_costs:
        market = generic.clamp_costs(market, covered_spec)
    return linked_costs(
        own,
        lambda costs: link_costs(costs, market, contributing, covered_spec),
        details,
    )


def affiliated_encounter_costs(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Price two-sided encounters by matching each professional to a facility on TIN, falling back to city.

    The two must share a place of service. The result has the cheapest matching facility, the ``price`` (both medians
    plus the contributing cost) and the number of candidate ``facilities``. Unmatched professionals are kept with a
    null price. A null or empty TIN, state or city never matches.
    """
    stages = Stages(Inputs(spark, input_dir), rules)
    return _find_partners(stages, stages.own_variation_costs)


def market_stand_in_errors(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE, tolerance: float = 0.1
) -> DataFrame:
    """Measure the pricing error per variation from using the market cost as a proxy for the facility.

    The baseline is each professional's price at its cheapest affiliated facility, from :func:`affiliated_encounter_costs`.
    If many prices are ``overestimated`` or ``underestimated`` by more than the relative ``tolerance``, a price listing
    should show the actual pairs. Professionals without an affiliated facility have no baseline and are excluded.
    """
    stages = Stages(Inputs(spark, input_dir), rules)
    own, market = run_concurrently(
        spark,
        lambda: materialize(stages.own_variation_costs),
        lambda: stages.bounded_generic_costs,
    )
    linked = link_costs(
        own,
        market,
        stages.contributing_rollup,
        stages.covered_spec,
        [Case.TWO_SIDED],
        [PROFESSIONAL],
    )
    return affiliation.compute_market_proxy_errors(
        _find_partners(stages, own),
        linked.withColumnRenamed("npi", "prof_npi"),
        tolerance,
    )


def provider_encounter_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Publish each provider's best total price per variation, for patients to compare.

    The price is the lowest median total across the provider's TINs, places of service and billing methods. The
    result also includes the minimum and maximum totals possible under the rates.
    """
    output_tables = ["provider_encounter_prices"]
    return Stages(
        Inputs(spark, input_dir), rules, output_dir, output_tables
    ).provider_encounter_prices


def provider_price_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Export one JSON price sheet per provider, partitioned by state, for a price comparison service.

    A sheet has at most one price per variation in the specification. Providers without a state are written to
    the ``region=unknown`` partition, which cannot collide with any state's partition.
    """
    stages = Stages(Inputs(spark, input_dir), rules, output_dir)
    price_struct = (
        "struct(encounter_variation_code AS variation, price, price_low, price_high)"
    )
    sheets = stages.provider_encounter_prices.groupBy(
        "npi", "side", "state", "city"
    ).agg(expr(f"sort_array(collect_list({price_struct})) AS prices"))
    person_name_expr = "coalesce(concat(last_name, ', ', first_name), last_name, first_name) AS person_name"
    enriched = providers.with_registry(
        sheets, stages.inputs.registry, ORGANIZATION_NAME, person_name_expr
    ).selectExpr(
        "npi",
        f"if(side = 'facility', {ORGANIZATION_NAME}, person_name) AS provider_name",
        "side",
        "state",
        "city",
        "size(prices) AS variations",
        "prices",
        f"coalesce({to_partition_name('state')}, 'unknown') AS region",
    )
    rebalanced = enriched.hint("rebalance", "region")
    published = stages.warehouse.publish(
        "provider_price_sheets", rebalanced, partition_by=["region"], file_format="json"
    )
    return published.drop("region")


def _find_partners(stages: Stages, provider_costs: DataFrame) -> DataFrame:
    location_exprs = (
        f"{normalize_place_name(STATE)} AS state",
        f"{normalize_place_name(CITY)} AS city",
    )
    costs_with_location = providers.with_registry(
        provider_costs, stages.inputs.registry, *location_exprs
    )
    return affiliation.find_best_partners(
        costs_with_location, stages.contributing_rollup, stages.covered_spec
    )
