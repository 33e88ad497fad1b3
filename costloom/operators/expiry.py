"""Derive expiry dates for a provider's encounter prices from the underlying rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from costloom.functions.providers import ENTITY_TYPE
from costloom.functions.time import parse_iso_date
from costloom.operators import individual, rollup
from costloom.operators.rates import join_spec_lines, explode_modifiers

# Sentinel date that payers use for rates that never expire.
_MAX_DATE = "DATE '9999-12-31'"

# Services that differ only in TIN type or billing code type are interchangeable.
_CODE_KEY = tuple(
    column
    for column in individual.SERVICE_KEY
    if column not in ("tin_type", "billing_code_type")
)


def compute_price_expiry(rates: DataFrame, covered_spec: DataFrame) -> DataFrame:
    """Return expiry dates per provider, TIN and variation with a fully priced group. A null date means no expiry.

    ``first_expiry`` is the last valid day of the earliest-expiring rate. A code is billable while any of its rates is
    valid, and a group while all of its codes are; ``priced_until`` is the latest expiry among the variation's groups.
    A rate with a missing or unparseable ``expiration_date`` never expires and sets ``has_undated``.
    """
    expiry_date = f"coalesce(dated, {_MAX_DATE})"
    services = (
        explode_modifiers(rates)
        .withColumn("dated", expr(parse_iso_date("expiration_date")))
        .groupBy(*individual.SERVICE_KEY)
        .agg(
            expr(f"min({expiry_date}) AS first"),
            expr(f"max({expiry_date}) AS last"),
            expr("bool_or(dated IS NULL) AS has_undated"),
        )
    )

    def aggregate_expiry(df: DataFrame, last_date_agg: str, *keys: str) -> DataFrame:
        aggregations = {
            "first": "min",
            "last": last_date_agg,
            "has_undated": "bool_or",
            "line_count": "sum",
        }
        return df.groupBy(*keys).agg(
            *(
                expr(f"{function}({name}) AS {name}")
                for name, function in aggregations.items()
            )
        )

    # A price list has few codes, so shuffle and aggregate them before the join fans them out to specification lines.
    by_price_list = services.repartition(*individual.PRICE_LIST_KEY).withColumn(
        "line_count", lit(1)
    )
    lines = join_spec_lines(
        aggregate_expiry(by_price_list, "max", *_CODE_KEY), covered_spec
    )
    groups = aggregate_expiry(lines, "min", *individual.GROUP_KEY).withColumn(
        "entity_type", expr(ENTITY_TYPE)
    )
    complete_groups = groups.join(
        rollup.get_billing_blocks(covered_spec), rollup.BLOCK_JOIN_KEY, "left_semi"
    )
    output_key = ("npi", "tin_value", "encounter_variation_code")
    return aggregate_expiry(complete_groups, "max", *output_key).selectExpr(
        *output_key,
        f"nullif(first, {_MAX_DATE}) AS first_expiry",
        f"nullif(last, {_MAX_DATE}) AS priced_until",
        "has_undated",
    )
