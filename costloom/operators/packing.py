"""Pack a flat rate file into *price lines* (distinct rows without the provider) and the *groups* that share them.

A practice negotiates a price once, but the flat file repeats it for each provider. The packed format stores each line
once with its group ID, and each group once with its members. Rates are shuffled once, by billing code range, so their
long strings compress well. Groups are then aggregated from the lines' member lists alone.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.errors import IntegrityError
from costloom.operators.alike import merge_duplicates
from costloom.operators.joins import salted_join
from costloom.sources.schemas import NEGOTIATED_RATES, Schema
from costloom.sources.scratch import materialize

_LINE_SCHEMA: Schema = {
    column: data_type
    for column, data_type in NEGOTIATED_RATES.items()
    if column != "npi"
}
_TIN_COLUMNS = ("tin_type", "tin_value")

PRICE_LINES: Schema = {"group_id": "string", **_LINE_SCHEMA}
PROVIDER_GROUPS: Schema = {
    **dict.fromkeys(("group_id", *_TIN_COLUMNS), "string"),
    "npis": "array<bigint>",
    "price_lines": "bigint",
}


class PackedRates(NamedTuple):
    """The two tables of a packed rate file."""

    provider_groups: DataFrame
    price_lines: DataFrame


def pack(rates: DataFrame) -> PackedRates:
    """Split ``rates`` into materialized groups and lines. ``group_id`` depends only on the group's TIN and members.

    Null equals null but not an empty string or array, NaN equals NaN, and array comparison is order-sensitive. A null
    NPI counts as a member and sorts last. Rows are deduplicated.
    """
    npis_agg = expr(
        "sort_array(collect_set(npi)) || array_repeat(bigint(NULL), int(bool_or(npi IS NULL))) AS npis"
    )
    lines = merge_duplicates(
        rates,
        lambda df: df.groupBy(*_LINE_SCHEMA).agg(npis_agg),
        ("billing_code", "tin_value"),
    )
    digests = ", ".join(
        f"aggregate(npis, 0L, (digest, npi) -> digest ^ xxhash64({seed}, npi)) AS digest_{seed}"
        for seed in (1, 2)
    )
    group_id = f"md5(to_json(struct(tin_type, tin_value, size(npis) AS size, {digests}))) AS group_id"
    keyed_lines = materialize(
        lines.selectExpr(group_id, "*").sortWithinPartitions("group_id", "billing_code")
    )
    groups = (
        keyed_lines.groupBy(*_TIN_COLUMNS, "npis")
        .agg(expr("count(*) AS price_lines"))
        .selectExpr(group_id, "*")
    )
    return PackedRates(
        materialize(groups.select(*PROVIDER_GROUPS)), keyed_lines.select(*PRICE_LINES)
    )


def unpack(packed: PackedRates) -> DataFrame:
    """Restore the distinct flat rates, using a salted join to spread skewed groups across tasks."""
    members = packed.provider_groups.selectExpr("group_id", "explode(npis) AS npi")
    return salted_join(packed.price_lines, members, ["group_id"]).select(
        *NEGOTIATED_RATES
    )


def verify_round_trip(packed: PackedRates, rates: DataFrame) -> None:
    """Raise :class:`IntegrityError` unless unpacking yields exactly the distinct rows of ``rates``, once each.

    Rows are compared by value across all columns.
    """
    combined = (
        unpack(packed)
        .selectExpr("*", "true AS restored")
        .union(rates.selectExpr(*NEGOTIATED_RATES, "false"))
    )
    count_exprs = expr("count_if(NOT restored) AS given"), expr(
        "count_if(restored) AS restored"
    )
    counts = merge_duplicates(
        combined,
        lambda df: df.groupBy(*NEGOTIATED_RATES).agg(*count_exprs),
        source=rates,
    )
    mismatch = (
        counts.filter("given = 0 OR restored != 1")
        .select("npi", "billing_code", "given", "restored")
        .first()
    )
    if mismatch is not None:
        raise IntegrityError(
            f"the packed rates do not restore the file: {mismatch.asDict()}"
        )
