"""Filter rates to those required by encounters and join them to specification lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.columns import VARIATION_COLUMNS
from costloom.functions.providers import ENTITY_TYPE
from costloom.functions.rates import COST_CLASS, cleaning_outcome
from costloom.rules import Rules

# Join key between rates and specification lines.
_LINE_JOIN_KEY = ["billing_code", "modifier", "entity_type"]
_LINE_GROUP_KEY = (*VARIATION_COLUMNS, "encounter_group_code")
_LINE_ATTRIBUTES = ("priority", "weight", "aggregation_type")


def filter_required_codes(rates: DataFrame, spec: DataFrame) -> DataFrame:
    """Return the rates whose billing code appears in the specification."""
    required_codes = spec.selectExpr("billing_code AS needed_code")
    return rates.join(
        required_codes,
        rates["billing_code"] == required_codes["needed_code"],
        "left_semi",
    )


def with_outcome(rates: DataFrame, spec: DataFrame, rules: Rules) -> DataFrame:
    """Add ``outcome``: accepted, or the reason import or cleaning rejects the rate. Supports streaming input."""
    required_codes = spec.selectExpr("billing_code", "true AS needed").distinct()
    return rates.join(required_codes, "billing_code", "left").selectExpr(
        *rates.columns,
        f"if(needed, {cleaning_outcome(rules)}, 'code_not_needed') AS outcome",
    )


def explode_modifiers(rates: DataFrame) -> DataFrame:
    """Explode each rate into one row per distinct ``modifier`` and map its negotiated type to a cost class."""
    return rates.selectExpr(
        "* EXCEPT (negotiated_type)",
        f"{COST_CLASS} AS negotiated_type",
        "explode(array_distinct(billing_code_modifier)) AS modifier",
    )


def join_spec_lines(
    prices: DataFrame, covered_spec: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``prices`` to distinct specification lines on billing code, modifier, entity type and ``extra_keys``."""
    join_keys = [*extra_keys, *_LINE_JOIN_KEY]
    lines = covered_spec.selectExpr(
        *join_keys,
        *_LINE_GROUP_KEY,
        "internal_service_code AS internal_code",
        *_LINE_ATTRIBUTES,
    )
    return prices.selectExpr("*", f"{ENTITY_TYPE} AS entity_type").join(
        lines.distinct(), join_keys
    )


def encounter_rates(rates: DataFrame, covered_spec: DataFrame) -> DataFrame:
    """Join already deduplicated ``rates`` to the specification lines they price.

    Both sides are distinct, so the much larger result needs no shuffle to deduplicate it. Rates that differ only
    in negotiated type share a cost class and become duplicates, each of which counts towards costs.
    """
    return join_spec_lines(explode_modifiers(rates), covered_spec).selectExpr(
        *_LINE_GROUP_KEY, "modifier", *rates.columns, "internal_code", *_LINE_ATTRIBUTES
    )
