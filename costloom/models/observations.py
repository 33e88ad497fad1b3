"""Training data and features for the price models."""

from pyspark.sql import DataFrame

from costloom.columns import RATE
from costloom.functions.providers import ORGANIZATION
from costloom.functions.rates import IS_GLOBAL
from costloom.rules import Rules
from costloom.sources.inputs import Inputs


def with_features(rates: DataFrame) -> DataFrame:
    """Add ``log_rate`` and the normalized ``organization`` and ``places`` columns."""
    return rates.selectExpr(
        "*",
        f"ln({RATE}) AS log_rate",
        f"{ORGANIZATION} AS organization",
        "concat_ws(',', sort_array(array_distinct(service_codes))) AS places",
    )


def get_global_rates(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the usable global (whole-service) rates that have a billing code, with feature columns added."""
    return with_features(
        inputs.usable_rates(rules).filter(f"billing_code IS NOT NULL AND {IS_GLOBAL}")
    )
