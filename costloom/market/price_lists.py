"""Detect providers and organizations whose prices indicate a shared contract."""

from pyspark.sql import DataFrame, SparkSession

from costloom.columns import RATE
from costloom.operators import sets
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs

# A price list is a set of distinct value combinations of these columns.
_PRICE_COLUMNS = ("billing_code", "billing_code_modifier", "service_codes", RATE)


def shared_price_lists(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Find (provider, TIN) pairs with identical price lists, and identify a representative pair for each list."""
    rates_df = (
        Inputs(spark, input_dir)
        .usable_rates(rules)
        .filter("npi IS NOT NULL AND tin_value IS NOT NULL")
    )
    shared_df = sets.group_identical_sets(
        rates_df, "struct(npi, tin_value)", _PRICE_COLUMNS
    ).filter("owners > 1")
    return shared_df.selectExpr(
        "owner.*",
        "lead.npi AS lead_npi",
        "lead.tin_value AS lead_tin",
        "owners AS holders",
        "size AS list_size",
    )


def similar_price_lists(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of TINs whose price lists have a Jaccard similarity of at least ``threshold``.

    For non-identical lists that share only very common prices, the expected false negative rate is at most 1 in 200.
    """
    rates_df = (
        Inputs(spark, input_dir).usable_rates(rules).filter("tin_value IS NOT NULL")
    )
    pairs_df = sets.find_similar_pairs(rates_df, "tin_value", _PRICE_COLUMNS, threshold)
    return pairs_df.toDF("tin_a", "tin_b", "shared_prices", "similarity")
