"""Deduplicate rate rows while limiting the shuffle size of their long text columns.

The billing code's name and description make up most of a rate row. Hash partitioning mixes all codes in each shuffle
block, so that text compresses poorly. Range partitioning puts only one or a few codes in a block, and still spreads a
common code over as many tasks as it needs. The output stays clustered by code, so the next shuffle compresses well too.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from costloom.operators.ordered import split_large_groups
from costloom.session import repartition_by_range_for_fanout


def merge_duplicates(
    rates: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = ("billing_code", "tin_value", "npi"),
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``merge(rates)``, where ``merge`` is an aggregation whose grouping columns include ``keys``.

    Range partitioning cannot split a single key, so skewed keys too large for one task use the aggregation's own
    shuffle, which applies map-side partial aggregation. Pass ``source`` to detect skewed keys from a cheaper input.
    """
    regular, skewed = split_large_groups(rates, keys, source)
    merged = merge(repartition_by_range_for_fanout(regular, keys))
    return merged if skewed is None else merged.unionByName(merge(skewed))


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from ``rates``."""
    return merge_duplicates(rates, lambda df: df.distinct())
