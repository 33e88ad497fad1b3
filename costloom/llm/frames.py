"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    when,
    xxhash64,
)

from costloom.operators.joins import prepare_for_skew_join
from costloom.sources.scratch import materialize, measures, release, get_stored_bytes

MAX_BROADCAST_ROWS_KEY = "spark.costloom.maxBroadcastRows"

_MAX_BROADCAST_BYTES = 16 << 20


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal from a single JSON string; ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` using binary search. Returns 0 for null."""
    bounds_array = array_literal(bounds, "bigint")
    steps = array(*(lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)))
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small scratch table, to avoid an expensive shuffle of the full texts it is joined to.

    The table is broadcast if its files total at most 16 MiB and it has at most ``spark.costloom.maxBroadcastRows``
    rows. Larger tables fall back to a shuffle join, with the same result.
    """
    return broadcast(table) if is_broadcastable(table) else table


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a scratch table is small enough to broadcast."""
    max_rows = int(table.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, "500000"))
    return (
        get_stored_bytes(table) <= _MAX_BROADCAST_BYTES
        and measures(table)["rows"] <= max_rows
    )


def salt_groups(
    df: DataFrame, group_col: str, member_col: str, weight: Column, max_weight: int
) -> DataFrame:
    """Salt each group by hashing its members into buckets with a total weight of roughly ``max_weight`` or less.

    Adds ``part`` (the salt) and ``parts`` (the group's bucket count).
    """
    salt_counts = df.groupBy(group_col).agg(
        greatest(ceil(F.sum(weight) / max_weight), lit(1)).alias("parts")
    )
    return df.join(prepare_for_skew_join(salt_counts), group_col).withColumn(
        "part", pmod(xxhash64(group_col, member_col), "parts")
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, those with the lowest hashes of the unique ``key``.

    A plain limit would send ``max_rows`` from every partition to one task. To avoid that, rows are first filtered to a
    low hash range that almost certainly contains enough of them. This triggers a count unless ``row_count`` is given.
    """
    key_hash = xxhash64(lit("sample"), key)
    fraction = (max_rows + 8 * math.sqrt(max_rows) + 32) / max(
        row_count or df.count(), 1
    )
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(key_hash <= max_hash).orderBy(key_hash, key).limit(max_rows)


def materialize_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Materialize a :func:`bounded_sample` as a scratch table, evaluating ``df`` only once."""
    materialized_df = materialize(df)
    row_count = measures(materialized_df)["rows"]
    if row_count <= max_rows:
        return materialized_df
    sample = materialize(bounded_sample(materialized_df, key, max_rows, row_count))
    release(materialized_df)
    return sample
