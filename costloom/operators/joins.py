"""Join helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.session import get_max_group_rows
from costloom.sources.scratch import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality so that null keys match."""
    join_condition = expr(" AND ".join(f"l.{key} <=> r.{key}" for key in keys))
    joined = left.alias("l").join(right.alias("r"), join_condition, how)
    if how in ("left_semi", "left_anti"):
        return joined
    coalesced_keys = set(keys) if how == "full" else set()
    return joined.selectExpr(
        *(
            (
                f"coalesce(l.{name}, r.{name}) AS {name}"
                if name in coalesced_keys
                else f"l.{name}"
            )
            for name in left.columns
        ),
        *(f"r.{name}" for name in right.columns if name not in keys),
    )


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would be joined without one, leaving the entire hot key in a single task.
    """
    return aggregate.hint("rebalance")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting for high-fan-out keys, whose skew Spark cannot detect from input size.

    A key with too many output rows for one task is salted over a 2D grid. Each left row is replicated across one
    grid row and each right row across one grid column, so every pair matches in exactly one cell. Both inputs are
    evaluated twice and should be cheap to compute.
    """
    max_rows = get_max_group_rows(left.sparkSession)
    bucket_size = math.isqrt(max_rows)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    salt_counts = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
        )
        .filter(f"double(lefts) * rights > {max_rows}")
        .selectExpr(
            *keys,
            f"ceil(lefts / {bucket_size}) AS grid_rows",
            f"ceil(rights / {bucket_size}) AS grid_columns",
        )
    )

    def add_salt(df: DataFrame, hashed_salt: str, exploded_salt: str) -> DataFrame:
        return df.join(salt_counts, list(keys), "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hashed_salt}s, 1)) AS {hashed_salt}",
            f"explode(sequence(0, coalesce({exploded_salt}s, 1) - 1)) AS {exploded_salt}",
        )

    salted_keys = [*keys, "grid_row", "grid_column"]
    salted_left = add_salt(left, "grid_row", "grid_column").repartition(*salted_keys)
    salted_right = add_salt(right, "grid_column", "grid_row").repartition(*salted_keys)
    return salted_left.join(salted_right, salted_keys).drop("grid_row", "grid_column")
