"""Compute medians and other quantiles per group without holding a group's values in memory."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import null_safe_join
from costloom.operators.ordered import (
    rank_with_range_partitions,
    rank_with_window,
    get_row_at_quantile,
    split_large_groups,
)
from costloom.session import repartition_for_fanout
from costloom.sources.scratch import materialize

# Relative width of the histogram buckets used in the first pass over large groups.
_BUCKET_WIDTH = 0.01


def quantile_agg_expr(value: str, share: float) -> str:
    """Build a SQL aggregate for the linearly interpolated quantile of ``value``. Requires ``rank`` and ``total``."""
    position = _quantile_position_expr(share)
    lower = f"min(if(rank > floor({position}), {value}, NULL))"
    upper = f"min(if(rank > ceil({position}), {value}, NULL))"
    fraction = f"max({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def quantile_row_expr(value: str) -> str:
    """Build a SQL expression for the linearly interpolated quantile on a row from :func:`get_row_at_quantile`.

    The rows must have been ordered by ``value``, which must not be null.
    """
    return f"if(step = 0 OR {value} = following, {value}, {value} * (1 - step) + following * step)"


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    partition_by: Sequence[str] | None = None,
    source: DataFrame | None = None,
    size: str | None = None,
) -> DataFrame:
    """Compute the ``count``, ``min``, ``max``, ``avg`` and exact quantiles of ``value`` for each group.

    Args:
        df: Input that is cheap to scan twice, such as a materialized table. ``value`` must not be null.
        keys: The grouping columns; nulls group together.
        value: The column to summarize.
        quantiles: Mapping from output column name to quantile probability.
        partition_by: A subset of ``keys`` to partition the result by, so that downstream aggregations that
            include these keys avoid a shuffle.
        source: An upstream table of ``df`` in which large groups are cheaper to detect.
        size: The row count column of ``source``, if it has one row per group.
    """
    partition_keys = partition_by or keys
    small_groups, large_groups = split_large_groups(
        df.selectExpr(*keys, f"{value} AS value"), partition_keys, source, size
    )
    partitioned = (
        repartition_for_fanout(small_groups, partition_by)
        if partition_by
        else small_groups.repartition(*keys)
    )
    summary = _summarize_small_groups(partitioned, keys, quantiles)
    if large_groups is None:
        return summary
    summary = summary.unionByName(
        _summarize_large_groups(large_groups, keys, quantiles)
    )
    return repartition_for_fanout(summary, partition_by) if partition_by else summary


def summarize_approx(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    relative_error: float,
) -> DataFrame:
    """Approximate :func:`summarize` in a single pass, with quantile values accurate to within ``relative_error``.

    Values must be positive. They are counted in buckets of equal relative width, as in DDSketch
    (Masson, Rim and Lee, 2019). Each group shuffles at most a few thousand buckets per task, regardless of its
    row count. Count, min, max and mean remain exact.
    """
    bucket_expr = f"floor(ln({value}) / {math.log1p(2 * relative_error)}D) AS bucket"
    return _aggregate_ranked(
        _build_histogram(df.selectExpr(*keys, f"{value} AS value", bucket_expr), keys),
        keys,
        quantiles,
    )


def _summarize_small_groups(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for groups that fit in one task.

    A single quantile is read directly from the sorted rows, without a groupBy.
    """
    if len(quantiles) != 1:
        return _aggregate_ranked(
            rank_with_window(df, keys, ["value"]).selectExpr(
                "*", *_single_value_bucket_exprs("1")
            ),
            keys,
            quantiles,
        )
    ((name, share),) = quantiles.items()
    aggregates = {"low": "min(value)", "high": "max(value)", "amount": "sum(value)"}
    return get_row_at_quantile(df, keys, ["value"], share, aggregates).selectExpr(
        *keys,
        "total AS count",
        "low AS min",
        "high AS max",
        "greatest(low, least(high, amount / total)) AS avg",
        f"{quantile_row_expr('value')} AS {name}",
    )


def _summarize_large_groups(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles in two passes: build a histogram, then sort only the buckets containing a quantile."""
    # Any monotonically non-decreasing bucket function gives exact results; Spark sorts NaN last.
    signed_log = "nanvl(signum(value) * log1p(abs(value)), 1000)"
    bucketed = df.selectExpr(
        "*", f"floor(least({signed_log}, 1000) / {_BUCKET_WIDTH}D) AS bucket"
    )
    histogram = materialize(_build_histogram(bucketed, keys))
    positions = map(_quantile_position_expr, quantiles.values())
    contains_quantile = " OR ".join(
        f"(rank > floor({pos}) AND rank - copies <= ceil({pos}))" for pos in positions
    )
    needs_sort = f"low < high AND ({contains_quantile})"

    bucket_keys = (*keys, "bucket")
    buckets_to_sort = histogram.filter(needs_sort).selectExpr(
        *bucket_keys, "rank - copies AS rank_before", "total AS group_total"
    )
    buckets_to_sort = materialize(buckets_to_sort)
    value_counts = (
        null_safe_join(bucketed, buckets_to_sort, bucket_keys)
        .groupBy(*buckets_to_sort.columns, "value")
        .count()
    )
    ranked_values = rank_with_range_partitions(
        value_counts, bucket_keys, ["value"], "count"
    ).selectExpr(
        *keys,
        "value",
        *_single_value_bucket_exprs("count"),
        "rank_before + rank AS rank",
        "group_total AS total",
    )
    other_buckets = histogram.filter(f"NOT ({needs_sort})").selectExpr(
        *ranked_values.columns
    )
    return _aggregate_ranked(other_buckets.unionByName(ranked_values), keys, quantiles)


def _build_histogram(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ranked row per group and ``bucket``, using the midpoint of its min and max as its ``value``."""
    buckets = bucketed.groupBy(*keys, "bucket").agg(
        expr("count(*) AS copies"),
        expr("sum(value) AS amount"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    return rank_with_window(
        buckets.selectExpr("*", "(low + high) / 2 AS value"), keys, ["bucket"], "copies"
    )


def _single_value_bucket_exprs(count_expr: str) -> tuple[str, ...]:
    """Return expressions that represent ``count_expr`` occurrences of one value as a histogram bucket."""
    return "value AS low", "value AS high", f"value * {count_expr} AS amount"


def _quantile_position_expr(share: float) -> str:
    return f"({share}D * (total - 1))"


def _aggregate_ranked(
    ranked: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        expr("max(total) AS count"),
        expr("min(low) AS min"),
        expr("max(high) AS max"),
        # Clamp to [min, max] so that rounding error cannot change the mean of identical values.
        expr("greatest(min(low), least(max(high), sum(amount) / max(total))) AS avg"),
        *(
            expr(f"{quantile_agg_expr('value', share)} AS {name}")
            for name, share in quantiles.items()
        ),
    )
