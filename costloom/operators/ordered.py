"""Skew-tolerant ranking and lag operations within groups.

A window function sorts each group in a single task. That is the cheapest approach for small groups, but does not
scale to a group holding a third of a table. Large groups are therefore detected first and range-partitioned.
Each partition (``slice``) is sorted independently, and a single summary row per partition carries the result
across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import null_safe_join
from costloom.session import get_max_group_rows
from costloom.sources.scratch import materialize, measures, release

# Expected number of sampled rows for a group at the size limit.
_SAMPLE_ROWS_AT_LIMIT = 100


def split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
    size_col: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into small-group rows and large-group rows. The latter is ``None`` if no group is large.

    Group sizes are estimated by sampling, which costs one scan of the keys of ``rows``, or of the upstream ``source``
    table if given. To reuse existing group counts, pass them as ``source`` and name the count column in ``size_col``.
    The large groups are materialized as a table, so their number is unbounded. Sizes only determine how a whole group
    is routed; every row ends up in exactly one output.
    """
    source = rows if source is None else source
    max_group_rows = get_max_group_rows(rows.sparkSession)
    group_hash = f"xxhash64({', '.join(keys)})"
    if size_col:
        group_sizes = source.selectExpr(
            f"{group_hash} AS large_group", f"{size_col} AS size"
        )
    else:
        fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows)
        sampled = (
            source.selectExpr(*keys)
            .sample(fraction, seed=0)
            .groupBy(expr(f"{group_hash} AS large_group"))
        )
        group_sizes = sampled.agg(expr(f"count(*) / {fraction}D AS size"))
    large_groups = materialize(
        group_sizes.filter(f"size > {max_group_rows}").drop("size")
    )
    if not measures(large_groups)["rows"]:
        release(large_groups)
        return rows, None
    is_large = expr(f"{group_hash} = large_group")
    return rows.join(large_groups, is_large, "left_anti"), rows.join(
        large_groups, is_large, "left_semi"
    )


def rank_with_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``rank``, the group's cumulative weight including the current row, and ``total``, its total weight.

    Each group is processed in a single task, so use this only for groups of bounded size.
    """
    window = _window_spec(keys, order)
    return rows.selectExpr(
        "*",
        f"sum({weight}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS rank",
        f"sum({weight}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )


def get_row_at_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    quantile: float,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Return the row at, or immediately before, the ``quantile`` position in each group.

    Adds ``total`` (the group size), the named ``aggregates``, ``following`` (the next row's value in the first ``order``
    column) and ``step`` (the interpolation fraction towards that row). A window processes one group at a time, whereas
    a groupBy would hold all of a task's groups in two additional hash tables. Use only for groups of bounded size.
    """
    window = _window_spec(keys, order)
    over_group = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    position = f"({quantile}D * (total - 1))"
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS rank",
        f"lead({order[0]}) OVER ({window}) AS following",
        f"count(*) {over_group} AS total",
        *(
            f"{aggregate} {over_group} AS {name}"
            for name, aggregate in aggregates.items()
        ),
    )
    return ranked.filter(f"rank = floor({position}) + 1").selectExpr(
        "*", f"{position} - (rank - 1) AS step"
    )


def rank_with_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the same result as :func:`rank_with_window`, range-partitioning each group across tasks."""
    partitioned = _assign_range_partitions(rows, keys, order)
    partition_keys = (*keys, "slice")
    partition_weights = partitioned.groupBy(*partition_keys).agg(
        expr(f"sum({weight}) AS slice_weight")
    )
    offsets = rank_with_window(
        partition_weights, keys, ["slice"], "slice_weight"
    ).selectExpr(*partition_keys, "rank - slice_weight AS weight_before", "total")
    return null_safe_join(partitioned, materialize(offsets), partition_keys).selectExpr(
        *rows.columns,
        f"weight_before + sum({weight}) OVER ({_window_spec(partition_keys, order)} ROWS UNBOUNDED PRECEDING) AS rank",
        "total",
    )


def with_rank(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the 1-based row number within the group, and ``total``, the group size."""
    small_groups, large_groups = split_large_groups(rows, keys)
    ranked = rank_with_window(small_groups, keys, order)
    return (
        ranked
        if large_groups is None
        else ranked.unionByName(rank_with_range_partitions(large_groups, keys, order))
    )


def previous_in_task(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` (null in a group's first row). Use only for groups of bounded size."""
    return rows.selectExpr(
        "*", f"lag({value}) OVER ({_window_spec(keys, order)}) AS previous"
    )


def previous_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Compute the same result as :func:`previous_in_task`, range-partitioning each group across tasks."""
    partitioned = _assign_range_partitions(rows, keys, order)
    partition_keys = (*keys, "slice")
    last_values = partitioned.groupBy(*partition_keys).agg(
        expr(f"max_by({value}, struct({', '.join(order)})) AS slice_end")
    )
    boundary_values = previous_in_task(last_values, keys, ["slice"], "slice_end").drop(
        "slice_end"
    )
    window = _window_spec(partition_keys, order)
    return null_safe_join(
        partitioned, materialize(boundary_values), partition_keys
    ).selectExpr(
        *rows.columns,
        f"if(row_number() OVER ({window}) = 1, previous, lag({value}) OVER ({window})) AS previous",
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each group. ``order`` must not have ties."""
    small_groups, large_groups = split_large_groups(rows, keys)
    result = previous_in_task(small_groups, keys, order, value)
    return (
        result
        if large_groups is None
        else result.unionByName(previous_in_slices(large_groups, keys, order, value))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``.

    For ``n`` up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({_window_spec(keys, order)}) AS rank"
    )
    return ranked.filter(f"rank <= {n}")


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _assign_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``slice``. Boundaries are sampled, so materialize to keep the IDs stable."""
    partitioned = rows.repartitionByRange(*keys, *map(expr, order))
    return materialize(partitioned.selectExpr("*", "spark_partition_id() AS slice"))
