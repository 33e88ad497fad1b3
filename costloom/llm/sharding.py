"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto the same ring. Keys are assigned in ring order: each goes to
the first virtual node clockwise whose shard has spare capacity. All keys between two adjacent nodes probe the
same sequence of nodes, so the assignment depends only on the key count per arc. A single sort of the ring gives
those counts, and each row's shard is then looked up by rank. Rows are processed with DataFrame functions only.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from costloom.llm.frames import array_literal, search_sorted
from costloom.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. Without slack, row counts differ
    by at most one. Adding a shard or rows reassigns only keys that map to a new node or that overflow; more
    slack reduces overflow.

    Null keys are hashed like any other value. Rows with the same key, including duplicate rows, each get their
    own slot, and hot keys overflow like any others. Empty input gives empty output. Existing ``shard`` and
    ``slot`` columns are replaced. All other columns are preserved, regardless of contents or duplicate names.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack may not be negative"
        )
    nodes = df.sparkSession.range(
        num_shards * virtual_nodes, numPartitions=1
    ).selectExpr(
        f"xxhash64(id DIV {virtual_nodes}, id % {virtual_nodes}) AS position",
        f"id DIV {virtual_nodes} AS owner",
    )
    # Rename columns to their positions, since Parquet does not support duplicate column names.
    positional_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(df.schema)]
    )
    keys = df.select(
        xxhash64(key).alias("position"),
        struct("*").cast(positional_schema).alias("row"),
    )
    ring, num_points = _rank_on_ring(keys.unionByName(nodes, allowMissingColumns=True))

    node_ranks = sorted(
        ring.filter("owner IS NOT NULL").select("rank", "owner").collect()
    )
    ranges = list(
        _assign_ring_ranges(
            node_ranks,
            num_points,
            _compute_capacities(num_points - len(node_ranks), num_shards, slack),
        )
    )
    start_ranks, shard_ids, start_slots = zip(*ranges) if ranges else ((), (), ())
    range_idx = col("stretch")
    passthrough_cols = [
        (i, name)
        for i, name in enumerate(df.columns)
        if name.lower() not in ("shard", "slot")
    ]
    return (
        ring.filter("owner IS NULL")
        .withColumn("stretch", search_sorted(start_ranks, col("rank")) - 1)
        .select(
            *(col("row")[str(i)].alias(name) for i, name in passthrough_cols),
            array_literal(shard_ids, "int")[range_idx].alias("shard"),
            (
                col("rank")
                - array_literal(start_ranks, "bigint")[range_idx]
                + array_literal(start_slots, "bigint")[range_idx]
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _rank_on_ring(points: DataFrame) -> tuple[DataFrame, int]:
    """Return the points with their zero-based ``rank`` on the ring, and the total point count.

    Ties on position are broken by content hash, then by input partition ID. This splits a hot key across tasks
    and keeps the split deterministic when a task is retried.
    """
    sort_cols = ("position", "content", "reader")
    sorted_df = materialize(
        points.selectExpr(
            "*",
            "xxhash64(string(row), owner) AS content",
            "spark_partition_id() AS reader",
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "row",
            "owner",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("slice")
        .agg(F.min("serial").alias("first"), count("*").alias("size"))
        .collect()
    )
    start_ranks = list(accumulate((stats.size for stats in partition_stats), initial=0))
    offsets = [0] * (partition_stats[-1].slice + 1)
    for stats, rank in zip(partition_stats, start_ranks):
        offsets[stats.slice] = rank - stats.first
    return (
        sorted_df.withColumn(
            "rank", col("serial") + array_literal(offsets, "bigint")[col("slice")]
        ),
        start_ranks[-1],
    )


def _compute_capacities(num_keys: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_keys / num_shards)] * num_shards
    return [
        num_keys // num_shards + (shard < num_keys % num_shards)
        for shard in range(num_shards)
    ]


def _assign_ring_ranges(
    nodes: Sequence[tuple[int, int]], num_points: int, capacities: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Split the ring into key ranges that each map to one shard, yielding (start rank, shard, start slot).

    ``nodes`` holds the (rank, shard) of each virtual node, in ring order.
    """
    loads = [0] * len(capacities)
    rank = node_idx = 0
    for arc_idx, end in enumerate([*(node_rank for node_rank, _ in nodes), num_points]):
        node_idx = max(node_idx, arc_idx)
        while rank < end:
            _, shard = nodes[node_idx % len(nodes)]
            if num_assigned := min(end - rank, capacities[shard] - loads[shard]):
                yield rank, shard, loads[shard]
                loads[shard] += num_assigned
                rank += num_assigned
            else:
                node_idx += 1
        rank = end + 1
