"""Spark configuration that the jobs rely on."""

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.costloom.maxGroupRows"

# Shuffles start with at least one partition per this many on-disk bytes of the largest input table.
INPUT_BYTES_PER_PARTITION = "spark.costloom.inputBytesPerPartition"

# Append a table name to get the config key for a Parquet path that overrides that table in the input folder.
INPUT_PATH_PREFIX = "spark.costloom.input."

# Spark sends the full plan description to its listeners after every stage, and these jobs have wide plans.
SIMPLE_EXPLAIN_CONF = {"spark.sql.ui.explainMode": "simple"}

_DEFAULTS = {
    **SIMPLE_EXPLAIN_CONF,
    # Split skewed join keys even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rates compress about 30x, so even small files and partitions justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, Spark's default 128 MB and 64 MB partitions would take gigabytes to sort or aggregate.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_resize_lock = threading.Lock()

# Set once the session has loaded a table that needs more than ``_FEW_PARTITIONS`` partitions.
_HAS_LARGE_INPUT = "spark.costloom.hasLargeInput"
_FEW_PARTITIONS = 8

# Minimum partition counts for coalesced shuffles and for file scans.
_MIN_PARTITION_CONF_KEYS = (
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    "spark.sql.files.minPartitionNum",
)
_PARTITIONS_PER_TASK = 4

_STARTUP_CONF = {
    # A cost run generates a few hundred classes, which Spark would keep recompiling with its default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # With artifact isolation, executors query the driver for every class name they try while compiling a plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_builder() -> SparkSession.Builder:
    """Create a session builder with the tuning settings that can only be set at startup."""
    return SparkSession.builder.appName("costloom").config(map=_STARTUP_CONF)


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = _DEFAULTS
) -> None:
    """Apply each entry of ``defaults`` that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before AQE coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to a table's size, so more data means more tasks, not larger ones.

    AQE coalesces small partitions but never splits those of a sort or aggregation. The count only ever increases,
    since plans over a larger table may not have run yet.

    AQE coalesces up to a target size that the user may have tuned for data far less compressible than rates, so a
    large table also raises the minimum partition count. Unlike an explicit count, this still allows skew join splits.
    """
    num_partitions = input_bytes // int(
        spark.conf.get(INPUT_BYTES_PER_PARTITION, str(2 << 20))
    )
    with _resize_lock:
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS, num_partitions)
        if num_partitions > _FEW_PARTITIONS:
            spark.conf.set(_HAS_LARGE_INPUT, "true")
            min_partitions = max(
                num_partitions // _PARTITIONS_PER_TASK,
                spark.sparkContext.defaultParallelism,
            )
            for key in _MIN_PARTITION_CONF_KEYS:
                spark.conf.set(
                    key, max(min_partitions, int(spark.conf.get(key, None) or 0))
                )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` ahead of a step that fans out its rows.

    AQE coalesces partitions by shuffle size, which ignores downstream fan-out, and up to a target size that the user
    may have tuned for other workloads. It respects an explicit partition count, so one is passed for large inputs.
    """
    return df.repartition(*_get_num_partitions_args(df.sparkSession), *keys)


def repartition_by_range_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_for_fanout`, but range-partition by ``keys``.

    Range partitions compress especially well, so shuffle size understates their real size the most.
    """
    return df.repartitionByRange(*_get_num_partitions_args(df.sparkSession), *keys)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for one group in a single task; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def _get_num_partitions_args(spark: SparkSession) -> list[int]:
    return (
        [get_shuffle_partitions(spark)]
        if spark.conf.get(_HAS_LARGE_INPUT, None)
        else []
    )
