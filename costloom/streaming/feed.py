"""Read the rate change feed as a stream and run streaming queries over all available data."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from costloom import session
from costloom.functions.time import MICROS_PER_HOUR
from costloom.sources.folders import Folder
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize, release
from costloom.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

# Tables used for per-batch lookups are partitioned by week, so each batch reads only the partitions it needs.
MICROS_PER_WEEK = 168 * MICROS_PER_HOUR

# The state store retains every update ID, so it must be kept on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpdateStream:
    """A stream of rate updates from an input directory, with sinks that write to an output directory."""

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, files_per_batch: int
    ) -> None:
        session.apply_defaults(inputs.spark, _STATE_DEFAULTS)
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = warehouse
        self.updates = inputs.stream("rate_updates", files_per_batch)

    def append_to(self, table: str, stream_df: DataFrame) -> DataFrame:
        """Append ``stream_df`` to a plain Parquet table using Spark's exactly-once file sink."""
        self._drain(
            table,
            stream_df.writeStream.format("parquet").option("path", self.path(table)),
        )
        return self.spark.read.schema(stream_df.schema).parquet(self.path(table))

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        Each batch is materialized as a scratch table in the job's own session. The handler can therefore read it
        repeatedly or not at all, and its joins get the adaptive skew handling that streaming plans lack.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df, self.spark)
            handler(materialized_df, batch_id)
            release(materialized_df)

        self._drain(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def append_missing(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> set[int]:
        """Append distinct rows whose key is not yet in their ``week`` partition, and return all weeks in ``df``.

        The write is idempotent: a retry appends only the rows that are still missing.
        """
        deduped_df = materialize(df.distinct())
        weeks = {week for (week,) in deduped_df.select("week").distinct().collect()}
        new_df = deduped_df.join(
            self.read_weeks(table, deduped_df.drop("week").schema, weeks),
            list(key_columns),
            "left_anti",
        )
        new_df.hint("rebalance", "week").write.mode("append").partitionBy(
            "week"
        ).parquet(self.path(table))
        release(deduped_df)
        return weeks

    def read_weeks(
        self, table: str, schema: StructType | str, weeks: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given ``weeks`` (default: all) written by :meth:`append_missing`, without the partition column."""
        partitions = (
            name.partition("=") for name in Folder(self.spark, self.path(table)).names()
        )
        selected_weeks = (
            week
            for column, _, week in partitions
            if column == "week" and (weeks is None or int(week) in weeks)
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path(table)}/week={week}" for week in selected_weeks)
        )

    def path(self, table: str) -> str:
        """Return the directory of an append-only table."""
        return f"{self.warehouse.folder}/{table}"

    def _drain(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_path = f"{self.warehouse.folder}/_progress/{name}"
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
