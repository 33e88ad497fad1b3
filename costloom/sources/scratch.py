"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss.

A table exists until it is released, until the :func:`scope` that created it exits, or otherwise until the
application ends.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from costloom.session import get_shuffle_partitions
from costloom.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


class _MaterializedTable(NamedTuple):
    path: str
    measures: Observation


class Scope:
    """Tracks the scratch paths and broadcast variables to clean up after one step of a job."""

    def __init__(self, parent: "Scope | None") -> None:
        self._outer = parent
        self._disposals: dict[object, Callable[[], None]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Let a :func:`materialize` result outlive this scope by transferring it to the parent scope, if any."""
        path = _tables[df].path
        if (cleanup := self._disposals.pop(path, None)) and self._outer:
            self._outer._disposals[path] = cleanup
        return df


_application_folders: dict[str, str] = {}
_init_lock = threading.Lock()
_tables: WeakKeyDictionary[DataFrame, _MaterializedTable] = WeakKeyDictionary()
_current_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may leave it unset, defaulting to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"file://{tempfile.gettempdir()}"


@contextmanager
def scope() -> Iterator[Scope]:
    """Clean up the scratch paths and broadcast variables created in the block when it exits, even on failure.

    Tables passed to :meth:`Scope.keep` are retained.
    """
    new_scope = Scope(_current_scope.get())
    token = _current_scope.set(new_scope)
    try:
        yield new_scope
    finally:
        _current_scope.reset(token)
        for cleanup in new_scope._disposals.values():
            cleanup()


def new_path(spark: SparkSession) -> str:
    """Return a unique scratch path, deleted when the current scope exits, or on application exit if there is none."""
    app_id = spark.sparkContext.applicationId
    with _init_lock:
        if app_id not in _application_folders:
            folder = f"{get_checkpoint_dir(spark)}/costloom-{uuid.uuid4().hex}"
            Folder(spark, folder).create_temporary()
            _application_folders[app_id] = folder
    path = f"{_application_folders[app_id]}/{uuid.uuid4().hex}"
    _register_cleanup(path, lambda: Folder(spark, path).remove())
    return path


def broadcast[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size to the executors, and destroy it when the current scope exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast_var, broadcast_var.destroy)
    return broadcast_var


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **aggregates: Column
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, using ``spark`` if given.

    Besides truncating the lineage, this enables column pruning downstream and gives Spark the table's actual
    size, so a small table is broadcast without shuffling the other side of a join and a large one is not.
    The row count and any ``aggregates`` are computed during the write; see :func:`measures`.
    """
    spark = spark or rows.sparkSession
    table_info, writer = _prepare_write(rows, spark, aggregates)
    writer.parquet(table_info.path)
    materialized_df = spark.read.schema(rows.schema).parquet(table_info.path)
    _tables[materialized_df] = table_info
    return materialized_df


def materialize_partitioned(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`materialize`, but preserve the partitioning of ``rows`` that are already shuffled by ``keys``.

    The table has one bucket per shuffle partition, so aggregations and windows whose keys include ``keys`` need no
    shuffle. Spark only tracks bucketing in its catalog, so the table is briefly registered as an external table.
    """
    spark = rows.sparkSession
    table_name = f"costloom_{uuid.uuid4().hex}"
    table_info, writer = _prepare_write(rows, spark, {})
    writer.bucketBy(get_shuffle_partitions(spark), *keys).saveAsTable(
        table_name, "parquet", path=table_info.path
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _tables[bucketed_df] = table_info
    return bucketed_df


def measures(df: DataFrame) -> dict[str, Any]:
    """Return the row count (``rows``) and aggregates of a :func:`materialize` result without triggering a job."""
    return _tables[df].measures.get


def get_stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a :func:`materialize` result."""
    return Folder(df.sparkSession, _tables[df].path).size()


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. Call this only when nothing will read them again.

    Other DataFrames are ignored, so a loop can release its previous state without checking if it was materialized.
    """
    for df in dfs:
        if table_info := _tables.pop(df, None):
            Folder(df.sparkSession, table_info.path).remove()


def _prepare_write(
    rows: DataFrame, spark: SparkSession, aggregates: dict[str, Column]
) -> tuple[_MaterializedTable, DataFrameWriter]:
    table_info = _MaterializedTable(new_path(spark), Observation())
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        table_info,
        rows.observe(table_info.measures, expr("count(*) AS rows"), *agg_exprs).write,
    )


def _register_cleanup(resource: object, cleanup: Callable[[], None]) -> None:
    if active_scope := _current_scope.get():
        active_scope._disposals[resource] = cleanup
