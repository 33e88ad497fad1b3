"""Versioned table storage.

Each table is stored under ``<output>/<table>``. Publishing writes a new version (``v000001``, ``v000002``, ...)
and then commits it by writing a manifest. Readers see the latest version that has a manifest, so overwrites
are atomic, an interrupted job leaves the previous version current, and a table can be overwritten with data
derived from itself. Versions written by previous runs are never deleted.

A version need not be a full copy: its manifest can reference files or directories from earlier versions.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from costloom.errors import MissingTableError
from costloom.sources import scratch
from costloom.sources.folders import Folder

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"

# Minimum number of similarly sized appended parts that triggers compaction.
_PARTS_PER_COMPACTION = 8


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its location, row count, file format, schema and job metadata.

    ``kept`` maps the directories or files retained from earlier versions to their row counts.
    """

    path: str
    rows: int
    file_format: str
    schema: dict[str, Any]
    notes: dict[str, Any]
    kept: dict[str, int] = field(default_factory=dict)

    @property
    def parts(self) -> dict[str, int]:
        """Row counts of this version's directories and files, keyed by table-relative path, oldest first."""
        return {
            **self.kept,
            self.path.rpartition("/")[2]: self.rows - sum(self.kept.values()),
        }

    @property
    def paths(self) -> list[str]:
        """Full paths of all directories and files needed to read this version."""
        return [f"{self.path.rpartition('/')[0]}/{part}" for part in self.parts]


class Warehouse:
    """Versioned tables in an output directory. Concurrent writes to the same table are not supported.

    If ``folder`` is omitted, tables are stored in scratch space for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            scratch.new_path(spark) if folder is None else str(folder).rstrip("/")
        )
        self._own_versions: dict[str, list[TableVersion]] = {}

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at the given subdirectory."""
        return Warehouse(self.spark, f"{self.folder}/{name}")

    def publish(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        notes: dict[str, Any] | None = None,
        kept: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Commit ``rows`` and any ``kept`` parts of the current version as a new version, and return its data."""
        kept = dict(kept or {})
        path = self._version_path(
            table, max(self._version_numbers(table), default=0) + 1
        )
        write_metrics = Observation()
        rows.observe(write_metrics, expr("count(*) AS rows")).write.save(
            path, format=file_format, partitionBy=list(partition_by) or None
        )
        manifest = {
            "rows": write_metrics.get["rows"] + sum(kept.values()),
            "file_format": file_format,
            "schema": rows.schema.jsonValue(),
            "notes": notes or {},
            "kept": kept,
        }
        Folder(self.spark, path).write_text(_MANIFEST, json.dumps(manifest))
        log.info("published %s rows as %s", manifest["rows"], path)
        version = TableVersion(path, **manifest)
        self._retire_own_versions(table, newest=version)
        return self._open(version)

    def append(
        self,
        table: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Append ``compact(rows)`` to a merge-on-read table, such as a change log.

        Only the new rows are written, so readers must apply ``compact`` to the whole table. The most recent parts
        are compacted once there are enough of them and the oldest is no larger than the rest combined, so each
        row is rewritten only a logarithmic number of times.
        """
        version = self.current(table)
        self.publish(table, compact(rows), notes=notes, kept=version and version.parts)
        version = self.current(table)
        sizes = list(version.parts.values())
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - start >= _PARTS_PER_COMPACTION:
            compacted_df = compact(self._open(version, version.paths[start:]))
            self.publish(
                table,
                compacted_df,
                notes=notes,
                kept=dict(list(version.parts.items())[:start]),
            )

    def replace_rows(
        self,
        table: str,
        keys: DataFrame,
        rows: DataFrame,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Replace all records matching ``keys`` with ``rows``, rewriting only the affected files (copy-on-write)."""
        target_df = self.read(table).selectExpr(
            "*", "substring_index(_metadata.file_path, '/', -2) AS _file"
        )
        row_counts = dict(target_df.groupBy("_file").count().collect())
        matched_df = target_df.join(keys, keys.columns, "left_semi")
        affected_files = {
            name for (name,) in matched_df.select("_file").distinct().collect()
        }
        affected_df = self._open(
            self.current(table),
            [f"{self.folder}/{table}/{name}" for name in affected_files],
        )
        merged_df = (
            affected_df.join(keys, keys.columns, "left_anti")
            .unionByName(rows)
            .select(*affected_df.columns)
        )
        retained_files = {
            name: count
            for name, count in sorted(row_counts.items())
            if name not in affected_files
        }
        self.publish(
            table,
            merged_df.hint("rebalance", *keys.columns),
            notes=notes,
            kept=retained_files,
        )

    def tables(self) -> list[str]:
        """List the tables that have a committed version."""
        return [
            name
            for name in Folder(self.spark, self.folder).names()
            if self.current(name)
        ]

    def superseded(self, table: str) -> list[str]:
        """List the paths of older, unreferenced versions. They can be deleted once their readers have finished."""
        version = self.current(table)
        paths = (
            self._version_path(table, number)
            for number in sorted(self._version_numbers(table))
        )
        return [
            path
            for path in paths
            if version and path < version.path and not _references_folder(version, path)
        ]

    def current(self, table: str) -> TableVersion | None:
        """Return the latest committed version of ``table``, or None if there is none."""
        for number in sorted(self._version_numbers(table), reverse=True):
            path = self._version_path(table, number)
            manifest = Folder(self.spark, path).read_text(_MANIFEST)
            if manifest is not None:
                return TableVersion(path, **json.loads(manifest))
        return None

    def notes(self, table: str) -> dict[str, Any]:
        """Return the current version's job metadata, or an empty dict if ``table`` was never published."""
        version = self.current(table)
        return version.notes if version else {}

    def read(self, table: str) -> DataFrame:
        """Read the current version of ``table``."""
        version = self.current(table)
        if version is None:
            raise MissingTableError(f"{self.folder} holds no finished table {table}")
        return self._open(version)

    def _retire_own_versions(self, table: str, newest: TableVersion) -> None:
        """Delete versions written by this instance that neither of its last two versions references.

        The previous version is retained because a reader may still be using it.
        """
        written_versions = self._own_versions.setdefault(table, [])
        written_versions.append(newest)
        for version in written_versions[:-2]:
            if not any(
                _references_folder(recent, version.path)
                for recent in written_versions[-2:]
            ):
                Folder(self.spark, version.path).remove()
                written_versions.remove(version)

    def _open(self, version: TableVersion, paths: list[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return self.spark.read.load(
            version.paths if paths is None else paths, version.file_format, schema
        )

    def _version_path(self, table: str, number: int) -> str:
        return f"{self.folder}/{table}/v{number:06d}"

    def _version_numbers(self, table: str) -> list[int]:
        names = Folder(self.spark, f"{self.folder}/{table}").names()
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)]


def _references_folder(version: TableVersion, folder: str) -> bool:
    return any(f"{path}/".startswith(f"{folder}/") for path in version.paths)
