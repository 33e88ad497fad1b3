"""Releases: versioned sets of tables that are committed together and exposed as plain Parquet at stable paths.

    <output>/<table>                       the *live path*, holding the table's data for the current release
    <output>/releases/000001/<table>-1     the *versioned path* (``home``), where it is staged and later archived
    <output>/releases/000001/begun.json    the release's name and source
    <output>/releases/000001/tables.json   the table manifest; writing this file commits the release

Live paths do not change until all tables are written and the release is committed. Each table's folder is then renamed
into place, so a live path holds a complete table or is briefly missing. This requires a file system with atomic folder
renames, such as HDFS or a shared disk. An output folder supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from costloom.errors import MissingTableError
from costloom.sources import scratch
from costloom.sources.folders import Folder

log = logging.getLogger(__name__)

CURRENT, SUPERSEDED = "current", "superseded"

_RELEASES = "releases"
_BEGUN = "begun.json"
_COMMITTED = "tables.json"

# Marks a table's folder as complete and records its versioned path. Parquet readers skip underscore-prefixed files.
_TABLE_METADATA_FILE = "_table.json"


class StoredTable(NamedTuple):
    """One table of a committed release. Its ``location`` is relative to the output folder."""

    release: str
    table_name: str
    status: str
    row_count: int
    location: str


class _Release(NamedTuple):
    folder: str
    name: str
    source: str
    tables: dict[str, dict[str, Any]] | None


# Writes a named table to a release, unless an earlier attempt already did, and returns the stored table.
TableWriter = Callable[[str, Callable[[], DataFrame]], DataFrame]


class ReleaseStore:
    """Manages the releases in one output folder, which defaults to scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            scratch.new_path(spark) if folder is None else str(folder).rstrip("/")
        )
        self._own_homes: set[str] = set()

    def publish(
        self, name: str, source: str, build: Callable[[TableWriter], None]
    ) -> None:
        """Publish the tables written by ``build`` as the current release. ``source`` identifies their inputs.

        Retrying after an interruption reuses the finished tables and completes the release. Publishing is idempotent:
        repeating the call writes nothing, and reusing the name with a different source raises ``ValueError``.
        """
        self._switch()
        if existing := self._committed().get(name):
            if existing.source != source:
                raise ValueError(
                    f"release {name!r} was published from other inputs or rules; choose a new name"
                )
            return

        resumable = [
            latest
            for latest in self._releases()[-1:]
            if (latest.name, latest.source) == (name, source)
        ]
        folder = resumable[0].folder if resumable else self._begin(name, source)
        manifest = {}

        def write_table(table: str, build_df: Callable[[], DataFrame]) -> DataFrame:
            manifest[table] = self._write(folder, table, build_df)
            return self.spark.read.parquet(f"{self.folder}/{manifest[table]['home']}")

        build(write_table)
        self._commit(folder, manifest)

    def reinstate(self, name: str) -> None:
        """Roll back to a superseded release without copying data. All of its tables must still exist."""
        release = self._committed().get(name)
        if release is None or sum(
            table.release == name for table in self.tables()
        ) < len(release.tables):
            raise MissingTableError(
                f"{self.folder} does not hold the whole release {name!r}"
            )
        self._commit(self._begin(name, release.source), release.tables)

    def current(self) -> str | None:
        """Return the name of the current release, or ``None`` if none has been committed."""
        return next(reversed(self._committed()), None)

    def tables(self) -> list[StoredTable]:
        """List the stored tables of all committed releases, with the current release last.

        After an interruption, the current release's tables may still be at their versioned paths.
        """
        committed = list(self._committed().values())
        return [
            StoredTable(
                release.name,
                table,
                CURRENT if release is committed[-1] else SUPERSEDED,
                meta["rows"],
                path,
            )
            for release in committed
            for table, meta in release.tables.items()
            for path in (table, meta["home"])
            if self._read(path, _TABLE_METADATA_FILE) == meta
        ]

    def read(self, table: str, release: str) -> DataFrame:
        """Read a table from a current or superseded release. The result is valid until the current release changes."""
        for stored_table in self.tables():
            if (stored_table.table_name, stored_table.release) == (table, release):
                return self.spark.read.parquet(f"{self.folder}/{stored_table.location}")
        raise MissingTableError(
            f"{self.folder} holds no table {table} of a release {release!r}"
        )

    def prune(self) -> list[StoredTable]:
        """Delete the superseded tables written by this instance, and return the remaining superseded tables.

        The current release is always retained. So are tables written by other runs, whose owners can delete them
        once their readers have finished.
        """
        self._switch()
        superseded = [table for table in self.tables() if table.status == SUPERSEDED]
        for versioned_path in self._own_homes.intersection(
            table.location for table in superseded
        ):
            self._at(versioned_path).remove()
        return [table for table in superseded if table.location not in self._own_homes]

    def _begin(self, name: str, source: str) -> str:
        folder = f"{_RELEASES}/{max(map(int, self._numbers()), default=0) + 1:06d}"
        self._at(folder).write_text(
            _BEGUN, json.dumps({"name": name, "source": source})
        )
        return folder

    def _commit(self, folder: str, manifest: dict[str, dict[str, Any]]) -> None:
        self._at(folder).write_text(_COMMITTED, json.dumps(manifest, sort_keys=True))
        self._switch()
        log.info("%s/%s is the current release", self.folder, folder)

    def _write(
        self, folder: str, table: str, build_df: Callable[[], DataFrame]
    ) -> dict[str, Any]:
        """Stage a table in an uncommitted release and return its metadata.

        A completed earlier attempt is reused. Each new attempt writes to its own versioned path.
        """
        if not re.fullmatch(r"[A-Za-z]\w*", table) or table == _RELEASES:
            raise ValueError(f"{table!r} cannot name a table")
        if self._at().has(table) and not self._at(table).has(_TABLE_METADATA_FILE):
            raise FileExistsError(
                f"{self.folder}/{table} is there, and belongs to no release"
            )
        attempts = [
            int(name.partition("-")[2])
            for name in self._at(folder).names()
            if name.startswith(f"{table}-")
        ]
        if attempts and (
            meta := self._read(
                f"{folder}/{table}-{max(attempts)}", _TABLE_METADATA_FILE
            )
        ):
            return meta
        versioned_path = f"{folder}/{table}-{max(attempts, default=0) + 1}"
        observation = Observation()
        build_df().observe(observation, expr("count(*) AS rows")).write.parquet(
            f"{self.folder}/{versioned_path}"
        )
        self._own_homes.add(versioned_path)
        meta = {"home": versioned_path, "rows": observation.get["rows"]}
        self._at(versioned_path).write_text(_TABLE_METADATA_FILE, json.dumps(meta))
        return meta

    def _switch(self) -> None:
        """Archive superseded tables and promote the latest committed release to the live paths. Idempotent."""
        manifests = [release.tables for release in self._committed().values()]
        for table in sorted(set().union(*manifests)):
            live_meta = self._read(table, _TABLE_METADATA_FILE)
            target_meta = manifests[-1].get(table)
            if live_meta and live_meta != target_meta:
                self._at(table).move_to(self._at(live_meta["home"]))
            if target_meta and live_meta != target_meta:
                self._at(target_meta["home"]).move_to(self._at(table))

    def _committed(self) -> dict[str, _Release]:
        """Return the committed releases by name, ordered by when each last became current."""
        by_name = {}
        for release in self._releases():
            if release.tables is not None:
                by_name.pop(release.name, None)
                by_name[release.name] = release
        return by_name

    def _releases(self) -> list[_Release]:
        folders = (f"{_RELEASES}/{version}" for version in self._numbers())
        candidates = ((folder, self._read(folder, _BEGUN)) for folder in folders)
        return [
            _Release(folder, **meta, tables=self._read(folder, _COMMITTED))
            for folder, meta in candidates
            if meta
        ]

    def _numbers(self) -> list[str]:
        return sorted(filter(str.isdecimal, self._at(_RELEASES).names()), key=int)

    def _read(self, folder: str, name: str) -> Any:
        return json.loads(self._at(folder).read_text(name) or "null")

    def _at(self, folder: str = "") -> Folder:
        return Folder(self.spark, f"{self.folder}/{folder}")
