"""Tests that external readers (pyarrow, DuckDB) can read releases given only a directory and a table name."""

import json
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from costloom import cli
from costloom.errors import MissingTableError
from costloom.plans.releases import publish_cost_releases
from costloom.sources.folders import Folder
from costloom.sources.releases import ReleaseStore
from tests.building import rate, update
from tests.comparing import rows

TABLES = ("first", "second")


class SimulatedCrash(Exception):
    pass


def publish(store, size, tables=TABLES):
    """Publish tables of ``size`` rows as release ``str(size)``; return the names of those that had to be computed."""
    computed_tables = []

    def build(write):
        for table in tables:
            write(
                table,
                lambda: computed_tables.append(table)
                or store.spark.range(size, numPartitions=1),
            )

    store.publish(str(size), "source", build)
    return computed_tables


def get_table_row_counts(root_dir):
    return [
        (
            pq.read_table(root_dir / table).num_rows
            if (root_dir / table).exists()
            else None
        )
        for table in TABLES
    ]


def get_file_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def assert_listed_row_counts_match(store):
    for table in store.tables():
        assert (
            pq.read_table(f"{store.folder}/{table.location}").num_rows
            == table.row_count
        )


# Publish steps: begin, write metadata for both tables, commit, then move each table's old version out and new one in.
@pytest.mark.parametrize(
    ("steps", "seen", "computed_again"),
    [
        (0, [1, 1], ["first", "second"]),
        (2, [1, 1], ["second"]),
        (3, [1, 1], []),
        (4, [1, 1], []),
        (5, [None, 1], []),
        (6, [2, 1], []),
        (7, [2, None], []),
    ],
)
def test_crash_at_any_step_exposes_no_partial_tables_and_is_recoverable(
    spark, tmp_path, steps, seen, computed_again
):
    publish(ReleaseStore(spark, tmp_path), 1)
    remaining_steps = iter(range(steps))

    def inject_crash(func):
        def wrapper(*args):
            if next(remaining_steps, None) is None:
                raise SimulatedCrash
            func(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_text", inject_crash(Folder.write_text))
        patch.setattr(Folder, "move_to", inject_crash(Folder.move_to))
        publish(ReleaseStore(spark, tmp_path), 2)
    new_store = ReleaseStore(spark, tmp_path)
    assert get_table_row_counts(tmp_path) == seen
    assert_listed_row_counts_match(new_store)
    assert {
        table.release for table in new_store.tables() if table.status == "current"
    } == {"2" if steps > 3 else "1"}

    assert publish(new_store, 2) == computed_again
    assert get_table_row_counts(tmp_path) == [2, 2]
    assert [table.status for table in new_store.tables()] == ["superseded"] * 2 + [
        "current"
    ] * 2
    assert_listed_row_counts_match(new_store)


def test_prune_keeps_current_release_and_releases_from_other_runs(spark, tmp_path):
    publish(ReleaseStore(spark, tmp_path), 1)
    store = ReleaseStore(spark, tmp_path)
    publish(store, 2)
    publish(store, 0, ["second"])
    assert [table.release for table in store.prune()] == ["1", "1"]
    assert [(table.release, table.status) for table in store.tables()] == [
        ("1", "superseded")
    ] * 2 + [("0", "current")]
    assert get_table_row_counts(tmp_path) == [None, 0]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_superseded_release_can_be_read_and_reinstated_until_pruned(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path)
    publish(store, 1)
    publish(store, 2)
    assert store.read("first", "1").count() == 1
    cli.main(["releases", str(tmp_path), "--reinstate", "1"])
    assert (
        get_table_row_counts(tmp_path) == [1, 1]
        and store.read("first", "2").count() == 2
    )
    assert store.prune() == [] and get_table_row_counts(tmp_path) == [1, 1]
    assert [(table.release, table.status) for table in store.tables()] == [
        ("1", "current")
    ] * 2
    with pytest.raises(MissingTableError):
        store.reinstate("2")


def test_publish_rejects_reused_release_name_and_unmanaged_directory(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path)
    publish(store, 1, ["first"])
    with pytest.raises(ValueError, match="choose a new name"):
        store.publish("1", "another source", lambda write: None)
    spark.range(5).write.parquet(str(tmp_path / "second"))
    with pytest.raises(FileExistsError):
        publish(store, 2)
    assert get_table_row_counts(tmp_path) == [1, 5]
