"""Tests for input validation, table publishing and resuming interrupted runs."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from costloom import REVISED, cli
from costloom.errors import MissingTableError, SchemaError
from costloom.jobs import JOBS
from costloom.operators import generic
from costloom.plans import linking
from costloom.plans.full_run import STAGE_TABLES, full_cost_run
from costloom.sources import schemas, scratch
from costloom.sources.inputs import Inputs
from costloom.sources.warehouse import Warehouse
from tests.building import (
    NEW_YEAR,
    add_file,
    make_arrow_table,
    make_df,
    line,
    rate,
    update,
    write_inputs,
    write_market,
)
from tests.comparing import rows


def test_missing_and_mistyped_columns_are_rejected_and_extra_columns_dropped(
    spark, tmp_path
):
    taxonomy_df = Inputs(spark, write_inputs(tmp_path)).taxonomy
    taxonomy_df.selectExpr("1 AS code", "classification").write.parquet(
        f"{tmp_path}/faulty/provider_taxonomy.parquet"
    )
    with pytest.raises(
        SchemaError, match="code is int, expected string; display_name is missing"
    ):
        Inputs(spark, tmp_path / "faulty").require("provider_taxonomy")
    extra_column_inputs = Inputs(
        spark, tmp_path, provider_taxonomy=taxonomy_df.selectExpr("1 AS extra", "*")
    )
    assert extra_column_inputs.taxonomy.columns == taxonomy_df.columns


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    table = make_arrow_table([update(1, 0, 5)], schemas.RATE_UPDATES)
    naive_table = table.set_column(
        1, "published_at", table["published_at"].cast("timestamp[us]")
    )
    pq.write_table(naive_table, tmp_path / "rate_updates.parquet")
    assert rows(Inputs(spark, tmp_path).rate_updates, "unix_seconds(published_at)") == [
        (NEW_YEAR.timestamp(),)
    ]


def test_csv_spec_preserves_empty_modifiers_leading_zeros_and_whitespace(
    spark, tmp_path
):
    lines = [
        line("00450", encounter_name='Scan, "basic"', remark="extra"),
        line(" B", modifier="26", weight=None),
    ]
    with (tmp_path / "encounter_structure.csv").open("w", newline="") as file:
        writer = csv.DictWriter(
            file, ["remark", *reversed(schemas.ENCOUNTER_STRUCTURE)]
        )
        writer.writeheader()
        writer.writerows(lines)
    assert rows(
        Inputs(spark, tmp_path).spec,
        "billing_code",
        "modifier",
        "weight",
        "encounter_name",
    ) == [
        (" B", "26", None, "Scan"),
        ("00450", "", 1.0, 'Scan, "basic"'),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    def mock_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={scratch.CHECKPOINT_DIR: checkpoint_dir}
        )

    assert (
        scratch.get_checkpoint_dir(mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_dir(mock_session("local[2]", None)).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(mock_session("yarn", None))


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", warehouse.read("numbers").filter("id > 0"))
    assert rows(warehouse.read("numbers")) == [(1,), (2,)]
    assert warehouse.publish("numbers", spark.range(3).filter("false")).columns == [
        "id"
    ]
    assert warehouse.current("numbers").rows == 0


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    spark.range(9).write.parquet(f"{tmp_path}/numbers/v000001")
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.publish(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
        )
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_only_versions_from_same_run_are_removed(spark, tmp_path):
    Warehouse(spark, tmp_path).publish("numbers", spark.range(1))
    later_run = Warehouse(spark, tmp_path)
    for size in range(4):
        later_run.publish("numbers", spark.range(size))
    assert sorted(path.name for path in (tmp_path / "numbers").iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]


def test_appended_parts_are_compacted_without_rewriting_large_part(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append("numbers", spark.range(100), lambda df: df.distinct())
    for offset in range(9):
        warehouse.append(
            "numbers", spark.range(200 + offset, 202 + offset), lambda df: df.distinct()
        )
    assert warehouse.current("numbers").parts == {
        "v000001": 100,
        "v000010": 9,
        "v000011": 2,
    }
    assert rows(warehouse.read("numbers").distinct()) == list(
        zip([*range(100), *range(200, 210)])
    )
    assert warehouse.superseded("numbers") == []


def test_replace_rows_rewrites_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        "numbers", spark.range(0, 40, numPartitions=4).selectExpr("'old' AS age", "id")
    )
    warehouse.replace_rows(
        "numbers", spark.range(2), spark.range(1).selectExpr("id", "'new' AS age")
    )
    assert list(warehouse.current("numbers").parts.values()) == [10, 10, 10, 9]
    assert rows(warehouse.read("numbers")) == [
        ("new", 0),
        *(("old", row_id) for row_id in range(2, 40)),
    ]


def test_cli_lists_current_and_superseded_paths(spark, tmp_path, capsys):
    for size in (1, 2):
        Warehouse(spark, tmp_path).publish("numbers", spark.range(size))
    cli.main(["tables", str(tmp_path)])
    entry = json.loads(capsys.readouterr().out)
    assert (entry["table"], entry["rows"], entry["superseded"]) == (
        "numbers",
        2,
        [f"{tmp_path}/numbers/v000001"],
    )
    assert rows(spark.read.parquet(*entry["paths"])) == [(0,), (1,)]


def test_only_scratch_tables_are_released(spark, tmp_path):
    temp_df = scratch.materialize(spark.range(3))
    output_df = Warehouse(spark, tmp_path).publish("ids", spark.range(3))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, output_df)]
    scratch.release(temp_df, output_df)
    assert [file.exists() for file in files] == [False, True]


@pytest.fixture(scope="module")
def resumed(spark, small_sample, tmp_path_factory):
    """Fail a run with the revised rules midway, record the completed tables, then resume it."""
    output_dir = tmp_path_factory.mktemp("resumed")
    warehouse = Warehouse(spark, output_dir / "revised")

    def simulate_failure(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(generic, "group_costs", simulate_failure)
        full_cost_run(spark, small_sample, output_dir, rules=REVISED)
    completed_tables = {
        table: warehouse.current(table)
        for table in STAGE_TABLES
        if warehouse.current(table)
    }
    spark.range(5).write.parquet(f"{warehouse.folder}/generic_group_costs/v000001")
    run_log = full_cost_run(spark, small_sample, output_dir, rules=REVISED)
    return SimpleNamespace(
        warehouse=warehouse, finished=completed_tables, run_log=run_log
    )


def test_listing_is_written_in_sort_order(spark, resumed):
    files = sorted(
        Path(resumed.warehouse.current("generic_cost_listing").path).glob("*.parquet")
    )
    sort_cols = (
        "service_codes",
        "encounter_variation_code",
        "entity_type_code",
        "aggregation_type",
    )
    written_rows = [
        tuple(row)
        for path in files
        for row in spark.read.parquet(str(path)).select(*sort_cols).collect()
    ]
    assert written_rows == rows(
        resumed.warehouse.read("generic_cost_listing"), *sort_cols
    )


def test_null_service_code_arrays_and_elements_sort_last(spark):
    expected = [[], ["11"], ["11", "22"], ["11", None], ["22"], [None], None]
    listing_df = make_df(
        spark, zip(reversed(expected)), "service_codes array<string>"
    ).selectExpr(
        "*",
        "'V1' AS encounter_variation_code",
        "'1' AS entity_type_code",
        "1 AS aggregation_type",
    )
    assert [
        row.service_codes for row in generic.sort_listing(listing_df).collect()
    ] == expected


def test_linking_validates_published_table_schemas(spark, resumed, tmp_path):
    costs_df = resumed.warehouse.read("provider_variation_costs")
    Warehouse(spark, tmp_path).publish(
        "provider_variation_costs", costs_df.drop("w_avg")
    )
    with pytest.raises(SchemaError, match="w_avg is missing"):
        linking.link_published_tables(spark, tmp_path)


def test_changed_inputs_trigger_recomputation(spark, tmp_path):
    input_dir = write_market(tmp_path / "in", [rate(0)], [line("A")])
    assert (
        dict(rows(full_cost_run(spark, input_dir, tmp_path / "out")))[
            "linked_encounter_costs"
        ]
        == 0
    )
    add_file(input_dir, "negotiated_rates", [rate(10)])
    assert (
        dict(rows(full_cost_run(spark, input_dir, tmp_path / "out")))[
            "linked_encounter_costs"
        ]
        == 1
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []
