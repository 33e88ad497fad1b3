"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from costloom.sources.warehouse import Warehouse
from costloom.streaming.alerts import stream_component_alerts, stream_price_jump_alerts
from costloom.streaming.tables import stream_latest_rates, stream_rate_intake
from tests.building import add_file, line, rate, update, write_inputs
from tests.comparing import rows


def remove_last_commit(output_dir):
    """Delete each stream's last commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(output_dir.glob("**/_progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_invalid_upserts_are_quarantined_once(spark, tmp_path):
    updates = [
        update(1, 1, 10),
        update(2, 1, 0),
        update(3, 1, 10, code="Z"),
        update(4, 1, None, "delete"),
    ]
    input_dir = write_inputs(
        tmp_path / "in", rate_updates=updates * 2, encounter_structure=[line("A")]
    )
    assert rows(
        stream_rate_intake(spark, input_dir, tmp_path / "out"), "update_id"
    ) == [(1,)]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "base" / "quarantined_updates")
    )
    assert rows(quarantine_df, "update_id", "outcome") == [
        (2, "too_low"),
        (3, "code_not_needed"),
    ]


def test_component_alert_window_is_one_week_inclusive_in_both_directions(
    spark, tmp_path
):
    components = [
        update(i, day, 150, modifiers=["26"])
        for i, day in enumerate((2.99, 3, 17, 17.01), start=2)
    ]
    input_dir = write_inputs(tmp_path, rate_updates=components)
    add_file(input_dir, "rate_updates", [update(1, 10, 100)])
    alerts_df = stream_component_alerts(spark, input_dir, files_per_batch=1)
    assert rows(alerts_df, "global_update_id", "component_update_id") == [
        (1, 3),
        (1, 4),
    ]


def test_single_key_batch_appends_one_row_to_latest_rates(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", rate_updates=[update(npi, 1, 10, npi=npi) for npi in range(50)]
    )
    stream_latest_rates(spark, input_dir, tmp_path / "out")
    add_file(input_dir, "rate_updates", [update(50, 2, 20, npi=7)])
    assert rows(
        stream_latest_rates(spark, input_dir, tmp_path / "out").filter("npi = 7"),
        "rate",
    ) == [(20,)]
    assert Warehouse(spark, tmp_path / "out").current("latest_rates").parts == {
        "v000001": 50,
        "v000002": 1,
    }


def test_alert_streams_read_only_affected_week_partitions(spark, tmp_path):
    def make_update_pair(update_id, day):
        return [
            update(update_id, day, 100),
            update(update_id + 1, day, 150, modifiers=["26"]),
        ]

    input_dir = write_inputs(
        tmp_path / "in",
        negotiated_rates=[rate(10)],
        rate_updates=make_update_pair(1, 100),
    )
    output_dir = tmp_path / "out"
    for job in (stream_price_jump_alerts, stream_component_alerts):
        job(spark, input_dir, output_dir)
    # Deliberately corrupt the existing week partitions so that any attempt to read them fails.
    original_files = {
        path: path.read_bytes() for path in output_dir.glob("base/*/week=*/*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"not Parquet")

    add_file(
        input_dir, "rate_updates", make_update_pair(3, 10) + make_update_pair(5, 300)
    )
    results = [
        job(spark, input_dir, output_dir)
        for job in (stream_price_jump_alerts, stream_component_alerts)
    ]
    for path, content in original_files.items():
        path.write_bytes(content)
    assert len(original_files) == 3
    assert [spark.read.parquet(*df.inputFiles()).count() for df in results] == [3, 3]
    assert (
        Warehouse(spark, output_dir / "base")
        .current("base_rates")
        .path.endswith("v000001")
    )
