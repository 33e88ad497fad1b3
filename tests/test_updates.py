"""Tests for merging change feeds into stored tables."""

import pytest

from costloom.columns import RATE, STATE
from costloom.errors import IntegrityError
from costloom.plans import updates
from costloom.plans.changing_table import MergeOnReadTable
from costloom.sources.warehouse import Warehouse
from tests.building import (
    NEW_YEAR,
    add_file,
    line,
    provider,
    rate,
    make_registry_change,
    update,
    write_inputs,
    write_market,
)
from tests.comparing import rows


def build_day_offset_sql(column):
    return f"(unix_seconds({column}) - {int(NEW_YEAR.timestamp())}) div 86400"


def test_upsert_keeps_latest_published_update_regardless_of_arrival_order(
    spark, tmp_path
):
    rates = [rate(1), rate(2), rate(3, "B", places=None), rate(4, "C"), rate(4, "C")]
    first_batch = [
        update(1, 10, 11),
        update(2, 10, 12),
        update(3, 20, None, "delete", code="B", places=None),
    ]
    input_dir = write_inputs(
        tmp_path / "in", negotiated_rates=rates, rate_updates=first_batch
    )
    expected = [(4, None), (4, None), (12, 2)]
    assert (
        rows(
            updates.upsert_rate_updates(spark, input_dir, tmp_path / "out"),
            RATE,
            "update_id",
        )
        == expected
    )

    late_update = {
        **update(4, 5, 33, code="B", places=None),
        "received_at": NEW_YEAR.replace(month=9),
    }
    new_key_updates = [
        update(5, 30, 55, code="New"),
        update(6, 30, None, "delete", npi=9),
    ]
    add_file(input_dir, "rate_updates", [late_update, first_batch[0], *new_key_updates])
    assert rows(
        updates.upsert_rate_updates(spark, input_dir, tmp_path / "out"),
        RATE,
        "update_id",
    ) == [*expected, (55, 5)]
    assert (
        Warehouse(spark, tmp_path / "out")
        .current("rates_snapshot")
        .path.endswith("v000001")
    )


@pytest.mark.parametrize("stops_at", [None, "load", "merge"])
def test_new_snapshot_discards_previous_snapshot_changes(
    spark, tmp_path, monkeypatch, stops_at
):
    old_input_dir = write_inputs(
        tmp_path / "old",
        negotiated_rates=[rate(1), rate(2, "B")],
        rate_updates=[update(1, 1, 11), update(2, 1, None, "delete", code="B")],
        provider_registry=map(provider, (1, 2)),
        registry_updates=[make_registry_change(1, 1, 2, "delete")],
    )
    new_input_dir = write_inputs(
        tmp_path / "new",
        negotiated_rates=[rate(50), rate(60, "B")],
        rate_updates=[update(3, 2, 70, code="C")],
        provider_registry=map(provider, (1, 2)),
        registry_updates=[make_registry_change(2, 2, 3)],
    )

    def simulate_failure(*_):
        raise OSError("stopped")

    cases = [
        (updates.upsert_rate_updates, RATE, [50, 60, 70]),
        (updates.upsert_registry_updates, "npi_int", [1, 2, 3]),
    ]
    for job, column, expected in cases:
        job(spark, old_input_dir, tmp_path / "out")
        if stops_at:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped"
            ):
                patch.setattr(MergeOnReadTable, stops_at, simulate_failure)
                job(spark, new_input_dir, tmp_path / "out")
        assert rows(job(spark, new_input_dir, tmp_path / "out"), column) == list(
            zip(expected)
        )


def test_single_key_batch_writes_one_row(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", rate_updates=[update(npi, 1, 10, npi=npi) for npi in range(50)]
    )
    updates.upsert_rate_updates(spark, input_dir, tmp_path / "out")
    add_file(input_dir, "rate_updates", [update(50, 200, 20, npi=7)])
    assert rows(
        updates.upsert_rate_updates(spark, input_dir, tmp_path / "out").filter(
            "npi = 7"
        ),
        RATE,
    ) == [(20,)]
    assert Warehouse(spark, tmp_path / "out").current("rates_changes").parts == {
        "v000001": 50,
        "v000002": 1,
    }


def test_registry_upsert_replaces_entire_record(spark, tmp_path):
    changes = [
        make_registry_change(2, 5, 1, state="QB"),
        make_registry_change(1, 9, 1, state=None),
        make_registry_change(3, 1, 2, "delete"),
    ]
    input_dir = write_inputs(
        tmp_path,
        provider_registry=map(provider, (1, 2, 3)),
        registry_updates=changes * 2,
    )
    assert rows(
        updates.upsert_registry_updates(spark, input_dir), "npi_int", STATE
    ) == [(1, None), (3, "QA")]


def test_registry_upsert_rejects_duplicate_providers(spark, tmp_path):
    with pytest.raises(IntegrityError, match="provider 1"):
        updates.upsert_registry_updates(
            spark, write_inputs(tmp_path, provider_registry=[provider(1)] * 2)
        )


def test_rate_history_closes_period_only_on_rate_change_or_delete(spark, tmp_path):
    changes = [
        update(1, 1, 99),
        update(2, 1, 10),
        update(3, 2, 10),
        update(4, 3, None, "delete"),
        update(5, 4, 7, "delete"),
        update(6, 5, None),
        update(7, 6, None),
        update(8, 7, 10),
    ]
    history_df = updates.rate_history(
        spark, write_inputs(tmp_path, rate_updates=changes[::-1] * 2)
    )
    periods = rows(
        history_df,
        "update_id",
        "rate",
        build_day_offset_sql("valid_from"),
        build_day_offset_sql("valid_to"),
    )
    assert periods == [(2, 10, 1, 3), (6, None, 5, 7), (8, 10, 7, None)]


def test_registry_change_is_effective_from_start_of_utc_day(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        provider_registry=[provider(1)],
        registry_updates=[
            make_registry_change(1, 10, 1, state="QB"),
            make_registry_change(2, 10, 1, state="QC"),
            make_registry_change(3, 20, 1, "delete"),
            make_registry_change(4, 10, 2),
        ],
        rate_updates=[
            update(1, 9.99, 5),
            update(2, 10, 5),
            update(3, 25, 5),
            update(4, 9, 5, npi=2),
            update(5, 9, 5, npi=None),
        ],
    )
    assert rows(
        updates.rate_updates_with_provider(spark, input_dir),
        "update_id",
        "status",
        "state",
        "change_id",
    ) == [
        (1, "registered", "QA", None),
        (2, "registered", "QC", 2),
        (3, "deleted", None, 3),
        (4, "unknown", None, None),
        (5, "unknown", None, None),
    ]


def test_rate_delete_can_remove_cost_for_unchanged_provider(spark, tmp_path):
    lines = [line("A"), line("F", side="Facility")]
    deletion = update(1, 1, None, "delete", code="F", npi=2)
    input_dir = write_market(
        tmp_path, [rate(10), rate(20, "F", npi=2)], lines, rate_updates=[deletion]
    )
    assert rows(updates.refresh_provider_costs(spark, input_dir), "npi", "change") == [
        (1, "removed"),
        (2, "removed"),
    ]
