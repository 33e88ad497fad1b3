"""Tests for packing and repairing a flat rate file."""

import math
import re

import pytest

from costloom import session
from costloom.errors import IntegrityError
from costloom.operators import packing, repair
from costloom.plans.rate_files import (
    pack_rate_file,
    repair_rate_file,
    restore_rate_file,
)
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse
from tests.building import rate, write_inputs
from tests.comparing import assert_matches_reference, rows
from tests.test_plans import get_query_plan


@pytest.fixture(scope="module")
def packed(crowded, tmp_path_factory):
    """Pack a rate file with near-duplicates and a skewed TIN; return the input directory and output warehouse."""
    near_duplicates = [
        {"places": places}
        for places in (
            None,
            [],
            [None],
            [""],
            ["11", "22"],
            ["22", "11"],
            ["11,22"],
            ["11", None],
        )
    ] + [
        {"name": "", "description": None},
        {"name": None, "description": ""},
        {"name": None, "description": None},
    ]
    rates = [
        rate(5, npi=npi, **overrides)
        for overrides in near_duplicates
        for npi in (2, 1, 1)
    ]
    rates += [rate(math.nan, npi=npi) for npi in (None, 3, None, -1)]
    rates += [
        rate(0.0, npi=1),
        rate(-0.0, npi=2),
        rate(None, npi=None),
        rate(5, npi=1, tin_value=None),
    ]
    rates += [
        rate(amount, npi=npi, tin_value="HOT")
        for npi in range(3000)
        for amount in (1, 2)
    ]
    flat_dir, output_dir = map(tmp_path_factory.mktemp, ("flat", "packed"))
    input_dir = write_inputs(flat_dir, negotiated_rates=rates)
    pack_rate_file(crowded, input_dir, output_dir)
    return input_dir, Warehouse(crowded, output_dir)


def test_groups_are_distinct_npi_sets_per_tin_and_are_never_split(packed):
    groups_df, lines_df = map(packed[1].read, packing.PackedRates._fields)
    assert rows(groups_df, "tin_value", "npis", "price_lines") == [
        ("HOT", list(range(3000)), 2),
        ("T1", [-1, 3, None], 1),
        ("T1", [1, 2], 12),
        ("T1", [None], 1),
        (None, [1], 1),
    ]
    assert rows(lines_df.groupBy("group_id").count()) == rows(
        groups_df, "group_id", "price_lines"
    )


def test_packed_tables_restore_distinct_input_rows(spark, packed):
    restored_df = restore_rate_file(spark, packed[1].folder)
    distinct_df = Inputs(spark, packed[0]).rates.distinct()
    assert restored_df.dtypes == distinct_df.dtypes and restored_df.count() == 6029
    assert distinct_df.exceptAll(restored_df).isEmpty() and distinct_df.count() == 6029


@pytest.mark.parametrize(
    "members",
    ["slice(npis, 1, 2999)", "npis || array(-7L)", "npis || slice(npis, 1, 1)"],
)
def test_round_trip_check_fails_on_missing_extra_or_duplicate_rows(
    spark, packed, members
):
    groups_df, lines_df = map(
        Warehouse(spark, packed[1].folder).read, packing.PackedRates._fields
    )
    corrupted = packing.PackedRates(
        groups_df.selectExpr("group_id", f"{members} AS npis"), lines_df
    )
    with pytest.raises(IntegrityError, match="do not restore"):
        packing.verify_round_trip(corrupted, Inputs(spark, packed[0]).rates)


def test_restore_rejects_tables_from_different_packing_runs(spark, packed, tmp_path):
    for table in packing.PackedRates._fields:
        Warehouse(spark, tmp_path).publish(
            table, packed[1].read(table), notes={"packing": table}
        )
    with pytest.raises(IntegrityError, match="not packed together"):
        restore_rate_file(spark, tmp_path)


def test_packed_sample_groups_match_sql_reference(spark, sample):
    assert (
        assert_matches_reference(
            pack_rate_file(spark, sample).drop("group_id"), "provider_groups", sample
        )
        > 0
    )


def test_packing_shuffles_rates_once_then_only_group_members(
    spark, sample, capsys, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, capsys))
        return materialize(df)

    monkeypatch.setattr(packing, "materialize", materialize_spy)
    packing.pack(Inputs(spark, sample).rates)
    assert re.findall(r"(\w+)partitioning\((\w+)", "".join(plans)) == [
        ("range", "billing_code"),
        ("hash", "tin_type"),
    ]


def test_repaired_rate_deduplication_range_partitions_by_billing_code(
    spark, sample, capsys
):
    plan = get_query_plan(
        repair.deduplicate_repaired(
            repair.normalize_rates(Inputs(spark, sample).rates)
        ),
        capsys,
    )
    assert re.findall(r"(\w+)partitioning\((\w+)", plan) == [("range", "billing_code")]
