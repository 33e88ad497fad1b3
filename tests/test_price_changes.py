"""Tests for price changes between releases, using hand-computed results, and for rejecting invalid releases."""

import pyarrow.parquet as pq
import pytest

from costloom import cli
from costloom.errors import IntegrityError
from costloom.operators.individual import compute_service_stats
from costloom.operators.price_changes import (
    Tolerance,
    compare_prices,
    verify_within_tolerance,
)
from costloom.plans.releases import publish_cost_release, release_price_changes
from costloom.sources.releases import ReleaseStore
from costloom.sources.warehouse import Warehouse
from tests.building import make_df, line, rate, update, write_market
from tests.comparing import rows

LINKED_SCHEMA = """
    prof_npi bigint, facility_npi bigint, encounter_variation_code string,
    prof_med double, facility_med double, contributing_med double
"""


def test_price_change_is_split_into_own_market_and_contributing_parts(spark):
    before = [
        (1, None, "V1", 10, 100, 5),
        (None, 2, "V1", 10, 100, None),
        (3, None, None, 0.1, 0.2, None),
    ]
    after = [
        (1, None, "V1", 10, 130, 4),
        (None, 2, "V1", 12, 90, None),
        (3, None, None, 0.3, 0, None),
    ]
    before += [
        (1, None, "V1", 1, 900, 5),
        (4, None, "V1", 7, 0, 0),
        (5, None, "V1", 4, 6, 0),
        (5, None, "V1", 6, 4, 0),
    ]
    after += [
        (4, None, "V2", 8, 0, 0),
        (5, None, "V1", 6, 4, 0),
        (5, None, "V1", 4, 6, 0),
    ] * 2
    assert rows(
        compare_prices(
            make_df(spark, before, LINKED_SCHEMA), make_df(spark, after, LINKED_SCHEMA)
        )
    ) == [
        (1, "V1", "professional", 115, 144, "raised", 0, 30, -1),
        (2, "V1", "facility", 110, 102, "lowered", -10, 2, 0),
        (3, None, "professional", 0.3, 0.3, "same", 0.2, -0.2, 0),
        (4, "V1", "professional", 7, None, "removed", None, None, None),
        (4, "V2", "professional", None, 8, "added", None, None, None),
        (5, "V1", "professional", 10, 10, "same", 0, 0, 0),
    ]


def test_tolerances_are_inclusive_and_relative_to_current_price_count(spark):
    def prices(amounts):
        return make_df(
            spark,
            [(npi, None, "V1", amount, 0, 0) for npi, amount in amounts.items()],
            LINKED_SCHEMA,
        )

    changes_df = compare_prices(
        prices(dict.fromkeys(range(5), 10)),
        prices({0: 20, 1: 21, 2: 4, 3: 5, 8: 1, 9: 1}),
    )
    verify_within_tolerance(changes_df, Tolerance(most_lost=0.2, most_jumped=0.4))
    with pytest.raises(
        IntegrityError, match="1 of 5 prices would be lost.*; 2 of 5 prices would move"
    ):
        verify_within_tolerance(changes_df, Tolerance(most_lost=0.19, most_jumped=0.39))
    verify_within_tolerance(compare_prices(prices({}), prices({})), Tolerance(0, 0))
    with pytest.raises(ValueError):
        Tolerance(most_lost=20)


def test_release_from_truncated_input_is_blocked_until_tolerance_is_raised(
    spark, tmp_path
):
    complete_dir = write_market(
        tmp_path / "whole", [rate(10), rate(30, npi=3)], [line("A")]
    )
    truncated_dir = write_market(tmp_path / "cut", [rate(12)], [line("A")])
    output_dir = tmp_path / "out"
    publish_cost_release(spark, complete_dir, output_dir, name="first", most_lost=0.1)
    with pytest.raises(IntegrityError, match="1 of 2 prices would be lost"):
        cli.main(
            [
                "publish_cost_release",
                truncated_dir,
                str(output_dir),
                "--name",
                "second",
                "--most-lost",
                "0.1",
            ]
        )
    assert ReleaseStore(spark, output_dir).current() == "first"
    assert pq.read_table(output_dir / "linked_encounter_costs").num_rows == 2

    written_files = sorted(path.name for path in output_dir.rglob("*.parquet"))
    publish_cost_release(spark, truncated_dir, output_dir, name="second", most_lost=0.5)
    assert sorted(path.name for path in output_dir.rglob("*.parquet")) == written_files
    assert pq.read_table(output_dir / "linked_encounter_costs").num_rows == 1

    cli.main(
        [
            "compare_releases",
            str(output_dir),
            str(tmp_path),
            "--before",
            "first",
            "--after",
            "second",
        ]
    )
    comparison_df = Warehouse(spark, tmp_path / "reports").read("compare_releases")
    assert rows(comparison_df, "npi", "change", "own_change") == [
        (1, "raised", 2),
        (3, "removed", None),
    ]
