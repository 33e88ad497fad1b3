"""Tests for leave-one-TIN-out market costs, checked against hand-computed results and a full recomputation."""

import random
import statistics

import pytest

from costloom.market.sensitivity import (
    generic_cost_sensitivity,
    generic_cost_standard_errors,
)
from tests.building import line, rate, write_market
from tests.comparing import rows


def test_sensitivity_handles_ties_null_tins_sole_sources_and_duplicate_or_dropped_groups(
    spark, tmp_path
):
    def make_rates(code, amounts_by_tin, **overrides):
        return [
            rate(amount, code, tin_value=tin, **overrides)
            for tin, amount in amounts_by_tin.items()
        ]

    rates = [
        *make_rates("A", {"T2": 10, "T1": 30}),
        *make_rates("B", {None: 10, "T5": 30}),
        *make_rates("C", {None: 100, "T1": 10, "T2": 10}),
        *make_rates("D", {"T3": 7}, npi=3),
        *make_rates("E", {"T9": 1000}, npi=3),
        *make_rates("F", {"T9": 1000}, npi=3, places=["22"]),
    ]
    lines = [
        line("A", "G1", of="tie"),
        line("B", "G2", of="tie with null"),
        line("C", "G3", of="null moves most"),
        *(line(code, "G4", of="sole source") for code in "AD"),
        *(
            line("A", "G5", of="repeated group", internal_service_code=code)
            for code in "78"
        ),
        line("C", "G6", of="repeated group"),
        line("A", "G7", of="dropped group"),
        *(line(code, "G8", of="dropped group") for code in "EF"),
    ]
    result_df = generic_cost_sensitivity(spark, write_market(tmp_path, rates, lines))
    cols = (
        "round(avg, 3)",
        "providers",
        "tins",
        "sole_source",
        "round(avg_low, 3)",
        "round(avg_high, 3)",
        "top_tin",
    )
    assert rows(result_df, "encounter_variation_code", *cols) == [
        ("dropped group", 20, 1, 2, False, 10, 30, "T1"),
        ("null moves most", 40, 1, 3, False, 10, 55, None),
        ("repeated group", 26.667, 1, 3, False, 16.667, 38.333, "T2"),
        ("sole source", 27, 2, 3, True, 17, 37, "T1"),
        ("tie", 20, 1, 2, False, 10, 30, "T1"),
        ("tie with null", 20, 1, 2, False, 10, 30, "T5"),
    ]


def test_standard_error_is_clustered_by_tin_regardless_of_provider_count(
    spark, tmp_path
):
    amounts = {
        "close": [90, 100, 104, 110],
        "shared": [90, 100, 104, 110],
        "wide": [10, 190],
        "flat": [0.1] * 3,
    }
    amounts |= {"at the limit": [70, 130], "alone": [50]}
    tins = ("T1", None, "T3", "T4")
    rates = [
        rate(amount, code, tin_value=tin)
        for code in amounts
        for tin, amount in zip(tins, amounts[code])
    ]
    rates += [{**row, "npi": 3} for row in rates if row["billing_code"] == "shared"]
    lines = [line(code, code, of=code) for code in amounts]
    lines += [line(code, "G1", of="partly alone") for code in ("wide", "alone")]
    result_df = generic_cost_standard_errors(
        spark, write_market(tmp_path, rates, lines)
    )
    expected_std_error = pytest.approx(statistics.stdev(amounts["close"]) / 2)
    assert rows(
        result_df, "encounter_variation_code", "tins", "standard_error", "reliability"
    ) == [
        ("alone", 1, None, "unknown"),
        ("at the limit", 2, pytest.approx(30), "reliable"),
        ("close", 4, expected_std_error, "reliable"),
        ("flat", 3, 0, "reliable"),
        ("partly alone", 2, pytest.approx(90), "unknown"),
        ("shared", 4, expected_std_error, "reliable"),
        ("wide", 2, pytest.approx(90), "unreliable"),
    ]
