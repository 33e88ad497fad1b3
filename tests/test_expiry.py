"""Tests for price expiry dates against hand-computed expected rows."""

from datetime import date

from costloom.functions.time import parse_iso_date
from costloom.plans.provider_costs import encounter_price_expiry
from tests.building import make_df, line, rate, write_market
from tests.comparing import rows


def test_parses_only_valid_dates_in_strict_iso_format(spark):
    invalid_dates = [
        None,
        "",
        "2025-02-29",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T00",
        "0000-01-01",
    ]
    input_df = make_df(spark, zip(["2024-02-29", *invalid_dates]), "text string")
    assert rows(input_df, parse_iso_date("text")) == [
        (date(2024, 2, 29),),
        *[(None,)] * len(invalid_dates),
    ]


def test_code_uses_latest_rate_expiry_and_group_uses_earliest_code_expiry(
    spark, tmp_path
):
    expiry_dates = {
        "A": ["2025-01-31", "2025-09-30"],
        "B": ["2025-06-30"],
        "C": ["2025-03-31"],
        "D": ["9999-12-31"],
    }
    expiry_dates["E"] = ["soon", "2025-05-31"]
    rates = [
        rate(10, code, tin_value=None, expiration_date=expiry)
        for code in expiry_dates
        for expiry in expiry_dates[code]
    ]
    rates.append(rate(10, "F", npi=3))
    groups = {
        "shortest code": ["AB"],
        "longest group": ["AB", "C"],
        "no end": ["D"],
        "undated": ["E"],
    }
    groups["gap"] = ["B", "CF"]
    lines = [
        line(code, f"{name} {codes}", of=name)
        for name in groups
        for codes in groups[name]
        for code in codes
    ]
    assert rows(
        encounter_price_expiry(spark, write_market(tmp_path, rates, lines))
    ) == [
        (1, None, "gap", date(2025, 6, 30), date(2025, 6, 30), False),
        (1, None, "longest group", date(2025, 1, 31), date(2025, 6, 30), False),
        (1, None, "no end", None, None, False),
        (1, None, "shortest code", date(2025, 1, 31), date(2025, 6, 30), False),
        (1, None, "undated", date(2025, 5, 31), None, True),
    ]
