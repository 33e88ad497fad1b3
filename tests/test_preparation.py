"""Edge-case tests for the rate preparation rules."""

import math

import pytest

from costloom import REVISED
from costloom.columns import RATE
from costloom.errors import IntegrityError
from costloom.operators import components
from costloom.plans import ingest
from costloom.quality.specification import specialty_map_gaps
from costloom.sources import schemas
from costloom.sources.warehouse import Warehouse
from tests.building import make_arrow_table, line, provider, rate, write_market
from tests.comparing import rows


@pytest.fixture
def borderline(tmp_path):
    amounts = [None, math.nan, -1, 0, 0.01, 49_999.99, 50_000, 1_000_000, math.inf]
    invalid_rates = [
        rate(5, code="a"),
        rate(5, code=None),
        rate(6, negotiation_arrangement="FFS", negotiated_type=None),
        rate(7, negotiated_type="payer's own"),
        rate(8, billing_code_type="RC"),
        rate(9, billing_code_type=None),
    ]
    return write_market(
        tmp_path / "in",
        [*map(rate, amounts), *invalid_rates],
        [line("A"), line("A"), line(None)],
    )


def test_invalid_rates_are_quarantined_with_first_failed_check(
    spark, borderline, tmp_path
):
    outcomes_df = ingest.validate_rates(spark, borderline, tmp_path / "out")
    assert dict(rows(outcomes_df, "outcome", "rate_rows")) == {
        "accepted": 3,
        "arrangement": 1,
        "code_not_needed": 2,
        "code_type": 2,
        "negotiated_type": 1,
        "no_rate": 2,
        "too_high": 2,
        "too_low": 2,
    }
    assert (
        Warehouse(spark, tmp_path / "out" / "base").read("quarantined_rates").count()
        == 12
    )


@pytest.fixture
def specialists(tmp_path):
    mappings = [
        ("  S1", "A"),
        ("S2", "A"),
        ("S2", "A"),
        ("unknown", "A"),
        ("S1", " B"),
        ("\tS1", "C"),
    ]
    return write_market(
        tmp_path / "in",
        [
            rate(10),
            rate(10),
            rate(20, "B"),
            rate(30, "C"),
            rate(40, npi=2),
            rate(40, npi=3),
            rate(50, npi=9),
        ],
        [line("A"), line("B", "G2"), line("C", "G3")],
        provider_registry=[
            provider(1, specialties=("S2", None, "S1", "S2", "unknown")),
            provider(2, specialties=("unknown",)),
            provider(3, specialties=()),
        ],
        provider_taxonomy=[
            {"code": "S1", "classification": None, "display_name": "Same"},
            {"code": "S2", "classification": "Surgery", "display_name": "Same"},
        ],
        specialty_code_map=[
            {"specialty_code": specialty, "service_code": code}
            for specialty, code in mappings
        ],
    )


def test_specialty_map_gaps_include_reason(spark, specialists):
    gaps_df = specialty_map_gaps(spark, specialists)
    assert rows(gaps_df) == [
        ("B", "misspelled_code", 1, 1),
        ("C", "unknown_specialty", 1, 1),
    ]
    assert rows(
        specialty_map_gaps(spark, specialists, rules=REVISED), "billing_code"
    ) == [("C",)]


COMPONENT_CASES = {
    "an offender takes its cheaper sibling along": (
        [rate(100), rate(120, "A", ["26"]), rate(50, "A", ["TC"])],
        [100],
    ),
    "an equal component is sound": ([rate(100), rate(100, "A", ["TC"])], [100, 100]),
    "a code without a technical rate is not checked": (
        [rate(100), rate(120, "A", ["26"])],
        [100, 120],
    ),
    "anyone's technical rate has a code checked": (
        [rate(100), rate(120, "A", ["26"]), rate(5, "A", ["TC"], npi=2)],
        [5, 100],
    ),
    "missing places never overlap": (
        [
            rate(1, places=None),
            rate(2, places=[None]),
            rate(8, "A", ["TC"], None),
            rate(9, "A", ["TC"], [None]),
        ],
        [1, 2, 8, 9],
    ),
    "rates without a tax number have no peers": (
        [rate(1, tin_value=None), rate(9, "A", ["TC"], tin_value=None)],
        [1, 9],
    ),
    "doubt spreads over the offender's places, one step only": (
        [
            rate(100),
            rate(120, "A", ["TC"], ["11", "22"]),
            rate(30, "A", ["26"], ["22", "24"]),
            rate(40, "A", ["26"], ["24"]),
        ],
        [40, 100],
    ),
    "a rate can be global and a component": (
        [rate(100, "A", ["", "26"]), rate(120, "A", ["TC"])],
        [],
    ),
    "other modifiers stay": (
        [rate(1), rate(7, "A", ["TC"]), rate(8, "A", ["50", None]), rate(9, "A", None)],
        [1, 8, 9],
    ),
}


@pytest.mark.parametrize(
    ("given", "kept"), COMPONENT_CASES.values(), ids=COMPONENT_CASES
)
def test_drop_invalid_components(spark, given, kept):
    rates_df = spark.createDataFrame(make_arrow_table(given, schemas.NEGOTIATED_RATES))
    valid_df = components.drop_invalid_components(
        rates_df, components.split_codes(rates_df)
    )
    assert rows(valid_df, RATE) == [(amount,) for amount in kept]


def test_violations_count_each_global_rate_and_each_distinct_component(spark):
    places = ["11", "22"]
    rates = [rate(100, places=places)] * 2 + [rate(120, "A", ["TC"], places)] * 3
    rates_df = spark.createDataFrame(make_arrow_table(rates, schemas.NEGOTIATED_RATES))
    codes = components.split_codes(rates_df)
    assert (
        rows(
            components.find_violations(rates_df, codes), "global_rate", "component_rate"
        )
        == [(100, 120)] * 2
    )
    with pytest.raises(IntegrityError):
        components.verify_no_violations(rates_df, codes)
