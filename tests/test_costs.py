"""Tests for cost calculations on a small market with hand-computed expected values."""

import json
from hashlib import md5
from pathlib import Path

import pytest

from costloom import REVISED
from costloom.operators import spec
from costloom.plans import linking
from costloom.plans.stages import Stages
from costloom.quality.specification import variation_attrition
from costloom.sources.inputs import Inputs
from costloom.sources.warehouse import Warehouse
from tests.building import line, provider, rate, make_variation, write_market
from tests.comparing import rows

COST_COLUMNS = ("max", "avg", "w_avg", "med", "min")


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    rates = [
        *(rate(amount) for amount in (1, 2, 4)),
        rate(13, npi=3),
        rate(20, "B"),
        rate(45, "C"),
        rate(100, "F", places=["22", "11"], npi=2),
        rate(300, "F", places=["24"], npi=2),
        rate(70, "X"),
        rate(8, "N"),
        rate(9, "N", npi=3, name="Another name"),
    ]
    lines = [
        line("A", "G1", of="alone", min_cost=22.0, max_cost=60.0),
        line("B", "G1", of="alone", min_cost=10.0, max_cost=38.0),
        line("C", "G2", of="alone", weight=3.0),
        line("C", "G3", of="paired", internal_service_code="123456"),
        line("F", "G4", "Facility", of="paired", internal_service_code="123456"),
        line("X", "G5", of="global", internal_service_code=None),
        line("X", "G6", "Facility", "TC", of="global", internal_service_code=None),
        line("B", "G7", of="weightless", weight=0.0, min_cost=50.0, max_cost=5.0),
        line("A", "G8", of="mixed weights"),
        line("B", "G8", of="mixed weights", weight=2.0),
        line("N", "G9", of="two names"),
        *(
            line("C", f"G10 {side}", side, of="three sides")
            for side in ("Professional", "Facility", "Pharmacy")
        ),
    ]
    amounts = {"min": 1.0, "max": 4.0, "average": 2.0, "median": 3.0}
    contributing_costs = [
        make_variation(code) | amounts for code in ("paired", "global")
    ]
    registry = [
        provider(1, last_name="Doe", first_name="Jo", state=" qa "),
        provider(2, "2", provider_organization_name='Clínica "Sur"', state=""),
        provider(3),
    ]
    input_dir = tmp_path_factory.mktemp("market")
    return write_market(
        input_dir,
        rates,
        lines,
        contributing_costs=contributing_costs * 2,
        provider_registry=registry,
    )


@pytest.fixture(scope="module")
def base(spark, market):
    return Stages(Inputs(spark, market))


@pytest.fixture(scope="module")
def revised(spark, market):
    return Stages(Inputs(spark, market), REVISED)


def of(df, variation_code):
    return df.filter(f"encounter_variation_code = '{variation_code}'")


def test_median_of_even_count_averages_middle_values(base):
    stats_df = of(base.generic_code_stats, "alone").filter("billing_code = 'A'")
    assert rows(stats_df, "max", "avg", "med", "min", "record_cnt") == [
        (13, 5, 3, 1, 4)
    ]


def test_sums_code_costs_and_averages_group_costs(base):
    assert rows(of(base.generic_group_costs, "alone"), "max", "avg", "med", "min") == [
        (33, 25, 23, 21),
        (45,) * 4,
    ]
    assert rows(of(base.generic_variation_costs, "alone"), *COST_COLUMNS) == [
        (45, 35, 40, 34, 21)
    ]


def test_weighted_mean_is_null_when_weights_sum_to_zero(base):
    assert rows(of(base.generic_variation_costs, "weightless"), *COST_COLUMNS) == [
        (20, 20, None, 20, 20)
    ]


def test_mixed_weights_drop_group_and_conflicting_names_drop_only_generic_costs(base):
    conflict_filter = "encounter_variation_code IN ('mixed weights', 'two names')"
    assert base.generic_group_costs.filter(conflict_filter).isEmpty()
    assert rows(base.provider_group_costs.filter(conflict_filter), "npi", "med") == [
        (1, 8),
        (3, 9),
    ]


def test_provider_costs_require_all_codes_in_group(base):
    assert rows(
        of(base.provider_variation_costs, "alone"), "npi", "max", "med", "min"
    ) == [(1, 45, 33.5, 21)]


def test_revised_provider_costs_use_max_price_per_group(revised):
    assert rows(of(revised.provider_variation_costs, "alone"), *COST_COLUMNS) == [
        (45, 34.5, 39.75, 34.5, 24)
    ]


def test_clamps_to_tightest_bounds_and_lower_bound_takes_precedence(revised):
    bounded_df = revised.bounded_generic_costs
    assert rows(of(bounded_df, "alone"), *COST_COLUMNS) == [(38, 35, 38, 34, 22)]
    assert rows(of(bounded_df, "weightless"), *COST_COLUMNS) == [(50, 50, None, 50, 50)]
    assert rows(of(bounded_df, "global"), *COST_COLUMNS) == [(70,) * 5]
    assert rows(
        spec.get_cost_bounds(revised.covered_spec).filter("disagree"),
        "encounter_variation_code",
    ) == [("alone",)]


def test_report_requires_matching_service_codes_and_global_excludes_contributing_costs(
    base,
):
    assert rows(
        base.generic_cost_report,
        "encounter_variation_code",
        "cost_type",
        "med",
        "internal_code",
    ) == [
        ("alone", "combo", 34, "0007"),
        ("global", "combo", 6, "000"),
        ("global", "global", 70, "000"),
        ("weightless", "combo", 20, "0007"),
    ]


def test_attrition_reports_stage_that_drops_variation(spark, market):
    dropped_df = variation_attrition(spark, market).filter("lost_at IS NOT NULL")
    assert rows(
        dropped_df,
        "encounter_variation_code",
        "rated_groups",
        "priced_groups",
        "lost_at",
    ) == [
        ("mixed weights", 1, 0, "generic_group_costs"),
        ("paired", 2, 2, "complete_generic_variations"),
        ("three sides", 1, 1, "complete_generic_variations"),
        ("two names", 1, 0, "generic_group_costs"),
    ]


def test_links_costs_for_each_billing_arrangement(base):
    output_cols = (
        "prof_npi",
        "prof_med",
        "last_name",
        "facility_npi",
        "facility_med",
        "facility_name",
        "contributing_med",
    )
    linked_df = base.linked_encounter_costs.filter(
        "encounter_variation_code NOT IN ('weightless', 'two names')"
    )
    assert rows(
        linked_df, "encounter_variation_code", *output_cols, "service_codes"
    ) == [
        ("alone", 1, 33.5, "Doe", None, 0, None, None, ["11"]),
        ("global", 1, 70, "Doe", None, 0, None, 6, ["11"]),
        ("paired", 1, 45, "Doe", None, 100, "Generic Facility", 6, ["11"]),
        ("paired", None, 45, "Generic", 2, 100, 'Clínica "Sur"', 6, ["11"]),
    ]


def test_price_sheets_are_written_as_json_partitioned_by_state(spark, market, tmp_path):
    linking.provider_price_sheets(spark, market, tmp_path)
    export_dir = Path(
        Warehouse(spark, tmp_path / "base").current("provider_price_sheets").path
    )
    regions = sorted(
        partition_dir.name for partition_dir in export_dir.glob("region=*")
    )
    assert regions == [f"region=QA-{md5(b'QA').hexdigest()[:16]}", "region=unknown"]
    (sheet_path,) = (export_dir / "region=unknown").glob("*.json")
    assert json.loads(sheet_path.read_text(encoding="utf-8")) == {
        "npi": 2,
        "provider_name": 'Clínica "Sur"',
        "side": "facility",
        "city": "TOWN",
        "variations": 1,
        "prices": [
            {"variation": "paired", "price": 151, "price_low": 147, "price_high": 153}
        ],
    }
