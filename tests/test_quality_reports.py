"""Tests for ties, nulls and strict bounds in profiling and data quality reports, using hand-computed results."""

import pytest

from costloom.columns import STATE
from costloom.quality import providers, specification
from costloom.quality.rates import (
    code_label_conflicts,
    component_sum_gaps,
    conflicting_rates,
    rate_outliers,
)
from tests.building import line, provider, rate, write_inputs, write_market
from tests.comparing import rows


def test_unmatched_providers_report_first_applicable_reason(spark, tmp_path):
    rates = [rate(1, npi=npi) for npi in (0, 0, 1, 2, 3, None)] + [
        rate(1, None, npi=0, tin_value=None),
        rate(0, npi=9),
    ]
    registry = [
        provider(1, specialties=[None, "S1"]),
        provider(2, "1 ", []),
        provider(3, specialties=["s1"]),
    ]
    input_dir = write_market(tmp_path, rates, [], provider_registry=registry)
    assert rows(providers.unmatched_providers(spark, input_dir)) == [
        (0, "not_registered", 3, 1, 1),
        (2, "no_entity_type", 1, 1, 1),
        (3, "no_specialty", 1, 1, 1),
    ]


def test_off_specialty_share_counts_rates_once_and_trims_only_leading_spaces(
    spark, tmp_path
):
    mappings = [(" S1", "  A"), ("S1", "A"), ("S2", "A"), ("\tS1", "B"), ("S1", "C ")]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[
            *(rate(1, code) for code in "AABC"),
            rate(1, npi=2),
            rate(1, npi=9),
            rate(1, tin_value=None),
        ],
        provider_registry=[
            provider(1, specialties=["S1", "S2"]),
            provider(2, specialties=[]),
        ],
        specialty_code_map=[
            {"specialty_code": specialty, "service_code": code}
            for specialty, code in mappings
        ],
    )
    assert rows(providers.off_specialty_rate_share(spark, input_dir)) == [
        ("T1", 2, 4, 2, 0.5),
        (None, 1, 1, 0, 0),
    ]


def test_main_label_is_most_frequent_with_ties_broken_by_type_and_name(spark, tmp_path):
    tied = [
        rate(1, name=None),
        rate(1, name="z"),
        rate(1, name="Z"),
        rate(1, name="A", billing_code_type="HCPCS"),
    ]
    with_majority = [
        rate(1, "B", name="a"),
        rate(1, "B", name="a "),
        rate(1, "B", name="a ", npi=None),
    ]
    ignored = [
        rate(1, "C"),
        rate(0, "C", name="unusable"),
        rate(1, None, name="x"),
        rate(1, None, name="y"),
    ]
    assert rows(
        code_label_conflicts(
            spark,
            write_inputs(tmp_path, negotiated_rates=tied + with_majority + ignored),
        )
    ) == [
        ("A", "CPT", "Z", 1, 1, True),
        ("A", "CPT", "z", 1, 1, False),
        ("A", "CPT", None, 1, 1, False),
        ("A", "HCPCS", "A", 1, 1, False),
        ("B", "CPT", "a", 1, 1, False),
        ("B", "CPT", "a ", 2, 1, True),
    ]


def test_rate_conflicts_match_null_keys_but_not_duplicates_or_reordered_arrays(
    spark, tmp_path
):
    rates = [rate(amount, npi=None, places=None) for amount in (10, 10, 25, 0)]
    rates += [
        rate(5),
        rate(5),
        rate(6, places=["11", "22"]),
        rate(7, places=["22", "11"]),
    ]
    conflicts_df = conflicting_rates(
        spark, write_inputs(tmp_path, negotiated_rates=rates)
    )
    assert rows(conflicts_df) == [
        (None, "T1", "A", [""], None, "ffs", "negotiated", 3, 2, 10, 25, 2.5)
    ]


def test_outliers_require_ten_peers_and_more_than_4x_deviation_from_median(
    spark, tmp_path
):
    ten_peers = [
        rate(amount, billing_class=None)
        for amount in (24, 25, 90, 90, 90, 110, 110, 400, 401, 401)
    ]
    nine_peers = [rate(amount, "B") for amount in (1, *[100] * 8)]
    outliers_df = rate_outliers(
        spark,
        write_inputs(
            tmp_path, negotiated_rates=[*ten_peers, *nine_peers, rate(0, "B")]
        ),
    )
    actual = rows(outliers_df, "rate", "peer_median", "peer_rows", "direction")
    assert actual == [
        (24, 100, 10, "low"),
        (401, 100, 10, "high"),
        (401, 100, 10, "high"),
    ]


def test_component_sums_use_max_rate_with_exact_modifier_match(spark, tmp_path):
    prices = [(80, [""]), (100, [""]), (30, ["26"]), (95, ["TC"]), (500, ["TC", "59"])]
    rates = [
        rate(amount, "A", modifiers, None, npi)
        for amount, modifiers in prices
        for npi in (1, None)
    ]
    input_dir = write_inputs(
        tmp_path, negotiated_rates=[*rates, rate(9), rate(4, modifiers=["26"])]
    )
    assert rows(component_sum_gaps(spark, input_dir)) == [
        (1, "T1", "A", "negotiated", None, 100, 30, 95, 1.25)
    ]


def test_each_spec_conflict_is_reported_independently(spark, tmp_path):
    overrides = {
        "repeated_row": {"billing_code": "A"},
        "mixed_weight": {"weight": None},
        "mixed_priority": {"priority": 2},
        "several_names": {"encounter_name": "Scan "},
        "several_internal_codes": {"internal_service_code": "07"},
        "several_bounds": {"max_cost": 9.0},
        "missing_value": {"encounter_group_code": None, "weight": 2.0},
        "unknown_format": {"submission_format": None},
        "sound": {"encounter_group_code": "G2", "weight": 2.0},
    }
    lines = [
        row
        for name, fields in overrides.items()
        for row in (line("A", of=name), line("B", of=name) | fields)
    ]
    lines += [
        line("A", of=None, min_cost=5.0, max_cost=4.0),
        line("A", of="tight", min_cost=5.0, max_cost=5.0),
    ]
    assert rows(
        specification.spec_conflicts(
            spark, write_inputs(tmp_path, encounter_structure=lines)
        )
    ) == [
        *((name, name, 2) for name in sorted(overrides) if name != "sound"),
        (None, "inverted_bounds", 1),
    ]


@pytest.mark.parametrize("repeats", [1, 2])
def test_partially_priced_groups_report_missing_codes_per_service_code_list(
    spark, tmp_path, repeats
):
    rates = [
        *(rate(1, code) for code in "ABC"),
        rate(1, places=None),
        rate(1, npi=3),
        rate(1, "B", npi=3),
    ]
    input_dir = write_market(tmp_path, rates * repeats, [*map(line, "ABC")] * repeats)
    gaps_df = specification.provider_group_gaps(spark, input_dir)
    assert rows(
        gaps_df, "npi", "service_codes", "billing_code", "needed", "priced"
    ) == [
        (1, None, "B", 3, 1),
        (1, None, "C", 3, 1),
        (3, ["11"], "C", 3, 2),
    ]
