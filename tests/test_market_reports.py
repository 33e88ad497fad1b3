"""Tests for ties, nulls and strict thresholds in market reports and streaming jobs, using hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from costloom.market import encounters, networks, services
from costloom.plans.linking import revised_linked_costs
from costloom.streaming import alerts, statistics, tables
from tests.building import (
    NEW_YEAR,
    add_file,
    line,
    provider,
    rate,
    update,
    write_inputs,
    write_market,
)
from tests.comparing import rows
from tests.test_documents import make_provider_group, make_in_network_doc
from tests.test_updates import build_day_offset_sql


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write a market with six providers in one city (formatting varies), one with no city and one with no state."""
    prices = {1: 30, 2: 10, 3: 10, 4: 50, 5: 20, 6: 50, 7: 70, 8: 90}
    location_overrides = {2: (" qa", "TOWN "), 7: ("QA", ""), 8: (None, "Town")}
    registry = [
        provider(npi, "1", ["S1"], *location_overrides.get(npi, ())) for npi in prices
    ]
    rates = [rate(price, npi=npi) for npi, price in prices.items()]
    return write_market(
        tmp_path_factory.mktemp("town"), rates, [line("A")], provider_registry=registry
    )


def test_ranks_five_cheapest_providers_per_city_breaking_ties_by_lowest_npi(
    spark, town
):
    assert rows(encounters.cheapest_providers_by_city(spark, town)) == [
        ("V1", "professional", "QA", "TOWN", rank, npi, price, 6, 25)
        for rank, npi, price in [
            (1, 2, 10),
            (2, 3, 10),
            (3, 5, 20),
            (4, 1, 30),
            (5, 4, 50),
        ]
    ]


def test_regional_costs_exclude_providers_missing_location_for_level(spark, town):
    assert rows(
        encounters.regional_encounter_costs(spark, town).drop(
            "encounter_variation_code", "side"
        )
    ) == [
        ("city", "QA", "TOWN", 6, 10, 12.5, 25, 45, 50),
        ("market", None, None, 8, 10, 17.5, 40, 55, 90),
        ("state", "QA", None, 7, 10, 15, 30, 50, 70),
    ]


def test_price_index_is_geometric_mean_relative_to_market_including_provider(
    spark, tmp_path
):
    rates = [
        rate(10),
        rate(10, "B"),
        rate(30, npi=3, tin_value=None),
        rate(150, "B", npi=3, tin_value=None),
    ]
    input_dir = write_market(tmp_path, rates, [line("A"), line("B", "G2", of="V2")])
    assert rows(encounters.provider_price_index(spark, input_dir)) == [
        (1, "T1", 2, pytest.approx(0.25), 0.125, 0.5),
        (3, None, 2, pytest.approx((1.5 * 1.875) ** 0.5), 1.5, 1.875),
    ]


def test_global_versus_combo_requires_identical_service_codes(spark, tmp_path):
    rates = [
        rate(90, places=None),
        rate(40, "A", ["26"], None),
        rate(80, "A", ["TC"], None, npi=2),
    ]
    rates += [
        rate(90),
        rate(40, "A", ["26"]),
        rate(80, "A", ["TC"], ["11", "22"], npi=2),
    ]
    lines = [
        line("A"),
        line("A", "G2", modifier="26"),
        line("A", "G3", "Facility", "TC"),
    ]
    comparison_df = encounters.global_versus_combo(
        spark, write_market(tmp_path, rates, lines)
    )
    assert rows(comparison_df, "service_codes", "global_med", "combo_med", "ratio") == [
        (None, 90, 120, 0.75)
    ]


def test_revised_rules_add_remove_and_change_costs(spark, tmp_path):
    input_dir = write_market(
        tmp_path,
        [rate(10), rate(50_000, "B"), rate(49_999, "C"), rate(30, "D")],
        [
            line("A", "G1", of="capped", max_cost=8.0),
            *(line(code, code, of=code) for code in "BCD"),
        ],
        specialty_code_map=[
            {"specialty_code": "S1", "service_code": code}
            for code in ("A", "B", "C", " D")
        ],
    )
    impact_df = encounters.rule_revision_impact(spark, input_dir)
    assert rows(
        impact_df, "encounter_variation_code", "old_med", "new_med", "change"
    ) == [
        ("B", 50_000, None, "removed"),
        ("C", 49_999, 49_999, "same"),
        ("D", None, 30, "added"),
        ("capped", 10, 8, "changed"),
    ]


def test_cost_drift_uses_latest_update_and_ignores_rounding_differences(
    spark, tmp_path
):
    updates = [
        update(2, 1, 99),
        update(1, 2, 20),
        update(3, 1, None, "delete", code="B"),
    ]
    updates += [update(4, 1, 10 + 1e-7, code="C"), update(5, 1, 40, code="D")]
    rates = [rate(10), rate(10, "B"), rate(10, "C"), rate(0, "D")]
    input_dir = write_market(
        tmp_path,
        rates,
        [line(code, code, of=code) for code in "ABCD"],
        rate_updates=updates,
    )
    drift_df = encounters.generic_cost_drift(spark, input_dir)
    assert rows(
        drift_df, "encounter_variation_code", "old_avg", "new_avg", "change"
    ) == [
        ("A", 10, 20, "changed"),
        ("B", 10, None, "removed"),
        ("C", 10, 10 + 1e-7, "same"),
        ("D", None, 40, "added"),
    ]


def test_revised_linked_costs_join_provider_max_price_to_bounded_generic_costs(
    spark, tmp_path
):
    rates = [
        rate(10),
        rate(30),
        rate(50_000),
        rate(100, "F", npi=2),
        rate(300, "F", npi=2),
    ]
    lines = [line("A", min_cost=25.0, max_cost=150.0), line("F", "G2", "Facility")]
    linked_df = revised_linked_costs(spark, write_market(tmp_path, rates, lines))
    actual = rows(linked_df, "prof_npi", "prof_med", "facility_npi", "facility_med")
    assert actual == [(1, 30, None, 150), (None, 25, 2, 300)]


def test_network_reach_counts_provider_once_per_classification(spark, tmp_path):
    classifications = {"S1": "Imaging", "S2": "Imaging", "S3": "Surgery", "S4": None}
    provider_attrs = [
        (["S1", "S2", "S3"], "QA"),
        (["S2"], " qa "),
        (["S1"], ""),
        (["S1"], None),
        (["S4", "s1"], "QA"),
    ]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[rate(1), rate(1), rate(0, npi=2)],
        provider_registry=[
            provider(npi, "1", *attrs) for npi, attrs in enumerate(provider_attrs, 1)
        ],
        provider_taxonomy=[
            {"code": code, "classification": classification}
            for code, classification in classifications.items()
        ],
    )
    reach_df = networks.network_reach(spark, input_dir)
    assert rows(reach_df) == [
        ("QA", "Imaging", 2, 1, 0.5),
        ("QA", "Surgery", 1, 1, 1),
        (None, "Imaging", 2, 0, 0),
    ]


def test_market_share_counts_distinct_providers_and_breaks_ties_by_lowest_tin(
    spark, tmp_path
):
    tin_rates = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("Z", 1, 5),
        ("Z", 1, 30),
        ("Z", 3, 40),
        ("m", 3, 50),
    ]
    excluded_rates = [
        rate(9, modifiers=["26"]),
        rate(9, tin_value=None),
        rate(9, npi=4),
    ]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[
            rate(price, npi=npi, tin_value=tin) for tin, npi, price in tin_rates
        ]
        + excluded_rates,
        provider_registry=[
            provider(1),
            provider(2, state="qa "),
            provider(3),
            provider(4, state=" "),
        ],
    )
    assert rows(networks.market_concentration(spark, input_dir)) == [
        ("QA", "A", 3, pytest.approx(0.36), "Z", 0.4, 30)
    ]


def test_hospital_price_counts_as_higher_only_if_strictly_greater(spark, tmp_path):
    rates = [
        rate(5),
        rate(10, places=["11", None]),
        rate(30, places=["22", None]),
        rate(99, places=["11", "22"]),
    ]
    rates += [
        rate(10, npi=2),
        rate(10, places=["22"], npi=2),
        rate(10, npi=3),
        rate(20, "A", ["26"], ["22"], npi=3),
    ]
    gaps_df = services.place_of_service_gaps(
        spark, write_inputs(tmp_path, negotiated_rates=rates)
    )
    assert rows(gaps_df) == [("A", 2, 1, 2)]


def test_plan_comparison_uses_max_rates_of_shared_providers(spark, tmp_path):
    def make_plan_rate_doc(npi, price):
        document = make_in_network_doc(
            {"negotiated_rate": price, "negotiated_type": "derived"},
            provider_groups=[make_provider_group(npi)],
        )
        payload = json.loads(document["payload"]) | {
            "negotiation_arrangement": "ffs",
            "billing_code_type": "CPT",
        }
        return document | {"doc_id": npi, "payload": json.dumps(payload)}

    documents = [
        make_plan_rate_doc(1, 15),
        make_plan_rate_doc(1, 40),
        make_plan_rate_doc(2, 10),
        make_plan_rate_doc(3, 99),
        make_plan_rate_doc(4, 1_000_000),
    ]
    rates = [rate(5), *(rate(10, npi=npi) for npi in (1, 2, 4))]
    input_dir = write_inputs(tmp_path, negotiated_rates=rates, rate_documents=documents)
    assert rows(services.plan_rate_comparison(spark, input_dir)) == [
        ("a.json", "A", 2, 1, pytest.approx(2))
    ]


def test_monthly_index_uses_utc_boundaries_and_treats_equal_rates_as_unchanged(
    spark, tmp_path
):
    updates = [
        update(1, 0, 40),
        update(2, 30.99, 10),
        update(3, 31, 5, billing_class=None),
    ]
    updates += [update(4, 1, 0), update(5, 1, 7, "delete"), update(6, 1, 7, code="New")]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[rate(2), rate(10), rate(2_000_000)],
        rate_updates=updates * 2,
    )
    assert rows(services.monthly_price_index(spark, input_dir)) == [
        (date(2025, 1, 1), "professional", 2, 1, 0, pytest.approx(2)),
        (date(2025, 2, 1), None, 1, 0, 1, pytest.approx(0.5)),
    ]


def test_price_jump_alerts_use_strict_thresholds_and_fixed_base_rate(spark, tmp_path):
    updates = [
        update(i, i, amount, npi=None)
        for i, amount in enumerate((200, 200.01, 50, 49.99, 0, 201))
    ]
    updates += [update(7, 1, 999, "delete", npi=None), update(8, 1, 999)]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[rate(100, npi=None), rate(1, npi=None)],
        rate_updates=updates * 2,
    )
    alert_rows = rows(
        alerts.stream_price_jump_alerts(spark, input_dir),
        "update_id",
        "base_rate",
        "new_rate",
        "direction",
    )
    assert alert_rows == [
        (1, 100, 200.01, "up"),
        (3, 100, 49.99, "down"),
        (5, 100, 201, "up"),
    ]


def test_daily_profile_groups_by_publish_date_and_counts_delays_over_one_day_as_late(
    spark, tmp_path
):
    def with_delay(event, **delay):
        return event | {"received_at": event["published_at"] + timedelta(**delay)}

    late_update = with_delay(update(2, 0.99, None, "delete"), days=1, seconds=1)
    updates = [
        with_delay(update(1, 0, 5), days=1),
        late_update,
        late_update,
        update(3, 1, 5, negotiated_type=None),
    ]
    assert rows(
        statistics.stream_daily_feed_profile(
            spark, write_inputs(tmp_path, rate_updates=updates)
        )
    ) == [
        (NEW_YEAR.date(), "negotiated", 3, 2, 1, 1),
        (date(2025, 1, 2), None, 1, 1, 0, 0),
    ]


def test_specialty_stats_count_update_once_per_matching_provider_specialty(
    spark, tmp_path
):
    updates = [update(1, 1, 10), update(1, 1, 10), update(2, 2, 40, npi=2)]
    updates += [
        update(3, 1, 7, modifiers=["26"]),
        update(4, 1, 7, "delete"),
        update(5, 1, 7, npi=None),
    ]
    specialty_code_pairs = [("S1", "A"), (" S1", " A"), ("S2", "A"), ("S3", "A ")]
    input_dir = write_inputs(
        tmp_path,
        rate_updates=updates,
        provider_registry=[
            provider(1, specialties=["S1", "S1", "S2", "S3"]),
            provider(2),
        ],
        specialty_code_map=[
            {"specialty_code": specialty, "service_code": code}
            for specialty, code in specialty_code_pairs
        ],
    )
    stats_df = statistics.stream_specialty_rate_stats(spark, input_dir)
    assert rows(stats_df) == [("S1", "A", 2, 10, 40, 25), ("S2", "A", 1, 10, 10, 10)]


def test_latest_rates_order_by_time_then_id_and_late_upsert_does_not_undo_delete(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path,
        rate_updates=[update(2, 5, None, npi=None), update(3, 5, None, "delete")],
    )
    late_updates = [
        update(1, 5, 10, npi=None),
        update(8, 2, None, "delete", npi=None),
        update(9, 4, 7),
    ]
    add_file(input_dir, "rate_updates", late_updates)
    latest_df = tables.stream_latest_rates(spark, input_dir, files_per_batch=1)
    assert rows(
        latest_df,
        "update_id",
        "rate",
        build_day_offset_sql("published_at"),
        build_day_offset_sql("first_published_at"),
    ) == [(2, None, 5, 2)]
