"""Test rate deduplication with range partitioning by billing code."""

import re

from costloom.operators.alike import deduplicate_rates
from costloom.plans.stages import Stages
from costloom.sources.inputs import Inputs
from tests.building import line, provider, rate, write_inputs, write_market
from tests.comparing import rows
from tests.test_plans import get_query_plan


def test_deduplication_partitions_by_billing_code_range_not_description_hash(
    spark, sample, capsys
):
    stages = Stages(Inputs(spark, sample))
    match_plan = get_query_plan(stages.matches, capsys)
    merge_plan = get_query_plan(stages.merged_rates, capsys)
    assert (
        "rangepartitioning(billing_code" in match_plan
        and "rangepartitioning(billing_code" in merge_plan
    )
    assert not re.search(r"hashpartitioning\(.*\bdescription#", match_plan)


def test_hot_key_is_deduplicated_before_shuffle(crowded, tmp_path, capsys):
    rates = (
        [rate(5)] * 200
        + [rate(6), rate(0.0, npi=2), rate(-0.0, npi=2)]
        + [rate(None, None, npi=None)] * 2
    )
    deduplicated_df = deduplicate_rates(
        Inputs(crowded, write_inputs(tmp_path, negotiated_rates=rates)).rates
    )
    assert re.search(
        r"hashpartitioning\(.*\bdescription#", get_query_plan(deduplicated_df, capsys)
    )
    assert rows(deduplicated_df, "npi", "negotiated_rates_max") == [
        (1, 5),
        (1, 6),
        (2, 0),
        (None, None),
    ]


def test_duplicates_in_any_input_produce_one_match(spark, tmp_path):
    registry = [provider(1), provider(1, specialties=("S2", "S1"))]
    specialty_map = [
        {"specialty_code": "S1", "service_code": "A", "name": "Radiology"}
    ] * 2
    rates = [rate(5)] * 2
    input_dir = write_market(
        tmp_path,
        rates,
        [line("A")],
        provider_registry=registry,
        specialty_code_map=specialty_map,
    )
    assert rows(Stages(Inputs(spark, input_dir)).matches, "npi", "specialty_code") == [
        (1, "S1")
    ]
