"""Tests that larger inputs increase the partition count rather than the partition size."""

import re
from pathlib import Path

import pytest

from costloom.plans.provider_costs import encounter_price_expiry
from costloom.plans.stages import Stages
from costloom.session import (
    INPUT_BYTES_PER_PARTITION,
    INPUT_PATH_PREFIX,
    get_shuffle_partitions,
)
from costloom.sources.inputs import Inputs
from tests.building import add_file, line, rate, write_market
from tests.test_plans import get_query_plan

RATES = [
    rate(amount, npi=amount % 3 + 1, tin_type=tin_type)
    for amount in range(1, 1000)
    for tin_type in ("ein", "npi")
]


@pytest.fixture
def sized(spark, tmp_path):
    """Return a session configured for ten partitions per ``RATES`` file and an input directory with one such file."""
    input_dir = write_market(tmp_path, RATES, [line("A"), line("A", code_type="HCPCS")])
    (rates_file,) = Path(input_dir, "negotiated_rates.parquet").iterdir()
    session = spark.newSession()
    session.conf.set(INPUT_BYTES_PER_PARTITION, rates_file.stat().st_size // 10)
    return session, input_dir


def test_shuffle_partitions_scale_with_glob_matches_and_ignore_smaller_table(sized):
    session, input_dir = sized
    add_file(input_dir, "negotiated_rates", RATES)
    session.conf.set(
        f"{INPUT_PATH_PREFIX}negotiated_rates",
        f"{input_dir}/negotiated_rates.parquet/part-*",
    )
    Inputs(session, input_dir).require("negotiated_rates").require("provider_taxonomy")
    assert get_shuffle_partitions(session) == 20


@pytest.mark.parametrize("stage", ["own_variation_costs", "linked_encounter_costs"])
def test_partitions_are_not_coalesced_before_fan_out(sized, stage, capsys):
    session, input_dir = sized
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    costs_df = getattr(Stages(Inputs(session, input_dir)), stage)
    assert not re.search(
        r"\) Exchange\nInput .*prof_med#", get_query_plan(costs_df, capsys)
    )
    assert costs_df.rdd.getNumPartitions() == 10
