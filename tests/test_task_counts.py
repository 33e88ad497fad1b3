"""Tests that job stages stay parallel on large inputs, even when the session allows very large partitions."""

from pathlib import Path

import pytest

from costloom.jobs import JOBS
from costloom.plans.stages import Stages
from costloom.session import INPUT_BYTES_PER_PARTITION, scale_shuffle_partitions
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from tests.building import line, provider, rate, write_market
from tests.comparing import assert_matches_reference

PROVIDERS = range(1, 41)
PRICES = {("A", ""): 90, ("B", ""): 50, ("B", "TC"): 30}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write inputs for ten cities whose professionals and facilities price a two-sided and a one-sided variation."""
    rates = [
        rate(amount + npi, code, [modifier], npi=npi, tin_value=f"T{npi % 7}")
        for npi in PROVIDERS
        for (code, modifier), amount in PRICES.items()
    ]
    lines = [
        line("A"),
        line("A", "G2", "Facility"),
        line("B", "G3", modifier="TC", of="V2"),
    ]
    registry = [
        provider(npi, "12"[npi > 30], city=f"Town {npi % 10}") for npi in PROVIDERS
    ]
    return write_market(
        tmp_path_factory.mktemp("market"), rates, lines, provider_registry=registry
    )


@pytest.fixture
def roomy(spark, market):
    """Return a session that disables auto-broadcast, favors large partitions and treats ``market`` as a large input."""
    (rates_file,) = Path(market, "negotiated_rates.parquet").iterdir()
    session = spark.newSession()
    session.conf.set(INPUT_BYTES_PER_PARTITION, rates_file.stat().st_size // 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def assert_result_has_multiple_partitions(job_name, session, input_dir):
    result_df = JOBS[job_name](session, input_dir)
    assert assert_matches_reference(result_df, job_name, input_dir) > 0
    assert result_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("tasks", [20, 40])
def test_coalesced_partition_count_scales_with_largest_input(roomy, tasks):
    roomy.conf.set(INPUT_BYTES_PER_PARTITION, 1000)
    scale_shuffle_partitions(roomy, tasks * 4000)
    scale_shuffle_partitions(roomy, 10_000)
    keys_df = roomy.range(0, 20_000, 1, 2).selectExpr("xxhash64(id) AS key")
    assert keys_df.distinct().rdd.getNumPartitions() >= tasks


def test_materialized_scan_partition_count_scales_with_largest_input(roomy):
    roomy.conf.set(INPUT_BYTES_PER_PARTITION, 1000)
    roomy.conf.set("spark.sql.files.openCostInBytes", "1")
    roomy.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    scale_shuffle_partitions(roomy, 20 * 4000)
    assert materialize(roomy.range(0, 20_000, 1, 20)).rdd.getNumPartitions() >= 20


def test_provider_encounter_prices_are_read_in_multiple_tasks(roomy, market):
    roomy.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    roomy.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    assert (
        Stages(Inputs(roomy, market)).provider_encounter_prices.rdd.getNumPartitions()
        > 1
    )


def test_rates_are_matched_to_specialties_in_multiple_tasks(roomy, tmp_path):
    rates = [rate(5, f"C{code}", npi=npi) for code in range(40) for npi in (1, 2, 3)]
    input_dir = write_market(tmp_path, rates, [line(f"C{code}") for code in range(40)])
    matches_df = Stages(Inputs(roomy, input_dir)).narrow_matches
    assert matches_df.count() == len(rates)
    assert len(matches_df.inputFiles()) > 1


def test_components_are_validated_in_multiple_tasks(roomy, tmp_path):
    rates = [
        rate(amount, modifiers=[mod], npi=npi)
        for npi in PROVIDERS
        for mod, amount in (("", 20), ("TC", npi))
    ]
    registry = [provider(npi) for npi in PROVIDERS]
    stages = Stages(
        Inputs(
            roomy,
            write_market(tmp_path, rates, [line("A")], provider_registry=registry),
        )
    )
    assert stages.costed_rates.count() == len(PROVIDERS) + 20
    assert (
        len(
            set(stages.costed_rates.inputFiles())
            - set(stages.narrow_matches.inputFiles())
        )
        > 1
    )
