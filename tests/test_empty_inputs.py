"""Tests that jobs return empty results for empty inputs without failing or looping indefinitely."""

import pytest

from costloom.jobs import JOBS
from tests.building import write_inputs

# Jobs whose control flow depends on the input data because they fit models, iterate, merge or stream.
DATA_DEPENDENT_JOBS = [
    *(
        name
        for name, job in JOBS.items()
        if job.__module__.startswith(("costloom.models", "costloom.streaming"))
    ),
    "affiliated_encounter_costs",
    "billing_networks",
    "flatten_rate_documents",
    "generic_cost_sensitivity",
    "mine_specialty_services",
    "narrow_network_selection",
    "pack_rate_file",
    "plan_encounter_costs",
    "provider_variation_costs",
    "provider_price_sheets",
    "similar_price_lists",
    "trimmed_code_rates",
    "upsert_rate_updates",
    "upsert_registry_updates",
    "validate_rates",
]
DATA_DEPENDENT_JOBS.remove("score_expected_rates")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    input_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return run_ahead(lambda name: JOBS[name](spark, input_dir).collect())


@pytest.mark.parametrize("name", DATA_DEPENDENT_JOBS)
def test_empty_input_returns_empty_result(results, name):
    assert results[name].result() == []
