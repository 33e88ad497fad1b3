"""Tests that approximate aggregations and samples stay within their error bounds."""

import math
import random

import pytest

from costloom.market.networks import approx_provider_counts
from costloom.market.services import approx_rate_quantiles
from costloom.plans.generic_costs import approx_generic_variation_costs
from costloom.quality.rates import audit_sample
from tests.building import provider, rate, write_inputs
from tests.comparing import rows


def test_approx_quantiles_are_within_rank_error(spark, tmp_path):
    row_counts = {"A": 30_000, "B": 7, "C": 1}
    rates = [
        rate(rank, code, None)
        for code, count in row_counts.items()
        for rank in range(1, count + 1)
    ]
    random.Random(8).shuffle(rates)
    quantiles_df = approx_rate_quantiles(
        spark, write_inputs(tmp_path, negotiated_rates=[*rates, rate(5, None), rate(0)])
    )
    assert rows(quantiles_df, "billing_code", "rate_rows") == list(row_counts.items())
    for row in quantiles_df.collect():
        for quantile, rank in zip(
            (0.1, 0.5, 0.9, 0.99), (row.p10, row.p50, row.p90, row.p99)
        ):
            assert (
                math.floor((quantile - 0.002) * row.rate_rows)
                <= rank
                <= math.ceil((quantile + 0.002) * row.rate_rows)
            )


def test_approx_provider_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    registry = [provider(npi, state="qa " if npi >= 5 else "") for npi in range(30_000)]
    rates = [
        *(rate(5, npi=npi) for npi in range(30_000)),
        rate(5, "B", npi=0),
        rate(5, npi=-1),
        rate(5, None),
    ]
    output_cols = ("level", "billing_code", "state", "providers")
    input_dir = write_inputs(
        tmp_path / "a", negotiated_rates=rates, provider_registry=registry
    )
    counts_df = approx_provider_counts(spark, input_dir)
    assert rows(counts_df, *output_cols, "rate_rows") == [
        ("code", "A", None, pytest.approx(30_000, rel=0.04), 30_000),
        ("code", "B", None, 1, 1),
        ("code_state", "A", "QA", pytest.approx(29_995, rel=0.04), 29_995),
        ("code_state", "A", None, 5, 5),
        ("code_state", "B", None, 1, 1),
        ("state", None, "QA", pytest.approx(29_995, rel=0.04), 29_995),
        ("state", None, None, 5, 6),
    ]
    duplicated_input_dir = write_inputs(
        tmp_path / "b", negotiated_rates=rates[::-1] * 2, provider_registry=registry
    )
    assert rows(
        approx_provider_counts(spark, duplicated_input_dir), *output_cols
    ) == rows(counts_df, *output_cols)


def test_audit_sample_is_uniform_and_deterministic(spark, tmp_path):
    rates = [
        rate(npi + 1, f"C{code}", npi=npi) for code in range(150) for npi in range(60)
    ]
    rates += [rate(0.5, f"C{code}", npi=0) for code in range(150)] * 30
    rates += [
        rate(1, "few"),
        rate(2, "few"),
        rate(3, "few", tin_value=None),
        rate(3, "few", npi=None),
    ]
    sampled_rows = rows(
        audit_sample(spark, write_inputs(tmp_path / "a", negotiated_rates=rates))
    )
    assert (
        rows(
            audit_sample(
                spark, write_inputs(tmp_path / "b", negotiated_rates=rates[::-1])
            )
        )
        == sampled_rows
    )

    assert sampled_rows.pop() == ("few", 1, "T1", 2, 1)
    assert len(set(sampled_rows)) == 150 * 20
    assert all(
        amount == npi + 1 and stratum_size == 60
        for _, npi, _, amount, stratum_size in sampled_rows
    )
    sample_counts = [
        sum(npi == target_npi for _, npi, *_ in sampled_rows)
        for target_npi in range(60)
    ]
    assert 25 < min(sample_counts) <= max(sample_counts) < 75
    assert sum(sample_counts[:30]) / len(sampled_rows) == pytest.approx(0.5, abs=0.03)
