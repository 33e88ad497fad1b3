"""Tests for the ML jobs: held-out accuracy, data leakage and injected synthetic cases."""

import math
import random
import string

import numpy as np
import pytest

from costloom import columns
from costloom.models.anomalies import rate_anomaly_scores
from costloom.models.estimates import (
    expected_rate_model,
    impute_missing_rates,
    score_expected_rates,
)
from costloom.models.facilities import match_facility_records
from costloom.models.price_levels import provider_price_segments
from costloom.models.specialties import infer_provider_specialty
from costloom.sources.warehouse import Warehouse
from tests.building import line, provider, rate, write_inputs
from tests.comparing import rows


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def test_expected_rate_model_beats_median_baseline_and_can_be_reloaded(
    spark, sample, tmp_path
):
    predictions_pdf = (
        expected_rate_model(spark, sample, tmp_path)
        .toPandas()
        .sort_values(["npi", "billing_code"])
    )
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    test_pdf = predictions_pdf[predictions_pdf.held_out]
    medians = test_pdf.billing_code.map(
        train_pdf.groupby("billing_code").actual_rate.median()
    )
    baseline_error = mean_absolute_log_error(
        medians.fillna(train_pdf.actual_rate.median()), test_pdf.actual_rate
    )
    model_error = mean_absolute_log_error(test_pdf.expected_rate, test_pdf.actual_rate)

    assert (predictions_pdf.held_out == (predictions_pdf.npi % 5 == 0)).all()
    assert np.isfinite(np.log(predictions_pdf.expected_rate)).all()
    assert model_error < 0.7 * baseline_error
    metrics_df = Warehouse(spark, tmp_path).read("expected_rate_errors")
    assert rows(metrics_df) == [
        pytest.approx((len(test_pdf), model_error, baseline_error))
    ]

    scored_pdf = (
        score_expected_rates(spark, sample, model_dir=tmp_path)
        .toPandas()
        .sort_values(["npi", "billing_code"])
    )
    assert np.allclose(scored_pdf.expected_rate, predictions_pdf.expected_rate)


def test_held_out_rates_do_not_leak_into_predictions(spark, tmp_path):
    def fit_and_predict(held_out_amount):
        rates = [
            rate(10),
            rate(30, npi=2),
            rate(held_out_amount, npi=5),
            rate(held_out_amount, "Unseen", npi=5),
        ]
        registry = [provider(1), provider(2), provider(5, None, state=None)]
        input_dir = write_inputs(
            tmp_path / str(held_out_amount),
            negotiated_rates=rates,
            provider_registry=registry,
        )
        return rows(
            expected_rate_model(spark, input_dir),
            "npi",
            "billing_code",
            "round(expected_rate, 9)",
        )

    assert fit_and_predict(20) == fit_and_predict(9000)


def test_imputed_rates_beat_median_baseline(spark, sample, tmp_path):
    imputed_pdf = impute_missing_rates(spark, sample, tmp_path).toPandas()
    test_pdf = imputed_pdf[imputed_pdf.kind == "held_out"]
    metrics = Warehouse(spark, tmp_path).read("imputation_errors").first()
    assert np.isfinite(np.log(imputed_pdf.estimate)).all()
    assert metrics.model_error == pytest.approx(
        mean_absolute_log_error(test_pdf.estimate, test_pdf.actual_rate)
    )
    assert metrics.model_error < 0.6 * metrics.baseline_error


def test_imputation_fills_partially_priced_groups_and_holds_out_tenth_code(
    spark, tmp_path
):
    rates = [rate(10, f"C{i}") for i in range(9)] + [
        rate(100, "C9"),
        rate(10_000, "C9"),
        rate(1, npi=7),
    ]
    lines = [
        line("C9"),
        line("Lacking"),
        line(None),
        line("C0", None),
        line("Apart", None),
        line("Other", "G2"),
    ]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=rates,
        encounter_structure=lines,
        provider_registry=[provider(1)],
    )
    assert rows(impute_missing_rates(spark, input_dir)) == [
        (1, "C9", "held_out", pytest.approx(1000), pytest.approx(10)),
        (1, "Lacking", "missing", None, pytest.approx(10)),
    ]


def test_segments_are_compact_and_numbered_by_ascending_price(spark, sample, tmp_path):
    segments_pdf = provider_price_segments(spark, sample, tmp_path).toPandas()
    features = np.log(segments_pdf[["price_level", "codes"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy() - 1
    centers = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centers) ** 2).sum(axis=2)

    assert (np.diff(centers[:, 0]) > 0).all()
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.99
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        < 0.5 * (features**2).sum()
    )
    saved_centers = rows(
        Warehouse(spark, tmp_path).read("price_segment_centers"),
        "price_center",
        "breadth_center",
    )
    assert np.allclose(saved_centers, centers, atol=0.02)


def test_identical_providers_share_one_segment(spark, tmp_path):
    rates = [rate(0.1, npi=npi) for npi in range(6)]
    input_dir = write_inputs(
        tmp_path, negotiated_rates=rates, provider_registry=map(provider, range(6))
    )
    assert rows(provider_price_segments(spark, input_dir)) == [
        (npi, 1, pytest.approx(1), 1) for npi in range(6)
    ]


def test_inferred_specialties_beat_majority_class_baseline(spark, sample, tmp_path):
    predictions_pdf = infer_provider_specialty(spark, sample, tmp_path).toPandas()
    train_pdf = predictions_pdf[predictions_pdf.role == "training"]
    test_pdf = predictions_pdf[predictions_pdf.role == "held_out"]
    accuracy = (test_pdf.predicted == test_pdf.classification).mean()
    baseline_accuracy = (
        test_pdf.classification == train_pdf.classification.mode().min()
    ).mean()
    assert predictions_pdf.predicted.isin(train_pdf.classification).all()
    assert accuracy > baseline_accuracy + 0.3
    metrics_df = Warehouse(spark, tmp_path).read("specialty_accuracy")
    assert rows(metrics_df) == [
        pytest.approx((len(test_pdf), accuracy, baseline_accuracy))
    ]


def test_predictions_are_null_without_training_providers(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[rate(1, None), rate(1, npi=5), rate(1, npi=7)],
        provider_registry=[provider(1, specialties=(None, "S1")), provider(5)],
        provider_taxonomy=[{"code": "S1", "classification": "Radiology"}],
    )
    predictions_df = infer_provider_specialty(spark, input_dir)
    assert rows(predictions_df) == [
        (1, "unlabelled", None, None),
        (5, "held_out", "Radiology", None),
    ]


def test_placeholders_and_decimal_errors_rank_first_and_expensive_organization_is_not_flagged(
    spark, tmp_path
):
    rng = random.Random(9)
    prices = {f"C{i}": rng.uniform(20, 900) for i in range(30)}
    price_levels = {npi: rng.uniform(0.7, 1.4) for npi in range(1, 40)} | {40: 4.0}
    amounts = {
        (npi, code): round(price * level * rng.gauss(1, 0.04), 2)
        for npi, level in price_levels.items()
        for code, price in prices.items()
    }
    placeholders = {(npi, f"C{npi}"): 88_888.88 for npi in range(1, 8)}
    scale_factors = {(20, "C1"): 10, (21, "C2"): 0.01, (40, "C3"): 0.1}
    decimal_errors = {
        key: amounts[key] * factor for key, factor in scale_factors.items()
    }
    amounts |= placeholders | decimal_errors
    rates = [
        rate(amount, code, npi=npi, tin_value=f"T{npi}")
        for (npi, code), amount in amounts.items()
    ]

    scored_df = rate_anomaly_scores(
        spark, write_inputs(tmp_path, negotiated_rates=rates * 2)
    )
    ranked_rows = rows(scored_df, "review_rank", "npi", "billing_code", "finding")
    assert [rank for rank, *_ in ranked_rows] == list(range(1, len(rates) + 1))
    expected_findings = dict.fromkeys(placeholders, "filler") | dict.fromkeys(
        decimal_errors, "decimal_slip"
    )
    assert {
        (npi, code): finding for _, npi, code, finding in ranked_rows[:10]
    } == expected_findings
    assert all(finding is None for *_, finding in ranked_rows[10:])


def test_scores_all_dollar_rates_and_ranks_invalid_rates_first(spark, tmp_path):
    valid_rates = [
        rate(price + npi, code, npi=npi)
        for npi in range(10)
        for code, price in zip("ABC", (100, 400, 1600))
    ]
    atypical_code_rates = [
        rate(120, None),
        rate(1500, None),
        rate(400, "B", billing_code_type="RC"),
    ]
    invalid_rates = [
        rate(amount, npi=20)
        for amount in (0, 0, -5, 1_000_000, 9_999_999, None, math.inf)
    ]
    non_dollar_rates = [
        rate(0, negotiated_type="percentage"),
        rate(0, negotiation_arrangement="capitation"),
    ]
    input_dir = write_inputs(
        tmp_path,
        negotiated_rates=[
            *valid_rates,
            *atypical_code_rates,
            *invalid_rates,
            *non_dollar_rates,
        ],
    )

    ranked_rows = rows(
        rate_anomaly_scores(spark, input_dir),
        "review_rank",
        "rate",
        "finding",
        "rate_rows",
    )
    findings = {amount: finding for _, amount, finding, _ in ranked_rows[:6]}
    assert findings.keys() == {0, -5, 1_000_000, 9_999_999, None, math.inf} and all(
        findings.values()
    )
    assert (findings[0], findings[-5], findings[None]) == (
        "not_positive",
        "not_positive",
        "missing",
    )
    assert not any(finding for _, _, finding, _ in ranked_rows[6:])
    assert sum(count for *_, count in ranked_rows) == len(valid_rates) + len(
        atypical_code_rates
    ) + len(invalid_rates)


def facility(
    npi, name, street="12 Elm Street", city="Town", postal_code="01234", other_name=None
):
    fields = {
        columns.ORGANIZATION_NAME: name,
        columns.OTHER_ORGANIZATION_NAME: other_name,
        columns.ADDRESS_1: street,
        columns.POSTAL_CODE: postal_code,
    }
    return provider(npi, "2", city=city, **fields)


def get_merged_facilities(spark, input_dir, records):
    matched_df = match_facility_records(
        spark, write_inputs(input_dir, provider_registry=records)
    )
    return dict(rows(matched_df.where("npi != facility_id"), "npi", "facility_id"))


def test_matches_typos_among_many_colocated_facilities_but_not_different_unit_numbers(
    spark, tmp_path
):
    # Synthetic names for this test.
    names = [
        "Riverside Medical Center",
        "Riverside Nedical Center",
        "River side Medical Center",
        "Riverside Medical Centre",
        "Riverside Mental Health",
        "Lakeview Biomedical Center",
        *(
            f"Riverside Dialysis Unit {unit}"
            for unit in ("1", "2", "12", "1 2", "A", "B", "II", "III")
        ),
    ]
    rng = random.Random(10)
    names += [
        f"Riverside Medical Center {''.join(rng.choices(string.ascii_lowercase, k=9))}"
        for _ in range(2000)
    ]
    assert get_merged_facilities(
        spark, tmp_path, map(facility, range(len(names)), names)
    ) == {1: 0, 2: 0, 3: 0}


def test_matches_rare_name_and_street_across_cities_but_not_common_ones(
    spark, tmp_path
):
    # Synthetic names and addresses for this test.
    name_street_pairs = [("Quillfeather Surgery", "881 Larch Road")] * 2 + [
        ("Family Dental", "1 Main Street")
    ] * 2
    name_street_pairs += [
        ("Family Dental", f"{number} Oak Lane") for number in range(5)
    ] + [("Town Pharmacy", "1 Main Street")]
    records = [
        facility(npi, name, street, f"Town {npi}", f"{npi:05}")
        for npi, (name, street) in enumerate(name_street_pairs)
    ]
    assert get_merged_facilities(spark, tmp_path, records) == {1: 0}


def test_facility_records_match_across_spellings_but_not_across_addresses(
    crowded, tmp_path
):
    # Synthetic names and addresses for this test.
    duplicate_records = [
        facility(1, "Saint Zoë's Clinic, L.L.C."),
        facility(
            2,
            'SAINT ZOES CLINIC "EAST WING"',
            "12 ELM ST.",
            city=" town",
            postal_code=None,
        ),
        facility(3, "Saint Zoes Clinic", city="Suburb", postal_code="1234"),
        facility(4, "Zaint Zoes Clinic Inc."),
        facility(5, "Saint Zoes Clinic - North", city=None, postal_code=None),
        facility(6, "Elm Holdings Corporation", other_name="Saint Zoes Clinic"),
        *(facility(npi, "Saint Zoes Clinic LLC") for npi in range(100, 160)),
    ]
    distinct_records = [
        facility(7, "Town Pharmacy"),
        facility(8, "Saint Zoes Clinic", "14 Elm Street"),
        facility(9, "Saint Zoes Clinic", city="Faraway", postal_code="99999"),
        facility(10, None, None),
        facility(11, None, None),
    ]
    rates = [
        rate(1, npi=1, tin_value="12-345"),
        *[rate(1, npi=5, tin_value="12345")] * 2,
    ]
    input_dir = write_inputs(
        tmp_path,
        provider_registry=[*duplicate_records, *distinct_records, provider(12)],
        negotiated_rates=rates,
    )

    matched_df = match_facility_records(crowded, input_dir)
    expected = {record["npi_int"]: 1 for record in duplicate_records} | {
        record["npi_int"]: record["npi_int"] for record in distinct_records
    }
    assert dict(rows(matched_df, "npi", "facility_id")) == expected
    listed_df = matched_df.where("facility_id = 1 AND is_listed")
    assert rows(listed_df, "npi", "facility_name", "facility_records") == [
        (5, "Saint Zoes Clinic", len(duplicate_records))
    ]
