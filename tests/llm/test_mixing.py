"""Test domain posteriors on held-out texts, sampling rates against a least-squares reference, and resampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from costloom.errors import IntegrityError
from costloom.llm import mixing
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

DOCS = "doc_id bigint, source string, text string"
LABELS = "doc_id bigint, domain string"
DOMAINS = ("code", "law", "news")


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic documents of domain-specific and shared words, skewed to one source, and their domains."""
    rng = random.Random(1)
    domains = rng.choices(DOMAINS, (1, 2, 7), k=3000)
    texts = [
        " ".join(
            f"{rng.choice([domain, 'any'])}{rng.randrange(50)}"
            for _ in range(rng.randint(1, 40))
        )
        for domain in domains
    ]
    return (
        list(
            zip(
                range(3000),
                rng.choices(["hot", "mid", "low", None], (6, 2, 1, 1), k=3000),
                texts,
            )
        ),
        domains,
    )


@pytest.fixture(scope="module")
def profile(strained, corpus):
    records, domains = corpus
    return mixing.compute_domain_posteriors(
        make_df(strained, records, DOCS),
        make_df(strained, enumerate(domains[:1000]), LABELS),
    )


def to_arrays(df):
    pdf = df.toPandas()
    return (
        pdf.tokens.to_numpy(),
        np.array([[p[name] for name in DOMAINS] for p in pdf.posterior]),
        pdf,
    )


def test_posteriors_are_accurate_on_held_out_texts_and_uncertain_on_ambiguous_ones(
    profile, corpus
):
    _, posteriors, pdf = to_arrays(profile.where("doc_id >= 1000"))
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert (
        np.array(DOMAINS)[posteriors.argmax(axis=1)] == np.array(corpus[1])[pdf.doc_id]
    ).mean() > 0.97
    assert 0.01 < (posteriors.max(axis=1) < 0.9).mean() < 0.2


def test_posteriors_match_reference_naive_bayes(spark):
    texts = ["if else if", "Court law if", "law law", "else court new", ""]
    domains = ["code", "law", "law"]
    counts_by_domain = {name: Counter() for name in domains}
    for text, domain in zip(texts, domains):
        counts_by_domain[domain].update(text.lower().split())
    global_counts = sum(counts_by_domain.values(), Counter())

    def reference_posterior(text):
        words, scores = text.lower().split(), {}
        for name, counts in counts_by_domain.items():
            smoothed = [
                (counts[word] + 0.01 * global_counts[word])
                / (counts.total() + 0.01 * global_counts.total())
                for word in words
            ]
            scores[name] = domains.count(name) * math.prod(filter(None, smoothed)) ** (
                1 / math.sqrt(len(words) or 1)
            )
        return pytest.approx(
            {name: score / sum(scores.values()) for name, score in scores.items()}
        )

    docs = make_df(
        spark, [(doc_id, "web", text) for doc_id, text in enumerate(texts)], DOCS
    )
    actual = (
        mixing.compute_domain_posteriors(
            docs, make_df(spark, enumerate(domains), LABELS)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.posterior for row in actual] == list(map(reference_posterior, texts))


def test_feasible_targets_yield_rates_closest_to_uniform(profile):
    weights = {"code": 1, "law": 1, "news": 2}
    tokens, posteriors, pdf = to_arrays(
        mixing.fit_rates(profile, weights, total_tokens=30_000, tolerance=1e-6)
    )
    uniform_rate = 30_000 / tokens.sum()
    residuals = np.array([7500, 7500, 15_000]) - uniform_rate * tokens @ posteriors
    expected_rates = uniform_rate + posteriors @ np.linalg.solve(
        posteriors.T * tokens @ posteriors, residuals
    )
    assert pdf.rate.to_numpy() == pytest.approx(expected_rates, abs=1e-4)


def solve_reference_nnls(tokens, memberships, targets, reg_param):
    """Solve nonnegative least squares for all rates jointly using accelerated projected gradient descent."""
    rates = lookahead = np.ones(len(tokens))
    momentum = (1 - math.sqrt(reg_param / 2.1)) / (1 + math.sqrt(reg_param / 2.1))
    for _ in range(2000):
        errors = ((tokens * lookahead) @ memberships - targets) / (tokens @ memberships)
        prev_rates = rates
        rates = np.maximum(
            lookahead - (memberships @ errors + reg_param * (lookahead - 1)) / 2.1, 0
        )
        lookahead = rates + momentum * (rates - prev_rates)
    return rates


def test_infeasible_targets_yield_best_fit_nonnegative_rates(profile):
    tokens, posteriors, pdf = to_arrays(mixing.fit_rates(profile, {"code": 1}))
    assert pdf.rate.min() == 0 and (pdf.rate == 0).mean() > 0.7
    actual_shares = (tokens * pdf.rate.to_numpy()) @ posteriors / tokens.sum()
    assert actual_shares == pytest.approx([1, 0, 0], abs=0.01)
    reference_rates = solve_reference_nnls(
        tokens, posteriors, tokens.sum() * np.array([1, 0, 0]), 1e-3
    )
    assert actual_shares == pytest.approx(
        (tokens * reference_rates) @ posteriors / tokens.sum(), abs=1e-3
    )


def test_conflicting_targets_yield_best_fit_without_materializing_documents_per_iteration(
    profile, monkeypatch
):
    row_counts = []
    original_materialize = mixing.materialize

    def materialize_spy(df, **sums):
        row_counts.append(
            mixing.measures(materialized_df := original_materialize(df, **sums))["rows"]
        )
        return materialized_df

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    two_source_df = profile.withColumn(
        "source", expr("if(posterior['news'] > 0.1, 'press', 'other')")
    )
    rates = mixing.fit_rates(
        two_source_df, {"news": 9, "law": 1}, {"press": 1, "other": 1}, tolerance=0.01
    )
    tokens, posteriors, pdf = to_arrays(rates)
    memberships = np.column_stack(
        [posteriors, pdf.source == "press", pdf.source == "other"]
    )
    targets = tokens.sum() * np.array([0, 0.1, 0.9, 0.5, 0.5])
    actual_tokens = (tokens * pdf.rate.to_numpy()) @ memberships
    reference_rates = solve_reference_nnls(tokens, memberships, targets, 0.01)
    assert actual_tokens == pytest.approx(
        (tokens * reference_rates) @ memberships, abs=0.01 * tokens.sum()
    )
    misfit = math.sqrt(
        ((actual_tokens - targets) ** 2 / (tokens @ memberships)).sum() / tokens.sum()
    )
    assert pdf.misfit[0] == pytest.approx(misfit) and misfit > 0.1
    assert [count for count in row_counts if count > 2] == [3000]


def test_raises_when_solver_does_not_converge(profile):
    with pytest.raises(IntegrityError, match="not converged"):
        mixing.fit_rates(profile, {"code": 1}, most_steps=1)


def test_heavily_upsampled_row_is_spread_across_tasks(spark):
    docs = make_df(spark, [(1, "tiny", "rare"), (2, "web", "common")], DOCS).coalesce(1)
    rates = docs.selectExpr(
        "doc_id",
        "source",
        "xxhash64(text) AS text_hash",
        "if(doc_id = 1, 44719D, 2D) AS rate",
    )
    resampled_df = mixing.resample(docs, rates).selectExpr(
        "doc_id", "spark_partition_id() AS task"
    )
    (_, high_rate_copies, task_count), (_, low_rate_copies, _) = rows(
        resampled_df.groupBy("doc_id").agg(F.count("*"), count_distinct("task"))
    )
    assert (high_rate_copies, low_rate_copies) == (44719, 2) and task_count > 4


def test_resampled_corpus_matches_domain_and_source_weights(strained, profile, corpus):
    records, domains = corpus
    rates = mixing.fit_rates(
        profile, dict.fromkeys(DOMAINS, 1), {"hot": 2, "mid": 1, None: 1}
    )
    resampled = rows(mixing.resample(make_df(strained, records, DOCS), rates))
    assert resampled == rows(
        mixing.resample(make_df(strained, records[::-1], DOCS), rates)
    )
    total_tokens = sum(len(text.split()) for *_, text in records)
    for name, share in {
        "code": 1 / 3,
        "law": 1 / 3,
        "news": 1 / 3,
        "hot": 0.5,
        "mid": 0.25,
    }.items():
        tokens = sum(
            len(text.split())
            for doc_id, source, text in resampled
            if name in (source, domains[doc_id])
        )
        assert tokens / total_tokens == pytest.approx(share, abs=0.02)


def test_natural_shares_include_every_source_and_temperature_flattens_them(profile):
    domain_shares, source_shares = mixing.compute_natural_shares(profile)
    assert domain_shares == pytest.approx(
        {"code": 0.1, "law": 0.2, "news": 0.7}, abs=0.03
    )
    assert dict(source_shares.collect()) == pytest.approx(
        {"hot": 0.6, "mid": 0.2, "low": 0.1, None: 0.1}, abs=0.03
    )
    assert mixing.apply_temperature({"a": 0.9, "b": 0.1}) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )


def test_meets_per_source_targets_with_skewed_high_cardinality_sources(profile):
    many_sources_df = profile.withColumn(
        "source", expr("if(doc_id < 1000, 'hot', 'site' || doc_id DIV 2)")
    )
    _, source_shares = mixing.compute_natural_shares(many_sources_df)
    domain_shares = {"code": 0.12, "law": 0.23, "news": 0.65}
    tokens, posteriors, pdf = to_arrays(
        mixing.fit_rates(
            many_sources_df,
            domain_shares,
            mixing.apply_temperature(source_shares),
            tolerance=1e-5,
        )
    )
    totals = (
        pdf.assign(expected=tokens * pdf.rate)
        .groupby("source")[["tokens", "expected"]]
        .sum()
    )
    sqrt_tokens = np.sqrt(totals.tokens.to_numpy())
    assert len(totals) == 1001
    assert totals.expected.to_numpy() == pytest.approx(
        tokens.sum() * sqrt_tokens / sqrt_tokens.sum(), rel=1e-3
    )
    assert (tokens * pdf.rate.to_numpy()) @ posteriors / tokens.sum() == pytest.approx(
        [*domain_shares.values()], abs=1e-3
    )


@pytest.mark.parametrize(
    "domains, sources", [({"code": -1}, None), ({}, {"hot": -1, None: 2})]
)
def test_rejects_negative_weights(profile, domains, sources):
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_rates(profile, domains, sources)


@pytest.mark.parametrize(
    "labels",
    [[], [(4, "law"), (4, "code"), (5, "code"), (6, None), (None, "art"), (99, "art")]],
)
def test_natural_weights_preserve_edge_case_and_duplicate_rows(spark, labels):
    records = [
        (doc_id, "web", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, None, "word " * 300_000)]
    docs = with_clashing_columns(make_df(spark, records, DOCS))
    profile = mixing.compute_domain_posteriors(docs, make_df(spark, labels, LABELS))
    subset_df = profile.where("doc_id IS NULL OR doc_id IN (0, 5)")
    assert rows(subset_df, "tokens", "copies") == [(0, 2), (2, 2), (300_000, 1)]
    clashing_df = profile.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("pool", "weight", "offset", "row", "rate")),
    )
    rates = mixing.fit_rates(clashing_df, *mixing.compute_natural_shares(profile))
    assert set(rows(rates, "pool", "weight", "offset", "row", "round(rate, 6)")) == {
        ("mine",) * 4 + (1,)
    }
    resampled_df = mixing.resample(docs, rates)
    assert resampled_df.columns == docs.columns
    assert rows(resampled_df, "doc_id", "text", "rate") == rows(
        docs, "doc_id", "text", "rate"
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOCS)
    rates = mixing.fit_rates(
        mixing.compute_domain_posteriors(docs, make_df(spark, [], LABELS)),
        {"code": 1},
        {"web": 1},
    )
    assert mixing.resample(docs, rates).collect() == []
