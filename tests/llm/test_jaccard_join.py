"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from costloom.llm import jaccard_join, signature_tree
from costloom.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_prose,
    reference_components,
    with_clashing_columns,
)


def reference_jaccard_join(texts, shingle_size, threshold):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    sets = list(map(get_shingles, texts))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    roots = reference_components(range(len(sets)), edges)
    return [
        (doc_id, len(sets[doc_id]), root, degrees[doc_id])
        for doc_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return texts with clusters straddling each threshold, a chain of overlaps, duplicates and a shared passage."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\nWORDS", "É a b", "é a b"]
    for length, cluster_size, max_edits in [
        (120, 200, 6),
        (60, 60, 3),
        *((n, 5, 1 + n // 30) for n in range(3, 400, 11)),
    ]:
        original = random_prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(cluster_size)
        ]
    chain_words = random_prose(rng, 400).split()
    passage = random_prose(rng, 40)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [f"{passage} {random_prose(rng, rng.randint(1, 30))}" for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(60)]
    texts += rng.choices(texts, k=30) + texts[-1:] * 300
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "threshold", "tree_sets"),
    [(3, 0.9, 1024), (5, 0.8, 8), (1, 0.5, 40), (2, 1, 1024)],
)
def test_groups_match_brute_force(strained, texts, words, threshold, tree_sets):
    groups_df = find_similar_groups(
        make_documents(strained, enumerate(texts)), words, threshold, tree_sets
    )
    assert rows(groups_df) == [
        row[:3] for row in reference_jaccard_join(texts, words, threshold)
    ]


def test_counts_each_edge_once_within_and_across_trees(strained, texts):
    groups_df = find_similar_groups(
        make_documents(strained, enumerate(texts)),
        3,
        0.8,
        tree_sets=40,
        count_links=True,
    )
    assert rows(groups_df) == reference_jaccard_join(texts, 3, 0.8)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    texts = [
        make_text("a", 0, 102),
        make_text("a", 0, 92),
        make_text("b", 0, 102),
        make_text("b", 0, 91),
    ]
    shared_text = make_text("c", 0, 150_000)
    texts += [f"{shared_text} {make_text(prefix, 0, 30_000)}" for prefix in "de"] + [
        f"x {shared_text} {make_text('e', 0, 29_000)}"
    ]
    groups_df = find_similar_groups(make_documents(spark, enumerate(texts)), 3, 0.9)
    assert [root for *_, root in rows(groups_df)] == [0, 0, 2, 3, 4, 5, 5]


def test_connects_large_near_duplicate_cluster_with_about_one_visit_per_document(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = random_prose(rng, 150)
    texts = [
        original[:500],
        *(apply_random_edits(rng, original, 1) for _ in range(9000)),
    ]
    visit_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: visit_counts.append(args[0].count()) or original_links(*args),
    )
    groups_df = find_similar_groups(make_documents(spark, enumerate(texts)), 3, 0.9)
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 1), (1, 9000)]
    assert sum(visit_counts) < 1.1 * len(set(texts))


def test_tree_root_join_spreads_skewed_token_across_tasks(strained):
    probes_df = strained.range(30_000).selectExpr(
        *(
            "7L AS token",
            "false AS in_main",
            "id AS doc_id",
            "id AS label",
            "id % 30 AS tree",
        ),
        *(
            "90 AS size",
            "80 AS rest",
            f"ceil(30000 / {jaccard_join._POSTINGS_PER_CHUNK}) AS lots",
        ),
    )
    joined_df = jaccard_join._join_tree_roots(probes_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [count for _, count in rows(joined_df.groupBy("task").count())]
    assert sum(partition_sizes) == 30_000 * 30 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    records = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d e"),
        (2, "c d e"),
        (3, None),
        (3, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_clashing_columns(make_documents(spark, records))
    assert (
        rows(find_similar_groups(docs))
        == [(1, 1, 1)] * 3 + [(2, 1, 1)] + [(3, 0, 3)] * 2 + [(None, 1, None)] * 2
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (1, "c d e"),
        (3, None),
        (None, "a b"),
        (None, "a b"),
    ]
    assert rows(deduped_df, "row", "count") == [("mine", "mine")] * 4


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("families", [1, 32])
def test_traversal_skips_dissimilar_and_already_connected_nodes(monkeypatch, families):
    merge_calls = []
    original_merge = signature_tree._merge_labels
    monkeypatch.setattr(
        signature_tree,
        "_merge_labels",
        lambda *args: merge_calls.append(original_merge(*args)),
    )
    sets = [
        np.append(np.arange(100) + 100 * (i % families), 10_000 + i)
        for i in range(1024)
    ]
    labels = signature_tree.merge_similar_labels(
        sets, np.zeros(1024), np.arange(1024), Fraction(9, 10)
    )
    assert labels.tolist() == [i % families for i in range(1024)]
    assert len(merge_calls) < 128
