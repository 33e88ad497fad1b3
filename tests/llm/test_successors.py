"""Test that each document is compared with its successor in ID order."""

import random

import pytest

from costloom.llm.successors import compare_with_next
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_prose,
    with_clashing_columns,
)


def test_detects_near_duplicates_across_id_ranges_and_gaps(strained):
    rng = random.Random(1)
    pages = [random_prose(rng, length) for length in [100] * 149 + [100_000]]
    texts = [
        text for page in pages for text in (page, apply_random_edits(rng, page, 1))
    ]
    ids = sorted(rng.randrange(-(2**63), 2**63) for _ in texts)
    docs_df = with_clashing_columns(
        make_documents(strained, zip(ids, texts))
    ).selectExpr("*", "1 AS range", "2 AS next")
    actual = rows(compare_with_next(docs_df), "doc_id", "next_text", "near_next > 0.5")
    assert actual == list(zip(ids, texts[1:] + texts[:1], [True, False] * 150))


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([], []),
        ([(1, None)], [(1, "", 1)]),
        (
            [(1, "b"), (1, "b"), (1, "c"), (None, "d")],
            [(1, "b", 0), (1, "b", 1), (1, "c", 0), (None, "d", 1)],
        ),
    ],
)
def test_handles_small_inputs_and_duplicate_or_null_ids(spark, given, expected):
    assert (
        rows(
            compare_with_next(make_documents(spark, given)),
            "doc_id",
            "next_text",
            "near_next",
        )
        == expected
    )
