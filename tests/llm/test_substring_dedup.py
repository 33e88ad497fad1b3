"""Test suffix arrays against a naive sort, and removed spans against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import queries, substring_dedup
from costloom.llm.substring_dedup import clean_texts, remove_duplicate_substrings
from costloom.llm.suffix_array import lyndon_groups, suffix_array
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_prose,
    with_clashing_columns,
)

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)), max_size=8
).map(lambda parts: [symbol for part, repeats in parts for symbol in part * repeats])


def reference_substring_dedup(docs, length):
    encoded = [(text or "").encode() for _, text in docs]
    windows = [
        [data[start : start + length] for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), data, doc_windows in zip(docs, encoded, windows):
        mask = bytearray(len(data))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


@settings(max_examples=500, deadline=None)
@given(REPETITIVE_SEQUENCES | st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_grouped_by_lyndon_prefix_and_then_sorted(text):
    positions = range(len(text))
    groups, previous_smaller = lyndon_groups(np.array(text))
    assert previous_smaller == [
        max((left for left in range(i) if text[left:] < text[i:]), default=-1)
        for i in positions
    ]
    ends = [
        next(right for right in range(i + 1, len(text) + 1) if text[right:] < text[i:])
        for i in positions
    ]
    prefixes = [text[i:end] for i, end in zip(positions, ends)]
    assert groups == [sum(other < prefix for other in prefixes) for prefix in prefixes]
    assert suffix_array(np.array(text)).tolist() == sorted(
        positions, key=lambda i: text[i:]
    )


@pytest.mark.parametrize("length", [1, 7, 77, 400])
def test_removed_spans_match_reference(strained, length):
    rng = random.Random(length)
    originals = [random_prose(rng, rng.randint(1, 900)) for _ in range(30)]
    passage = random_prose(rng, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *originals[:3],
        *(apply_random_edits(rng, text, 4) for text in originals[3:15] * 2),
    ]
    texts += [
        f"{random_prose(rng, 50)}{passage[offset:]}{random_prose(rng, 50)}"
        for offset in range(0, 200, 7)
    ]
    texts += [
        "\0" * 1000,
        "ab" * 230,
        "é" * 200,
        "q" * 401,
        random_prose(rng, 90) * 3,
        "\0" * 399 + "end",
    ]
    docs = [
        *enumerate(texts),
        *[(500, random_prose(rng, 100))] * 2,
        (None, originals[20]),
    ]
    docs_df = with_clashing_columns(make_documents(strained, docs)).selectExpr(
        "*", "1 AS key", "2 AS spans", "3 AS kept"
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, length)
    assert deduplicated_df.columns == [*docs_df.columns, "removed"]
    assert rows(deduplicated_df, "doc_id", "removed", "kept") == list(
        reference_substring_dedup(docs, length)
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    rng = random.Random(1)
    short, long, split = (
        "".join(rng.choices("abcdefgh", k=length)) for length in (399, 400, 800)
    )
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{long}6",
        f"77{long}",
        split,
        "A" * 200 + split[200:400],
        split[400:600],
    ]
    actual = rows(
        remove_duplicate_substrings(
            make_documents(spark, enumerate(texts)).coalesce(1)
        ),
        "doc_id",
        "removed",
    )
    assert [spans for _, spans in actual] == [
        [],
        [],
        [(1, 401)],
        [(2, 402)],
        [],
        [],
        [],
    ]


def test_frequent_passage_is_split_until_suffix_arrays_fit_limit(spark, monkeypatch):
    rng = random.Random(2)
    max_group_sizes = []
    original_search = substring_dedup._search

    def search_spy(passages, length):
        max_group_sizes.append(
            passages.distinct()
            .groupBy("anchor")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return original_search(passages, length)

    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    passage = random_prose(rng, 200).encode("ascii", "ignore").decode()
    texts = [
        f"{random_prose(rng, 30)}{passage[:size]}{random_prose(rng, 30)}"
        for size in (396, 450)
        for _ in range(60)
    ]
    docs = list(enumerate(texts + texts[:5]))
    deduplicated_df = remove_duplicate_substrings(
        make_documents(spark, docs), array_passages=10
    )
    assert rows(deduplicated_df, "doc_id", "removed", "kept") == list(
        reference_substring_dedup(docs, 400)
    )
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 10


def test_very_long_texts_are_not_truncated(spark):
    long_text = (
        random_prose(random.Random(3), 300_000).encode("ascii", "ignore").decode()
    )
    boundary = substring_dedup._SECTION_WINDOWS
    texts = [
        long_text,
        f"#{long_text[-500:]}#{long_text[boundary - 1 : boundary + 400]}",
        "z" * 200_000,
    ]
    assert rows(
        remove_duplicate_substrings(make_documents(spark, enumerate(texts))),
        "doc_id",
        "removed",
    ) == [
        (0, [(boundary - 1, boundary + 400), (len(long_text) - 500, len(long_text))]),
        (1, [(1, 501), (502, 903)]),
        (2, [(0, 200_000)]),
    ]


def test_job_reports_every_sample_document(spark, small_sample):
    docs = rows(
        spark.read.parquet(f"{small_sample}/documents.parquet"), "doc_id", "text"
    )
    sizes = [len((text or "").encode()) for _, text in docs]
    assert rows(queries.deduplicated_substrings(spark, small_sample)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for size, (doc_id, spans, retained_bytes) in zip(
            sizes, reference_substring_dedup(docs, 400)
        )
    ]


def test_clean_texts_drops_characters_overlapping_duplicate_spans(strained):
    rng = random.Random(4)
    # These characters share leading or trailing UTF-8 bytes, so many duplicate spans start or end mid-character.
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("aéèĩ漢演😀😁🙀", k=rng.randint(1, 60)))
            for _ in range(60)
        ),
    ]
    docs = [*enumerate([*texts, texts[-1], random_prose(rng, 20_000)]), (None, "no id")]

    def remove_spans(text, spans):
        removed_offsets = {offset for span in spans for offset in range(*span)}
        end = 0
        segments = [""]
        for character in text:
            start, end = end, end + len(character.encode())
            if removed_offsets.isdisjoint(range(start, end)):
                segments[-1] += character
            else:
                segments.append("")
        return "|".join(filter(None, segments))

    reference_rows = list(reference_substring_dedup(docs, 12))
    assert any(
        "\ufffd" in retained_bytes.decode(errors="replace")
        for *_, retained_bytes in reference_rows
    )
    docs_df = with_clashing_columns(make_documents(strained, docs))
    cleaned_df = clean_texts(docs_df, length=12, separator="|")
    assert cleaned_df.columns == [*docs_df.columns, "removed"]
    assert rows(cleaned_df, "doc_id", "text") == [
        (doc_id, text and remove_spans(text, spans))
        for (doc_id, text), (_, spans, _) in zip(docs, reference_rows)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    assert clean_texts(make_documents(spark, [])).collect() == []
