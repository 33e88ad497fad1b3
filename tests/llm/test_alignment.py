"""Test alignments token by token against a reference that encodes full texts with the tokenizer libraries."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costloom.llm import alignment, queries
from costloom.llm.tokenizer_pair import TokenizerPair
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_clashing_columns,
)

REPORT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


@cache
def libraries():
    files = [
        queries.tokenizer_file(name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_a.encode_special_tokens = True
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=files[1]),
        TokenizerPair(*files),
    )


def tokenize_both(text):
    """Return each tokenizer's token IDs and end byte offsets. A byte-level vocabulary has one character per byte."""
    tokenizer_a, tokenizer_b, _ = libraries()
    a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, map(tokenizer_b.id_to_piece, b))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    return (
        a,
        list(accumulate(len(tokenizer_a.id_to_token(token)) for token in a)),
        b,
        list(accumulate(map(len, pieces))),
    )


def reference_alignment(text, links):
    a, a_ends, b, b_ends = tokenize_both(text)
    b_index_by_end = {end: index for index, end in enumerate(b_ends)}
    end_links = [
        (index, b_index_by_end[end])
        for index, end in enumerate(a_ends)
        if end in b_index_by_end
    ]
    byte_to_a, byte_to_b = (
        [n for n, span in enumerate(pairwise([0, *ends])) for _ in range(*span)]
        for ends in (a_ends, b_ends)
    )
    groups = [(i + 1, j + 1) for i, j in end_links]
    return (
        a,
        b,
        groups,
        end_links if links == "end" else sorted(set(zip(byte_to_a, byte_to_b))),
    )


def reference_report(docs, links):
    alignments = [reference_alignment(text, links) for _, text in docs]
    counts = Counter((a[i], b[j]) for a, b, _, pairs in alignments for i, j in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a, b, groups, pairs) in zip(docs, alignments):
        token_groups = (
            (a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *groups])
        )
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in token_groups
        )
        n_best = sum(counts[a[i], b[j]] == max_counts[b[j]] for i, j in pairs)
        support = sum(counts[a[i], b[j]] for i, j in pairs)
        digest = hashlib.sha256(serialized.encode()).hexdigest() if a else ""
        yield doc_id, len(a), len(b), len(groups), len(pairs), n_best, support, digest


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("   \n\t\xa0\x85 　\x1f's1a.é漢▁")
            | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    a, b = libraries()[2].encode(pa.array(["start", *texts], pa.string()))
    actual = [
        [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds[1:])]
        for tokens in (a, b)
    ]
    assert list(zip(*actual)) == [tokenize_both(text)[::2] for text in texts]


@pytest.mark.parametrize("links", ["overlap", "end"])
def test_groups_and_links_match_byte_ranges(strained, links):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, length) for length in (*range(1, 90), 120_000)),
        "x" * 5000,
    ]
    docs = with_clashing_columns(make_documents(strained, enumerate(texts))).selectExpr(
        "*", "'old' AS alignment"
    )
    aligned_df = alignment.align(docs, libraries()[2], links)
    assert aligned_df.columns == docs.columns
    assert rows(aligned_df, "doc_id", "alignment.*") == [
        (n, *reference_alignment(text, links)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("links", ["overlap", "end"])
def test_link_counts_include_duplicate_rows_and_null_ids(strained, links):
    rng = random.Random(2)
    docs = [
        *enumerate(EDGE_CASE_TEXTS + [random_prose(rng, 60) for _ in range(80)]),
        *[(200, "again and again")] * 70,
    ]
    docs.append((None, "no id"))
    profiles = alignment.build_link_profiles(
        with_clashing_columns(make_documents(strained, docs)), libraries()[2], links
    )
    assert rows(
        alignment.with_support(profiles, alignment.count_token_pairs(profiles)),
        *REPORT_COLUMNS,
    ) == list(reference_report(docs, links))


def test_sums_token_values_per_group(spark):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(3), 50_000)]
    aligned_df = alignment.align(
        with_clashing_columns(make_documents(spark, enumerate(texts))), libraries()[2]
    )
    scored_df = aligned_df.selectExpr(
        "*", "alignment.a_ids AS a", "alignment.b_ids AS b", "'old' AS totals"
    )
    totals_df = alignment.with_group_totals(scored_df, "a", "b")
    assert totals_df.columns == scored_df.columns
    assert rows(totals_df, "doc_id", "totals") == [
        (
            doc_id,
            [
                (sum(a[i:k]), sum(b[j:m]))
                for (i, j), (k, m) in pairwise([(0, 0), *groups])
            ],
        )
        for doc_id, (a, b, groups, _) in enumerate(
            reference_alignment(text, "end") for text in texts
        )
    ]


def test_group_totals_are_null_for_null_values_or_length_mismatch(spark):
    data = [(1, [-1.0, -2.0], [None]), (2, [-1.0], [-3.0]), (3, [-1.0, -2.0], None)]
    single_group_expr = "struct(array(7, 8) AS a_ids, array(9) AS b_ids, array(struct(2 AS a, 1 AS b)) AS groups) AS alignment"
    scored_df = make_df(
        spark, data, "doc_id int, a array<double>, b array<double>"
    ).selectExpr("*", single_group_expr)
    totals_df = alignment.with_group_totals(scored_df, "a", "b")
    assert rows(totals_df, "doc_id", "totals") == [
        (1, [(-3, None)]),
        (2, None),
        (3, None),
    ]
    assert alignment.with_group_totals(scored_df.limit(0), "a", "b").collect() == []


def test_aligned_documents_matches_reference_on_sample(spark, small_sample):
    docs = rows(
        spark.read.parquet(f"{small_sample}/documents.parquet"), "doc_id", "text"
    )
    assert rows(queries.aligned_documents(spark, small_sample)) == list(
        reference_report(docs, "end")
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, "▁")]])
def test_counts_are_zero_without_tokens(spark, docs):
    profiles = alignment.build_link_profiles(
        make_documents(spark, docs), libraries()[2]
    )
    support_df = alignment.with_support(profiles, alignment.count_token_pairs(profiles))
    assert rows(support_df, *REPORT_COLUMNS) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in docs
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            queries.tokenizer_file("word_bpe_49k.json"),
            queries.tokenizer_file("piece_bpe_32k.model"),
        )
