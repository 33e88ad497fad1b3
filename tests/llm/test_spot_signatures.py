"""Test spot signatures against a reference implementation, and matching against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, islice
from zlib import crc32

import pytest
import regex
from pyspark.sql.functions import col, lit, size

from costloom.llm.spot_signatures import (
    COMMON_WORDS,
    MAX_GAP,
    with_similarity,
    fingerprint,
    jaccard_similarity,
    find_similar_pairs,
    signatures,
    with_signatures,
)
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_prose,
    with_clashing_columns,
)


def by_definition(text, chain=2, distance=1):
    words = regex.findall(
        r"[\p{Han}\p{Hiragana}]|[\p{L}\p{M}\p{N}]+", (text or "").lower()
    )
    stopwords = set(COMMON_WORDS)
    checksums = [crc32(word.encode()) for word in words]
    counts = Counter()
    run_length = 0
    for i, word in enumerate(words):
        run_length = 0 if word in stopwords else run_length + 1
        if (
            not run_length
            or run_length > MAX_GAP
            and checksums[i] == min(checksums[i - 1 : i + 2])
        ):
            content_words = (
                words[j] for j in range(i + 1, len(words)) if words[j] not in stopwords
            )
            counts[
                word, *islice(content_words, distance - 1, chain * distance, distance)
            ] += 1
    if run_length:
        counts[None, *words[-min(run_length, MAX_GAP) :]] = 1
    return frozenset(
        (signature, occurrence)
        for signature, count in counts.items()
        for occurrence in range(count)
    )


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_reference(spark, chain, distance):
    rng = random.Random(1)
    originals = [
        random_prose(rng, length) for length in (*range(20, 200, 9), 150_000)
    ] + ["buy now cheap " * 99]
    pairs = [
        (pair_id, text, apply_random_edits(rng, text, 2).upper())
        for pair_id, text in enumerate(originals)
    ]
    pairs.append(
        (
            len(pairs),
            "red green blue cyan pink grey",
            "red green blue cyan pink of the rest",
        )
    )
    signatures_df = make_df(spark, pairs, "number int, a string, b string").select(
        "number",
        *(
            signatures(col(name), chain=chain, distance=distance).alias(name)
            for name in "ab"
        ),
    )
    reference_sets = (
        (pair_id, *(by_definition(text, chain, distance) for text in texts))
        for pair_id, *texts in pairs
    )
    actual_df = signatures_df.select(
        "number", size("a"), jaccard_similarity(col("a"), col("b"))
    )
    assert rows(actual_df) == [
        (pair_id, len(a), len(a & b) / len(a | b)) for pair_id, a, b in reference_sets
    ]


def test_runs_without_stopwords_contribute_proportionally_to_similarity(spark):
    rng = random.Random(4)

    def random_non_stopwords(count):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(count))

    shared_text = random_prose(rng, 510)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    pairs = [
        *(
            [f"{shared_text} {random_non_stopwords(count)}" for _ in range(2)]
            for count in (490, 520)
        ),
        [" a b c ".join(random_non_stopwords(300) for _ in range(3)) for _ in range(2)],
        [cjk_text, cjk_text[:-1] + "龍"],
        ["red green", "blue green"],
    ]
    pairs_df = make_df(
        spark,
        ((pair_id, *pair) for pair_id, pair in enumerate(pairs)),
        "number int, text string, twin string",
    )
    actual = [
        similarity
        for _, similarity in rows(
            with_similarity(with_signatures(pairs_df), "twin"), "number", "near_twin"
        )
    ]
    assert actual == pytest.approx([510 / 1490, 510 / 1550, 0, 1, 0], abs=0.04)


def test_fingerprint_ignores_menu_boilerplate_and_length_mismatches_are_pruned(spark):
    article = random_prose(random.Random(2), 300)
    texts = [article, f"Home | News | Login\nCookie settings\n{article}", article[:150]]
    signatures_df = with_signatures(make_documents(spark, enumerate(texts))).withColumn(
        "whole", signatures(lit(article))
    )
    signatures_col = col("signatures")
    actual = rows(
        signatures_df.select(
            "doc_id",
            jaccard_similarity(signatures_col, col("whole")),
            fingerprint(signatures_col),
        )
    )
    assert [similarity for _, similarity, _ in actual] == [1, 1, 0]
    assert actual[0][2] == actual[1][2] != actual[2][2]


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_finds_all_similar_pairs_with_distinct_fingerprints(strained, threshold):
    rng = random.Random(3)
    originals = [random_prose(rng, length) for length in range(5, 300, 7)]
    texts = [
        apply_random_edits(rng, text[: rng.randint(len(text) // 2, len(text))], 2)
        for text in originals * 5
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[20:21] * 100]
    signature_sets = list(map(by_definition, texts))
    first_ids = {
        signature_set: signature_sets.index(signature_set)
        for signature_set in signature_sets
        if signature_set
    }

    docs_df = with_clashing_columns(
        make_documents(strained, [*enumerate(texts), (None, texts[0])])
    )
    pairs_df, members_df = find_similar_pairs(with_signatures(docs_df), threshold)
    assert rows(members_df) == [
        *enumerate(map(first_ids.get, signature_sets)),
        (None, None),
    ]
    all_pairs = (
        (first_ids[a], first_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
    )
    assert rows(pairs_df) == [pair for pair in all_pairs if pair[2] >= threshold]


def test_handles_texts_without_words_and_empty_input(spark):
    signatures_df = with_signatures(
        make_documents(spark, enumerate([None, "", "?!"])).selectExpr(
            "*", "'old' AS signatures"
        )
    )
    signatures_col = col("signatures")
    assert (
        rows(
            signatures_df.select(
                fingerprint(signatures_col),
                jaccard_similarity(signatures_col, signatures_col),
            )
        )
        == [("", 1)] * 3
    )
    assert [
        df.collect()
        for df in find_similar_pairs(with_signatures(make_documents(spark, [])))
    ] == [[], []]
