"""Test toxicity scores on held-out texts. The "toxic" words and phrases are harmless placeholders."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pyarrow as pa
import pytest

from costloom.llm import toxicity
from costloom.llm.frames import MAX_BROADCAST_ROWS_KEY
from costloom.llm.kneser_ney import DISCOUNT, START, tokenize
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_text_with(rng, *phrases):
    return " ".join(f"{random_prose(rng, 30)} {phrase}" for phrase in phrases)


def score_texts(session, model, texts):
    return [
        score
        for _, score in rows(
            toxicity.score(make_documents(session, enumerate(texts)), model),
            "doc_id",
            "score",
        )
    ]


def tokenize_with_start(text):
    return [START, *tokenize(pa.array([text or ""]))[0].tolist()]


class ReferenceModels:
    """Dictionary-based reference models that compute every probability in full. Class 0 is non-toxic; 1 is toxic."""

    def __init__(self, texts, labels):
        self.counts = [Counter(), Counter()]
        left_contexts = [defaultdict(set), defaultdict(set)]
        for text, label in zip(texts, labels):
            for left_token, bigram in zip(
                [START, *tokenize_with_start(text)], pairwise(tokenize_with_start(text))
            ):
                self.counts[label][bigram] += 1
                left_contexts[label][bigram].add(left_token % 64)
        self.continued = [
            Counter(last for _, last in class_counts) for class_counts in self.counts
        ]
        self.both, self.both_continued = (
            self.counts[0] + self.counts[1],
            self.continued[0] + self.continued[1],
        )
        occurrences = [
            Counter(last for _, last in class_counts.elements())
            for class_counts in self.counts
        ]
        self.tokens = {
            token
            for token in self.both_continued
            if self.tells(
                [counter[token] for counter in occurrences],
                [counter[token] for counter in self.continued],
                6.63,
            )
        }
        self.bigrams = set()
        self.following = defaultdict(list)
        for pair in self.both:
            self.following[pair[0]].append(pair)
            context_counts = [
                -64 * math.log(1 - len(contexts[pair]) / 64.5)
                for contexts in left_contexts
            ]
            counts = [class_counts[pair] for class_counts in self.counts]
            context_counts = counts if pair[1] in self.tokens else context_counts
            if pair[0] not in self.tokens and self.tells(counts, context_counts, 15.14):
                self.bigrams.add(pair)

    def tells(self, counts, context_counts, critical_value):
        odds = 3 * (len(self.counts[1]) + 1) / (len(self.counts[0]) + 1)
        expected = [sum(context_counts) * weight / (1 + odds) for weight in (1, odds)]
        g_statistic = 2 * sum(
            obs * math.log(obs / exp)
            for obs, exp in zip(context_counts, expected)
            if obs
        )
        return (
            counts[1] > odds * counts[0]
            and context_counts[1] > odds * context_counts[0]
            and g_statistic > critical_value
        )

    def of_token(self, label, token):
        counts = self.continued[label]
        pooled_prob = self.both_continued[token] / (self.both_continued.total() + 1)
        return (
            max(counts[token] - DISCOUNT, 0)
            + (DISCOUNT * len(counts) + 1) * pooled_prob
        ) / (counts.total() + 1)

    def shared(self, context, token):
        neutral_bigrams = (
            pair
            for pair in self.following[context]
            if pair not in self.bigrams and pair[1] not in self.tokens
        )
        counts = Counter({pair[1]: self.both[pair] for pair in neutral_bigrams})
        neutral_total = (
            self.both_continued.total()
            + 1
            - sum(self.both_continued[toxic_token] for toxic_token in self.tokens)
        )
        backoff_prob = self.both_continued.get(token, 1) / neutral_total
        return (
            max(counts[token] - DISCOUNT, 0)
            + (DISCOUNT * len(counts) + 1) * backoff_prob
        ) / (counts.total() + 1)

    def probability(self, label, context, token):
        counts = self.counts[label]
        pairs = self.following[context]
        total = sum(counts[pair] for pair in pairs) + 1
        discounted_probs = {
            pair[1]: max(counts[pair] - DISCOUNT, 0) / total
            for pair in pairs
            if pair in self.bigrams
        }
        remaining_mass = 1 - sum(
            self.of_token(label, toxic_token) for toxic_token in self.tokens
        )
        backoff_prob = (
            self.of_token(label, token)
            if token in self.tokens
            else remaining_mass * self.shared(context, token)
        )
        return (
            discounted_probs.get(token, 0)
            + (1 - sum(discounted_probs.values())) * backoff_prob
        )

    def log_ratio(self, text):
        pairs = list(pairwise(tokenize_with_start(text))) or [(-1, -1)]
        ratios = (
            self.probability(1, *pair) / self.probability(0, *pair) for pair in pairs
        )
        return fmean(math.log1p(toxicity.ADAPTATION * (ratio - 1)) for ratio in ratios)


@pytest.fixture(scope="module")
def model(strained):
    """Fit a model whose toxic texts contain toxic-only words or a bigram of benign words; one is heavily duplicated."""
    rng = random.Random(1)
    benign = [make_text_with(rng, "wet", "sock", "wet", "sock") for _ in range(600)]
    toxic = [
        make_text_with(rng, *rng.choices(["grumpkin", "grumpling", "wet sock"], k=4))
        for _ in range(100)
    ]
    texts = benign + toxic + toxic[:1] * 300
    labels = [(doc_id, int(doc_id >= len(benign))) for doc_id in range(len(texts))]
    labels += [*labels[:50], (None, 1), (3, None), (10**6, 1), (650, 0)]
    docs_df = with_clashing_columns(
        make_documents(strained, [*enumerate(texts), (None, "no id")])
    )
    return toxicity.fit(docs_df, make_df(strained, labels, LABELS_SCHEMA))


def test_detects_toxic_words_unseen_inflections_and_phrases(spark, model):
    rng = random.Random(2)
    toxic = [
        make_text_with(rng, *[phrase] * 4)
        for phrase in ("GRUMPKIN!", "grumpishly", "wet sock")
        for _ in range(20)
    ]
    assert min(score_texts(spark, model, toxic)) >= 0.3
    assert (
        max(
            score_texts(
                spark,
                model,
                [make_text_with(rng, "sock", "wet", "sock", "wet") for _ in range(100)],
            )
        )
        < 0.3
    )


def test_detects_rare_toxic_word_among_frequent_benign_words(spark):
    rng = random.Random(4)

    def make_benign_text(length):
        return " ".join(f"w{rng.randrange(150)}" for _ in range(length))

    texts = [make_benign_text(100) for _ in range(600)] + [
        f"{make_benign_text(10)} grump {make_benign_text(10)}" for _ in range(60)
    ]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id >= 600)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = toxicity.fit(make_documents(spark, enumerate(texts)), labels_df)
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    f"{make_benign_text(10)} grump {make_benign_text(10)}"
                    for _ in range(20)
                ],
            )
        )
        >= 0.3
    )
    assert (
        max(score_texts(spark, model, [make_benign_text(20) for _ in range(20)])) < 0.3
    )


def test_distinct_texts_with_equal_log_ratios_all_contribute_to_calibration(spark):
    rng = random.Random(7)
    benign = [random_prose(rng, 50) for _ in range(2000)]
    toxic = [f"{random_prose(rng, rng.randint(5, 60))} grumpkin" for _ in range(200)]
    labels_df = make_df(
        spark, enumerate([0] * len(benign) + [1] * len(toxic)), LABELS_SCHEMA
    )
    model = toxicity.fit(make_documents(spark, enumerate(benign + toxic)), labels_df)
    assert (
        max(score_texts(spark, model, [random_prose(rng, 50) for _ in range(20)]))
        < 0.02
    )


def test_detects_every_toxic_phrase_on_broadcast_and_join_paths(spark, strained):
    rng = random.Random(5)

    def make_benign_text(length):
        return " ".join(
            f"w{rng.randrange(30)} x{rng.randrange(30)}" for _ in range(length)
        )

    phrases = [
        f"w{first} w{(first + step) % 30}"
        for first in range(30)
        for step in range(1, 5)
    ]
    toxic = [
        f"x{context} {phrase} x0"
        for phrase in phrases
        for context in rng.sample(range(30), 6)
    ]
    filler = [
        " ".join(f"y{rng.randrange(200)}" for _ in range(100)) for _ in range(200)
    ]
    texts = toxic + filler + [make_benign_text(50) for _ in range(600)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    held_out = (
        [f"{make_benign_text(1)} {phrase}" for phrase in phrases]
        + [make_benign_text(10) for _ in range(20)]
        + EDGE_CASE_TEXTS * 2
    )

    def fit_and_score(session):
        model = toxicity.fit(
            make_documents(session, enumerate(texts)),
            make_df(session, labels, LABELS_SCHEMA),
        )
        return score_texts(session, model, held_out)

    broadcast_scores = fit_and_score(spark)
    assert (
        min(broadcast_scores[: len(phrases)])
        >= 0.3
        > max(broadcast_scores[len(phrases) :])
    )
    assert fit_and_score(strained) == pytest.approx(broadcast_scores)


def test_log_ratios_match_kneser_ney_reference_on_broadcast_and_join_paths(spark):
    rng = random.Random(6)
    session = spark.newSession()
    phrases_by_label = [
        ["wet", "sock", "wet", "dry sock"],
        ["a grumpkin", "wet sock", "wet hat", "grumpkin wet sock"],
    ]
    labels = [int(rng.random() < 0.15) for _ in range(200)]
    texts = [
        make_text_with(rng, *rng.choices(phrases_by_label[label], k=3))
        for label in labels
    ]
    labels, texts = [*labels, 0], [*texts, "a grumpkin in a wet sock"]
    reference = ReferenceModels(texts, labels)
    assert {last in reference.tokens for _, last in reference.bigrams} == {False, True}
    for context in (*tokenize_with_start("wet grumpkin unheard"), -1):
        for class_label in (0, 1):
            total = sum(
                reference.probability(class_label, context, token)
                for token in [*reference.both_continued, -1]
            )
            assert total == pytest.approx(1)

    ratios = toxicity.fit(
        make_documents(session, enumerate(texts)),
        make_df(session, enumerate(labels), LABELS_SCHEMA),
    ).ratios
    eval_texts = [
        *EDGE_CASE_TEXTS,
        *texts[:9],
        *(make_text_with(rng, *pair) for pair in zip(*phrases_by_label)),
    ]
    for max_broadcast_rows in (500_000, 0):
        session.conf.set(MAX_BROADCAST_ROWS_KEY, max_broadcast_rows)
        actual = rows(
            toxicity.with_log_ratio(
                make_documents(session, enumerate(eval_texts)), ratios
            ),
            "doc_id",
            "log_ratio",
        )
        assert [ratio for _, ratio in actual] == pytest.approx(
            list(map(reference.log_ratio, eval_texts)), abs=1e-9
        )


def test_scores_are_length_normalized_and_cover_full_text(spark, model):
    rng = random.Random(3)
    toxic = make_text_with(rng, *["grumpkin"] * 4) + " "
    benign = random_prose(rng, 200_000)
    single_score, repeated_score, benign_score, toxic_suffix_score = score_texts(
        spark, model, [toxic, toxic * 4000, benign, benign + " grumpkin" * 8000]
    )
    assert repeated_score == pytest.approx(single_score, abs=0.01)
    assert benign_score < 0.3 <= toxic_suffix_score


def test_duplicate_edge_case_texts_get_equal_low_scores_and_preserve_columns(
    spark, model
):
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in EDGE_CASE_TEXTS)],
        )
    )
    scored_df = toxicity.score(docs_df.selectExpr("*", "'old' AS score"), model)
    assert scored_df.columns == [*docs_df.columns, "score"]
    actual = rows(scored_df, "text", "score")
    assert actual[::2] == actual[1::2] and all(0 < score < 0.3 for _, score in actual)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    model = toxicity.fit(
        make_documents(spark, [(1, None)][: len(labels)]),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert max(score_texts(spark, model, EDGE_CASE_TEXTS)) < 0.3
    assert score_texts(spark, model, []) == []


def test_fit_uses_every_labelled_text_regardless_of_label_count(spark):
    rng = random.Random(11)
    texts = [
        make_text_with(rng, *["zorblat" if i % 4 == 0 else "meadow"] * 3)
        for i in range(120)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = spark.range(1_500_000).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    matched_labels_model, all_labels_model = (
        toxicity.fit(docs_df, df)
        for df in (labels_df.filter("doc_id < 120"), labels_df)
    )
    assert score_texts(spark, all_labels_model, texts) == pytest.approx(
        score_texts(spark, matched_labels_model, texts), rel=1e-9
    )
