"""A pair of interpolated Kneser-Ney bigram models, one for each of two classes, that share their backoff counts.

Two models that are fitted apart disagree by chance on every rare expression, and over a whole text that noise
drowns the few words that matter. So an n-gram keeps its class counts only if it is *telling*: seen after
clearly more different words in toxic texts than their share would explain. Copies of a text add no new preceding
words, so they make nothing telling. Nor is a language or topic taken for harmless because no toxic example came
from it. A class gives a token's probability on three levels, each of which hands what it leaves to the next:

1. Its own discounted counts of the telling bigrams.
2. Its own discounted continuation counts of the telling tokens, interpolated with those of both classes.
3. For all other tokens, one Kneser-Ney model of both classes' remaining counts.

Nothing is pruned. The shared level cancels out of the ratio of the classes' probabilities, except under a telling
bigram. So a table of the telling n-grams and their contexts gives the exact ratio for every bigram, seen or not.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, log, log1p, when

from costloom.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    hash_strings,
    split_words,
    to_bytes,
)
from costloom.llm.frames import broadcast_if_small
from costloom.operators.joins import prepare_for_skew_join
from costloom.sources.scratch import materialize, measures, scope

CLASSES = ("ordinary", "toxic")

DISCOUNT = 0.75

# The token before a text's first, and the one that stands for every token in the key of a ratio.
START, ANY = 0, 1

# A longer word is two tokens, its stem and its ending, so that its inflections share their evidence.
_STEM_LENGTH = 5

# An n-gram is telling if a G-test finds its toxic odds more than this many times those expected.
_DISCRIMINATIVE_ODDS = 3.0

# The test's critical values: at the 1% level for tokens, and at 0.01% for bigrams, of which far more are tested.
_TOKEN_BAR, _BIGRAM_BAR = 6.63, 15.14

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class LikelihoodRatios(NamedTuple):
    """How many times likelier a token is in the toxic class, for each of several named models.

    The stored ``table`` has a ``model``, a ``bigram`` and its ``ratio``. A bigram that it lacks has the ratio of
    (first, ``ANY``), by default 1, times that of (``ANY``, last), by default the model's entry in ``others``.
    """

    table: DataFrame
    others: dict[str, float]


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text as a ragged array of 31-bit hashes of its lower-cased stems and endings."""
    data, bounds = to_bytes(texts)
    words, indexes, bounds = split_words(
        from_bytes(_PUNCTUATION_TO_SPACE[data], bounds)
    )
    words = pc.utf8_lower(words)
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
    endings = pc.utf8_slice_codeunits(words, _STEM_LENGTH)
    hashes = np.maximum(
        np.stack([hash_strings(stems), ~hash_strings(endings)], axis=1) >> 33, ANY + 1
    )
    exists = np.stack(
        [pc.binary_length(part).to_numpy() > 0 for part in (stems, endings)], axis=1
    )[indexes]
    return (
        hashes.astype(np.int64)[indexes][exists],
        lengths_to_offsets(1 + exists[:, 1])[bounds],
    )


def get_previous_tokens(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each token of a ragged array."""
    before = np.append(START, tokens)
    before[bounds] = START
    return before[:-1]


def list_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every bigram of the texts, and six bits of the token before it."""
    tokens, bounds = tokenize(texts)
    before = get_previous_tokens(tokens, bounds)
    return before << 32 | tokens, (get_previous_tokens(before, bounds) % 64).astype(
        np.int8
    )


def count_bigrams(listed: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Each distinct ``bigram`` in order, its ``count``, and ``lefts``, a 64-bit set of the tokens before."""
    occurrences, bits = map(np.concatenate, zip(*listed))
    place, bigrams = pd.factorize(occurrences, sort=True)
    lefts = np.zeros(len(bigrams), np.int64)
    np.bitwise_or.at(lefts, place, 1 << bits.astype(np.int64))
    return {"bigram": bigrams, "count": np.bincount(place), "lefts": lefts}


def estimate(counts: DataFrame) -> LikelihoodRatios:
    """Estimate several pairs of models in one set of jobs.

    ``counts`` has each ``bigram`` once, and under each model's name a struct: the counts ``ordinary`` and ``toxic``,
    and the sets ``ordinary_lefts`` and ``toxic_lefts``.
    """
    models = counts.drop("bigram").columns
    with scope() as work:
        seen = {
            f"{model}_{name}": count_if(col(model)[name] > 0)
            for model in models
            for name in CLASSES
        }
        stored = materialize(counts, **seen)
        types = {
            model: [measures(stored)[f"{model}_{name}"] for name in CLASSES]
            for model in models
        }
        odds = _lookup_by_model(
            types, lambda both: _DISCRIMINATIVE_ODDS * (both[1] + 1) / (both[0] + 1)
        )
        each = ", ".join(f"struct('{model}' AS model, {model}.*)" for model in models)
        bigrams = stored.selectExpr(
            "bigram >> 32 AS first",
            "bigram % 4294967296 AS last",
            f"inline(array({each}))",
        )
        bigrams = bigrams.where("ordinary + toxic > 0")

        tokens = _compute_token_stats(bigrams, odds, models)
        levels = {
            model: _TokenLevel.of(model, types[model], measures(tokens))
            for model in models
        }
        ratio = _token_probability(1, levels) / _token_probability(0, levels)
        telling = materialize(
            tokens.where("tells").select("model", "last", ratio.alias("ratio"))
        )
        of_tokens = telling.selectExpr(
            "model", f"{ANY << 32} + last AS bigram", "ratio"
        )
        table = materialize(
            of_tokens.union(
                _compute_bigram_ratios(bigrams, tokens, telling, odds, levels)
            )
        )
        return LikelihoodRatios(
            work.keep(table),
            {model: level.left[1] / level.left[0] for model, level in levels.items()},
        )


class _TokenLevel(NamedTuple):
    """The sums of a model's continuation counts, in each of which an unknown token counts once.

    Each class has its total, the share of it that discounting has ``freed``, and the share that the telling tokens
    have ``left``. ``others`` is the total of all other tokens.
    """

    totals: list[int]
    freed: list[float]
    left: list[float]
    others: int

    @classmethod
    def of(
        cls, model: str, types: list[int], sums: Mapping[str, float]
    ) -> "_TokenLevel":
        totals = [count + 1 for count in types]
        telling = sums[f"{model}_telling"]
        freed = [
            (DISCOUNT * sums[f"{model}_{name}_tokens"] + 1) / total
            for name, total in zip(CLASSES, totals)
        ]
        left = [
            1
            - sums[f"{model}_{name}_kept"] / total
            - share * telling / (sum(types) + 1)
            for name, total, share in zip(CLASSES, totals, freed)
        ]
        return cls(totals, freed, left, sum(types) + 1 - telling)


def _compute_token_stats(
    bigrams: DataFrame, odds: Column, models: list[str]
) -> DataFrame:
    """Store the continuation counts of each ``last`` token and whether it ``tells``, with the sums of its level."""
    counts = [F.sum(name) for name in CLASSES]
    varieties = [count_if(col(name) > 0) for name in CLASSES]
    tokens = bigrams.groupBy("model", "last").agg(
        *(variety.alias(name) for variety, name in zip(varieties, CLASSES)),
        _is_discriminative(counts, varieties, odds, _TOKEN_BAR).alias("tells"),
    )
    terms = {"telling": "if(tells, ordinary + toxic, 0)"}
    for name in CLASSES:
        terms |= {
            f"{name}_tokens": f"sign({name})",
            f"{name}_kept": f"if(tells, {_apply_discount(name)}, 0)",
        }
    sums = {
        f"{model}_{name}": expr(f"coalesce(sum(if(model = '{model}', {term}, 0)), 0)")
        for model in models
        for name, term in terms.items()
    }
    return materialize(tokens, **sums)


def _token_probability(side: int, levels: Mapping[str, _TokenLevel]) -> Column:
    """A telling token's probability on the second level of one class."""
    own = expr(_apply_discount(CLASSES[side])) / _lookup_by_model(
        levels, lambda level: level.totals[side]
    )
    pooled = expr("ordinary + toxic") / _lookup_by_model(
        levels, lambda level: sum(level.totals) - 1
    )
    return own + _lookup_by_model(levels, lambda level: level.freed[side]) * pooled


def _compute_bigram_ratios(
    bigrams: DataFrame,
    tokens: DataFrame,
    telling: DataFrame,
    odds: Column,
    levels: Mapping[str, _TokenLevel],
) -> DataFrame:
    """The ratios of the telling bigrams, and of all others that have the first token of one."""
    lookup = broadcast_if_small(telling)
    counts = [col(name) for name in CLASSES]
    last_tells = col("last_ratio").isNotNull()
    # Linear counting estimates how many tokens went into a set of bits. A telling token has shown its variety already.
    varieties = [
        when(last_tells, col(name)).otherwise(
            -64 * log1p(-bit_count(f"{name}_lefts") / 64.5)
        )
        for name in CLASSES
    ]
    judged = (
        bigrams.join(
            lookup.toDF("model", "first", "first_ratio"), ["model", "first"], "left"
        )
        .join(lookup.toDF("model", "last", "last_ratio"), ["model", "last"], "left")
        # What a telling token has told is not told again by the token after it.
        .withColumn(
            "tells",
            col("first_ratio").isNull()
            & _is_discriminative(counts, varieties, odds, _BIGRAM_BAR),
        )
        .withColumn(
            "shared", expr("if(tells OR last_ratio IS NOT NULL, 0, ordinary + toxic)")
        )
    )
    contexts = judged.groupBy("model", "first").agg(
        expr(
            f"({DISCOUNT}D * count_if(shared > 0) + 1) / (sum(shared) + 1) AS backoff"
        ),
        *(expr(f"sum({name}) + 1 AS {name}_total") for name in CLASSES),
        *(
            expr(
                f"1 - sum(if(tells, {_apply_discount(name)}, 0)) / (sum({name}) + 1) AS {name}_left"
            )
            for name in CLASSES
        ),
        expr("min(if(tells, last, NULL)) AS lowest"),
    )
    of_token = (
        _token_probability(side, levels).alias(f"{name}_token")
        for side, name in enumerate(CLASSES)
    )
    continuations = tokens.select(
        "model", "last", expr("ordinary + toxic AS continuation"), *of_token
    )
    shared = (
        col("backoff")
        * col("continuation")
        / _lookup_by_model(levels, lambda level: level.others)
    )

    def probability(side: int, name: str) -> Column:
        plain = _lookup_by_model(levels, lambda level: level.left[side]) * shared
        lower = col(f"{name}_left") * when(last_tells, col(f"{name}_token")).otherwise(
            plain
        )
        return expr(f"{_apply_discount(name)} / {name}_total") + lower

    ordinary, toxic = (probability(*of_class) for of_class in enumerate(CLASSES))
    own_and_context = f"stack(2, last, ratio, {ANY}L, if(last = lowest, toxic_left / ordinary_left, NULL))"
    return (
        judged.where("tells")
        .join(
            prepare_for_skew_join(contexts.where("lowest IS NOT NULL")),
            ["model", "first"],
        )
        .join(continuations, ["model", "last"])
        .withColumn("ratio", toxic / ordinary)
        .selectExpr("model", "first", f"{own_and_context} AS (token, value)")
        .where("value IS NOT NULL")
        .selectExpr("model", "(first << 32) + token AS bigram", "value AS ratio")
    )


def _is_discriminative(
    counts: list[Column], varieties: list[Column], odds: Column, bar: float
) -> Column:
    """Both the plain counts and the numbers of different preceding tokens must have more than these toxic ``odds``."""
    total = varieties[0] + varieties[1]
    ordinary, toxic = (
        when(
            variety > 0, variety * log(variety * (1 + odds) / (total * part))
        ).otherwise(0)
        for variety, part in zip(varieties, (1, odds))
    )
    leans_toxic = (counts[1] > counts[0] * odds) & (varieties[1] > varieties[0] * odds)
    return when(leans_toxic, 2 * (ordinary + toxic) > bar).otherwise(False)


def _apply_discount(count: str) -> str:
    return f"greatest({count} - {DISCOUNT}D, 0D)"


def _lookup_by_model[Facts](
    facts: Mapping[str, Facts], number: Callable[[Facts], float]
) -> Column:
    """The ``number`` that follows from the facts of the row's model."""
    cases = " ".join(
        f"WHEN '{model}' THEN {float(number(own))!r}D" for model, own in facts.items()
    )
    return expr(f"CASE model {cases} END")
