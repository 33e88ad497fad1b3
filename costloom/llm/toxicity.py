"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic and one on non-toxic texts.

Spark counts the n-grams of the labelled texts and estimates the models, which reduce to a table of likelihood ratios
(see ``kneser_ney``). A small table is broadcast so that scoring needs no shuffle; a larger one is joined, with the
same result. A text's score increases with its per-token log-likelihood ratio (toxic versus non-toxic), following a
logistic calibration curve fitted on texts held out from a trial model.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    exp,
    expr,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.batches import lengths_to_offsets, chunked_udf, iter_chunks, row_sums
from costloom.llm.frames import broadcast_if_small, is_broadcastable, sanitize_text
from costloom.llm.kneser_ney import (
    ANY,
    START,
    LikelihoodRatios,
    count_bigrams,
    estimate,
    list_bigrams,
    get_previous_tokens,
    tokenize,
)
from costloom.sources.scratch import broadcast, materialize, scope

# Interpolation weight of the toxic model. The non-toxic model gets the rest, as toxic texts are mostly ordinary language.
ADAPTATION = 0.5

# Per-token log-ratios beyond this many nats are compressed so that outliers do not flatten the calibration curve.
_LINEAR_RANGE = 0.02

# Number of folds of labelled texts. One is held out from the trial model and used for calibration.
_CALIBRATION_FOLDS = 5

# Calibration uses a histogram of evidence rounded to this many decimals, which has a few thousand rows at most.
_EVIDENCE_DIGITS = 2

# Approximate number of bigram occurrences a task pre-aggregates before emitting their counts to the shuffle.
_COUNT_BATCH_SIZE = 750_000

# Size (a prime) of the single-hash Bloom filter that lets most bigrams skip the joins. A false positive only costs a lookup.
_FILTER_BITS = 2**26 - 5

_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "is_toxic": pa.bool_(), "calibrates": pa.bool_()}
    | dict.fromkeys(("bigram", "count", "lefts"), pa.list_(pa.int64()))
)


class ToxicityModel(NamedTuple):
    """Likelihood ratios, stored in a scratch table, and the logistic coefficients mapping evidence to a probability."""

    ratios: LikelihoodRatios
    intercept: float
    slope: float


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on ``docs`` using ``labels`` (doc_id, toxic), where 1 is toxic and 0 is non-toxic.

    All n-grams of all labelled texts are counted, including those of duplicate rows. Label rows containing a null are
    ignored, and a document with conflicting labels is treated as toxic. With no labelled texts, the model gives every
    text the same low score. Other columns are ignored.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    # Assign folds by text hash so that duplicates of a calibration text cannot leak into the trial model.
    is_calibration = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
    with scope() as scratch:
        doc_labels = materialize(
            labels_by_doc.agg(expr("max(boolean(toxic)) AS toxic"))
        )
        labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast_if_small(doc_labels), "doc_id"
        )
        ratios = estimate(
            _count_bigrams_by_class(
                labelled.select("text", "toxic", is_calibration.alias("calibrates"))
            )
        )
        scratch.keep(ratios.table)

        calibration_docs = with_log_ratio(
            labelled.where(is_calibration), ratios, "trial"
        )
        evidence = F.round(_evidence("log_ratio"), _EVIDENCE_DIGITS).alias("evidence")
        # Count duplicate texts only once.
        outcomes = calibration_docs.select(
            xxhash64("text"), evidence, "toxic"
        ).distinct()
        histogram = outcomes.groupBy("evidence", "toxic").count().collect()
    return ToxicityModel(
        ratios, *_fit_logistic_regression(*np.array(histogram, float).reshape(-1, 3).T)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the full ``text`` is toxic. No other column is used.

    Null, empty and wordless texts get the same score as any text with no informative tokens. Identical texts get
    identical scores, and empty input yields empty output. An existing ``score`` column is replaced; all other columns
    are preserved.
    """
    with_ratios = with_log_ratio(docs, model.ratios, name="score")
    return with_ratios.withColumn(
        "score", 1 / (1 + exp(-(model.intercept + model.slope * _evidence("score"))))
    )


def with_log_ratio(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    model: str = "final",
    name: str = "log_ratio",
) -> DataFrame:
    """Add the mean per-token log-likelihood ratio (toxic versus non-toxic). Texts without tokens get the baseline."""
    table = ratios.table.where(col("model") == model).drop("model")
    default_ratio = ratios.others[model]
    if is_broadcastable(ratios.table):
        return docs.withColumn(name, _broadcast_log_ratio(table, default_ratio))
    digest = unhex(sha2(sanitize_text(), 256))
    log_ratios = _join_log_ratios(
        docs.select(digest.alias("digest"), sanitize_text().alias("text")),
        table,
        default_ratio,
    )
    joined = docs.join(
        broadcast_if_small(log_ratios), digest == log_ratios["digest"], "left"
    )
    return joined.withColumn(name, log_ratios["mean"]).drop(
        log_ratios["digest"], log_ratios["mean"]
    )


def _evidence(log_ratio_col: str) -> Column:
    return asinh(col(log_ratio_col) / _LINEAR_RANGE)


def _broadcast_log_ratio(table: DataFrame, default_ratio: float) -> Column:
    arrow_table = table.toArrow()
    broadcast_ratios = broadcast(
        table.sparkSession,
        (pd.Index(arrow_table["bigram"].to_numpy()), arrow_table["ratio"].to_numpy()),
    )

    def look_up_ratios(keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        index, table_ratios = broadcast_ratios.value
        positions = index.get_indexer(keys)
        ratios[positions >= 0] = table_ratios[positions[positions >= 0]]
        return ratios

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(texts)
        context_bits = get_previous_tokens(tokens, offsets) << 32
        backoff_ratios = look_up_ratios(
            context_bits | ANY, np.ones(len(tokens))
        ) * look_up_ratios(ANY << 32 | tokens, np.full(len(tokens), default_ratio))
        baseline, token_log_ratios = (
            np.log1p(ADAPTATION * (ratio - 1))
            for ratio in (
                default_ratio,
                look_up_ratios(context_bits | tokens, backoff_ratios),
            )
        )
        return pa.array(
            baseline
            + row_sums(token_log_ratios - baseline, offsets)
            / np.maximum(np.diff(offsets), 1)
        )

    return chunked_udf(compute_log_ratios, "double")(sanitize_text())


def _join_log_ratios(
    texts: DataFrame, table: DataFrame, default_ratio: float
) -> DataFrame:
    """Materialize the ``mean`` log-ratio per ``digest``, joining only the bigrams that pass the Bloom filter."""
    bit_positions = table.selectExpr(f"bigram % {_FILTER_BITS} AS n")
    filter_words = (
        bit_positions.groupBy(expr("n DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(n % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(_FILTER_BITS // 64 + 1, np.int64)
    bloom_filter[filter_words[0].to_numpy()] = filter_words[1].to_numpy()

    def might_contain(keys: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(keys % _FILTER_BITS, 64)
        return (broadcast_filter.value[word] >> bit & 1).astype(bool)

    def extract_join_keys(chunk: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(chunk)
        prev_tokens = get_previous_tokens(tokens, offsets)
        context_may_match = might_contain(prev_tokens << 32 | ANY)
        token_may_match = might_contain(
            ANY << 32 | tokens
        ) | context_may_match & might_contain(prev_tokens << 32 | tokens)
        # Replace tokens that cannot match with a placeholder absent from the table, to reduce join key cardinality.
        keys = np.where(context_may_match, prev_tokens, ANY) << 32 | np.where(
            token_may_match, tokens, START
        )
        needs_lookup = context_may_match | token_may_match
        keys_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(needs_lookup)[offsets], keys[needs_lookup]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), keys_by_text], ["tokens", "keys"]
        )

    def build_log_ratio_sql(ratio: str) -> str:
        return f"log1p({ADAPTATION}D * ({ratio} - 1))"

    baseline_sql = build_log_ratio_sql(f"{default_ratio!r}D")
    log_ratio_sql = build_log_ratio_sql(
        f"nvl(own, nvl(of_context, 1) * nvl(of_token, {default_ratio!r}D))"
    )
    with scope() as scratch:
        broadcast_filter = broadcast(texts.sparkSession, bloom_filter)
        join_keys = chunked_udf(
            extract_join_keys, "struct<tokens: bigint, keys: array<bigint>>"
        )("text").alias("listed")
        keys_by_digest = materialize(
            texts.select("digest", join_keys)
            .select("digest", "listed.*")
            .dropDuplicates(["digest"])
        )
        corrections = (
            keys_by_digest.selectExpr("digest", "explode(keys) AS key")
            .groupBy("digest", "key")
            .count()
            .join(table.toDF("key", "own"), "key", "left")
            .join(
                table.toDF("context", "of_context"),
                expr(f"context = (key >> 32 << 32) + {ANY}"),
                "left",
            )
            .join(
                table.toDF("token", "of_token"),
                expr(f"token = {ANY << 32} + key % 4294967296"),
                "left",
            )
            .groupBy("digest")
            .agg(expr(f"sum(count * ({log_ratio_sql} - {baseline_sql})) AS more"))
        )
        mean_sql = f"{baseline_sql} + nvl(more, 0) / greatest(tokens, 1) AS mean"
        return scratch.keep(
            materialize(
                keys_by_digest.join(corrections, "digest", "left").selectExpr(
                    "digest", mean_sql
                )
            )
        )


def _count_bigrams_by_class(labelled: DataFrame) -> DataFrame:
    """Count each ``bigram`` by class: ``final`` covers all texts, and ``trial`` excludes the calibration texts."""
    num_buckets = 8 * int(
        labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_counts_batch(
        bigram_chunks: list, is_toxic: bool, is_calibration: bool
    ) -> pa.RecordBatch:
        """Pack bigram counts into one row of arrays per bucket, which is far more compact than one row per bigram."""
        counts = count_bigrams(bigram_chunks)
        bucket_ids = (counts["bigram"] ^ counts["bigram"] >> 33) % num_buckets
        order, (unique_buckets, sizes) = np.argsort(bucket_ids, stable=True), np.unique(
            bucket_ids, return_counts=True
        )
        list_columns = {
            name: pa.ListArray.from_arrays(lengths_to_offsets(sizes), values[order])
            for name, values in counts.items()
        }
        group_columns = {
            "is_toxic": [is_toxic] * len(unique_buckets),
            "calibrates": [is_calibration] * len(unique_buckets),
        }
        return pa.record_batch(
            {"bucket": unique_buckets} | group_columns | list_columns, _COUNTS_SCHEMA
        )

    def count_partition_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            for group_key in product((False, True), repeat=2):
                in_group = pc.and_(
                    pc.equal(batch["toxic"], group_key[0]),
                    pc.equal(batch["calibrates"], group_key[1]),
                )
                for texts in iter_chunks(batch["text"].filter(in_group)):
                    buffers[group_key].append(list_bigrams(texts))
                    if (
                        sum(len(bigrams) for bigrams, _ in buffers[group_key])
                        >= _COUNT_BATCH_SIZE
                    ):
                        yield build_counts_batch(buffers.pop(group_key), *group_key)
        yield from (
            build_counts_batch(bigram_chunks, *group_key)
            for group_key, bigram_chunks in buffers.items()
        )

    def aggregate_by_class(condition: str) -> Column:
        return struct(
            expr(f"sum(if({condition} AND NOT is_toxic, count, 0)) AS ordinary"),
            expr(f"sum(if({condition} AND is_toxic, count, 0)) AS toxic"),
            expr(
                f"bit_or(if({condition} AND NOT is_toxic, lefts, 0)) AS ordinary_lefts"
            ),
            expr(f"bit_or(if({condition} AND is_toxic, lefts, 0)) AS toxic_lefts"),
        )

    partial_counts = labelled.mapInArrow(
        count_partition_bigrams, from_arrow_schema(_COUNTS_SCHEMA)
    ).repartition("bucket")
    exploded = partial_counts.selectExpr(
        "bucket", "is_toxic", "calibrates", "inline(arrays_zip(bigram, count, lefts))"
    )
    by_bigram = exploded.groupBy("bucket", "bigram")
    return by_bigram.agg(
        aggregate_by_class("true").alias("final"),
        aggregate_by_class("NOT calibrates").alias("trial"),
    ).drop("bucket")


def _fit_logistic_regression(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the MAP intercept and slope. A weak prior that toxic texts are rare regularizes small samples."""
    prior, prior_strength = np.array([-2.5, 2.0]), 0.3
    features = np.stack([np.ones(len(evidence)), evidence], axis=1)
    # Steps based on an upper bound on the likelihood's curvature never overshoot (Boehning and Lindsay, 1988).
    step_size = np.linalg.inv(
        features.T * counts @ features / 4 + prior_strength * np.eye(2)
    )
    weights, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-4:
        residuals = counts * (is_toxic - (1 + np.tanh(features @ weights / 2)) / 2)
        step = step_size @ (features.T @ residuals - prior_strength * (weights - prior))
        weights = weights + step
    return float(weights[0]), float(weights[1])
