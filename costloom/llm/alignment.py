"""Align the tokens of two tokenizers to transfer labels, logits or embeddings between their vocabularies.

Each token is a byte interval in its text. Intervals from both tokenizers are sorted by start offset and merged into a
*group* until a start offset reaches the running maximum of the end offsets. A group is therefore the shortest span
that both tokenizers cover with whole tokens. Overlapping tokens within a group are *linked*.

    profiles = build_link_profiles(docs, TokenizerPair(byte_level_file, sentencepiece_file))
    counts = count_token_pairs(profiles)
    vocabulary_map, report = counts.where("is_best"), with_support(profiles, counts)
"""

import hashlib
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from costloom.llm.batches import chunked_udf, to_bytes
from costloom.llm.frames import broadcast_if_small, sanitize_text
from costloom.llm.tokenizer_pair import TokenizerPair, Tokens
from costloom.sources.scratch import broadcast, materialize

# Which overlapping tokens are linked: all, or only those that end at the same byte.
LinkMode = Literal["overlap", "end"]

# Bits per token id when packing a pair of ids into a single integer.
_ID_BITS = 20


class Alignment(NamedTuple):
    """Alignment of a batch of texts: the tokens, group offsets and linked token indices for each tokenizer."""

    a: Tokens
    b: Tokens
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @property
    def group_bounds(self) -> np.ndarray:
        """Per-text offsets into the group arrays."""
        return np.searchsorted(self.a_groups, self.a.bounds)

    @property
    def link_bounds(self) -> np.ndarray:
        """Per-text offsets into the link arrays."""
        return np.searchsorted(self.a_linked, self.a.bounds)


def align(
    docs: DataFrame, tokenizers: TokenizerPair, links: LinkMode = "overlap"
) -> DataFrame:
    """Add an ``alignment`` struct with the ``a_ids``, ``b_ids``, ``groups`` and ``links`` of the full ``text``.

    A group holds the exclusive end token offsets ``a`` and ``b``, and a link holds the zero-based indices ``a`` and
    ``b`` of two tokens. All four arrays are empty if the text is null, empty, or cannot be represented by one of the
    tokenizers, e.g. because it contains SentencePiece's whitespace marker. Rows are aligned independently, without
    truncation or deduplication, and empty input yields empty output. An existing ``alignment`` column is replaced;
    all other columns are kept.
    """
    index_pairs_type = "array<struct<a: int, b: int>>"
    schema = f"struct<a_ids: array<int>, b_ids: array<int>, groups: {index_pairs_type}, links: {index_pairs_type}>"
    return docs.withColumn(
        "alignment",
        _build_alignment_column(docs, tokenizers, links, _to_alignment_arrays, schema),
    )


def with_group_totals(
    aligned: DataFrame, a_values_col: str, b_values_col: str
) -> DataFrame:
    """Add ``totals`` to the output of :func:`align`, with the per-group sums ``a`` and ``b`` of token values.

    The two named columns are arrays with one number per token of their tokenizer. If these are two models'
    log-probabilities, a group's totals cover exactly the same bytes, which allows model comparison or distillation.

    ``totals`` is null if either array is null or its length differs from its token count. Otherwise, it is empty when
    there are no tokens. A null value makes its group's sum null. Rows are summed independently, without truncation or
    deduplication, and empty input yields empty output. An existing ``totals`` column is replaced; all other columns
    are kept.
    """
    groups = F.col("alignment.groups")
    values = {"a": F.col(a_values_col), "b": F.col(b_values_col)}

    def sum_group(group: Column, group_index: Column) -> Column:
        def sum_side(side: str) -> Column:
            indices = sequence(
                F.coalesce(get(groups, group_index - 1)[side], lit(0)), group[side] - 1
            )
            return aggregate(
                indices, lit(0.0), lambda acc, index: acc + values[side][index]
            ).alias(side)

        return struct(*map(sum_side, values))

    a_valid, b_valid = (
        array_size(col) == array_size(f"alignment.{side}_ids")
        for side, col in values.items()
    )
    return aligned.withColumn(
        "totals", when(a_valid & b_valid, transform(groups, sum_group))
    )


def build_link_profiles(
    docs: DataFrame, tokenizers: TokenizerPair, links: LinkMode = "overlap"
) -> DataFrame:
    """Materialize a per-row summary of :func:`align`, so that links can be counted without rereading the text.

    Each profile has a ``row`` id, the doc_id, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the distinct
    linked id ``pairs`` with their frequencies in ``times``, and ``groups_sha256``, a hash of the ids serialized as
    ``a,a|b;a|b,b``. Rows without tokens have zero counts and an empty hash. Null and duplicate doc_ids are allowed,
    empty input yields empty output, and other columns are ignored.
    """
    schema = """struct<
        n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint,
        groups_sha256: string, pairs: array<bigint>, times: array<int>
    >"""
    profiles = docs.select(
        "doc_id",
        _build_alignment_column(
            docs, tokenizers, links, _to_profile_arrays, schema
        ).alias("profile"),
    )
    return materialize(
        profiles.select(
            monotonically_increasing_id().alias("row"), "doc_id", "profile.*"
        )
    )


def count_token_pairs(profiles: DataFrame) -> DataFrame:
    """Return the link ``count`` per (``a_id``, ``b_id``), with ``is_best`` flagging the maximum for each ``b_id``.

    Ties are all flagged. Links are partially aggregated before the shuffle, and the number of rows per ``b_id`` is
    bounded by the size of the other vocabulary.
    """
    counts = (
        profiles.selectExpr("inline(arrays_zip(pairs, times))")
        .groupBy("pairs")
        .agg(F.sum("times").alias("count"))
    )
    pairs = counts.selectExpr(
        f"int(pairs >> {_ID_BITS}) AS a_id",
        f"int(pairs % {1 << _ID_BITS}) AS b_id",
        "count",
    )
    return pairs.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def with_support(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each profile's pairs with ``count_sum`` (sum of its links' counts) and ``n_best`` (number of best links).

    ``counts`` is the output of :func:`count_token_pairs` for this or another corpus. Missing pairs count as 0.
    """
    lookup = materialize(
        counts.selectExpr(
            f"(bigint(a_id) << {_ID_BITS}) + b_id AS pairs", "count", "is_best"
        )
    )
    support = (
        profiles.selectExpr("row", "inline(arrays_zip(pairs, times))")
        .join(broadcast_if_small(lookup), "pairs")
        .groupBy("row")
        .agg(
            expr("sum(if(is_best, times, 0)) AS n_best"),
            expr("sum(times * count) AS count_sum"),
        )
    )
    return (
        profiles.join(support, "row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop("row", "pairs", "times")
    )


def coalesce(a: Tokens, b: Tokens, links: LinkMode) -> Alignment:
    """Group and link two sequences of tokens that cover the same bytes without gaps."""
    starts = np.concatenate([np.append(0, tokens.ends)[:-1] for tokens in (a, b)])
    is_b = np.arange(len(starts)) >= len(a.ends)
    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(np.concatenate([a.ends, b.ends])[order])
    is_group_start = starts[order] >= np.append(0, running_max_end)[:-1]
    last_b = np.cumsum(is_b[order]) - 1
    last_a = np.arange(len(order)) - last_b - 1

    # Groups start with an A token. Each later token overlaps the other side's latest token, but no earlier one.
    group_starts = np.flatnonzero(is_group_start)
    link_indices = np.flatnonzero(~is_group_start)
    if links == "end":
        link_indices = link_indices[
            a.ends[last_a[link_indices]] == b.ends[last_b[link_indices]]
        ]
    a_groups = np.append(last_a[group_starts], len(a.ends))
    b_groups = np.append(last_b[group_starts] + 1, len(b.ends))
    return Alignment(
        a, b, a_groups, b_groups, last_a[link_indices], last_b[link_indices]
    )


def _build_alignment_column(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    links: LinkMode,
    to_arrays: Callable[[Alignment], dict],
    schema: str,
) -> Column:
    """Build a struct column by aligning each text and converting the result to fields with ``to_arrays``."""
    if links not in get_args(LinkMode):
        raise ValueError(f"links must be one of {', '.join(get_args(LinkMode))}")
    tokenizers_bc = broadcast(docs.sparkSession, tokenizers)

    def align_chunk(texts: pa.Array) -> pa.Array:
        return pa.record_batch(
            to_arrays(coalesce(*tokenizers_bc.value.encode(texts), links))
        ).to_struct_array()

    return chunked_udf(align_chunk, schema)(sanitize_text())


def _to_alignment_arrays(found: Alignment) -> dict[str, pa.Array]:
    def to_relative_indices(
        offsets: np.ndarray, a_indices: np.ndarray, b_indices: np.ndarray
    ) -> pa.Array:
        columns = {
            name: (indices - np.repeat(tokens.bounds[:-1], np.diff(offsets))).astype(
                np.int32
            )
            for name, tokens, indices in (
                ("a", found.a, a_indices),
                ("b", found.b, b_indices),
            )
        }
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(columns).to_struct_array()
        )

    return {
        "a_ids": pa.ListArray.from_arrays(found.a.bounds, found.a.ids),
        "b_ids": pa.ListArray.from_arrays(found.b.bounds, found.b.ids),
        "groups": to_relative_indices(
            found.group_bounds, found.a_groups[1:], found.b_groups[1:]
        ),
        "links": to_relative_indices(found.link_bounds, found.a_linked, found.b_linked),
    }


def _to_profile_arrays(found: Alignment) -> dict[str, pa.Array | np.ndarray]:
    link_counts = np.diff(found.link_bounds)
    row_prefixes = np.arange(len(link_counts) + 1) << 2 * _ID_BITS
    packed_pairs = (
        found.a.ids[found.a_linked].astype(np.int64) << _ID_BITS
        | found.b.ids[found.b_linked]
    )
    unique_keys, pair_counts = np.unique(
        np.repeat(row_prefixes[:-1], link_counts) | packed_pairs, return_counts=True
    )
    offsets = np.searchsorted(unique_keys, row_prefixes)
    return {
        "n_a": np.diff(found.a.bounds),
        "n_b": np.diff(found.b.bounds),
        "n_groups": np.diff(found.group_bounds),
        "n_links": link_counts,
        "groups_sha256": _hash_groups(found),
        "pairs": pa.ListArray.from_arrays(
            offsets, unique_keys & (1 << 2 * _ID_BITS) - 1
        ),
        "times": pa.ListArray.from_arrays(offsets, pair_counts.astype(np.int32)),
    }


def _hash_groups(found: Alignment) -> pa.Array:
    """Return the SHA-256 of each text's serialized groups."""
    segment_sizes = np.stack(
        [np.diff(found.a_groups), np.diff(found.b_groups)], axis=1
    ).ravel()
    is_b = np.repeat(np.tile([False, True], len(segment_sizes) // 2), segment_sizes)
    indices = np.empty(len(is_b), np.int32)
    indices[~is_b], indices[is_b] = 3 * found.a.ids, 3 * found.b.ids
    indices[found.a_groups[1:] + found.b_groups[:-1] - 1] += 1
    indices[found.a_groups[1:] + found.b_groups[1:] - 1] += 2
    data, offsets = to_bytes(
        _build_id_strings(int(indices.max(initial=0) // 3).bit_length()).take(indices)
    )
    spans = pairwise(offsets[found.a.bounds + found.b.bounds].tolist())
    return pa.array(
        [
            hashlib.sha256(data[start : end - 1]).hexdigest() if start < end else ""
            for start, end in spans
        ]
    )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table with three strings for every id that fits in ``bits`` bits, one per trailing delimiter.

    ``,`` separates ids within one side of a group, ``|`` ends side A, and ``;`` ends side B.
    """
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(1 << bits) for sep in ",|;"],
        pa.large_string(),
    )
