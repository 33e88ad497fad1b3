"""Hashed word shingle sets and their prefixes, for prefix filtering in set similarity joins.

Given a global shingle ordering, two sets with an overlap of ``a`` share at least ``k`` shingles among their first
``size - a + k`` (Wang, Li and Feng, 2012). Any ordering is correct, but the filter is only selective if rare
shingles come first. The ordering used here comes from a frequency sketch over all documents.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from costloom.llm.batches import hash_strings, chunked_udf, iter_chunks, split_words
from costloom.sources.scratch import broadcast

_CELL_BITS, _SLICES = 20, 256

# A token is the frequency rank of its shingle's sketch bucket, followed by this many low bits of the shingle's hash.
_HASH_BITS = 43

# Tokens at or above this value are in the top eighth of buckets by count, which always includes widely shared shingles.
FIRST_FREQUENT_TOKEN = 7 << (_CELL_BITS - 3 + _HASH_BITS)

# The odd integer nearest to 2 ** 64 divided by the golden ratio, a common multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles, after ASCII lowercasing.

    A text shorter than ``shingle_size`` produces one shingle of all its words. A text with no words produces none.
    """
    vocab, word_ids, text_offsets = split_words(pc.ascii_lower(texts.fill_null("")))
    lengths = np.diff(text_offsets)
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.zeros(len(word_ids) + shingle_size * (len(texts) + 1), np.uint64)
    starts = text_offsets[:-1] + shingle_size * np.arange(len(texts))
    padded[
        np.arange(len(word_ids)) + np.repeat(starts - text_offsets[:-1], lengths)
    ] = hash_strings(vocab)[word_ids]
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles += padded[offset : offset + len(shingles)]
        shingles ^= shingles >> 29
        shingles *= _HASH_MULTIPLIER
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a set produced by :func:`shingle_sets`."""
    return xxhash.xxh3_128_digest(shingles)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def describe_sets(docs: DataFrame, shingle_size: int, threshold: Fraction) -> DataFrame:
    """Return each row's doc_id with the ``size``, 128-bit ``digest`` and token ``prefix`` of its shingle set.

    The prefix shares at least ``needed`` tokens with the prefix of any set whose similarity meets ``threshold``.
    """
    bucket_counts = _count_hash_buckets(docs, shingle_size)
    bucket_ranks = broadcast(
        docs.sparkSession,
        np.argsort(np.argsort(bucket_counts, stable=True)).astype(np.int32),
    )

    def min_overlap(size: int) -> int:
        return -(-size * threshold.numerator // threshold.denominator)

    def prefix_extension(size: int) -> int:
        """Return the extra prefix length. Longer prefixes can require more shared tokens, filtering out chance matches."""
        return 2 + size // 40

    def build_prefix(shingles: np.ndarray) -> np.ndarray:
        ranks = bucket_ranks.value[shingles >> (64 - _CELL_BITS)].astype(np.int64)
        tokens = np.sort(
            ranks << _HASH_BITS | shingles.view(np.int64) & ((1 << _HASH_BITS) - 1)
        )
        return tokens[
            : len(tokens) - min_overlap(len(tokens)) + prefix_extension(len(tokens))
        ]

    def describe_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_size)
        overlaps = [min_overlap(len(shingles)) for shingles in sets]
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(set_digest, sets), pa.binary()),
            "needed": pa.array(
                [min(overlap, prefix_extension(overlap)) for overlap in overlaps],
                pa.int64(),
            ),
            "prefix": pa.array(map(build_prefix, sets), pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    describe_udf = chunked_udf(
        describe_batch,
        "struct<size: bigint, digest: binary, needed: bigint, prefix: array<bigint>>",
    )
    return docs.select("doc_id", describe_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )


def _count_hash_buckets(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Count the shingles of all sets per hash bucket. Per-task partial counts are shuffled by slice and summed."""
    shape = (_SLICES, (1 << _CELL_BITS) // _SLICES)

    def to_slice_batch(counts: np.ndarray) -> pa.RecordBatch:
        nonempty_slices = np.flatnonzero(counts.any(axis=1))
        return pa.record_batch(
            {
                "slice": nonempty_slices,
                "counts": pa.array(list(counts[nonempty_slices]), pa.list_(pa.int64())),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                np.add.at(
                    counts,
                    (
                        np.concatenate(shingle_sets(chunk, shingle_size))
                        >> (64 - _CELL_BITS)
                    ).view(np.int64),
                    1,
                )
        yield to_slice_batch(counts.reshape(shape))

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for slice_id, slice_counts in zip(
                batch["slice"].to_pylist(), batch["counts"]
            ):
                counts[slice_id] += slice_counts.values.to_numpy()
        return counts

    schema = "slice bigint, counts array<bigint>"
    partial_counts = (
        docs.select("text").mapInArrow(count_partition, schema).repartition("slice")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: iter([to_slice_batch(sum_counts(batches))]), schema
    )
    return sum_counts(totals.toArrow().to_batches()).reshape(-1)
