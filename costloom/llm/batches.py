"""Work on whole Arrow batches inside tasks, in pieces of bounded size.

A ragged array is held as its flat values and their ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working on a text takes some twenty times its bytes, so tasks take about this much at a time.
_CHUNK_BYTES = 512 << 10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    sums = np.add.reduceat(np.append(values, 0), bounds)[:-1]
    return np.where(np.diff(bounds) > 0, sums, 0)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of texts or lists that hold about ``_PORTION_BYTES``, or else one longer value."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    portion = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // _CHUNK_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(portion, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def chunked_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """A column function that gives ``function`` one portion at a time. No other column goes through Python."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch))

    return arrow_udf(apply, return_type)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without nulls as a ragged array of their UTF-8 bytes."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_bytes`, without a copy."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, and each text as a ragged array of indexes into them."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    words = pieces.values.dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches that are sorted by a bigint ``key`` so that none splits a group, and locate the groups.

    For groups of bounded size. Unlike ``applyInArrow``, this pays nothing for each of many tiny groups.
    """
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        keys = rows[key].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if len(starts) > 1:
            yield rows[: starts[-1]], [slice(*ends) for ends in pairwise(starts)]
        unfinished = rows[starts[-1] :]
    if unfinished is not None and len(unfinished):
        yield unfinished, [slice(0, len(unfinished))]
