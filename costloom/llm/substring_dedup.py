"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus does not fit in one task. Texts are therefore split into content-defined *passages*,
such that identical *windows* (substrings of the given length) end up in the same small suffix array:

1. A window's *anchor* is its minimizer: the slightly shorter substring with the lowest hash. Consecutive windows
   usually share an anchor, and together form one passage. Initially, only the passage hashes are shuffled.
2. A passage with a unique anchor contains no duplicates. Identical passages are deduplicated and marked as
   duplicates in full.
3. The distinct passages of an anchor are sent to one task and aligned on that anchor. Identical windows then have the
   same offset in a block grid, so the task sorts suffixes of blocks instead of bytes (see ``suffix_array``). Windows
   whose full blocks match in that array are duplicates if their remaining leading and trailing bytes also match.
4. If an anchor is skewed (too many distinct passages for one task), its passages are split again using longer anchors.

A *run* is a row describing consecutive windows of a text: the text's ``key``, the offset of the ``first`` window, and
the number of ``windows``.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from costloom.llm.batches import lengths_to_offsets, rebatch_by_group
from costloom.llm.frames import broadcast_if_small, let
from costloom.llm.suffix_array import prefix_classes
from costloom.operators.joins import prepare_for_skew_join
from costloom.sources.scratch import materialize, measures, release, scope

# Approximate number of blocks per window.
_BLOCKS = 25

# Approximate number of windows a task hashes at once. Longer texts are split into overlapping sections.
_SECTION_WINDOWS = 1 << 18

# Each recursive split divides the number of anchor candidates per window by this factor.
_REDUCTION_FACTOR = 8

# Base of the rolling hash: the odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, array_passages: int = 8192
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``removed``, the maximal duplicate spans as ``start`` and ``end`` offsets, and ``kept``, the remaining bytes.
    ``kept`` is binary because a span may end mid-character. All occurrences are removed, including the first. They may
    overlap or be in the same text, but never span two texts. ``array_passages`` limits the distinct passages per anchor
    in a suffix array and does not affect the result. Texts and passages are identified by 128-bit digests.

    Null or empty texts yield no bytes, and texts shorter than ``length`` are kept in full. Long texts are not
    truncated. Only ``text`` is read, so duplicate rows count as duplicate text. Empty input yields empty output.
    Existing ``removed`` and ``kept`` columns are replaced; all other columns are preserved.
    """
    if length < 1 or array_passages < 1:
        raise ValueError("length and array_passages must be positive")
    data = coalesce(docs["text"], lit("")).cast("binary")
    key = unhex(md5(data))
    texts = docs.filter(octet_length("text") >= length).select(
        key.alias("key"), data.alias("data")
    )
    with scope() as scratch:
        runs = _find_repeated_runs(texts, length, (length + 2) // 3, array_passages)
        spans = scratch.keep(materialize(_merge_runs_into_spans(runs, length)))
    removed = coalesce(spans["spans"], array())
    joined = docs.join(broadcast_if_small(spans), key == spans["key"], "left")
    return joined.withColumns(
        {"removed": removed, "kept": _remove_spans(removed, data)}
    ).drop(spans["key"], spans["spans"])


def clean_texts(docs: DataFrame, length: int = 400, separator: str = "\n") -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_duplicate_substrings`, keeping it valid UTF-8 for downstream steps.

    A character is removed if any of its bytes is. The remaining pieces are joined with ``separator`` so that word
    fragments do not merge into a new word. Invalid UTF-8 is first replaced with U+FFFD. Null texts stay null, and fully
    duplicated texts become empty. Long texts, duplicate rows and empty input are handled as in that function.
    ``removed`` is added or replaced; its spans are expanded to character boundaries and may therefore overlap. Any
    ``kept`` column is dropped; all other columns are preserved.
    """
    sanitized = docs.withColumn("text", make_valid_utf8("text"))
    with_spans = remove_duplicate_substrings(sanitized, length).drop("kept")
    data = coalesce("text", lit("")).cast("binary")
    expanded = with_spans.withColumn(
        "removed",
        let(
            data,
            lambda text_bytes: _expand_to_char_boundaries(col("removed"), text_bytes),
        ),
    )
    pieces = array_remove(_split_around_spans(col("removed"), data), "")
    return expanded.withColumn(
        "text", when(col("text").isNotNull(), array_join(pieces, separator))
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, num_candidates: int, array_passages: int
) -> DataFrame:
    """Find runs of duplicate windows in ``texts`` (key, data). Runs with the same key are identical or disjoint."""
    all_passages = materialize(_split_into_passages(texts, length, num_candidates))
    shared_anchors = (
        all_passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    occurrences = materialize(
        all_passages.join(prepare_for_skew_join(shared_anchors), "anchor")
    )
    release(all_passages)

    distinct_passages = materialize(
        occurrences.groupBy("anchor", "digest", "windows", "lead")
        .agg(
            expr("count(*) > 1 AS has_copies"),
            expr("min(struct(key, first)) AS source"),
        )
        .selectExpr("* EXCEPT (source)", "source.*")
    )
    anchor_stats = distinct_passages.groupBy("anchor").agg(
        expr("count(*) AS rivals"), expr("bool_and(has_copies) AS is_settled")
    )
    pending_passages = materialize(
        distinct_passages.join(
            prepare_for_skew_join(anchor_stats.filter("NOT is_settled")), "anchor"
        )
        .withColumn(
            "is_crowded", (col("rivals") > array_passages) & lit(num_candidates > 1)
        )
        .groupBy("key")
        .agg(
            expr(
                "collect_list(struct(anchor, first, windows, lead, has_copies, is_crowded)) AS passages"
            )
        ),
        any_crowded=expr("bool_or(array_contains(passages.is_crowded, true))"),
    )
    passages = (
        texts.join(broadcast_if_small(pending_passages), "key")
        .selectExpr("data", "inline(passages)")
        .selectExpr(
            "* EXCEPT (data, first, windows)",
            f"substring(data, first + 1, windows + {length - 1}) AS data",
        )
    )

    duplicate_runs = distinct_passages.filter("has_copies").selectExpr(
        "digest AS key", "0 AS first", "windows"
    )
    duplicate_runs = duplicate_runs.union(
        _search(passages.filter("NOT is_crowded"), length)
    )
    if measures(pending_passages)["any_crowded"]:
        skewed_texts = materialize(_passages_to_texts(passages.filter("is_crowded")))
        skewed_runs = _find_repeated_runs(
            skewed_texts.drop("has_copies"),
            length,
            max(num_candidates // _REDUCTION_FACTOR, 1),
            array_passages,
        )
        duplicate_runs = duplicate_runs.union(
            skewed_runs.join(skewed_texts.filter("has_copies"), "key", "left_anti")
        )
    run_occurrences = occurrences.drop("windows").join(
        duplicate_runs.toDF("digest", "offset", "windows"), "digest"
    )
    return run_occurrences.selectExpr("key", "first + offset AS first", "windows")


def _split_into_passages(
    texts: DataFrame, length: int, num_candidates: int
) -> DataFrame:
    """Return one run per passage, with its ``digest``, ``anchor`` and ``lead`` (the anchor's byte offset in it)."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections = [
                (row_index, start, text[start : start + _SECTION_WINDOWS + length - 1])
                for row_index, text in enumerate(batch["data"].to_pylist())
                for start in range(0, len(text) - length + 1, _SECTION_WINDOWS)
            ]
            sizes = (len(data) for *_, data in sections)
            for _, chunk in groupby(
                zip(accumulate(sizes), sections),
                lambda entry: entry[0] // _SECTION_WINDOWS,
            ):
                row_indices, starts, data = zip(*(section for _, section in chunk))
                section_indices, passages = _extract_passages(
                    data, np.array(starts), length, num_candidates
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(np.array(row_indices)[section_indices])}
                    | passages
                )

    return texts.mapInArrow(
        split_batches,
        "key binary, first int, windows int, digest binary, anchor bigint, lead int",
    )


def _extract_passages(
    sections: Sequence[bytes],
    section_offsets: np.ndarray,
    length: int,
    num_candidates: int,
) -> tuple[np.ndarray, dict]:
    """Return each passage's section index and columns. ``section_offsets`` locates the sections in their texts."""
    data = b"".join(sections)
    offsets = lengths_to_offsets([len(section) for section in sections])
    hashes = _rolling_hashes(np.frombuffer(data, np.uint8), length - num_candidates + 1)
    anchors = _sliding_argmin(hashes, num_candidates)
    starts = np.union1d(offsets[:-1], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    section_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[section_indices + 1] - length + 1
        )
        - starts
    )
    starts, section_indices, window_counts = (
        column[window_counts > 0] for column in (starts, section_indices, window_counts)
    )
    ends = starts + window_counts + length - 1
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return section_indices, {
        "first": pa.array(
            section_offsets[section_indices] + starts - offsets[section_indices],
            pa.int32(),
        ),
        "windows": pa.array(window_counts, pa.int32()),
        "digest": pa.array(digests, pa.binary()),
        "anchor": pa.array(hashes[anchors[starts]].view(np.int64)),
        "lead": pa.array(anchors[starts] - starts, pa.int32()),
    }


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every substring of ``width`` bytes using prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.full(len(data), pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod() * data,
        out=prefix_sums[1:],
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * np.full(
        len(prefix_sums), _HASH_BASE, np.uint64
    ).cumprod()[width:]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _passages_to_texts(passages: DataFrame) -> DataFrame:
    """Convert distinct passages to standalone texts keyed by digest."""

    @arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(map(xxhash.xxh3_128_digest, texts.to_pylist()), pa.binary())

    return (
        passages.select("data", "has_copies")
        .distinct()
        .withColumn("key", compute_digests("data"))
    )


def _search(passages: DataFrame, length: int) -> DataFrame:
    """Find the runs of windows that each passage without exact duplicates shares with another, keyed by its digest."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(batches, "anchor"):
            texts = batch["data"].to_pylist()
            passage_indices, starts, window_counts = find_shared_runs(
                texts, batch["lead"].to_numpy(), length
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())
            runs = {
                "key": digests.take(passage_indices),
                "first": starts.astype(np.int32),
                "windows": window_counts.astype(np.int32),
            }
            yield pa.record_batch(runs).filter(
                ~batch["has_copies"].to_numpy(zero_copy_only=False)[passage_indices]
            )

    # Duplicate texts yield the same passages, so deduplicate before repartitioning to avoid skew.
    by_anchor = passages.distinct().repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_batches, "key binary, first int, windows int")


def find_shared_runs(
    passages: list[bytes], anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start offset and window count of each run of duplicate windows."""
    block_size = max(length // _BLOCKS, 1)
    num_full_blocks = (length - block_size + 1) // block_size
    sizes = np.array([len(passage) for passage in passages])
    left_padding = -anchor_offsets % block_size
    right_padding = block_size - (left_padding + sizes) % block_size
    padded = b"".join(
        bytes(left) + text + bytes(right)
        for left, text, right in zip(left_padding, passages, right_padding)
    )
    data = np.frombuffer(padded, np.uint8)
    starts = (
        lengths_to_offsets(left_padding + sizes + right_padding)[:-1] + left_padding
    )
    edges = np.zeros(len(data), np.int8)
    edges[starts], edges[starts + sizes - length + 1] = 1, -1
    is_window_start = np.cumsum(edges, dtype=np.int8) > 0

    classes = prefix_classes(data.view(f"S{block_size}"), num_full_blocks)
    candidate_blocks = np.flatnonzero(np.bincount(classes)[classes] > 1)
    is_duplicate = np.zeros(len(data), bool)
    for head_size in range(block_size):
        blocks = candidate_blocks[
            (candidate_blocks * block_size >= head_size)
            & is_window_start[candidate_blocks * block_size - head_size]
        ]
        window_starts = blocks * block_size - head_size
        remainder_offsets = np.r_[
            :head_size, head_size + num_full_blocks * block_size : length
        ]
        window_keys = np.hstack(
            [
                classes[blocks, None].view(np.uint8),
                data[window_starts[:, None] + remainder_offsets],
            ]
        )
        is_duplicate[window_starts] = _is_duplicate_row(window_keys)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    passage_indices = np.searchsorted(starts, run_starts, "right") - 1
    return passage_indices, run_starts - starts[passage_indices], run_ends - run_starts


def _is_duplicate_row(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that occur more than once in a byte matrix."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    codes = strings.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs for each ``key`` into maximal byte ``spans``."""
    over_clause = "OVER (PARTITION BY key ORDER BY start)"
    return (
        runs.selectExpr(
            "key", "first AS start", f"first + windows + {length - 1} AS end"
        )
        .distinct()
        .selectExpr(
            "key",
            f"if(lag(end) {over_clause} >= start, NULL, start) AS start",
            f"if(lead(start) {over_clause} <= end, NULL, end) AS end",
        )
        .groupBy("key")
        .agg(
            *(
                sort_array(collect_list(boundary)).alias(boundary)
                for boundary in ("start", "end")
            )
        )
        .select("key", arrays_zip("start", "end").alias("spans"))
    )


def _expand_to_char_boundaries(spans: Column, data: Column) -> Column:
    """Expand ``spans`` to UTF-8 character boundaries in ``data``, by at most three bytes on each side."""

    def find_char_boundary(offset: Column, step: int) -> Column:
        positions = sequence(offset, offset + 3 * step)
        return F.filter(
            positions,
            lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )[0]

    def expand_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], -1).alias("start"),
            find_char_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, expand_span)


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be in ascending order."""
    return array_join(_split_around_spans(spans, data), "").cast("binary")


def _split_around_spans(spans: Column, data: Column) -> Column:
    """Return the parts of ``data`` before, between and after the ascending ``spans``, as strings."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text_bytes))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return let(data, extract_gaps)
