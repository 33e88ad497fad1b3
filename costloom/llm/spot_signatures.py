"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stopwords are frequent in prose but rare in menus, footers and tables. Each stopword is therefore used as an
*anchor*, which forms a *spot signature* with the chain of content words after it. A text's fingerprint is its
set of signatures. Sets of very different lengths cannot be similar, so they are partitioned by length, and Jaccard
similarity is computed only between sets in the same or adjacent partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from costloom.llm.frames import let
from costloom.operators.joins import salted_join, prepare_for_skew_join
from costloom.sources.scratch import materialize

# Stopwords (articles, prepositions, conjunctions, auxiliaries) for English, German, French and Spanish, one line each.
COMMON_WORDS = """
    a an and are as at be been but by for from had has have in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
""".split()

# Prose rarely has more than this many words between two stopwords.
MAX_GAP = 12

# Scripts that are written without spaces: Thai and Lao, Burmese, Khmer, kana, and three blocks of Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"


def signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted 64-bit hashes of the full text's spot signatures, with a distinct hash per occurrence.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. A signature is an
    anchor plus the next ``chain`` content words at a stride of ``distance``, or fewer near the end of the text. Lists
    and unsupported languages have few stopwords, so after ``MAX_GAP`` words without one, each word whose checksum is a
    local minimum (about one in three) becomes a fallback anchor. Up to ``MAX_GAP`` trailing words after the last
    stopword form one more signature. The result is empty only if the text is null or has no words.
    """

    def hash_signature(
        anchor: Column, content_words: Column, chain_start: Column
    ) -> Column:
        offsets = range(distance - 1, chain * distance, distance)
        return xxhash64(
            anchor, *(get(content_words, chain_start + offset) for offset in offsets)
        )

    def build_signatures(
        words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        def is_local_min(pos: Column) -> Column:
            prev_crc, current_crc, next_crc = (
                crc32(get(words, pos + offset).cast("binary")) for offset in (-1, 0, 1)
            )
            return current_crc == least(prev_crc, current_crc, next_crc)

        # The number of content words before a position is that position minus the number of preceding stopwords.
        def build_gap_signatures(end: Column, num_stopwords: Column) -> Column:
            start = (
                coalesce(get(anchor_positions, num_stopwords - 1) + 1, lit(0)) + MAX_GAP
            )
            fallback_positions = F.filter(
                when(start < end, sequence(start, end - 1)), is_local_min
            )
            return transform(
                fallback_positions,
                lambda pos: hash_signature(
                    words[pos], content_words, pos + 1 - num_stopwords
                ),
            )

        anchor_sigs = transform(
            anchor_positions,
            lambda pos, num_stopwords: hash_signature(
                words[pos], content_words, pos - num_stopwords
            ),
        )
        gap_sigs = flatten(
            array_compact(
                transform(
                    array_append(anchor_positions, size(words)), build_gap_signatures
                )
            )
        )
        tail_len = least(
            size(words) - array_max(anchor_positions) - 1, size(words), lit(MAX_GAP)
        )
        tail_sigs = when(
            tail_len > 0, array(xxhash64(tail_len, F.slice(words, -tail_len, tail_len)))
        ).otherwise(array())
        return sort_array(
            let(sort_array(concat(anchor_sigs, gap_sigs, tail_sigs)), _hash_occurrences)
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(*anchors), pos))
        )
        content_words = F.filter(words, lambda word: ~word.isin(*anchors))
        bindings = struct(
            anchor_positions.alias("places"), content_words.alias("content")
        )
        return let(
            bindings,
            lambda bound: build_signatures(words, bound["places"], bound["content"]),
        )

    return let(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0),
        extract_signatures,
    )


def _hash_occurrences(ascending: Column) -> Column:
    """Hash each value of a sorted array with its occurrence index, encoding the multiset as a set."""
    steps = array(*(lit(1 << bit) for bit in range(29, -1, -1)))

    def count_prior_occurrences(value: Column, pos: Column) -> Column:
        def binary_search_step(acc: Column, step: Column) -> Column:
            return when(
                get(ascending, pos - acc - step) == value, acc + step
            ).otherwise(acc)

        return when(
            get(ascending, pos - 1) == value,
            aggregate(steps, lit(0), binary_search_step),
        )

    return transform(
        ascending,
        lambda value, pos: xxhash64(value, count_prior_occurrences(value, pos)),
    )


def fingerprint(sigs: Column) -> Column:
    """Format a signature set as a string of space-separated, 16-digit hexadecimal values."""
    return array_join(transform(sigs, lambda sig: lpad(F.hex(sig), 16, "0")), " ")


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set's length. Sets whose similarity meets ``threshold`` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(log(greatest(length, lit(1))) / (1e-9 - math.log(threshold)))


def jaccard_similarity(
    sigs: Column, other_sigs: Column, threshold: float = 0.44
) -> Column:
    """Return the exact Jaccard similarity, or 0 if the length partitions show that it is below ``threshold``.

    Two empty sets have similarity 1. Pass columns, not expressions, since each is evaluated several times.
    """
    length = size(sigs)
    other_length = size(other_sigs)
    partition_distance = F.abs(
        length_partition(length, threshold) - length_partition(other_length, threshold)
    )
    similarity = let(
        size(array_intersect(sigs, other_sigs)),
        lambda overlap: overlap / (length + other_length - overlap),
    )
    return (
        when(length + other_length == 0, 1.0)
        .when(partition_distance > 1, 0.0)
        .otherwise(similarity)
    )


def with_signatures(docs: DataFrame) -> DataFrame:
    """Add a ``signatures`` column with the spot signatures of each row's full ``text``; see :func:`signatures`.

    Identical texts get identical sets, and empty input gives empty output. An existing ``signatures`` column is
    replaced; all other columns are preserved.
    """
    return docs.withColumn("signatures", signatures(col("text")))


def with_similarity(signatures_df: DataFrame, other_col: str) -> DataFrame:
    """Add the signatures of ``other_col`` and their similarity to ``signatures`` to the output of :func:`with_signatures`.

    The new columns, ``<other_col>_signatures`` and ``near_<other_col>``, replace any with the same names. Each row is
    compared independently on its full text, with null treated as empty. Empty input gives empty output.
    """
    paired_df = signatures_df.withColumn(
        f"{other_col}_signatures", signatures(col(other_col))
    )
    return paired_df.withColumn(
        f"near_{other_col}",
        jaccard_similarity(col("signatures"), col(f"{other_col}_signatures")),
    )


def find_similar_pairs(
    signatures_df: DataFrame, threshold: float = 0.44
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct fingerprints in the output of :func:`with_signatures` that meet ``threshold``.

    Returns the pairs (``first``, ``second``, ``likeness``), with each fingerprint represented by its smallest doc_id,
    and a mapping from each row's doc_id to its ``representative``. Rows without signatures or a doc_id match nothing
    and have a null representative. The inverted index is keyed by length partition and uses prefix filtering: it holds
    just enough of each set's rarest signatures that any similar set must contain one. Sets are never truncated, and
    duplicate rows are preserved in the mapping. Empty input gives empty output, and other columns are ignored.
    """
    digest = when(
        expr("size(signatures) > 0 AND doc_id IS NOT NULL"),
        md5(fingerprint(col("signatures"))),
    )
    docs = materialize(
        signatures_df.select("doc_id", "signatures", digest.alias("content"))
    )
    distinct_sets = materialize(
        docs.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("representative"),
            first("signatures").alias("signatures"),
        )
    )
    postings = distinct_sets.select(
        "content",
        size("signatures").alias("length"),
        explode("signatures").alias("spot"),
    )
    inverted_index = materialize(
        postings.join(prepare_for_skew_join(postings.groupBy("spot").count()), "spot")
        .withColumn(
            "rest",
            expr(
                "length + 1 - row_number() OVER (PARTITION BY content ORDER BY count, spot)"
            ),
        )
        .filter(f"count > 1 AND rest >= {threshold}D * length - 1e-9")
        .select(
            "content",
            "spot",
            "length",
            "rest",
            length_partition(col("length"), threshold).alias("partition"),
        )
    )
    probes = inverted_index.selectExpr(
        "spot",
        "explode(array(partition, partition + 1)) AS partition",
        *(f"{name} AS short_{name}" for name in ("content", "length", "rest")),
    )
    candidates = salted_join(probes, inverted_index, ["spot", "partition"]).filter(
        f"""(short_length < length OR short_length = length AND short_content < content)
        AND least(rest, short_rest) * (1 + {threshold}D) >= {threshold}D * (length + short_length) - 1e-9"""
    )
    pairs = (
        candidates.select("short_content", "content")
        .distinct()
        .join(distinct_sets, "content")
        .join(
            distinct_sets.toDF(
                "short_content", "short_representative", "short_signatures"
            ),
            "short_content",
        )
        .select(
            least("representative", "short_representative").alias("first"),
            greatest("representative", "short_representative").alias("second"),
            jaccard_similarity(
                col("signatures"), col("short_signatures"), threshold
            ).alias("likeness"),
        )
    )
    doc_representatives = docs.join(
        distinct_sets.drop("signatures"), "content", "left"
    ).select("doc_id", "representative")
    return pairs.filter(col("likeness") >= threshold), doc_representatives
