"""Compare the fingerprints of consecutive documents, e.g. in a crawl that stores a page's revisions in sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from costloom.llm.frames import bounded_sample, array_literal, search_sorted
from costloom.llm.spot_signatures import jaccard_similarity, with_signatures

# Number of doc_id ranges per shuffle partition. Using several evens out the random range sizes.
_RANGES_PER_PARTITION = 16


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, ``text`` and ``signatures``, plus ``next_text`` and Jaccard similarity ``near_next``.

    Documents are ordered by doc_id, wrapping around from the last to the first. Null texts are treated as empty, and
    long texts are not truncated. Ties on doc_id are broken by text. A row with a null doc_id is compared with itself.
    Empty input yields empty output, and other columns are ignored.
    """
    range_window = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    current_doc = struct("text", "signatures")
    paired = (
        with_signatures(_partition_by_id_range(docs))
        .withColumn(
            "next",
            when(col("doc_id").isNull(), current_doc).otherwise(
                lead(current_doc).over(range_window)
            ),
        )
        .filter("NOT is_guest")
    )
    similarity = jaccard_similarity(col("signatures"), col("next.signatures")).alias(
        "near_next"
    )
    return paired.select(
        "doc_id", "text", "signatures", col("next.text").alias("next_text"), similarity
    )


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition into sorted doc_id ranges in one shuffle, copying each range's first document to the previous range."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL")
    sampled_ids = bounded_sample(
        ids, "doc_id", _RANGES_PER_PARTITION * num_partitions
    ).union(ids.orderBy("doc_id").limit(1))
    range_starts = sorted({row.doc_id for row in sampled_ids.collect()}) or [0]
    with_range = docs.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        when(col("doc_id").isNull(), -1 - spark_partition_id())
        .otherwise(search_sorted(range_starts, col("doc_id")) - 1)
        .alias("range"),
    )
    is_range_start = get(array_literal(range_starts, "bigint"), "range") == col(
        "doc_id"
    )
    return (
        with_range.withColumn(
            "is_guest",
            explode(when(is_range_start, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "range", expr(f"if(is_guest, pmod(range - 1, {len(range_starts)}), range)")
        )
        .repartition("range")
        .sortWithinPartitions("range", "is_guest", "doc_id", "text")
    )
