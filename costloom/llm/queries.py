"""Corpus jobs that run the operators with production settings on a directory of tables and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    when,
)

from costloom.llm import (
    alignment,
    bpe,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from costloom.llm.tokenizer_pair import TokenizerPair
from costloom.session import SIMPLE_EXPLAIN_CONF, apply_defaults
from costloom.sources.scratch import new_path

TOXICITY_THRESHOLD = 0.3

_LOW_QUALITY = "low quality"

_DEFAULT_SPARK_CONF = {
    **SIMPLE_EXPLAIN_CONF,
    # Documents are long, so Spark's default Arrow batch size would use much of a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Apply the default Spark config that the corpus jobs rely on and read a Parquet table from ``input_dir``."""
    apply_defaults(spark, _DEFAULT_SPARK_CONF)
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to indexed WARC archives, read each record back through the index and return its metadata."""
    archive_dir = output_dir or new_path(spark)
    index = warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group ``documents`` whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_join.find_similar_groups(
        read_table(spark, input_dir, "documents"), words=3, threshold=0.9
    )


def shard_documents(
    spark: SparkSession, input_dir: str, num_shards: int = 24
) -> DataFrame:
    """Build a manifest that assigns ``documents`` to shards whose row counts differ by at most one.

    A document's size is its text length in bytes plus an 8-byte header. ``grown_shard`` is null because, with
    bounded loads, a document's assignment after adding shards depends on the other documents.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, num_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity, using a model trained without the labels of the 25% ``held_out`` split."""
    docs = read_table(spark, input_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    model = toxicity.fit(docs, read_table(spark, input_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of ``documents`` and flag those that exceed a 4,096-token context window."""
    docs = read_table(spark, input_dir, "documents")
    return token_counts.count_tokens(
        docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        "n_tokens > 4096 AS over_limit",
    )


def duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster ``embeddings`` connected by a cosine similarity of at least 0.9 and flag one to keep per cluster."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, input_dir, "embeddings"), threshold=0.9
    )


def encoded_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``documents``, returning token counts and digests of the token IDs and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.round_trip(
        docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop long lines found in three or more ``documents``, returning line counts and a digest of each cleaned text."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, input_dir, "documents"), min_length=20, min_docs=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def mixed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample ``documents`` to the proportions defined by :func:`balanced_mix`."""
    return balanced_mix(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )


def aligned_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of ``documents`` and return the corpus-wide support for each document's alignment links."""
    paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    profiles = alignment.build_link_profiles(
        read_table(spark, input_dir, "documents"), TokenizerPair(*paths), links="end"
    )
    return alignment.with_support(
        profiles, alignment.count_token_pairs(profiles)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def deduplicated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings from ``documents``, returning removal counts and a digest of each cleaned text."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, input_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def balanced_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample ``docs`` to the same token count, upsampling small sources and languages and downsampling large ones.

    Domains are learned from ``labels``: one for low-quality documents and one per language for the rest. The
    low-quality domain gets half of its natural share. The remainder is split across languages, and the total
    across sources, in proportion to the square roots of their natural shares.
    """
    labeled_docs = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    domain = when(col("quality") == 0, _LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    posteriors = mixing.compute_domain_posteriors(
        docs, labeled_docs.select("doc_id", domain.alias("domain"))
    )
    domain_shares, source_shares = mixing.compute_natural_shares(posteriors)
    low_quality_share = domain_shares.pop(_LOW_QUALITY, 0) / 2
    lang_shares = {
        lang: (1 - low_quality_share) * share
        for lang, share in mixing.apply_temperature(domain_shares).items()
    }
    return mixing.resample(
        docs,
        mixing.fit_rates(
            posteriors,
            lang_shares | {_LOW_QUALITY: low_quality_share},
            mixing.apply_temperature(source_shares),
        ),
    )


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
