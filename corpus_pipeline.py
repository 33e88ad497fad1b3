"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages except the last
return the ``documents`` schema and drop extra columns. Stages never truncate text, and return an empty DataFrame for
empty input. This module belongs to the ``costloom.llm`` subpackage.

    spark-submit corpus_pipeline.py /data/corpus /data/training_mix
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from costloom import session
from costloom.llm import bpe, jaccard_join, line_dedup, toxicity
from costloom.llm.queries import (
    TOXICITY_THRESHOLD,
    balanced_mix,
    read_table,
    tokenizer_file,
)
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize, release, scope
from costloom.sources.warehouse import TableVersion, Warehouse

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all rows if no text is labelled.

    Scores depend only on the text, so nulls in other columns have no effect and duplicate rows are kept or dropped
    together. Null or empty text is scored like any text with no informative features.
    """
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(docs, model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, and drop documents left blank as a result.

    Each common line is kept in one document. Text that was already null or blank is kept. Rows with the same doc_id
    count as one document and are all kept. Rows with a null doc_id do not count toward a line's document frequency,
    but still have common lines removed.
    """
    cleaned = line_dedup.drop_common_lines(docs).filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Null and empty texts never match. Rows are also deduplicated by doc_id, but all rows with a null doc_id are kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source and domain weights.

    Upsampled copies keep their doc_id, and duplicate rows are sampled identically. A null source is treated as a
    separate source. Null or empty text has no tokens and is sampled like an average document from its source.
    """
    return balanced_mix(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids, token count, and the SHA-256 of the decoded text.

    Null or empty text produces no token ids. Nulls in other columns and duplicate rows are preserved.
    """
    return bpe.round_trip(docs, tokenizer_file("word_bpe_49k.json")).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's scratch tables and broadcast variables are released when it ends, so only the final result remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scope() as stage_scope:
            previous_docs, docs = docs, stage_scope.keep(
                materialize(stage(spark, docs, sf_dir))
            )
        release(previous_docs)
    return docs


def publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    label: str = "",
    stages: Sequence[Stage] = STAGES,
) -> dict[str, TableVersion]:
    """Like :func:`run`, but publish each stage as a table in ``output_dir``, and return their paths and row counts.

    A rerun on the same directory skips stages already completed from the same input files. Pass a new ``label`` after
    changing a stage or the vocabulary to force all stages to be recomputed.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, input_dir, "documents")
    lineage = {
        "label": label,
        "inputs": Inputs(spark, input_dir).fingerprint("documents", "labels"),
        "after": None,
    }
    for name, stage in stages:
        if warehouse.notes(name) != lineage:
            with scope():
                warehouse.publish(name, stage(spark, docs, input_dir), notes=lineage)
        docs = warehouse.read(name)
        lineage = lineage | {"after": warehouse.current(name).path}
    return {name: warehouse.current(name) for name, _ in stages}


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the stages, and print each one's row count and path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "input_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="the folder to publish to; a stopped run goes on from what it holds",
    )
    parser.add_argument(
        "--label", default="", help="a new label has all stages written again"
    )
    options = parser.parse_args(argv)
    for name, version in publish(
        session.create_builder().getOrCreate(), **vars(options)
    ).items():
        print(f"{name}\t{version.rows}\t{version.path}")


if __name__ == "__main__":
    main()
