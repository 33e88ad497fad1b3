"""Cross-document line deduplication, using an LSM-style index of levelled sorted runs.

The index maps the 128-bit hash of a line's key to its ``holders``: the few largest doc_ids that contain the line.
Documents are added in batches. Each batch is sort-merge anti-joined with the existing runs to drop lines that
cannot change the result, and the rest are written as a new level-0 run. When a level reaches ``fanout`` runs, they
are compacted into one run at the next level, so each hash is rewritten only a logarithmic number of times.

Runs are Parquet tables that are bucketed and sorted by hash. Only the new batch is shuffled, never the runs.
"""

import json
import string
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from costloom.llm.frames import broadcast_if_small, let
from costloom.operators.joins import prepare_for_skew_join
from costloom.sources.folders import Folder
from costloom.sources.scratch import materialize, new_path

_RUN_SCHEMA = "line_hash binary, holders array<bigint>"


class IndexRun(NamedTuple):
    """An immutable run, stored in the index subfolder ``name``."""

    level: int
    name: str


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines shared by at least ``min_docs`` documents, keeping each only in the one with the largest doc_id.

    Each ``text`` is split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased; keys shorter than ``min_length`` code points are ignored. Documents are added to a temporary
    :class:`LineIndex` in the given number of ``batches``, which does not affect the result. ``text`` is
    replaced with the remaining lines, and ``n_lines`` and ``n_dropped`` are added.

    Texts and lines are never truncated. A null or empty text counts as one empty line and is left unchanged. Rows
    that share a doc_id count as one document, and each is returned. Rows with a null doc_id do not count towards
    ``min_docs``, but still have common lines removed. Empty input returns an empty result. Existing ``n_lines``
    or ``n_dropped`` columns are overwritten; all other columns are preserved.
    """
    spark = docs.sparkSession
    folder = new_path(spark)
    index = LineIndex(spark, f"{folder}/index", min_docs)
    batched = hash_lines(docs, min_length).withColumn(
        "batch", pmod(xxhash64("doc_id"), batches)
    )
    batched.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(batched.schema).parquet(f"{folder}/lines")
    for batch in range(batches):
        index.add(lines.filter(col("batch") == batch))
    cleaned = index.clean(docs, lines)
    Folder(spark, folder).remove()
    return cleaned


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return doc_id, ``text_hash``, zero-based ``place`` and ``line_hash`` for each line with a long enough key."""
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("place", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(stripped) >= min_length).select(
        "doc_id", "text_hash", "place", unhex(md5(key)).alias("line_hash")
    )


class LineIndex:
    """A persistent line index that later applications can reopen and append to, one writer at a time.

    The latest manifest lists the active runs. It is written last, so an interrupted job leaves the index
    unchanged. Adding batches is idempotent and order-independent. Compaction deletes superseded runs only if
    this instance wrote them. ``buckets`` defaults to the session's number of shuffle partitions and is fixed
    by the first batch, so choose it for the index's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_docs < 2 or fanout < 2:
            raise ValueError("min_docs and fanout must be 2 or more")
        self._spark = spark
        self._folder = folder
        self._min_docs = min_docs
        self._fanout = fanout
        self._manifests = Folder(spark, f"{folder}/manifests")
        self._written: set[IndexRun] = set()
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        state = (
            json.loads(self._manifests.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )
        if state.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"the index in {folder} was built with min_docs={state['min_docs']}"
            )
        self._batches = state.get("batches", 0)
        self._buckets = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.runs = [IndexRun(*run) for run in state.get("runs", [])]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of rows from :func:`hash_lines`."""
        # Spark also applies this rank limit before the shuffle, so a line found in every document causes no skew.
        line_window = Window.partitionBy("line_hash").orderBy(desc("doc_id"))
        entries = (
            lines.filter("doc_id IS NOT NULL")
            .select("line_hash", "doc_id", dense_rank().over(line_window).alias("rank"))
            .filter(col("rank") <= self._min_docs)
            .groupBy("line_hash")
            .agg(sort_array(collect_set("doc_id"), asc=False).alias("holders"))
        )
        is_redundant = expr(
            f"new.line_hash = run.line_hash AND new.holders[0] < get(run.holders, {self._min_docs - 1})"
        )
        for run in self.runs:
            entries = entries.alias("new").join(
                self._read(run).alias("run").hint("merge"), is_redundant, "left_anti"
            )

        runs, level = [*self.runs, self._write(entries, 0)], 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self._fanout
        ):
            level += 1
            runs = [
                *(run for run in runs if run not in level_runs),
                self._write(self._merged(level_runs), level),
            ]
        self._commit(runs)

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` and largest doc_id (``keeper``) of each line in at least ``min_docs`` documents."""
        common = self._merged(self.runs).filter(size("holders") == self._min_docs)
        return common.selectExpr("line_hash", "holders[0] AS keeper")

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove the currently common lines from ``docs``, given their hashed ``lines``; see :func:`drop_common_lines`."""
        lines_to_drop = materialize(
            lines.join(prepare_for_skew_join(self.common_lines()), "line_hash")
            .filter("NOT doc_id <=> keeper")
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("place").alias("places"))
        )
        join_condition = expr(
            "doc.doc_id <=> drops.doc_id AND xxhash64(doc.text) = drops.text_hash"
        )
        drop_positions = col("drops.places")
        text_lines = split(coalesce("doc.text", lit("")), "\n")

        def rebuild_text(line_array: Column) -> Column:
            keep_positions = array_except(
                sequence(lit(0), size(line_array) - 1), drop_positions
            )
            return array_join(
                transform(keep_positions, lambda position: line_array[position]), "\n"
            )

        output_columns = {
            "text": when(drop_positions.isNull(), col("doc.text")).otherwise(
                let(text_lines, rebuild_text)
            ),
            "n_lines": size(text_lines).cast("bigint"),
            "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("bigint"),
        }
        joined = docs.alias("doc").join(
            broadcast_if_small(lines_to_drop).alias("drops"), join_condition, "left"
        )
        return joined.withColumns(output_columns).drop(
            *(col(f"drops.{name}") for name in lines_to_drop.columns)
        )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Merge runs into one entry per hash. Each group has at most ``min_docs`` rows per run."""
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        # Spark 4.1 merges matching buckets in a union only for row-based inputs. For bare scans it reports
        # the same partitioning, but aggregates their buckets separately.
        exploded_runs = (
            self._read(run).selectExpr("line_hash", "explode(holders) AS id")
            for run in runs
        )
        top_doc_ids = F.slice(
            sort_array(collect_set("id"), asc=False), 1, self._min_docs
        )
        return (
            reduce(DataFrame.union, exploded_runs)
            .groupBy("line_hash")
            .agg(top_doc_ids.alias("holders"))
        )

    def _write(self, entries: DataFrame, level: int) -> IndexRun:
        run = IndexRun(level, f"run_{uuid.uuid4().hex}")
        writer = entries.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            run.name, "parquet", path=self._path(run)
        )
        self._spark.sql(f"DROP TABLE {run.name}")
        self._written.add(run)
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        """Read a run through a short-lived external table, since Spark only gets bucketing metadata from its catalog."""
        self._spark.sql(
            f"""CREATE TABLE {run.name} ({_RUN_SCHEMA}) USING parquet
            CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION :path""",
            {"path": self._path(run)},
        )
        entries = self._spark.table(run.name)
        self._spark.sql(f"DROP TABLE {run.name}")
        return entries

    def _path(self, run: IndexRun) -> str:
        return f"{self._folder}/{run.name}"

    def _commit(self, runs: list[IndexRun]) -> None:
        self._batches += 1
        state = {
            "batches": self._batches,
            "min_docs": self._min_docs,
            "buckets": self._buckets,
            "runs": runs,
        }
        self._manifests.write_text(
            f"{self._batches:09}-{runs[-1].name}.json", json.dumps(state)
        )
        self.runs = runs
        for superseded in self._written.difference(runs):
            Folder(self._spark, self._path(superseded)).remove()
        self._written.intersection_update(runs)
