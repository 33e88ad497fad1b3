"""Test line deduplication against an in-memory reference that counts all lines in one batch."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from costloom.llm.line_dedup import LineIndex, drop_common_lines, hash_lines
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    with_clashing_columns,
)

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(records):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def given():
    rng = random.Random(1)
    line_pool = [random_prose(rng, rng.randint(2, 8)) for _ in range(300)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    footer = "All texts in this test are made up"
    formatters = (str, str.upper, " \t{}\x0b\r".format, "\xa0{}".format)
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [*rng.choices(line_pool, k=rng.randint(0, 9)), footer]
        )
        for _ in range(250)
    ]
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{footer}\nshort\n" * 100_000,
                *texts,
                f"{footer}\n{footer}",
            ]
        )
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batch_count(strained, given, batches):
    assert rows(
        drop_common_lines(make_documents(strained, given), batches=batches),
        *OUTPUT_COLUMNS,
    ) == list(reference_line_dedup(given))


def test_index_supports_reopening_compaction_and_batch_replay(spark, given, tmp_path):
    levels = []
    for batch in (given[200:], given[:50], given[50:120], given[:50], given[120:200]):
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=3)
        index.add(hash_lines(make_documents(spark, batch)))
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    docs = make_documents(spark, given)
    assert rows(index.clean(docs, hash_lines(docs)), *OUTPUT_COLUMNS) == list(
        reference_line_dedup(given)
    )
    hashes_per_file = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in (tmp_path / index.runs[0].name).glob("*.parquet")
    ]
    assert len(hashes_per_file) == 3 and all(
        hashes == sorted(set(hashes)) for hashes in hashes_per_file
    )


def test_index_skips_common_line_when_its_owner_is_unchanged(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.add(
        hash_lines(make_documents(spark, [(doc_id, "x" * 20) for doc_id in (7, 8, 9)]))
    )
    index.add(hash_lines(make_documents(spark, [(1, "x" * 20), (2, "y" * 20)])))
    assert rows(spark.read.parquet(str(tmp_path / index.runs[-1].name)), "holders") == [
        ([2],)
    ]


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rare_line, common_line = "x" * 20, "y" * 20
    both_lines = f"{rare_line}\n{common_line}"
    records = [
        (1, both_lines),
        (1, both_lines),
        (1, common_line),
        (2, both_lines),
        (3, common_line),
        (None, both_lines),
    ]
    docs = with_clashing_columns(make_documents(spark, records))
    cleaned_df = drop_common_lines(docs.selectExpr("*", "'old' AS n_lines"))
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert set(rows(cleaned_df, "places", "text_hash")) == {("mine", "mine")}
    assert rows(cleaned_df, *OUTPUT_COLUMNS) == [
        (1, "", 1, 1),
        *[(1, rare_line, 2, 1)] * 2,
        (2, rare_line, 2, 1),
        (3, common_line, 1, 0),
        (None, rare_line, 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_documents(spark, [])).collect() == []
