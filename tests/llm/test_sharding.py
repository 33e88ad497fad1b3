"""Test consistent-hash sharding against a reference that assigns keys sequentially."""

from bisect import bisect
from collections import Counter
from itertools import chain

import pyarrow.parquet as pq
import pytest

from costloom.llm.sharding import assign_shards, write_shards
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0, [143] * 6 + [142]), (0.1, [158] * 7)]
)
def test_assigns_keys_to_next_shard_on_ring_with_capacity(strained, slack, capacities):
    keys_df = strained.range(1000).toDF("doc_id")
    ring = rows(strained.range(7 * 4), "xxhash64(id DIV 4, id % 4)", "id DIV 4")
    shard_sizes, expected = Counter(), []
    for position, key in rows(keys_df, "xxhash64(doc_id)", "doc_id"):
        clockwise_nodes = chain(ring[bisect(ring, (position,)) :], ring)
        shard = next(
            shard
            for _, shard in clockwise_nodes
            if shard_sizes[shard] < capacities[shard]
        )
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert rows(assign_shards(keys_df, 7, virtual_nodes=4, slack=slack)) == sorted(
        expected
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(50_000).toDF("doc_id")
    before, after = (
        rows(assign_shards(keys_df, num_shards), "doc_id", "shard")
        for num_shards in (24, 25)
    )
    assert 0.04 <= sum(old != new for old, new in zip(before, after)) / 50_000 < 0.12


def test_balances_skewed_null_and_duplicate_keys_and_preserves_columns(strained):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        *[(5, "copy")] * 200,
        *[(None, None)] * 100,
    ]
    docs = with_clashing_columns(make_documents(strained, records))
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS shard"), 10)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    columns = ("doc_id", "text", "rank", "row", "`odd.name`", "stretch[1]")
    assert rows(sharded_df, *columns) == rows(docs, *columns)
    assert rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(10) for slot in range(31 + (shard < 2))
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(spark.range(count), 24, key="id")
    assert rows(sharded_df, "shard", "slot") == [(shard, 0) for shard in range(count)]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), 4, key="id"), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))


def test_preserves_columns_with_duplicate_names(spark):
    sharded_df = assign_shards(
        spark.range(4).selectExpr("id AS doc_id", "1 AS extra", "'two' AS extra"), 2
    )
    assert sharded_df.columns == ["doc_id", "extra", "extra", "shard", "slot"]
    assert sorted(row[:3] for row in sharded_df.collect()) == [
        (doc_id, 1, "two") for doc_id in range(4)
    ]
