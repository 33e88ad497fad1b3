"""Test embedding near-deduplication against a brute-force all-pairs reference."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from costloom.errors import IntegrityError
from costloom.llm import embedding_dedup
from costloom.llm.embedding_dedup import find_near_duplicates
from costloom.llm.hyperplanes import Hyperplanes
from costloom.llm.nn_descent import NNDescentSettings, build_neighbour_graph
from tests.comparing import rows
from tests.llm.corpus import reference_components, with_clashing_columns

OUTPUT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings(session, records):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return session.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema)
    )


def reference_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def make_cluster(rng, size, noise):
    centre = rng.standard_normal(24)
    return centre / np.linalg.norm(centre) + noise / math.sqrt(
        24
    ) * rng.standard_normal((size, 24))


def test_matches_brute_force_on_dense_sparse_and_large_clusters(strained):
    rng = np.random.default_rng(1)
    clusters = [
        make_cluster(rng, *params)
        for params in [
            (1300, 0.22),
            (200, 0.1),
            (40, 0.2),
            *[(12, 0.25), (2, 0.15)] * 20,
        ]
    ]
    angles = np.arange(30)[:, None] * 0.1
    arc = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    vectors = np.vstack(
        [
            *clusters,
            arc,
            rng.standard_normal((800, 24)),
            *[clusters[0][:2], clusters[-1]] * 100,
        ]
    )
    vectors = rng.permutation(vectors)

    adjacency = reference_adjacency_matrix(vectors)
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicates(make_embeddings(strained, enumerate(vectors)))
    assert rows(result_df, *OUTPUT_COLUMNS) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]
    assert result_df.first().audited_recall >= 0.99


def test_single_pair_merges_large_clusters_only_if_it_meets_threshold(strained):
    rng = np.random.default_rng(3)

    def make_cluster_at(angle, size, noise):
        centre = math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[1]
        return centre + noise * rng.standard_normal((size, 24))

    clusters = [
        make_cluster_at(0, 1500, 0.01),
        make_cluster_at(1.04, 1500, 0.01),
        make_cluster_at(2.1, 200, 0.01),
        make_cluster_at(4, 200, 0.01),
    ]
    boundary_points = [
        make_cluster_at(angle, 1, 0) for angle in (0.3, 0.74, 0.74, 1.34, 1.8)
    ]
    vectors = np.vstack([*clusters, *boundary_points])
    adjacency = reference_adjacency_matrix(vectors)
    roots = [0] * 3000 + [3000] * 200 + [3200] * 200 + [0, 0, 0, 0, 3000]
    actual = rows(
        find_near_duplicates(make_embeddings(strained, enumerate(vectors))),
        *OUTPUT_COLUMNS,
    )
    assert sum(kept for *_, kept in actual) == 3
    assert actual == [
        (n, adjacency[n].sum(), root, n == root) for n, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def borderline():
    rng = np.random.default_rng(2)
    return np.vstack([make_cluster(rng, 50, 0.34) for _ in range(20)])


@pytest.fixture
def poor_seeds(monkeypatch):
    monkeypatch.setattr(Hyperplanes, "tables_for", lambda *_: 2)
    return NNDescentSettings(neighbours=4, tables=2, bucket_points=4)


def test_nn_descent_recovers_from_poor_seeds_and_grows_full_neighbour_lists(
    spark, borderline, poor_seeds
):
    graph, recall = build_neighbour_graph(
        make_embeddings(spark, enumerate(borderline)).toDF("node", "vector"),
        0.9,
        poor_seeds,
    )
    edges = rows(graph.where("cosine >= 0.9"), "node", "neighbour")
    adjacency = reference_adjacency_matrix(borderline)
    assert all(adjacency[edge] for edge in edges)
    assert recall == pytest.approx(len(edges) / adjacency.sum()) and recall >= 0.99
    assert {4, 8, 16, 32} <= {
        count for _, count in graph.groupBy("node").count().collect()
    }


@pytest.mark.parametrize("group_size", [1500, 60])
def test_dense_clusters_do_not_mask_low_recall_on_isolated_pairs(spark, group_size):
    rng = np.random.default_rng(4)
    planes = np.linalg.qr(rng.standard_normal((250, 128, 2))).Q
    pairs = np.vstack([planes @ [1, 0], planes @ [0.91, math.sqrt(1 - 0.91**2)]])
    clusters = np.repeat(
        rng.standard_normal((1500 // group_size, 128)), group_size, axis=0
    )
    vectors = np.vstack([pairs, clusters + 1e-4 * rng.standard_normal(clusters.shape)])
    points_df = make_embeddings(spark, enumerate(vectors)).toDF("node", "vector")
    graph, recall = build_neighbour_graph(
        points_df, 0.9, NNDescentSettings(tables=3, bucket_points=64)
    )
    edge_count = graph.where(f"node < {len(pairs)} AND cosine >= 0.9").count()
    assert edge_count >= 0.99 * len(pairs), f"audited recall {recall}"
    assert recall >= 0.99


def test_raises_when_recall_is_below_target(spark, borderline, poor_seeds):
    with pytest.raises(IntegrityError, match="audited recall"):
        find_near_duplicates(
            make_embeddings(spark, enumerate(borderline)),
            settings=replace(poor_seeds, most_rounds=1),
        )


def test_finds_rare_pairs_and_reports_no_recall_when_audit_sample_has_none(spark):
    """Buckets and the audit sample are scaled down 128x so that 16,000 vectors simulate two million."""
    rng = np.random.default_rng(5)
    planes = np.linalg.qr(rng.standard_normal((50, 64, 2))).Q
    pairs = [planes @ [1, 0], planes @ [0.905, math.sqrt(1 - 0.905**2)]]
    points_df = make_embeddings(
        spark, enumerate(np.vstack([rng.standard_normal((15_900, 64)), *pairs]))
    )
    graph, recall = build_neighbour_graph(
        points_df.toDF("node", "vector"),
        0.9,
        NNDescentSettings(bucket_points=2, audit_points=16),
    )
    edges = rows(graph.where("cosine >= 0.9"), "node - 15900", "neighbour - 15900")
    assert edges == [(node, (node + 50) % 100) for node in range(100)]
    assert recall is None


@pytest.mark.parametrize("in_group", [0, 700, 1500, 2000])
def test_large_cluster_does_not_increase_hash_table_count(in_group):
    sample = np.random.default_rng(7).standard_normal((2000, 64))
    sample[:in_group] = 1 + 1e-4 * sample[:in_group]
    planes = Hyperplanes.dividing(
        sample / np.linalg.norm(sample, axis=1, keepdims=True), 2**13, 0.9
    )
    assert planes.tables_for(0.9, 0.99) == pytest.approx(42, abs=10)


def test_clusters_are_paired_only_when_members_share_a_bucket(spark):
    rng = np.random.default_rng(6)
    planes = np.linalg.qr(rng.standard_normal((1000, 64, 2))).Q

    def make_embeddings_at(*angles):
        return make_embeddings(
            spark,
            enumerate(np.vstack([planes @ [math.cos(a), math.sin(a)] for a in angles])),
        )

    centres_df = make_embeddings_at(0, 1.04).toDF("crowd", "centre")
    boundary_df = make_embeddings_at(0.3, 0.74).toDF("crowd", "vector")
    buckets = embedding_dedup._get_cluster_buckets(
        boundary_df, centres_df, 0.9, NNDescentSettings(bucket_points=1)
    ).toPandas()
    candidates = (
        buckets.merge(buckets, on="bucket").drop(columns="bucket").drop_duplicates()
    )
    assert (candidates.crowd_y - candidates.crowd_x == 1000).sum() >= 990 and len(
        candidates
    ) < 0.05 * 2000**2


def test_handles_edge_case_vectors_null_and_duplicate_ids_and_column_collisions(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 0]] * 2
    valid = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1e300, 1]),
        (22, [1e-300, -0.0]),
        (23, [-1, 0]),
        (None, [1, 0]),
    ]
    higher_dim = [(30, [1, 0, 0]), (31, [1, 0.1, 0]), (32, [1.0] * 3000)]
    result_df = find_near_duplicates(
        with_clashing_columns(
            make_embeddings(spark, [*enumerate(invalid), *valid, *higher_dim])
        )
    )
    assert rows(result_df, *OUTPUT_COLUMNS) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid))),
        *[(20, 2, 20, True)] * 2,
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    assert (
        rows(
            find_near_duplicates(make_embeddings(spark, [(7, [1, 2])] * count)),
            *OUTPUT_COLUMNS,
        )
        == [(7, 0, 7, True)] * count
    )
