"""Near-duplicate embedding detection: connected components of an NN-descent graph filtered by cosine similarity.

Neighbour lists cannot grow to hold a million near duplicates. Points whose lists stay saturated at the maximum
length form dense clusters (the ``crowd`` column) with their neighbours. There the whole cluster is treated as the
neighbour list, and its links are counted exactly without being materialized. Core members, within half the threshold
angle of the centroid, are all linked to each other by the triangle inequality. Only the remaining border members
(``rim`` in column names) are compared with the cluster, block by block.

Saturated lists also drop links to other clusters, so clusters are indexed by the LSH buckets of their members. When
two clusters share a bucket and their centroids and radii allow a link, the members of each that fall within the
other's search radius (``reach``) are compared too.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from costloom.llm.batches import rebatch_by_group
from costloom.llm.hyperplanes import Hyperplanes, to_unit_vectors
from costloom.llm.nn_descent import (
    NNDescentSettings,
    get_shape,
    build_neighbour_graph,
    sample_points,
)
from costloom.operators.graph import connected_components
from costloom.operators.joins import salted_join, prepare_for_skew_join
from costloom.sources.scratch import materialize, measures, release

_BLOCK_POINTS = 1024

# Tolerance on angle bounds, so that rounding errors never prune a pair that must be compared.
_ANGLE_SLACK = 1e-5

# SQL for ``vector`` rescaled to avoid overflow and underflow when squared, and for its angle to ``centre``.
_DIRECTION = """zip_with(
    vector, array_repeat(double(greatest(array_max(vector), -array_min(vector))), size(vector)), (x, top) -> x / top
)"""
_ANGLE_TO_CENTROID = f"""aggregate(
    zip_with({_DIRECTION}, centre, (a, b) -> named_struct('a', a, 'b', b)),
    named_struct('ab', 0D, 'aa', 0D, 'bb', 0D),
    (s, x) -> named_struct('ab', s.ab + x.a * x.b, 'aa', s.aa + x.a * x.a, 'bb', s.bb + x.b * x.b),
    s -> acos(greatest(-1D, least(1D, s.ab / sqrt(s.aa * s.bb))))
)"""


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: NNDescentSettings = NNDescentSettings(),
) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding) whose double-precision cosine similarity is at least ``threshold``.

    Returns for each row its vec_id; ``n_links``, the number of other vectors linked to it; ``component_id``, the
    smallest vec_id in its connected component; ``kept``, whether vec_id equals component_id; and the search's
    ``audited_recall``, which is null if no audited vector has a link. Pairs below the threshold are never linked.
    The search fails if it cannot reach its target recall.

    Null, empty and zero vectors, and those with null or non-finite elements, are invalid and have no links. Vectors
    of different dimensions are never linked. Identical valid vectors are always linked. Rows that share a vec_id are
    all returned, but count as one vector: the maximum valid one. A row with a null vec_id has no links and a null
    component, and is kept. Empty input yields empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    valid_df = input_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    )
    vectors = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    points = materialize(
        vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    exact_duplicates = vectors.join(points.filter("copies > 1"), "vector").selectExpr(
        "vec_id", "node", "copies - 1 AS twins"
    )

    graph, recall = build_neighbour_graph(points, threshold, settings)
    links = materialize(
        graph.filter(col("cosine") >= threshold)
        .selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", "is_full"
        )
        .groupBy("node", "neighbour")
        .agg(F.max("is_full").alias("in_crowd"))
    )
    release(graph)
    link_counts, edges = _complete_links(points, links, threshold, settings)
    node_results = link_counts.join(connected_components(edges), "node", "left")
    return (
        input_df.join(exact_duplicates, "vec_id", "left")
        .withColumn("node", coalesce("node", "vec_id"))
        .join(prepare_for_skew_join(node_results), "node", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(twins, 0) AS n_links",
            "coalesce(root, node) AS component_id",
            "vec_id <=> coalesce(root, node) AS kept",
        )
        .withColumn("audited_recall", lit(recall).cast("double"))
    )


def _complete_links(
    points: DataFrame, links: DataFrame, threshold: float, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the link count of each linked ``node`` and the edges needed to compute connected components.

    The count, ``links``, sums the ``copies`` of all other points linked to the node. The edges are one per cluster
    member, the remaining explicit links, and one per linked pair of clusters. A cluster's id is its smallest node.
    """
    cluster_edges = connected_components(
        links.filter("in_crowd AND node > neighbour").select("node", "neighbour")
    )
    clusters = cluster_edges.toDF("node", "crowd").union(
        cluster_edges.selectExpr("root", "root AS crowd").distinct()
    )
    labelled_points = materialize(points.join(clusters, "node", "left"))
    unclustered_links = (
        links.join(
            labelled_points.selectExpr(
                "node AS neighbour", "copies AS links", "crowd AS other_crowd"
            ),
            "neighbour",
        )
        .join(labelled_points.select("node", "crowd"), "node")
        .filter("crowd IS NULL OR other_crowd IS NULL")
    )
    centroids = materialize(
        _compute_centroids(labelled_points.filter("crowd IS NOT NULL"))
    )
    members = materialize(
        labelled_points.join(centroids, "crowd").selectExpr(
            *labelled_points.columns, f"{_ANGLE_TO_CENTROID} AS angle"
        )
    )
    link_counts = unclustered_links.select("node", "links").union(
        _count_intra_cluster_links(members, threshold)
    )
    edges = (
        links.filter("NOT in_crowd AND node > neighbour")
        .select("node", "neighbour")
        .union(cluster_edges)
    )
    if measures(centroids)["rows"] > 1:
        inter_cluster_counts = _count_inter_cluster_links(
            members, centroids, threshold, settings
        )
        link_counts = link_counts.union(inter_cluster_counts.select("node", "links"))
        edges = edges.union(inter_cluster_counts.select("upper", "lower").distinct())
    return link_counts.groupBy("node").agg(F.sum("links").alias("links")), edges


def _count_intra_cluster_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts (``node``, ``links``) that sum to each member's exact link count within its cluster."""
    members = members.withColumn(
        "in_core", col("angle") < math.acos(threshold) / 2 - _ANGLE_SLACK
    )
    cluster_sizes = members.groupBy("crowd").agg(
        expr("sum(if(in_core, copies, 0)) AS core_copies"),
        expr(f"ceil(count(*) / {_BLOCK_POINTS}) AS blocks"),
        expr(f"ceil(count_if(NOT in_core) / {_BLOCK_POINTS}) AS rim_blocks"),
    )
    members_with_sizes = members.join(materialize(cluster_sizes), "crowd")

    def replicate_to_cells(
        df: DataFrame, is_border: bool, hash_col: str, explode_col: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(node), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        )
        cell = xxhash64("crowd", "rim_block", "block").alias("cell")
        return replicated.select(
            cell, lit(is_border).alias("is_rim"), "node", "vector", "copies", "in_core"
        )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in rebatch_by_group(batches, "cell"):
            unit_vectors = to_unit_vectors(batch["vector"])
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            is_border, in_core = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_rim", "in_core")
            )
            counts = np.zeros(len(batch), np.int64)
            for cell in cells:
                border, block = (
                    cell.start + np.flatnonzero(mask)
                    for mask in (is_border[cell], ~is_border[cell])
                )
                linked = (unit_vectors[border] @ unit_vectors[block].T >= threshold) & (
                    nodes[border, None] != nodes[block]
                )
                counts[border], counts[block] = (
                    linked @ copies[block],
                    copies[border] @ linked * in_core[block],
                )
            yield pa.record_batch({"node": nodes, "links": counts}).filter(counts > 0)

    border_rows = replicate_to_cells(
        members_with_sizes.filter("NOT in_core"), True, "rim_block", "block"
    )
    grid = border_rows.union(
        replicate_to_cells(
            members_with_sizes.filter("rim_blocks > 0"), False, "block", "rim_block"
        )
    )
    border_counts = (
        grid.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(count_links, "node bigint, links bigint")
    )
    return border_counts.union(
        members_with_sizes.filter("in_core").selectExpr("node", "core_copies - copies")
    )


def _get_cluster_buckets(
    members: DataFrame,
    centroids: DataFrame,
    threshold: float,
    settings: NNDescentSettings,
) -> DataFrame:
    """Return the members' distinct (``crowd``, ``bucket``) pairs, using enough LSH tables for the target recall."""
    points = centroids.toDF("node", "vector")
    num_clusters, dim = get_shape(points)
    _, sample = sample_points(points, dim, settings, num_clusters)
    hyperplanes = Hyperplanes.dividing(
        sample, num_clusters / settings.bucket_points, threshold
    )
    tables = range(hyperplanes.tables_for(threshold, settings.target_recall))
    return (
        hyperplanes.buckets(members.selectExpr("crowd AS node", "vector"), tables)
        .distinct()
        .toDF("crowd", "bucket")
    )


def _find_candidate_cluster_pairs(
    members: DataFrame,
    centroids: DataFrame,
    threshold: float,
    settings: NNDescentSettings,
) -> DataFrame:
    """Return cluster pairs (``crowd`` > ``other_crowd``) that are close enough to link, with both search radii.

    A cluster's search radius (``reach``) is the angle from its centroid beyond which no vector can link to a member.
    """
    threshold_angle = math.acos(threshold)
    search_radii = members.groupBy("crowd").agg(
        (F.max("angle") + threshold_angle + _ANGLE_SLACK).alias("reach")
    )
    cluster_buckets = materialize(
        _get_cluster_buckets(members, centroids, threshold, settings)
    )
    cluster_bounds = cluster_buckets.join(
        centroids.join(search_radii, "crowd"), "crowd"
    ).selectExpr(
        "crowd AS node",
        "centre AS vector",
        "bucket",
        "reach",
        "explode(array(true, false)) AS is_left",
    )

    def compare_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, left, right, cosines in _iter_block_cosines(batches):
            cluster_ids = batch["node"].to_numpy()
            radii = batch["reach"].to_numpy()
            in_range = (
                np.arccos(cosines.clip(-1, 1))
                <= radii[left, None] + radii[right] - threshold_angle
            )
            rows, columns = np.nonzero(
                in_range & (cluster_ids[left, None] > cluster_ids[right])
            )
            left_idx, right_idx = left[rows], right[columns]
            yield pa.record_batch(
                {
                    "crowd": cluster_ids[left_idx],
                    "other_crowd": cluster_ids[right_idx],
                    "reach": radii[left_idx],
                    "other_reach": radii[right_idx],
                }
            )

    schema = "crowd bigint, other_crowd bigint, reach double, other_reach double"
    return (
        _partition_into_blocks(cluster_bounds, "bucket")
        .mapInArrow(compare_centroids, schema)
        .distinct()
    )


def _count_inter_cluster_links(
    members: DataFrame,
    centroids: DataFrame,
    threshold: float,
    settings: NNDescentSettings,
) -> DataFrame:
    """Materialize partial counts that sum to each node's exact link count between clusters ``upper`` and ``lower``."""
    candidate_pairs = _find_candidate_cluster_pairs(
        members, centroids, threshold, settings
    ).selectExpr(
        "stack(2, crowd, other_crowd, other_reach, other_crowd, crowd, reach) AS (crowd, other_crowd, reach)"
    )
    candidate_pairs = materialize(
        candidate_pairs.join(
            centroids.withColumnRenamed("crowd", "other_crowd"), "other_crowd"
        )
    )
    candidate_members = materialize(
        salted_join(
            members.select("crowd", "node", "vector", "copies"),
            candidate_pairs,
            ["crowd"],
        )
        .filter(f"{_ANGLE_TO_CENTROID} <= reach")
        .selectExpr(
            "greatest(crowd, other_crowd) AS upper",
            "least(crowd, other_crowd) AS lower",
            "crowd > other_crowd AS is_left",
            "node",
            "vector",
            "copies",
        )
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left, right, cosines in _iter_block_cosines(batches):
            linked = cosines >= threshold
            copies = batch["copies"].to_numpy()
            counts = np.concatenate([linked @ copies[right], copies[left] @ linked])
            endpoints = batch.select(["upper", "lower", "node"]).take(
                np.concatenate([left, right])
            )
            yield endpoints.append_column("links", pa.array(counts)).filter(counts > 0)

    schema = "upper bigint, lower bigint, node bigint, links bigint"
    link_counts = materialize(
        _partition_into_blocks(candidate_members, "upper", "lower").mapInArrow(
            count_links, schema
        )
    )
    release(candidate_pairs, candidate_members)
    return link_counts


def _partition_into_blocks(df: DataFrame, *keys: str) -> DataFrame:
    """Replicate and partition rows into bounded-size cells for a block nested loop join.

    Each left row (``is_left``) shares exactly one cell with each right row that has the same ``keys``.
    """
    block_counts = df.groupBy(*keys).agg(
        expr(f"ceil(count_if(is_left) / {_BLOCK_POINTS}) AS lefts"),
        expr(f"ceil(count_if(NOT is_left) / {_BLOCK_POINTS}) AS rights"),
    )
    replicated = df.join(
        prepare_for_skew_join(block_counts.filter("lefts > 0 AND rights > 0")),
        list(keys),
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS every",
    )
    cell = xxhash64(
        *keys, expr("if(is_left, array(own, every), array(every, own))")
    ).alias("cell")
    return (
        replicated.select(cell, *df.columns)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _iter_block_cosines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each cell's batch, its left and right row indices in that batch, and their cosine similarity matrix."""
    for batch, cells in rebatch_by_group(batches, "cell"):
        unit_vectors, is_left = to_unit_vectors(batch["vector"]), batch[
            "is_left"
        ].to_numpy(zero_copy_only=False)
        for cell in cells:
            left, right = (
                cell.start + np.flatnonzero(mask)
                for mask in (is_left[cell], ~is_left[cell])
            )
            yield batch, left, right, unit_vectors[left] @ unit_vectors[right].T


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cluster's centroid (``centre``): its mean direction, or an arbitrary one if that is near zero."""
    return (
        members.select("crowd", posexplode(expr(_DIRECTION)).alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("crowd")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS mean"))
        .selectExpr(
            "crowd",
            "if(exists(mean, x -> abs(x) > 1e-9), mean, array_repeat(1D, size(mean))) AS centre",
        )
    )
