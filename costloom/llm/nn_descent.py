"""Approximate nearest neighbours by NN-descent (Dong, Charikar and Li, 2011), targeting pairs above a cosine threshold.

A *link* is a pair whose cosine similarity meets the threshold. Each point keeps a list of its best neighbours, seeded
from random-hyperplane LSH buckets. Each round compares every point's forward and reverse neighbours with each other.
A *saturated* list, one that contains only links, doubles in capacity.

An isolated pair cannot be reached through neighbours and can only be found by seeding, so rounds keep reseeding until
enough hash tables have been used to find such pairs (see ``hyperplanes``). Recall is then audited against brute-force
ground truth for a sample of points, and rounds continue until it meets the target. The sample excludes points whose
lists are full after the first seeding, and low-degree points must meet the target separately.

``points`` has a bigint ``node`` column and a ``vector`` column. Vectors of different dimensions are never compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    row_number,
    xxhash64,
)

from costloom.errors import IntegrityError
from costloom.llm.batches import rebatch_by_group
from costloom.llm.frames import bounded_sample, salt_groups
from costloom.llm.hyperplanes import Hyperplanes, to_unit_vectors
from costloom.sources.scratch import broadcast, materialize, release

_EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double"

# Larger buckets are split randomly by salting.
_MAX_BUCKET_SIZE = 512


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for the NN-descent search.

    Neighbour lists start with ``neighbours`` entries and double up to ``longest_list``. Each seeding round uses
    ``tables`` LSH tables with about ``bucket_points`` points per bucket; the number of seeding rounds depends on the
    dataset size and ``target_recall``. ``audit_points`` caps the audit sample size. The search stops once a round finds
    almost no new links and the target recall is met. It fails if the target is still unmet ``most_rounds`` rounds
    after the planned seeding rounds.
    """

    neighbours: int = 8
    longest_list: int = 64
    tables: int = 10
    bucket_points: int = 256
    audit_points: int = 2048
    target_recall: float = 0.99
    most_rounds: int = 12


def build_neighbour_graph(
    points: DataFrame, threshold: float, settings: NNDescentSettings
) -> tuple[DataFrame, float | None]:
    """The lists, as rows of ``node``, ``neighbour``, ``cosine`` and ``is_full``, and their audited recall.

    ``is_full`` marks a list that has reached its greatest length and is still saturated. The recall is ``None`` if no
    audited point has a link. If the rounds run out while any kind of point is below the target recall, it raises
    :class:`IntegrityError`.
    """
    num_points, dim = get_shape(points)
    _, sample = sample_points(points, dim, settings, num_points)
    planes = Hyperplanes.dividing(
        sample, num_points / settings.bucket_points, threshold
    )
    num_tables = planes.tables_for(threshold, settings.target_recall)
    tables_per_round = min(num_tables, settings.tables)
    seed_rounds = math.ceil(num_tables / settings.tables)

    def seed_edges(seed_round: int) -> DataFrame:
        buckets = planes.buckets(
            points,
            range(seed_round * tables_per_round, (seed_round + 1) * tables_per_round),
        )
        salted = salt_groups(
            buckets,
            "bucket",
            "node",
            lit(1),
            max(_MAX_BUCKET_SIZE, 2 * settings.bucket_points),
        )
        members = salted.selectExpr(
            "xxhash64(bucket, part) AS group", "node", "true AS is_new", "-2D AS floor"
        )
        return _propose_neighbours(
            members.join(points.select("node", "vector"), "node"), threshold, settings
        )

    graph = _select_top_edges(
        seed_edges(0).withColumn("is_new", lit(True)), threshold, settings
    )
    non_full_points = points.join(
        graph.filter("is_full").select("node").distinct(), "node", "left_anti"
    )
    ground_truth = materialize(
        _count_true_links(
            points, *sample_points(non_full_points, dim, settings), threshold
        )
    )
    recall, min_recall = None, 1.0
    for round_number in range(1, seed_rounds + settings.most_rounds):
        candidates = _propose_neighbours(
            _sample_neighbourhoods(graph, points, round_number, settings),
            threshold,
            settings,
        )
        if round_number < seed_rounds or min_recall < settings.target_recall:
            candidates = candidates.union(seed_edges(round_number))
        existing = graph.selectExpr("node", "neighbour", "cosine", "false AS is_new")
        prev_graph = graph
        graph = _select_top_edges(
            existing.union(candidates.withColumn("is_new", lit(True))),
            threshold,
            settings,
        )
        release(prev_graph)
        if round_number >= seed_rounds - 1:
            recall, min_recall, update_rate = _estimate_recall(
                graph, ground_truth, threshold, settings
            )
            if min_recall >= settings.target_recall and update_rate <= 0.001:
                break
    release(ground_truth)
    if min_recall < settings.target_recall:
        raise IntegrityError(
            f"the neighbour search left some points at an audited recall of {min_recall:.3f}"
        )
    return graph, recall


def get_shape(points: DataFrame) -> tuple[int, int]:
    """Return the number of points and the maximum vector dimension."""
    return points.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()


def sample_points(
    points: DataFrame,
    dim: int,
    settings: NNDescentSettings,
    num_points: int | None = None,
) -> tuple[pa.Table, np.ndarray]:
    """Return a sample of at most ``audit_points`` points and their unit vectors, all with dimension ``dim``."""
    sample = bounded_sample(
        points.select("node", "vector"), "node", settings.audit_points, num_points
    ).toArrow()
    return sample, to_unit_vectors(sample["vector"].combine_chunks(), dim)


def _sample_neighbourhoods(
    graph: DataFrame, points: DataFrame, round_number: int, settings: NNDescentSettings
) -> DataFrame:
    """Group each point with a sample of its forward and reverse neighbours, preferring new ones.

    A member's ``floor`` is the cosine similarity a candidate must exceed to enter its neighbour list.
    """
    both_directions = "stack(2, true, node, neighbour, false, neighbour, node) AS (forward, group, node)"
    random_order = xxhash64("group", "node", lit(round_number))
    sample_rank = row_number().over(
        Window.partitionBy("group", "forward").orderBy(desc("is_new"), random_order)
    )
    members = (
        graph.selectExpr(both_directions, "is_new")
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= settings.neighbours)
        .select("group", "node", "is_new")
        .union(points.selectExpr("node", "node", "false"))
        .groupBy("group", "node")
        .agg(F.max("is_new").alias("is_new"))
    )
    cutoffs = graph.groupBy("node").agg(
        expr(f"if(count(*) < {settings.neighbours}, -2, min(cosine)) AS floor")
    )
    return members.join(
        points.select("node", "vector")
        .join(cutoffs, "node", "left")
        .fillna({"floor": -2}),
        "node",
    )


def _propose_neighbours(
    members: DataFrame, threshold: float, settings: NNDescentSettings
) -> DataFrame:
    """Compare all pairs within each size-bounded group and return each member's top candidate neighbours."""

    def select_candidates(
        vectors: np.ndarray, is_new: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -2)
        links = cosines >= threshold
        kth = max(len(vectors) - settings.neighbours, 0)
        top_k = (
            (cosines > cutoffs[:, None])
            & (cosines >= np.partition(cosines, kth, axis=1)[:, kth, None])
            & ~links
        )
        if links.sum(axis=1).max() > settings.longest_list:
            # Each member keeps the links that follow it in cyclic order, so the group stays connected.
            ranks = links.cumsum(axis=1)
            links &= (ranks - ranks.diagonal()[:, None] - 1) % np.maximum(
                ranks[:, -1:], 1
            ) < settings.longest_list
        rows, columns = np.nonzero((top_k | links) & (is_new | is_new[:, None]))
        return rows, columns, cosines[rows, columns]

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "group"):
            nodes = batch["node"].to_numpy()
            cutoffs = batch["floor"].to_numpy()
            vectors = to_unit_vectors(batch["vector"])
            is_new = batch["is_new"].to_numpy(zero_copy_only=False)
            edges = []
            for group in groups:
                rows, columns, cosines = select_candidates(
                    vectors[group], is_new[group], cutoffs[group]
                )
                edges.append((nodes[group][rows], nodes[group][columns], cosines))
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edges))), ["node", "neighbour", "cosine"]
            )

    return (
        members.repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(local_join, _EDGE_SCHEMA)
    )


def _select_top_edges(
    edges: DataFrame, threshold: float, settings: NNDescentSettings
) -> DataFrame:
    """Materialize each node's top edges, doubling its list capacity until it exceeds the link count or hits the cap.

    Links are ranked by hash rather than by cosine similarity. This makes a full list an unbiased sample of the node's
    links, and keeps a large cluster of near-duplicates from splitting into its densest subclusters.
    """
    node_window = Window.partitionBy("node")
    rank_window = node_window.orderBy(
        least("cosine", lit(threshold)).desc(), xxhash64("node", "neighbour")
    )
    doublings = ceil(log2(greatest((col("links") + 1) / settings.neighbours, lit(1))))
    return materialize(
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
        .withColumn("rank", row_number().over(rank_window))
        .withColumn("links", count_if(col("cosine") >= threshold).over(node_window))
        .filter(
            col("rank")
            <= least(settings.neighbours * 2**doublings, lit(settings.longest_list))
        )
        .select(
            "node",
            "neighbour",
            "cosine",
            "is_new",
            (col("links") >= settings.longest_list).alias("is_full"),
        )
    )


def _count_true_links(
    points: DataFrame, sample: pa.Table, unit_vectors: np.ndarray, threshold: float
) -> DataFrame:
    """Count the ``true_links`` of each sampled ``node`` by brute force, omitting nodes with no links."""
    lengths = sample["vector"].combine_chunks().value_lengths().to_numpy()
    queries = broadcast(
        points.sparkSession, (sample["node"].to_numpy(), lengths, unit_vectors)
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, lengths, unit_vectors = queries.value
        counts = np.zeros(len(nodes), np.int64)
        for block in (
            batch.slice(start, 512)
            for batch in batches
            for start in range(0, len(batch), 512)
        ):
            links = (
                to_unit_vectors(block["vector"], unit_vectors.shape[1]) @ unit_vectors.T
                >= threshold
            )
            links &= block["vector"].value_lengths().to_numpy()[:, None] == lengths
            counts += (links & (block["node"].to_numpy()[:, None] != nodes)).sum(axis=0)
        yield pa.record_batch({"node": nodes, "links": counts}).filter(counts > 0)

    partial_counts = points.select("node", "vector").mapInArrow(
        count_links, "node bigint, links bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _estimate_recall(
    graph: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    settings: NNDescentSettings,
) -> tuple[float | None, float, float]:
    """Return the overall recall, the lowest recall of any stratum, and the highest share of new links in any stratum.

    Points fall into three strata (``kind``) by degree: their links leave room in the initial list, leave room in a
    longer one, or fill the longest. Strata are evaluated separately so that the many easy links within clusters do not
    mask missing pairs. Recall is the fraction of the sample's links that were found, counting only as many as fit in
    the lists. Overall recall is the lower of the recall for the last stratum and for the other two combined.
    """

    def assign_stratum(degree_column: str) -> Column:
        return expr(
            f"if({degree_column} >= {settings.longest_list}, 2, int({degree_column} >= {settings.neighbours})) AS kind"
        )

    def compute_recall(rows: list[Row]) -> float:
        return (
            sum(row.found for row in rows) / sum(row.wanted for row in rows)
            if rows
            else 1.0
        )

    links_by_node = graph.filter(col("cosine") >= threshold).groupBy("node")
    link_counts = links_by_node.agg(
        count("*").alias("found"), expr("count_if(is_new AND NOT is_full) AS new")
    )
    update_rates = (
        link_counts.groupBy(assign_stratum("found"))
        .agg(expr("sum(new) / sum(found) AS share"))
        .collect()
    )
    strata = (
        ground_truth.join(link_counts, "node", "left")
        .groupBy(assign_stratum("true_links"))
        .agg(
            expr("sum(least(coalesce(found, 0), true_links)) AS found"),
            expr(f"sum(least({settings.longest_list}, true_links)) AS wanted"),
        )
        .collect()
    )
    overall = min(
        compute_recall([row for row in strata if (row.kind == 2) == is_full])
        for is_full in (False, True)
    )
    return (
        overall if strata else None,
        min((compute_recall([row]) for row in strata), default=1.0),
        max((row.share for row in update_rates), default=0.0),
    )
