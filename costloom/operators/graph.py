"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import prepare_for_skew_join
from costloom.session import get_max_group_rows
from costloom.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    ``edges`` must have two non-null bigint columns. Root nodes have no row of their own in the result.
    """
    current_edges = star_edges = edges.toDF("node", "root").where("node != root")
    while True:
        # Contraction depends on row order and is nondeterministic, so materialize it before any shuffle.
        # Otherwise a task retry could mix its output with that of the first attempt.
        previous_star_edges = star_edges
        star_edges = materialize(
            _contract_within_partitions(current_edges.hint("rebalance", "root"))
        )
        release(previous_star_edges)
        current_edges = star_edges.distinct()
        if _has_converged(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to. Edges always point to a smaller node ID."""
    min_roots = edges.groupBy(expr("node AS root")).agg(expr("min(root) AS smallest"))
    joined = edges.join(prepare_for_skew_join(min_roots), "root", "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root."""
    min_roots = edges.groupBy("node").agg(expr("min(root) AS smallest"))
    joined = edges.join(prepare_for_skew_join(min_roots), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each bounded chunk of edges into star graphs with the same connectivity, which saves most iterations."""
    chunk_size = get_max_group_rows(edges.sparkSession)

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            np.concatenate([chunk["node"], chunk["root"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        star_edges = pd.DataFrame({"node": nodes, "root": nodes[parent]})
        return star_edges[star_edges["node"] != star_edges["root"]]

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield contract_chunk(pd.concat(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pd.concat(buffer))

    return edges.mapInPandas(contract_partition, "node bigint, root bigint")
