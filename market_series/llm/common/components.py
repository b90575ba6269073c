"""Connected components by alternating star operations (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.batches import chunk_by_size
from market_series.llm.common.groups import with_group_aggregates
from market_series.llm.common.staging import StageFunction

# Number of edges a task contracts at a time.
TASK_EDGES = 1_000_000


def connected_components(links: DataFrame, stage: StageFunction) -> DataFrame:
    """Return `node, root` for every non-root node, where `root` is its component's minimum id.

    `links` has two id columns. Each iteration starts by contracting edges locally within each
    task. The number of iterations is polylogarithmic even for long chains, the edge count never
    grows, and no task collects all neighbours of a high-degree node.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = stage(pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root"))
    while n_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(n_edges / TASK_EDGES))
        edges = stage(coalesced.mapInArrow(_contract_edges, "node long, root long"))
        if _is_star_forest(edges):
            break
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def find_local_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of a (2, n) edge array and the minimum id reachable from each."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return ids, ids[parents]


def with_component_id(
    df: DataFrame, components: DataFrame, node: str, output_column: str
) -> DataFrame:
    """Add the root of each row's `node` as `output_column`. An isolated node is its own root."""
    roots = components.select(
        F.col("node").alias(node), F.col("root").alias(output_column)
    )
    return df.join(roots, node, "left").withColumn(
        output_column, F.coalesce(output_column, node)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(batches, len, TASK_EDGES):
        nodes, roots = find_local_roots(
            np.hstack([np.array(b.columns, np.int64) for b in chunk])
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", smallest=("min", "other")
    )
    return adjacency.filter("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = with_group_aggregates(edges, ["node"], "root", smallest=("min", "root"))
    rewired = adjacency.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named_exprs(n="count(*)", smallest="min(other)"))
    )
    return degrees.filter("n > 1 AND smallest < node").isEmpty()
