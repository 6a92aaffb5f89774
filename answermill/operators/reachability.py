"""Compute graph reachability, using path compression to traverse long chains in few iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from answermill.operators.grouping import join_skewed
from answermill.workspace import stage

# New source for a node's outgoing edges: the root if it is a predecessor, else the sole predecessor, else the node.
_PREDECESSOR_EXPR = "CASE WHEN bool_or(via IS NULL) THEN NULL WHEN min(via) = max(via) THEN min(via) ELSE node END"


def find_reachable_nodes(edges: DataFrame, graph_key: str) -> DataFrame:
    """Return the (`graph_key`, `node`) pairs reachable from the root through edges (`graph_key`, `via`, `node`).

    A null `via` denotes the root. A node with one predecessor is reachable if and only if that predecessor is, so its
    outgoing edges can bypass it. Applying this to all nodes at once halves every chain: n edges take about log2(n)
    iterations, and the edge count never grows. The result is exact for branches, merges and cycles. While any
    reachable nodes are not yet attached to the root, one of them has an edge from a node that is, so the loop can
    stop at the first iteration that attaches no new edge to the root.
    """
    edges = edges.select(graph_key, "via", "node").distinct()
    prev_root_count = 0
    while True:
        edges = stage(edges.filter("via IS DISTINCT FROM node").hint("rebalance"))
        root_count, non_root_count = edges.selectExpr(
            "count_if(via IS NULL)", "count(via)"
        ).first()
        if root_count == prev_root_count or not non_root_count:
            return edges.filter("via IS NULL").select(graph_key, "node").distinct()
        edges = _compress_paths(edges, graph_key)
        prev_root_count = root_count


def _compress_paths(edges: DataFrame, graph_key: str) -> DataFrame:
    """Move edge sources back one hop where reachability is preserved, and drop edges from nodes with no predecessor."""
    predecessors = (
        edges.groupBy(graph_key, "node")
        .agg(expr(_PREDECESSOR_EXPR))
        .toDF(graph_key, "via", "back")
    )
    joined = join_skewed(
        edges.filter("via IS NOT NULL"),
        predecessors,
        [graph_key, "via"],
        spread_by=["node"],
    )
    return edges.filter("via IS NULL").unionByName(
        joined.selectExpr(graph_key, "back AS via", "node")
    )
