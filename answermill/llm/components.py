"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from answermill.operators.grouping import join_skewed
from answermill.workspace import stage


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct (`node`, `neighbour`) edges in both directions, dropping self-loops and null endpoints."""
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.filter("node <> neighbour").selectExpr(both_directions).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the id of a representative node.

    In each iteration, every node picks a leader among itself and its neighbours, and nodes with the same leader are
    contracted. Leaders are chosen by a reseeded hash, so a constant fraction of nodes is eliminated for any topology
    and the iteration count is logarithmic. Each iteration is staged to shared storage. The edges of high-degree nodes
    are split across tasks to avoid skew.
    """
    edges, leader_maps = stage(symmetrize_edges(edges)), []
    while not edges.isEmpty():
        priority = {
            endpoint: struct(
                xxhash64(endpoint, lit(len(leader_maps))), col(endpoint).alias("id")
            )
            for endpoint in edges.columns
        }
        leader = F.min(least(*priority.values()))["id"]
        leaders = stage(
            edges.groupBy("node").agg(leader.alias("leader"), count("*").alias("count"))
        )
        leader_maps.append(leaders)
        edges = stage(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, leaders), leaders
            )
            .filter("node <> neighbour")
            .distinct()
        )

    components = edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        leader_components = components.toDF("leader", "component")
        joined = join_skewed(
            leaders.drop("count"), leader_components, ["leader"], ["node"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return stage(components)


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's `node` with its leader and reverse the edge. Apply twice to relabel both endpoints."""
    joined = join_skewed(
        edges, leaders.drop("count"), ["node"], ["neighbour"], sizes=leaders
    )
    return joined.select(
        col("neighbour").alias("node"), col("leader").alias("neighbour")
    ).distinct()
