"""Sharding by balanced label propagation (Ugander and Backstrom 2013) for even shard sizes and a small edge cut.

Linked documents start in pseudo-random shards of equal size. In each pass they propose a move to the shard that holds
most of their neighbours, and the highest-gain moves are accepted up to a quota per shard pair. Isolated documents do
not affect the edge cut, so they are assigned last to balance the shards.
"""

from collections.abc import Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    crc32,
    expr,
    least,
    length,
    lit,
    min_by,
    nvl,
    sha2,
    unhex,
)

from answermill.llm.components import symmetrize_edges
from answermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from answermill.llm.running_totals import shuffled_offsets
from answermill.operators.grouping import (
    MIN_ROWS_PER_SALT_BUCKET,
    join_skewed,
    add_row_index,
)
from answermill.workspace import stage, get_task_count

# Only per-shard loads and per-shard-pair quotas are collected or broadcast.
MAX_SHARDS = 1024

# Quotas may violate a bound by this fraction of a shard. Each solver iteration removes more, so iterations are bounded.
_QUOTA_TOLERANCE = 1e-4

# Simultaneous moves can oscillate indefinitely. Stop after this many consecutive passes without a smaller edge cut
# (two tie-break seeds, each in both priority orders).
_MAX_STALLED_PASSES = 4

# Minimum and maximum bytes of linked documents per shard.
Bounds = tuple[float, float]


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Project each row to `key`, `size` (UTF-8 bytes plus one separator), `text_crc32` and the text's `digest`."""
    text_bytes = text_or_empty().cast("binary")
    size = length(text_bytes).cast("long") + 1
    digest = unhex(sha2(text_bytes, 256))
    return docs.select(
        document_key(),
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        digest.alias("digest"),
    )


def build_duplicate_edges(doc_stats: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same text, forming a star per group rather than a clique."""
    nodes = doc_stats.select("digest", col("key.doc_id").alias("node"))
    groups = nodes.groupBy("digest").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("count")
    )
    groups = stage(groups.filter("count > 1"))
    return join_skewed(nodes, groups, ["digest"], ["node"], sizes=groups).select(
        "node", "neighbour"
    )


def assign_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, slack: float = 0.005
) -> DataFrame:
    """Assign each row a zero-based `shard` and a `slot`, returned with its `key`, `size` and `text_crc32`.

    `links` is an edge list of `node` and `neighbour` ids; by default documents with identical text are linked.
    Duplicate edges, self-loops and edges with unknown or null ids are ignored. Quotas let a shard exceed the mean size
    by `slack`, subject to document granularity, so a group too large for one shard is split. Rows sharing a linked id
    move together. Every row, including duplicates, gets its own slot, numbered contiguously from 0 within its shard.
    Ties are broken deterministically by hash.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    doc_stats = stage(compute_document_stats(docs))
    links = stage(
        symmetrize_edges(build_duplicate_edges(doc_stats) if links is None else links)
    )
    rows = doc_stats.select(
        "key", "size", "text_crc32", col("key.doc_id").alias("node")
    )
    node_sizes = rows.groupBy("node").agg(F.sum("size").alias("size"))
    linked = stage(node_sizes.join(links.groupBy("node").count(), "node"))
    total, linked_total = (
        df.select(F.sum("size")).first()[0] or 0 for df in (rows, linked)
    )

    bounds = total / n_shards * (1 - slack) - (
        total - linked_total
    ), total / n_shards * (1 + slack)
    labels = propagate_labels(
        stage(_fill_shards(linked, "node", [0] * n_shards, linked_total)),
        links,
        n_shards,
        bounds,
    )

    rows = stage(
        join_skewed(
            rows, labels.select("node", "shard"), ["node"], ["key"], "left"
        ).drop("node")
    )
    isolated = _fill_shards(
        rows.filter("shard IS NULL"),
        "key",
        _get_shard_loads(labels, n_shards),
        total - linked_total,
    )
    assigned = stage(rows.filter("shard IS NOT NULL").unionByName(isolated))
    indexed = add_row_index(assigned, ["shard"], ["key"])
    return indexed.select(
        "key", "size", "text_crc32", "shard", col("row_index").alias("slot")
    )


def propagate_labels(
    labels: DataFrame, links: DataFrame, n_shards: int, bounds: Bounds
) -> DataFrame:
    """Refine the `shard` of each `node`, given its `size` and degree (`count`), until no node can move.

    Also stops when the edge cut no longer improves, and returns the labels with the smallest cut.
    A node alternates passes with one neighbour in its target shard; otherwise linked nodes could swap indefinitely.
    The lower-degree node moves first. Edges of high-degree nodes are salted once and reused across passes.
    """
    n_salts = least(
        ceil(col("count") / MIN_ROWS_PER_SALT_BUCKET),
        lit(4 * get_task_count(links.sparkSession)),
    )
    labels = labels.withColumn("slices", n_salts)
    links = join_skewed(
        links, labels.select("node", "slices"), ["node"], ["neighbour"], sizes=labels
    )
    links = stage(
        links.selectExpr("node", "neighbour", "pmod(hash(neighbour), slices) AS slice")
    )
    idle_passes = 0
    best_labels = labels
    best_cut = float("inf")
    best_pass = 0
    for pass_number in count():
        proposals = stage(_wishes(labels, links, pass_number))
        flows = (
            proposals.groupBy("shard", "target")
            .agg(expr("sum(IF(may_move, size, 0))"), F.sum("cut"))
            .collect()
        )
        if (edge_cut := sum(flow[-1] for flow in flows)) < best_cut:
            best_labels = labels
            best_cut = edge_cut
            best_pass = pass_number
        if (
            all(flow.shard == flow.target for flow in flows)
            or pass_number - best_pass == _MAX_STALLED_PASSES
        ):
            break
        demand = np.zeros((n_shards, n_shards), np.int64)
        for source, target, size, _ in flows:
            demand[source, target] = size
        quotas = compute_transfer_quotas(
            demand, np.array(_get_shard_loads(labels, n_shards)), bounds
        )
        moves = _admit(proposals.filter("may_move"), demand, quotas).select(
            "node", "target"
        )
        idle_passes = idle_passes + 1 if moves.isEmpty() else 0
        if idle_passes == 2:
            break
        if not idle_passes:
            with_targets = labels.join(moves, "node", "left")
            labels = stage(
                with_targets.withColumn("shard", nvl("target", "shard")).drop("target")
            )
    return best_labels


def _wishes(labels: DataFrame, links: DataFrame, number: int) -> DataFrame:
    """Propose a move in pass `number` for each node with `cut` edges.

    `target` is the shard with the most neighbours (the current shard on ties), and `change` is the edge cut delta.
    """
    # Reseed the priority tie-break every two passes, so moves rejected for lack of capacity can pair with opposite ones.
    seed, reverse_order = divmod(number, 2)
    labels = labels.withColumn(
        "standing", expr(f"struct(count, xxhash64(node, {seed}))")
    )
    salted = labels.selectExpr(
        "node",
        "shard AS target",
        "standing",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    votes = links.join(salted, ["node", "slice"]).groupBy("neighbour", "target")
    votes = votes.agg(F.count("*"), min_by("standing", "node")).toDF(
        "node", "target", "votes", "voter"
    )
    candidates = (
        labels.join(votes, "node")
        .groupBy("node", "shard", "size", "standing")
        .agg(
            expr("max(struct(votes, xxhash64(node, target), target, voter)) AS best"),
            expr("sum(IF(target = shard, votes, 0)) - max(votes) AS change"),
            expr("sum(IF(target = shard, 0, votes)) AS cut"),
        )
    )
    may_move = f"change < 0 AND standing {'>' if reverse_order else '<'} best.voter AS may_move"
    target = "IF(change < 0, best.target, shard) AS target"
    return candidates.filter("cut > 0").selectExpr(
        "node", "shard", "size", target, "change", "cut", may_move
    )


def compute_transfer_quotas(
    demand: np.ndarray, loads: np.ndarray, bounds: Bounds
) -> np.ndarray:
    """Compute byte quotas from each source shard (row) to each target (column) that keep loads within the bounds.

    Outflow frees capacity, so full shards can still exchange nodes in pairs or cycles. Quotas start at the full
    demand. The inflow of shards above the upper bound and the outflow of shards below the lower bound are then
    scaled down iteratively until no violations remain.
    """
    headroom = bounds[1] - loads
    surplus = np.maximum(loads - bounds[0], 0)
    quotas = demand.astype(float)
    while True:
        inflow = quotas.sum(axis=0)
        outflow = quotas.sum(axis=1)
        excess_in = np.clip(inflow - outflow - headroom, 0, inflow)
        excess_out = np.maximum(outflow - inflow - surplus, 0)
        if max(excess_in.max(), excess_out.max()) < max(
            1, _QUOTA_TOLERANCE * bounds[1]
        ):
            return quotas.round().astype(np.int64)
        quotas *= 1 - np.maximum.outer(
            excess_out / np.maximum(outflow, 1), excess_in / np.maximum(inflow, 1)
        )


def _admit(proposals: DataFrame, demand: np.ndarray, quotas: np.ndarray) -> DataFrame:
    """Accept the proposed moves that fit their shard pair's quota, highest gain first."""
    if (quotas == demand).all():
        return proposals
    shard_pairs = np.nonzero(demand)
    quota_table = pa.table(
        [*shard_pairs, quotas[shard_pairs]], names=["shard", "target", "quota"]
    )
    quota_table = broadcast(proposals.sparkSession.createDataFrame(quota_table))
    candidates = proposals.join(quota_table, ["shard", "target"]).filter(
        "size <= quota"
    )
    candidates = shuffled_offsets(
        candidates, ["shard", "target"], "size", ["node"], first_by=["change"]
    )
    return stage(candidates.filter("offset + size <= quota"))


def _get_shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    load_by_shard = dict(labels.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(n_shards)]


def _fill_shards(
    df: DataFrame, shuffle_by: str, loads: Sequence[int], total_size: int
) -> DataFrame:
    """Distribute rows totalling `total_size` over shards with existing `loads`, equalising the least loaded shards."""
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    end_offsets = list(accumulate(max(target_load - load, 0.0) for load in loads))
    with_offsets = shuffled_offsets(df, [], "size", [shuffle_by])
    return with_offsets.withColumn(
        "shard", _count_below(end_offsets[:-1], expr("offset + size / 2"))
    ).drop("offset")


def _count_below(bounds: Sequence[float], value: Column) -> Column:
    return F.size(
        F.filter(lit(list(bounds)).cast("array<double>"), lambda bound: bound < value)
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new Parquet table per `assign_shards`, partitioned by shard with files sorted by slot."""
    assigned = join_on_document_key(
        docs, assignments.select("key", "shard", "slot"), "inner", once=True
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
