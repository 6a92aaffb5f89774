"""Near-duplicate detection using SimHash and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to any third differ by
at most r. Each fingerprint therefore gets a vector of distances to fixed pivots. Pairs that differ by more than r at
any pivot are pruned, and the few remaining candidates are verified by exact Hamming distance.

Pivot distances cluster too tightly to partition the work across tasks. Instead, fingerprints are partitioned into
overlapping cells of bounded size such that every close pair shares a cell, so no match is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, nvl, struct
from xxhash import xxh64_intdigest

from answermill.llm.components import connected_components
from answermill.llm.corpus import join_on_document_key, document_key, map_bytes
from answermill.operators.grouping import join_skewed
from answermill.workspace import ship_package, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PIVOTS = np.array([xxh64_intdigest(bytes([i])) for i in range(32)], np.uint64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash: the bitwise strict majority of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    is treated as a single shingle. A text without words has fingerprint zero.
    """
    return map_bytes(
        lambda: partial(_fingerprint, shingle_words=shingle_words), pa.int64(), text
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`node`, `neighbour`) with the same connected components as all pairs within `max_distance` bits.

    The input must be unique on `fingerprint`. Each task emits a spanning forest of the pairs it finds, so the edge
    count of a dense cluster is linear rather than quadratic in its size.
    """
    ship_package(fingerprints.sparkSession)
    cells = (
        partition_into_cells(fingerprints, max_distance, cell_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, hashes in _rebatch_by_cell(batches):
            nodes, neighbours = _spanning_forest(
                *find_close_pairs(cell_ids, hashes, max_distance)
            )
            yield pa.record_batch([nodes, neighbours], names=["node", "neighbour"])

    return cells.mapInArrow(find_partition_edges, "node long, neighbour long")


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (`cell`, `fingerprint`) rows, with at most `cell_size` (or 2 ** `max_distance`) rows per cell.

    An oversized cell's varying bits are assigned round-robin to `max_distance` + 1 masks. By the pigeonhole principle,
    a close pair matches under at least one mask and so shares a subcell. Oversized subcells are split again.
    """
    masks = expr(f"""transform(sequence(0, {max_distance}), part -> aggregate(
            filter(filter(sequence(0, 63), b -> getbit(varying, b) = 1), (b, i) -> i % {max_distance + 1} = part),
            0L, (mask, b) -> mask | shiftleft(1L, b)))""")
    initial_masks = ", ".join(
        f"{np.uint64(sum(1 << bit for bit in range(mask_idx, 64, max_distance + 1))).view(np.int64)}L"
        for mask_idx in range(max_distance + 1)
    )
    pending = fingerprints.selectExpr(
        "0L AS cell", "fingerprint", f"array({initial_masks}) AS masks"
    )
    completed = []
    while True:
        subcell_expr = "explode(transform(masks, mask -> xxhash64(cell, mask, fingerprint & mask))) AS cell"
        members = stage(pending.selectExpr(subcell_expr, "fingerprint"))
        cell_stats = members.groupBy("cell").agg(
            expr("count(*) AS count"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = stage(
            cell_stats.filter(
                f"count > {cell_size} AND bit_count(varying) > {max_distance}"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        split_masks = oversized.select("cell", masks.alias("masks"))
        members = join_skewed(
            members, split_masks, ["cell"], ["fingerprint"], "left", sizes=oversized
        )
        completed.append(members.filter("masks IS NULL").drop("masks"))
        pending = members.filter("masks IS NOT NULL")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by cell so that no cell spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        buffer = rows[:, last_cell_start:]
        yield rows[:, :last_cell_start]
    yield buffer


def find_close_pairs(
    cell_ids: np.ndarray, hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs that share a cell and are within Hamming distance `max_distance`.

    Sorting by distance to the first pivot limits each row's candidates to the next few rows. The remaining pivots
    prune those further.
    """
    dists = np.bitwise_count(hashes.view(np.uint64)[:, None] ^ _PIVOTS).astype(np.int8)
    order = np.lexsort((dists[:, 0], cell_ids))
    cell_ids = cell_ids[order]
    hashes = hashes[order]
    dists = dists[order]
    matches = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(hashes))
    for step in range(1, len(hashes)):
        rows = rows[rows + step < len(hashes)]
        rows = rows[
            (cell_ids[rows + step] == cell_ids[rows])
            & (dists[rows + step, 0] - dists[rows, 0] <= max_distance)
        ]
        if not len(rows):
            break
        candidates = rows[
            np.abs(dists[rows + step] - dists[rows]).max(axis=1) <= max_distance
        ]
        pairs = np.stack([hashes[candidates], hashes[candidates + step]])
        matches.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
    return tuple(np.hstack(matches))


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce pairs to one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `key`, `fingerprint`, `component_id`, `component_size` (in rows) and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept; ties are broken by key.
    Texts without words are matched like any other. Fingerprints are deduplicated before the search.
    """
    hashed = stage(
        docs.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key"))
    distinct = stage(
        hashed.groupBy("fingerprint").agg(
            min_key.alias("first"), count("*").alias("count")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, cell_size)
    ).toDF("fingerprint", "component")

    members = distinct.join(components, "fingerprint", "left").withColumn(
        "component", nvl("component", "fingerprint")
    )
    groups = stage(
        members.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("count").alias("count")
        )
    )
    assigned = join_skewed(
        hashed, components, ["fingerprint"], ["key"], "left", sizes=distinct
    )
    assigned = assigned.withColumn("component", nvl("component", "fingerprint"))
    return join_skewed(
        assigned, groups, ["component"], ["key"], sizes=groups
    ).selectExpr(
        "key",
        "fingerprint",
        "first.key.doc_id AS component_id",
        "count AS component_size",
        "key = first.key AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep only the row with the smallest id in each group from `near_duplicate_groups`."""
    duplicate_keys = stage(
        near_duplicate_groups(docs, **options)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return join_on_document_key(docs, duplicate_keys, "left_anti", once=True)
