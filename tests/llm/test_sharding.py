import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from answermill.llm import queries, sharding
from answermill.llm.sharding import assign_shards, compute_transfer_quotas, write_shards
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    numbered,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows


def assert_balanced_and_contiguous(rows, num_shards):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert set(loads) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(loads.values()) <= 1.005 * loads.total() / num_shards + 2 * max(
        row.size for row in rows
    )


def test_query_assigns_every_document_to_a_shard(spark, corpus):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(corpus, "documents")
    }
    rows = queries.balanced_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_and_contiguous(rows, 8)


def test_colocates_duplicates_but_splits_oversized_groups(spark, shuffled_as_at_scale):
    texts = (
        ["hot text"] * 1000
        + [f"pair {n // 2}" for n in range(400)]
        + [f"ten {n // 10}" for n in range(200)]
    )
    texts += [f"lone {n}" for n in range(1400)]
    rows = assign_shards(numbered(spark, texts), 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    shard_counts = Counter(
        text for text, _ in {(texts[row.key.doc_id], row.shard) for row in rows}
    )
    assert shard_counts.pop("hot text") >= 3
    assert sum(count > 1 for count in shard_counts.values()) <= 4


def test_detects_communities_when_every_document_is_linked(spark):
    rng = Random(0)
    pairs = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(5)
    ]
    edges = make_df(spark, [*pairs, (None, 1), (1, 9999)], "node long, neighbour long")
    rows = assign_shards(
        numbered(spark, (f"{n:04}" for n in range(800))), 4, edges
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    shard_by_doc_id = {row.key.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in pairs) < 0.15 * len(
        pairs
    )


def test_colocates_pairs_when_all_shards_are_at_capacity(spark):
    rows = assign_shards(
        numbered(spark, (f"{n // 2:04}" for n in range(6000))), 8
    ).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert len({(row.key.doc_id // 2, row.shard) for row in rows}) < 1.02 * 3000


def test_iterates_while_edge_cut_decreases(spark, monkeypatch):
    # Simulate quotas that allow only one move per iteration.
    monkeypatch.setattr(
        sharding,
        "_admit",
        lambda proposed_moves, *_: proposed_moves.orderBy("node").limit(1),
    )
    rows = assign_shards(
        numbered(spark, (f"{n // 2:04}" for n in range(28))), 28
    ).collect()
    assert len({(row.key.doc_id // 2, row.shard) for row in rows}) == 14


def test_terminates_when_moves_oscillate(spark, monkeypatch):
    propose_moves = sharding._wishes
    monkeypatch.setattr(
        sharding,
        "_wishes",
        lambda *args: propose_moves(*args).withColumn("may_move", lit(True)),
    )
    assert_balanced_and_contiguous(
        assign_shards(numbered(spark, ["same"] * 2), 2).collect(), 2
    )


@pytest.mark.parametrize(
    ("demand", "loads", "quotas"),
    [
        (
            [[0, 50, 0], [20, 0, 0], [0, 10, 0]],
            [100, 90, 100],
            [[0, 25, 0], [20, 0, 0], [0, 5, 0]],
        ),
        (
            [[0, 30, 0], [0, 0, 20], [40, 0, 0]],
            [100, 100, 100],
            [[0, 20, 0], [0, 0, 20], [20, 0, 0]],
        ),
        (
            [[0, 30, 10], [0, 0, 0], [0, 0, 0]],
            [70, 60, 60],
            [[0, 15, 5], [0, 0, 0], [0, 0, 0]],
        ),
    ],
    ids=["shared room", "ring", "floor"],
)
def test_quotas_keep_loads_within_bounds(demand, loads, quotas):
    assert (
        compute_transfer_quotas(np.array(demand), np.array(loads), (50, 100)).tolist()
        == quotas
    )


def test_every_row_is_written_once(spark, tmp_path):
    rows = [
        *[(1, "a", "x")] * 3,
        (2, "a", None),
        (None, "a", "y"),
        (None, None, "z"),
        (3, "b", "x"),
        (3, "c", "x"),
    ]
    docs = with_clashing_columns(make_df(spark, rows))
    write_shards(docs, assign_shards(docs, 2), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("doc_id", "text", "source"), rows)
    assert written.select("shard", "slot").distinct().count() == len(rows)
    assert_clashing_columns_survive(written)
