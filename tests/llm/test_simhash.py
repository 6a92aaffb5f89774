import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import collect_set
from xxhash import xxh64_intdigest

from answermill.llm import components, queries, simhash
from answermill.workspace import session_settings
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_pairs(values, max_distance=3):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_connected_components(pairs):
    component_by_node = {}
    for a, b in pairs:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_clustered_fingerprints():
    rng, values = Random(1), set()
    for size in (500, 30, 30, 2, 2, *[1] * 100):
        centre, mutable_bits = rng.getrandbits(64), rng.sample(range(64), 24)
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(2, 7)))
            for _ in range(size)
        }
    return [value - 2**63 for value in values]


def test_near_duplicate_groups_match_all_pairs_comparison(spark, corpus):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(corpus, "documents")
    }
    groups = reference_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{value:016x}", min(groups.get(doc_id, [doc_id])))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, corpus).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_pivot_pruning_retains_all_pairs_within_max_distance(max_distance):
    values = make_clustered_fingerprints()
    left, right = simhash.find_close_pairs(
        np.zeros(len(values)), np.array(values), max_distance
    )
    assert {
        tuple(sorted(pair)) for pair in zip(left.tolist(), right.tolist())
    } == reference_pairs(values, max_distance)


def test_splits_oversized_cells_without_losing_edges(spark, shuffled_as_at_scale):
    values = make_clustered_fingerprints()
    fingerprints = make_df(spark, zip(values), "fingerprint long")
    cells = (
        simhash.partition_into_cells(fingerprints, 3, 40)
        .groupBy("cell")
        .agg(collect_set("fingerprint"))
        .collect()
    )
    assert max(len(members) for _, members in cells) <= 40
    assert set().union(
        *(reference_pairs(members) for _, members in cells)
    ) == reference_pairs(values)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        edges = simhash.find_near_duplicate_edges(fingerprints).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        reference_pairs(values)
    )


def test_contracts_chains_stars_and_cycles_in_few_iterations(spark, monkeypatch):
    staged_dfs = []
    original_stage = components.stage
    monkeypatch.setattr(
        components, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    pairs = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1600)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges = make_df(
        spark, [*pairs, (5000, 5000), (None, 1), (1, 0)], "node long, neighbour long"
    )
    actual = (
        components.connected_components(edges)
        .groupBy("component")
        .agg(collect_set("node"))
        .collect()
    )
    assert {frozenset(nodes) for _, nodes in actual} == set(
        reference_connected_components(pairs).values()
    )
    assert len(staged_dfs) < 32


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = prose(1, 3000)
    rows = [
        (None, text, "a"),
        (5, f"{text} more", "a"),
        (9, text, "b"),
        *[(7, prose(2), None)] * 2,
    ]
    rows += [(8, None, "a"), (3, " ", "a")]
    deduplicated = simhash.drop_near_duplicates(
        with_clashing_columns(make_df(spark, rows))
    )
    assert_same_rows(deduplicated.select("doc_id"), [(5,), (7,), (3,)])
    assert_clashing_columns_survive(deduplicated)
