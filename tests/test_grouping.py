"""Tests comparing the operators for skewed keys and long graph chains with naive reference implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id

from answermill.operators import reachability
from answermill.operators.fetches import filter_by_tags
from answermill.operators.grouping import join_many_to_many, join_skewed, add_row_index
from answermill.operators.prefixes import drop_nested_prefixes, join_on_prefix
from answermill.sources.store import create_prefix_df
from tests.support import assert_same_rows


@pytest.fixture
def many(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id < 2990 THEN id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_builtin_join(spark, many, how, shuffled_as_at_scale):
    small_df = spark.range(60).selectExpr("id AS other", "nullif(id % 40, 39) AS key")
    assert_same_rows(
        join_skewed(many, small_df, ["key"], ["id"], how),
        many.join(small_df, "key", how),
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_skewed_join_distributes_hot_key_across_partitions(
    spark, many, key, shuffled_as_at_scale
):
    many = many.withColumn("key", expr(key))
    joined_df = join_skewed(many, spark.range(50).toDF("key"), ["key"], ["id"], "left")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def make_skewed_dfs(spark, hot_key_counts):
    return [
        spark.range(0, count + 5, 1, 1).selectExpr(
            f"id AS {name}", f"nullif(greatest(id - {count} + 1, 0), 5) AS key"
        )
        for name, count in zip("ab", hot_key_counts)
    ]


@pytest.mark.parametrize("hot_rows", [(3000, 1), (1, 3000), (70, 50), (3000, 0)])
def test_many_to_many_join_matches_builtin_join(spark, hot_rows, shuffled_as_at_scale):
    left_df, right_df = make_skewed_dfs(spark, hot_rows)
    assert_same_rows(
        join_many_to_many(left_df, right_df, ["key"], ["a"], ["b"]),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize("hot_rows", [(3000, 3000), (20_000, 1), (1, 20_000)])
def test_many_to_many_join_distributes_hot_key_with_default_config(spark, hot_rows):
    joined_df = join_many_to_many(
        *make_skewed_dfs(spark, hot_rows), ["key"], ["a"], ["b"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == hot_rows[0] * hot_rows[1] + 4
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_row_index_matches_window_row_number(many, shuffled_as_at_scale):
    df = many.dropna().selectExpr("*", "nullif(id * 7919 % 101, 3) AS value")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        row_number().over(window.orderBy("value", desc("id"))) - 1,
        F.count("*").over(window),
    )
    assert_same_rows(add_row_index(df, ["key"], ["value", desc("id")]), expected_df)


def test_row_index_is_contiguous_without_ordering(many):
    duplicates_df = many.selectExpr("1 AS key").repartition(5)
    assert_same_rows(
        add_row_index(duplicates_df, ["key"]),
        [(1, index, 3000) for index in range(3000)],
    )


def reached(spark, edges):
    return reachability.find_reachable_nodes(
        spark.createDataFrame(edges, "graph int, via int, node int"), "graph"
    )


def test_reachability_matches_naive_search_on_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        (graph, rng.choice([None, *range(12)]), rng.randrange(12))
        for graph in range(300)
        for _ in range(graph % 30)
    ]
    reachable, size = set(), -1
    while size < (size := len(reachable)):
        reachable |= {
            (graph, dst)
            for graph, src, dst in edges
            if src is None or (graph, src) in reachable
        }
    assert_same_rows(reached(spark, edges), reachable)


def test_long_chains_and_cycles_converge_in_few_iterations(spark, monkeypatch):
    stage_calls = []
    original_stage = reachability.stage
    monkeypatch.setattr(
        reachability,
        "stage",
        lambda edges_df: stage_calls.append(1) or original_stage(edges_df),
    )
    chain = [(0, None, 0), *((0, n, n + 1) for n in range(500)), (0, 400, 100)]
    unreachable_cycle = [(1, n, (n + 1) % 99) for n in range(99)]
    assert_same_rows(
        reached(spark, chain + unreachable_cycle), [(0, n) for n in range(501)]
    )
    assert len(stage_calls) < 15


@pytest.mark.parametrize("broadcast_bytes", [0, 100])
def test_prefix_join_matches_with_and_without_broadcast(
    spark, broadcast_bytes, shuffled_as_at_scale
):
    keys = ["a", "a/b", "a/bc/é😀x", "b/%", ""]
    prefixes = ["a", "a/b", "a/bc/é😀", "a/_", "b/%/"]
    objects_df = create_prefix_df(spark, keys).toDF("object_key")
    matched_df = join_on_prefix(
        objects_df, create_prefix_df(spark, prefixes), broadcast_bytes
    )
    assert_same_rows(
        matched_df,
        [
            (prefix, key)
            for prefix in prefixes
            for key in keys
            if key.startswith(prefix)
        ],
    )


def test_drops_nested_prefixes(spark):
    assert_same_rows(
        drop_nested_prefixes(
            create_prefix_df(spark, ["a/b", "a/b/c/", "a/bc", "a/c", "b"])
        ),
        [("a/b",), ("a/c",), ("b",)],
    )


def test_filters_questions_matching_all_tags(spark):
    questions_df = spark.createDataFrame(
        [(1, ["a", "b"]), (2, ["a", "a", None]), (3, None)],
        "id int, tags array<string>",
    )
    assert_same_rows(
        filter_by_tags(questions_df, ["b", "a", "b"], match_all=True).select("id"),
        [(1,)],
    )
    assert filter_by_tags(questions_df, [], match_all=True).isEmpty()
