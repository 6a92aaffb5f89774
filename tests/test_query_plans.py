"""Tests for physical plan properties that results on small inputs would not reveal."""

import re

import pytest

from answermill.layout import ALL_TAGS
from answermill.queries import listings, raw_zone, rewriting, steps
from answermill.sources.snapshot import load_files


@pytest.fixture
def plan_of(spark, sample_snapshot, shuffled_as_at_scale, capsys):
    def explain(query):
        query(spark, sample_snapshot).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_uses_one_scan_one_shuffle_and_python_udf_only_for_rejected_pages(
    plan_of,
):
    plan = plan_of(steps.newest_pairs)
    nodes = extract_plan_nodes(plan)
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1)
    assert [node for node in nodes if re.search("Join|Python|Arrow|Window", node)] == [
        "ArrowEvalPython"
    ]
    assert re.search(
        r"ArrowEvalPython\n.*\nArguments: \[\w+\(CASE WHEN .*isnull\(items#", plan
    )


def test_each_union_branch_pushes_down_its_tag_filter(plan_of):
    pushed_tags = re.findall(
        r"PushedFilters: .*StringStartsWith\(object_key,input/(.*?)/\)",
        plan_of(steps.combined_tags),
    )
    assert pushed_tags == list(ALL_TAGS)


@pytest.mark.parametrize(
    ("query", "sorts"), [(steps.pair_numbers, 1), (steps.pair_names, 0)]
)
def test_pair_labeling_does_not_range_partition_post_text(
    spark, sample_snapshot, monkeypatch, query, sorts
):
    df_class = type(spark.range(0))
    partitioned_dfs = []
    original_repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, *args: partitioned_dfs.append(df) or original_repartition(df, *args),
    )
    query(spark, sample_snapshot)
    assert [
        [name for name, dtype in df.dtypes if "string" in dtype]
        for df in partitioned_dfs
    ] == [["tag"]] * sorts


def test_pages_are_parsed_in_one_operator(plan_of):
    operators = plan_of(raw_zone.recorded_posts).split("\n\n")
    assert sum("from_json" in operator for operator in operators) == 1


def test_key_only_reports_prune_unused_columns(plan_of):
    assert "content" not in plan_of(rewriting.rewrite_progress_counts)
    assert "size_bytes" not in plan_of(listings.pending_rewrite_keys)


def test_listings_and_fetched_files_are_not_broadcast(spark, store, capsys):
    large_df = spark.range(10**12).selectExpr("string(id) AS object_key")
    for store_df in (store.list("cleaned/"), store.fetch(large_df.limit(10))):
        large_df.join(store_df, "object_key", "left").explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_tag_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(
        lambda spark, snapshot: load_files(spark, snapshot, "raw_files", ["input/sql/"])
    )
    assert "StringStartsWith(object_key,input/sql/)" in plan
