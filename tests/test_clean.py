"""Tests for the object store output of the clean, export and ingest jobs. The malformed pages are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from answermill.operators.pair_labels import name_pairs, number_pairs
from answermill.plans import incremental
from answermill.plans.clean import RunReport, clean, clean_each_tag, clean_landed
from answermill.plans.export import export_pairs
from answermill.plans.ingest import ingest
from answermill.sources.pages import BrokenPagesError
from answermill.sources.snapshot import load_posts
from answermill.sources.store import ObjectStore
from tests.support import (
    answer,
    assert_same_rows,
    page,
    put_files,
    question,
    read_stored_files,
)

TRUNCATED_PAGE = '{"items": [{"question_id": 1, "answer_id": 99, "bo'
RAW_FILES = {
    "input/sql/questions.json": page(
        question(1, "Café &#39;😀&#39;", "<p>a\n</p>"), question(2), question(3), None
    ),
    "input/sql/answers.json": page(
        answer(1, 11),
        answer(1, 12, None),
        answer(2, 21),
        answer(9, 91),
        answer(None, 1),
    ),
    "input/sql/answers-1.json": TRUNCATED_PAGE,
    "input/dbt/questions.json": page(question(1), question(1)),
    "input/dbt/answers.json": page(answer(1, 5)),
}


def test_clean_uses_custom_answer_order(store):
    put_files(store, RAW_FILES)
    clean(store, "u", "sql", "contract", answer_order=[-col("answer_id")])
    assert (
        json.loads(read_stored_files(store)["cleaned/u/sql/qa_pair_1.json"])[
            "answer_id"
        ]
        == 11
    )


def test_strict_mode_reports_malformed_page_and_writes_nothing(store):
    put_files(store, RAW_FILES)
    with pytest.raises(BrokenPagesError, match="input/sql/answers-1.json"):
        clean(store, "u", "all", strict=True)
    assert not read_stored_files(store, "cleaned/")


def test_failed_tag_is_isolated_and_can_be_rerun(store, caplog):
    put_files(store, RAW_FILES)
    put_files(store, {"input/c#/questions.json": page()})
    Path(store.root, "input/c#/answers.json").symlink_to("nowhere")
    report_df = clean_each_tag(store, "u", ["sql", "dbt", "c#"], retry_seconds=0)
    expected = [
        ("sql", "failed", 2, 1, 2, 1, 0),
        ("dbt", "done", 1, 1, 1, 0, 1),
        ("c#", "failed", 2, 1, 1, 1, 0),
    ]
    assert_same_rows(report_df, expected)
    assert list(read_stored_files(store, "cleaned/")) == [
        "cleaned/u/dbt/qa_pair_1.json"
    ]
    assert "input/sql/answers-1.json" in caplog.text

    put_files(store, {"input/sql/answers-1.json": page()})
    assert_same_rows(
        clean_each_tag(store, "u", "sql"), [("sql", "done", 1, 1, 2, 0, 2)]
    )


def test_list_and_write_failures_are_isolated_per_tag(store):
    tags = ["sql", "c#", "dbt"]
    put_files(
        store,
        {
            key.replace("dbt", tag): text
            for key, text in RAW_FILES.items()
            if "dbt" in key
            for tag in tags
        },
    )
    Path(store.root, "input/sql/loop").symlink_to("loop")
    put_files(store, {"cleaned/u/c#": "a file where the folder should be"})
    report_df = clean_each_tag(store, "u", tags, retries=0).select(
        "tag", "status", "documents"
    )
    assert_same_rows(
        report_df, [("sql", "failed", None), ("c#", "failed", None), ("dbt", "done", 1)]
    )
    assert "cleaned/u/dbt/qa_pair_1.json" in read_stored_files(store, "cleaned/")


def test_logs_all_malformed_files_for_each_tag(store, caplog):
    malformed_files = {
        f"input/airflow/answers-{number}.json": "" for number in range(25)
    }
    put_files(store, RAW_FILES | malformed_files)
    clean_each_tag(store, "u", ["airflow", "sql"], retries=0)
    assert all(
        key in caplog.text for key in [*malformed_files, "input/sql/answers-1.json"]
    )


def test_preserves_lone_surrogate_in_output(store):
    text = "cut \ud83d here"
    put_files(store, {"input/sql/questions.json": page(question(1, text))})
    put_files(store, {"input/sql/answers.json": page(answer(1, 2))})
    clean(store, "u", "sql")
    export_pairs(store, store)
    documents = read_stored_files(store, "cleaned/") | read_stored_files(
        store, "output/"
    )
    assert [json.loads(document)["title"] for document in documents.values()] == [
        text
    ] * 2


def test_incremental_state_can_be_shared_across_tags_and_users(store, tmp_path):
    put_files(store, RAW_FILES)
    runs = [("u", "sql"), ("u", "dbt"), ("u", "sql"), ("v", None)]
    write_counts = [
        incremental.clean_changes(store, user, str(tmp_path / "state"), tags).count()
        for user, tags in runs
    ]
    assert write_counts == [2, 1, 0, 3]


@pytest.mark.parametrize(
    ("label", "column"), [(number_pairs, "pair_index"), (name_pairs, "pair_name")]
)
def test_duplicate_pairs_get_unique_labels_across_partitions(spark, label, column):
    posts_df = spark.range(1100).selectExpr(
        *(
            "'sql' AS tag",
            "IF(id < 500, 'questions', 'answers') AS kind",
            "1L AS question_id",
        ),
        *("bigint(NULL) AS answer_id", "'title' AS title", "'body' AS body"),
    )
    partition_labels = (
        label(posts_df)
        .groupBy(spark_partition_id())
        .agg(collect_list(column))
        .toArrow()[1]
        .to_pylist()
    )
    assert (
        sum(map(len, partition_labels))
        == len(set().union(*partition_labels))
        == 500 * 600
    )
    assert max(map(len, partition_labels)) < 0.7 * 500 * 600


def test_ingest_output_is_independent_of_partitioning(
    spark, store, tmp_path, odd_snapshot
):
    post_dfs = load_posts(spark, odd_snapshot)
    other_store = ObjectStore(spark, str(tmp_path / "other"))
    ingest(*post_dfs, store, "u", "sql", page_size=4)
    ingest(
        *(df.repartition(5) for df in post_dfs), other_store, "u", "sql", page_size=4
    )
    assert read_stored_files(other_store) == read_stored_files(store)


def test_retry_rereads_tag_input(store, monkeypatch):
    put_files(store, RAW_FILES)
    monkeypatch.setattr(
        "answermill.plans.clean.sleep",
        lambda _: put_files(store, {"input/sql/answers-1.json": page()}),
    )
    assert_same_rows(
        clean_each_tag(store, "u", "sql"), [("sql", "done", 2, 1, 2, 0, 2)]
    )


def test_incremental_runs_match_full_refresh(store, tmp_path, monkeypatch):
    def run_incremental():
        return incremental.clean_changes(store, "u", str(tmp_path / "state")).select(
            "tag", "question_id", "effect"
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    put_files(store, RAW_FILES)
    assert_same_rows(
        run_incremental(), [("sql", 1, "new"), ("sql", 2, "new"), ("dbt", 1, "new")]
    )
    assert run_incremental().isEmpty()

    # Overwrite one page to remove answer 12, and repair the truncated page.
    put_files(store, {"input/sql/answers.json": page(answer(1, 11), answer(2, 21))})
    put_files(
        store, {"input/sql/answers-1.json": page(answer(3, 31), answer(2, 20, "older"))}
    )
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(incremental, "write_cleaned", raise_interrupt)
        run_incremental()
    assert_same_rows(run_incremental(), [("sql", 1, "changed"), ("sql", 3, "new")])

    incremental_output = read_stored_files(store, "cleaned/")
    clean(store, "u", tags=None)
    assert read_stored_files(store, "cleaned/") == incremental_output


@pytest.mark.parametrize("naming", ["numbered", "unique"])
def test_export_filenames_are_stable_when_items_move_between_pages(store, naming):
    put_files(store, RAW_FILES)
    assert export_pairs(store, store, naming=naming) == RunReport(
        files=5, broken_pages=1
    )
    first_export = read_stored_files(store, "output/")
    assert all(
        text == json.dumps(json.loads(text), indent=4) for text in first_export.values()
    )

    put_files(
        store,
        {
            "input/dbt/questions.json": page(question(1)),
            "input/dbt/questions-7.json": page(None, question(1)),
        },
    )
    export_pairs(store, store, naming=naming)
    assert read_stored_files(store, "output/") == first_export


def test_ingest_respects_page_size_and_preserves_all_columns(
    spark, store, odd_snapshot
):
    questions_df, answers_df = load_posts(spark, odd_snapshot)
    ingest(questions_df, answers_df, store, "u", "sql", page_size=4)
    pages = {key: json.loads(text) for key, text in read_stored_files(store).items()}
    for kind, posts_df in (("questions", questions_df), ("answers", answers_df)):
        continuation_keys = sorted(
            key for key in pages if key.startswith(f"input/u/sql/{kind}-")
        )
        ordered_pages = [
            pages[key] for key in (f"input/u/sql/{kind}.json", *continuation_keys)
        ]
        assert [page["has_more"] for page in ordered_pages] == [True] * len(
            continuation_keys
        ) + [False]
        assert {len(page["items"]) for page in ordered_pages[:-1]} == {4}
        assert all(
            list(item) == posts_df.columns
            for page in ordered_pages
            for item in page["items"]
        )


def test_reingest_removes_stale_items(spark, store):
    def make_post_dfs(count):
        df = spark.range(count).withColumn(
            "fetched_at", lit(datetime(2024, 1, 1, tzinfo=UTC))
        )
        df = df.withColumnRenamed("id", "question_id")
        return df.withColumn("tags", lit(["sql", "dbt"])), df.withColumn(
            "answer_id", col("question_id")
        )

    ingest(*make_post_dfs(5), store, "u", ["sql", "dbt"], page_size=2)
    ingest(*make_post_dfs(1), store, "u", "sql", page_size=2)
    assert clean_landed(store, "u", "sql") == RunReport(files=1, broken_pages=0)
    assert clean_landed(store, "u", "dbt") == RunReport(files=5, broken_pages=0)
