"""Tests for jobs on an inventory-backed store. The documents and the prompt are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from answermill.chat.model import NO_BACKOFF
from answermill.operators.rewriting import RewriteOptions
from answermill.plans.clean import clean
from answermill.plans.rewrite import preview, rewrite_pending
from answermill.queries.rewriting import preview_rewrites, rewrite_pending_documents
from answermill.sources.inventory import InventoriedStore
from answermill.sources.store import ObjectStore
from answermill.sources.tables import Table
from tests.support import answer, page, put_files, question

OPTIONS = RewriteOptions("Shout.", retry=NO_BACKOFF)
RAW_FILES = {
    "input/sql/questions.json": page(question(1), question(2)),
    "input/sql/answers.json": page(answer(1, 11), answer(2, 21)),
    "input/sql/answers-1.json": "",
}


def test_large_folder_listing_is_split_across_partitions(store, tmp_path):
    put_files(store, {f"cleaned/u/sql/{number}.json": "" for number in range(20_000)})
    keys_df = InventoriedStore(store, str(tmp_path / "inventory")).list(
        "cleaned/u/sql/"
    )
    partition_sizes = [
        row["count"] for row in keys_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("query", [rewrite_pending_documents, preview_rewrites])
def test_snapshot_queries_do_not_list_object_store(
    spark, odd_snapshot, monkeypatch, query
):
    monkeypatch.setattr(
        ObjectStore, "list", lambda *_, **__: pytest.fail("the store was listed")
    )
    assert not query(spark, odd_snapshot).isEmpty()
