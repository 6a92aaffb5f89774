from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from answermill.llm import locators
from answermill.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from answermill.workspace import stage
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FIRST_LOAD = [(5, "a b"), (6, "ab"), (7, "cd"), (8, None)]
SECOND_LOAD = [
    (1, "a\tb"),
    (2, " c\r\nd"),
    (3, "ef"),
    (4, "e\xa0f"),
    (9, ""),
    (10, "e f"),
]
DUPLICATE_GROUPS = {1: [1, 5, 6], 2: [2, 7], 10: [3, 10], 4: [4], 8: [8, 9]}
EXPECTED_VERDICTS = [
    (doc_id, keep_id, len(group))
    for keep_id, group in DUPLICATE_GROUPS.items()
    for doc_id in group
]


def always_colliding(text):
    return lit(b"same")


@pytest.fixture
def job(spark, tmp_path):
    return StreamingDeduplicator(
        spark, str(tmp_path / "table é[1]%20"), str(tmp_path / "state")
    )


def ingest_batch(job, rows):
    make_df(job.spark, rows).write.mode("append").parquet(job.table)
    return job.catch_up().verdicts().select("doc_id", "keep_id", "group_size")


@pytest.mark.parametrize("digest", [sha256, always_colliding])
def test_detects_duplicates_across_restarts_despite_hash_collisions(job, digest):
    job.digest = digest
    assert_same_rows(
        ingest_batch(job, FIRST_LOAD), [(5, 5, 2), (6, 5, 2), (7, 7, 1), (8, 8, 1)]
    )
    assert_same_rows(ingest_batch(job, SECOND_LOAD), EXPECTED_VERDICTS)


def test_results_are_independent_of_micro_batch_boundaries(spark, job):
    for rows in (SECOND_LOAD[:3], FIRST_LOAD, SECOND_LOAD[3:]):
        make_df(spark, rows).coalesce(1).write.mode("append").partitionBy(
            "source"
        ).parquet(job.table)
    per_file_job = StreamingDeduplicator(
        spark, job.table, job.state, bytes_per_batch=1
    ).catch_up()
    assert_same_rows(
        per_file_job.verdicts().select("doc_id", "keep_id", "group_size"),
        EXPECTED_VERDICTS,
    )
    assert Path(job.state, "checkpoint/commits/2").exists()


def test_batch_retry_is_idempotent_and_state_retains_first_seen_ids(job, monkeypatch):
    original_record = job._record

    def fail_after_write(batch_df, batch_id):
        original_record(batch_df, batch_id)
        raise OSError("lost")

    ingest_batch(job, FIRST_LOAD)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "_record", fail_after_write)
        ingest_batch(job, SECOND_LOAD)
    assert_same_rows(ingest_batch(job, []), EXPECTED_VERDICTS)
    state = (
        job.spark.read.format("statestore")
        .load(f"{job.state}/checkpoint")
        .select("value.*")
    )
    assert sorted(entry[0].doc_id for entry in state.collect()) == [3, 4, 5, 7, 8]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (None, "a b", "x"),
        (4, "a\nb", None),
        *[(2, "c", "y")] * 3,
        (None, "d", "z"),
    ]
    deduplicated = drop_exact_duplicates(with_clashing_columns(make_df(spark, rows)))
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"), [rows[1], rows[2], rows[-1]]
    )
    assert_clashing_columns_survive(deduplicated)


@pytest.mark.parametrize("masks_per_pass", [1, 10])
def test_fetches_rows_by_locator_in_bounded_passes(spark, monkeypatch, masks_per_pass):
    monkeypatch.setattr(locators, "MASKS_PER_PASS", masks_per_pass)
    table = stage(spark.range(0, 1500, 1, 5))
    requested = table.filter("id % 7 = 0 AND id < 1000").select(
        "id", locators.locator(), expr("id % 2 = 0 AS even")
    )
    assert_same_rows(
        locators.fetch_rows(requested.drop("id"), table.schema).drop("locator"),
        requested.drop("locator"),
    )
