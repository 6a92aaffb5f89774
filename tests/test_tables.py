import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from answermill.sources.tables import KeyedTable, Table, overwrite_partitions
from answermill.workspace import scratch, scratch_scope, stage
from tests.support import assert_same_rows

SCHEMA = "id int, version int, text string"


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_upsert_keeps_latest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], ["version"], merge_after=2)
    assert table.read().isEmpty()
    for batch in (
        [(1, 2, None), (1, 1, "old"), (2, 1, "b")],
        [(1, 1, "old")],
        [(2, 3, "c")],
        [(2, 3, "c"), (3, 1, "d")],
    ):
        table.upsert(make_df(spark, *batch))
    assert_same_rows(table.read(), [(1, 2, None), (2, 3, "c"), (3, 1, "d")])
    assert_same_rows(table.read(make_df(spark, (2, 0, "")).select("id")), [(2, 3, "c")])
    assert Table(spark, str(tmp_path), SCHEMA).read().count() == 3


def test_append_compacts_directories_without_always_rewriting_old_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, merge_after=3)
    dirs_per_batch = []
    for batch_id in range(10):
        table.append(make_df(spark, (batch_id, 1, "a")).coalesce(1), batch_id=batch_id)
        dirs_per_batch.append({Path(file).parent for file in table.read().inputFiles()})
    assert [len(dirs) for dirs in dirs_per_batch] == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert dirs_per_batch[2] < dirs_per_batch[7]
    assert_same_rows(table.read().select("id"), zip(range(10)))


def test_append_is_atomic_and_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, (1, 1, "a")), batch_id=0)
    failing_df = make_df(spark, (2, 1, "b"), (3, 1, "c")).withColumn(
        "text", expr("IF(id = 3, raise_error('stop'), text)")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, batch_id=1)
    for _ in range(2):
        table.append(make_df(spark, (2, 1, "b")), batch_id=1)
    assert_same_rows(
        Table(spark, str(tmp_path), SCHEMA).read(), [(1, 1, "a"), (2, 1, "b")]
    )


def test_overwrite_partitions_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_partitions(make_df(spark, (1, 1, "c#"), (2, 1, ".net")), path, "text")
    for _ in range(2):
        overwrite_partitions(make_df(spark, (3, 2, "c#")), path, "text")
    assert_same_rows(
        spark.read.schema(SCHEMA).parquet(path), [(3, 2, "c#"), (2, 1, ".net")]
    )


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    deadline = time.monotonic() + 30
    while scoped_file.exists():
        assert time.monotonic() < deadline
        time.sleep(0.01)
    assert outer_df.count() == 3
    assert scratch(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir", ""))
