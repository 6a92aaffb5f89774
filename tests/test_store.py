import os
import time

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from answermill.functions.keys import document_key, rewrite_key, tag_of, user_of
from answermill.sources.store import NOT_FOUND_ERRORS, ObjectStore
from tests.support import assert_same_rows, put_files, read_stored_files

FILES = {
    "a/.net/x.json": "{}",
    "a/c#/_SUCCESS": "",
    "a/c++/b c%20é.json.gz": "é\r\n\0",
    "ab/x.json": "1",
    "top": "t",
}


def files(spark, contents):
    return spark.createDataFrame(list(contents), "object_key string, content string")


def test_write_read_round_trip_preserves_content(spark, store):
    assert store.write(files(spark, FILES.items())) == len(FILES)
    assert read_stored_files(store) == FILES
    assert_same_rows(store.read(), FILES.items())
    assert_same_rows(ObjectStore(spark, f"file://{store.root}/").read(), FILES.items())


@pytest.mark.parametrize(
    "prefix", ["a", "a/", "a/c", "ab/x.json", "A", "a*", "none/", "top/", "../", "a//"]
)
def test_list_matches_prefix_literally(store, prefix):
    put_files(store, FILES)
    assert_same_rows(
        store.list(prefix), [(key,) for key in FILES if key.startswith(prefix)]
    )


def test_write_rejects_duplicate_keys(spark, store):
    with pytest.raises(PythonException, match="a key of its own"):
        store.write(files(spark, [("a.json", "1"), ("b.json", "2"), ("a.json", "3")]))


def test_fetch_raises_storage_errors_unless_listed_in_null_if(spark, store):
    keys_df = spark.createDataFrame([("gone.json",)], "object_key string")
    with pytest.raises(PythonException, match="FileNotFoundError"):
        store.fetch(keys_df).collect()
    assert_same_rows(
        store.fetch(keys_df, null_if=NOT_FOUND_ERRORS), [("gone.json", None)]
    )


def test_key_expressions(spark):
    keys_df = files(
        spark,
        [
            ("cleaned/u/t/old.json/a.json", ""),
            ("cleaned/u/a.json", ""),
            ("cleaned//t/", ""),
            ("a", ""),
        ],
    )
    assert_same_rows(
        keys_df.select(user_of(), tag_of(), rewrite_key(marker="_x.json")),
        [
            ("u", "t", "cleaned/u/t/old_x.json/a_x.json"),
            ("u", None, "cleaned/u/a_x.json"),
            ("", "t", "cleaned//t/"),
            (None, None, "a"),
        ],
    )
    null_id_key = (
        spark.range(1).select(document_key("u", lit("t"), lit(None))).first()[0]
    )
    assert null_id_key == "cleaned/u/t/qa_pair_unknown.json"
    with pytest.raises(ValueError):
        document_key("..")
