"""Helpers for building test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from answermill.sources.store import ObjectStore

# Disable AQE partition coalescing and automatic broadcast joins so small inputs shuffle like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def page(*items: object, **extra_fields: object) -> str:
    return json.dumps({"items": items, **extra_fields}, indent=2)


def question(
    question_id: int | None, title: str | None = "title", body: str | None = "question"
) -> dict:
    return {
        "question_id": question_id,
        "title": title,
        "body": body,
        "link": f"https://qa.example/{question_id}",
    }


def answer(
    question_id: int | None, answer_id: int | None, body: str | None = "answer"
) -> dict:
    return {"question_id": question_id, "answer_id": answer_id, "body": body}


def put_files(store: ObjectStore, files: Mapping[str, str | bytes]) -> None:
    for key, content in files.items():
        path = Path(store.root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_stored_files(store: ObjectStore, prefix: str = "") -> dict[str, str]:
    """Read the files under a prefix directly from disk, bypassing the library under test."""
    paths = {
        path.relative_to(store.root).as_posix(): path
        for path in Path(store.root).rglob("*")
        if path.is_file()
    }
    return {
        key: path.read_bytes().decode()
        for key, path in paths.items()
        if key.startswith(prefix)
    }


def read_table_rows(snapshot_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()


def run_sql(snapshot_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def to_multiset(rows: DataFrame | pa.Table | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Iterable]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"


def assert_matches_sql(actual: pa.Table, snapshot_dir: str, query: str) -> None:
    expected = run_sql(snapshot_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
