"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answermill.llm.corpus import SCHEMAS

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "key",
    "document",
    "count",
    "_salt",
    "_slices",
    "locator",
    "digest",
    "size",
    "_metadata",
    "a.b c",
]

_SYLLABLES = [
    "an",
    "be",
    "ción",
    "do",
    "él",
    "fu",
    "ga",
    "hi",
    "jo",
    "ka",
    "lü",
    "me",
    "no",
    "pa",
    "qui",
    "ro",
]


def prose(seed: int, words: int = 60, per_line: int = 12) -> str:
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line]).capitalize() + "."
        for start in range(0, words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two words",
    "ÀB cd EF gh\x1cij\x00kl 😀 中文 é",
    "it's 12345 o'clock,  isn't it?\r\n\r\n# Heading\n",
    "x" * 100_000,
    prose(99, 40_000),
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `corpus_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
            row_group_size=16,
        )
    return str(corpus_dir)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        [(doc_id, text, f"site{doc_id % 4}") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("own").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_survive(result: DataFrame) -> None:
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert {value for name in CLASHING_NAMES for value in table[name].to_pylist()} == {
        "own"
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
