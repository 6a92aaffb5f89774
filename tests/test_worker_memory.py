"""Check that jobs hold only a few megabytes of file data in a Python worker at a time. All posts are synthetic."""

import json
import time
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from answermill.functions import strict_json
from answermill.plans.chains import build_checked_corpus
from answermill.plans.clean import clean
from answermill.plans.export import export_pairs
from answermill.sources.pages import parse_pages
from answermill.sources.store import _put
from answermill.streaming.feeds import catch_up
from tests.support import answer, assert_same_rows

LONG_ANSWERS = 400
LARGE_PAGE_BYTES = 16 * 2**20


def measure_peak_bytes(func):
    """Return the peak memory, in bytes, allocated for Python objects while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_fallback_parser_keeps_only_schema_fields_for_large_page(spark, monkeypatch):
    extra_fields = {
        "comments": [{"score": n, "owner": {"reputation": n}} for n in range(10)]
    }
    payload = json.dumps(
        {
            "items": [
                answer(n, n, "cut \ud83d" + "a" * 400) | extra_fields
                for n in range(2000)
            ]
        }
    ).encode()
    calls = []
    original_in_python = strict_json.in_python
    monkeypatch.setattr(
        strict_json,
        "in_python",
        lambda *args: calls.append(args) or original_in_python(*args),
    )
    files_df = spark.createDataFrame(
        [("input/sql/answers.json", payload.decode())],
        "object_key string, content string",
    )
    assert_same_rows(
        parse_pages(files_df).select("verdict", "items.answer_id"),
        [("sound", list(range(2000)))],
    )
    [(fallback_parser, _, *columns)] = calls
    assert measure_peak_bytes(
        partial(fallback_parser, *(payload, "answers")[: len(columns)])
    ) < 2.5 * len(payload)
