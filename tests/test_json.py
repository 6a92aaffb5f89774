"""Tests for strict JSON parsing and output formatting. The malformed inputs and model replies are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from answermill.functions import json_text
from answermill.functions.replies import extract_payload, classify_payload, strip_fences
from answermill.functions.strict_json import (
    is_valid_json,
    member_names,
    parse_object,
    reformat_json,
    parse_typed_members,
)
from tests.odd_snapshot import MALFORMED_PAGES, EDGE_CASE_DOCUMENTS, EDGE_CASE_REPLIES

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
)

JSON_FRAGMENTS = [
    *'{}[],:"\\ \n',
    '"a"',
    "1",
    "0",
    "-",
    ".",
    "e",
    "null",
    "'",
    "\x0b",
    "```",
    "json",
]


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def classify_json_in_python(text):
    try:
        return "usable" if json_text.decode(text) else "empty"
    except ValueError:
        return "invalid"


@settings(deadline=None, suppress_health_check=list(HealthCheck), database=None)
@given(json_values, st.sampled_from([None, 2, 4]))
def test_formatting_matches_standard_library(value, indent):
    decoded = json_text.decode(json.dumps(value, ensure_ascii=False))
    assert (
        json_text.encode(decoded, indent)
        == json_text.encode(value, indent)
        == json.dumps(value, indent=indent)
    )


@pytest.mark.parametrize(
    "number",
    ["1e999", "1e-999", "0.1234567890123456789012", "9" * 5000],
    ids=lambda text: text[:9],
)
def test_preserves_numbers_beyond_float_range_or_precision(number):
    assert json_text.encode(json_text.decode(number)) == number
    assert json_text.decode(number)


@pytest.mark.parametrize("keep_inner_fences", [False, True])
def test_spark_and_python_agree_on_all_short_replies(spark, keep_inner_fences):
    fragments = ["", *JSON_FRAGMENTS]
    replies = {a + b + c for a in fragments for b in fragments for c in fragments}
    replies |= {
        template % reply for template in ("[%s]", '{"a":%s}') for reply in replies
    }
    replies |= {
        *MALFORMED_PAGES,
        *EDGE_CASE_DOCUMENTS,
        *EDGE_CASE_REPLIES,
        "1e-999",
        "9" * 5000,
        '1]}{"elements":[1',
    } - {None}
    payloads_df = make_text_df(spark, replies).withColumn(
        "payload", strip_fences(col("text"), keep_inner_fences)
    )
    for text, payload, verdict in payloads_df.withColumn(
        "verdict", classify_payload(col("payload"))
    ).collect():
        assert payload == extract_payload(text, keep_inner_fences), text
        assert verdict == classify_json_in_python(payload), text


def test_member_names_are_top_level_and_distinct(spark):
    expected = {
        '{"a": null, "b": {"c": 1}, "a": 2}': ["a", "b"],
        " {} ": [],
        "[]": None,
        '{"a": 1} x': None,
        None: None,
    }
    assert (
        dict(
            make_text_df(spark, expected)
            .select("text", member_names(col("text")))
            .collect()
        )
        == expected
    )


def test_parse_object_requires_valid_json_matching_schema(spark):
    expected = {
        '{"n": 1, "n": 2}': 2,
        '{"n": 3, "_seal": [1]}': 3,
        '{"n": "4"}': None,
        '{"n": 5},{}': None,
    }
    parsed_df = make_text_df(spark, expected).select(
        "text", parse_object(col("text"), "n bigint")["n"]
    )
    assert dict(parsed_df.collect()) == expected


def test_rejects_invalid_utf8(spark):
    text = lit(b'"\xff"').cast("string")
    assert tuple(
        spark.range(1).select(is_valid_json(text), reformat_json(text)).first()
    ) == (False, None)


@settings(deadline=None, max_examples=2000, database=None)
@given(
    json_values.map(json.dumps)
    | st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=8).map("".join)
)
def test_iterative_decoder_matches_default_decoder(text):
    def try_round_trip(decode):
        try:
            return json_text.encode(decode(text))
        except ValueError:
            return None

    assert try_round_trip(json_text._decode_without_recursion) == try_round_trip(
        json_text.decode
    )


def test_deeply_nested_values_are_decoded_encoded_and_compared():
    text = '{"a": [' * 50_000 + "1" + "]}" * 50_000
    assert json_text.encode(json_text.decode(text)) == text
    assert not json_text.is_formatted(text, 4)
    assert json_text.deep_equal(
        json_text.decode(text), json_text.decode(text.replace("1", "1.0"))
    )
    assert not json_text.deep_equal(
        json_text.decode(text), json_text.decode(text.replace("1", "true"))
    )


def test_parses_members_of_objects_exceeding_spark_parser_limits(spark):
    extra_fields = {
        "deep": "[" * 1100 + "]" * 1100,
        "long": "9" * 1200,
        "n" * 60_000: "1",
        "title": '{"a": 1, "a": 2}',
    }
    objects = {
        f'{{"{name}": {value}, "title": "t", "id": 7}}': name
        for name, value in extra_fields.items()
    }
    text = col("text")
    members = parse_typed_members(
        text, {"title": "string", "id": "bigint", "long": "bigint"}
    )
    for row in (
        make_text_df(spark, objects)
        .select(text, is_valid_json(text), member_names(text), members)
        .collect()
    ):
        assert (row[1], set(row[2]), tuple(row[3])) == (
            True,
            {objects[row.text], "title", "id"},
            ("t", 7, None),
        )
