"""Tests for parsing and validating raw pages. The malformed pages are synthetic."""

from answermill.sources.pages import explode_items, parse_pages
from tests.support import assert_same_rows


def parse_page_texts(spark, texts):
    rows = [(f"input/sql/questions-{n}.json", text) for n, text in enumerate(texts)]
    return parse_pages(spark.createDataFrame(rows, "object_key string, content string"))


def test_duplicate_json_keys_use_last_value(spark):
    expected = {
        '{"items": [{"title": 1, "title": "a"}]}': ("sound", ["a"]),
        '{"items": [{"title": "a", "title": null}]}': ("sound", [None]),
        '{"items": [{"title": "a", "title": 1}]}': ("bad_item", None),
        '{"items": [{"title": "a", "owner": {"n": 1, "n": 2}}]}': ("sound", ["a"]),
        '{"items": [{"title": "a", "answer_id": {"n": 1, "n": 2}}]}': ("sound", ["a"]),
        '{"items": [{"title": {"n": 1, "n": 2}}]}': ("bad_item", None),
        '{"items": [], "has_more": {"n": 1, "n": 2}}': ("sound", []),
        '{"items": [{"title": "a"}], "items": [{"title": "b"}]}': ("sound", ["b"]),
        '{"items": 5, "items": [{"title": "b"}]}': ("sound", ["b"]),
        '{"items": [1, 2], "items": [{"title": "b"}]}': ("sound", ["b"]),
        '{"items": [], "items": [1]}': ("bad_item", None),
        '{"items": [], "items": 5}': ("no_items", None),
        '{"items": [], "items": null}': ("no_items", None),
        '{"items": [], "items": "[{\\"question_id\\": 1}]"}': ("no_items", None),
        '{"items": [{"title": {"a": 1, "a": 2}, "title": "t"}, null]}': (
            "sound",
            ["t", None],
        ),
    }
    pages_df = parse_page_texts(spark, expected).select(
        "content", "verdict", "items.title"
    )
    assert_same_rows(pages_df, [(text, *outcome) for text, outcome in expected.items()])


def test_very_long_string_is_not_truncated(spark):
    content_expr = 'concat(\'{"items": [{"body": "\', repeat(string(id), 21000000), \'"}]}\') AS content'
    files_df = spark.range(1).selectExpr(
        "concat('input/sql/answers-', id, '.json') AS object_key", content_expr
    )
    assert (
        explode_items(parse_pages(files_df)).selectExpr("length(body)").first()[0]
        == 21_000_000
    )


def test_unused_fields_allow_deep_nesting_and_long_names(spark):
    extra_fields = [
        '"x": ' + "[" * 1100 + "]" * 1100,
        '"x": ' + "[" * 99_000 + "]" * 99_000,
        f'"{"n" * 60_000}": 1',
    ]
    pages_df = parse_page_texts(
        spark,
        [
            f'{{"items": [{{"question_id": 1, {field}}}], "has_more": true}}'
            for field in extra_fields
        ],
    )
    assert_same_rows(
        pages_df.select("verdict", "has_more", "items.question_id"),
        [("sound", True, [1])] * 3,
    )


def test_lone_surrogates_become_replacement_characters(spark):
    titles = [
        r"cut \ud83d here",
        r"\uDE00",
        r"\\ud83d\ude00",
        r"whole \ud83d\ude00",
        r"quoted \\ud83d",
    ]
    posts_df = explode_items(
        parse_page_texts(
            spark, [f'{{"items": [{{"title": "{title}"}}]}}' for title in titles]
        )
    )
    expected = [
        "cut \ufffd here",
        "\ufffd",
        "\\ud83d\ufffd",
        "whole 😀",
        "quoted \\ud83d",
    ]
    assert_same_rows(posts_df.select("title"), zip(expected))
