"""Read and parse raw pages, the JSON files that contain ingested questions and answers.

A page is stored at ZONE/TAG/KIND.json or ZONE/TAG/KIND-N.json and contains one object with an `items` array. A page
that fails schema validation is rejected as a whole: it yields no posts, but is never dropped silently.
"""

import functools
import logging
import operator
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    inline_outer,
    isnotnull,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from answermill.functions import json_text
from answermill.functions.strict_json import (
    from_bytes,
    has_lone_surrogate,
    evaluate_once,
    parse_object,
    parse_with_python_fallback,
)
from answermill.layout import ANSWERS, QUESTIONS, RAW_ZONE, Tags, tag_folders
from answermill.sources.store import ObjectStore
from answermill.workspace import stage

logger = logging.getLogger(__name__)

ItemFields = Mapping[str, Mapping[str, str]]

# The fields that are read from each kind of item, with their Spark types. Each may be null or missing.
ITEM_FIELDS: ItemFields = {
    QUESTIONS: {
        "question_id": "bigint",
        "title": "string",
        "link": "string",
        "body": "string",
    },
    ANSWERS: {"question_id": "bigint", "answer_id": "bigint", "body": "string"},
}

# Pages written by the ingest job also include each item's fetch timestamp.
LANDED_ITEM_FIELDS: ItemFields = {
    kind: {**fields, "fetched_at": "timestamp"} for kind, fields in ITEM_FIELDS.items()
}

# The expected JSON type for each declared Spark type, as reported by `schema_of_variant`.
_JSON_TYPES = {"bigint": "BIGINT", "string": "STRING", "timestamp": "STRING"}

_FAST_PATH_VERDICT_EXPR = (
    "CASE WHEN tag IS NULL THEN 'ignored' WHEN items IS NOT NULL THEN 'sound' END"
)


class BrokenPagesError(ValueError):
    """Raised when malformed pages are found in strict mode."""


def parse_page_keys(files: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Add `tag`, `kind` and `page_no` parsed from `object_key`; they are null if the key is not a page key."""
    pattern = rf"\A{re.escape(zone)}([^/]+)/({QUESTIONS}|{ANSWERS})(?:-([0-9]{{1,18}}))?\.json\z"
    tag, kind, digits = (
        get(regexp_extract_all("object_key", lit(pattern), group), 0)
        for group in (1, 2, 3)
    )
    return files.withColumns(
        {"tag": tag, "kind": kind, "page_no": concat(lit("0"), digits).cast("bigint")}
    )


def list_pages(
    store: ObjectStore, tags: Tags = None, zone: str = RAW_ZONE, details: bool = False
) -> DataFrame:
    """List the pages for the given tags, excluding notes, backups and files in subfolders."""
    listing = store.list(tag_folders(zone, tags), details)
    return (
        parse_page_keys(listing, zone)
        .filter("tag IS NOT NULL")
        .select(*listing.columns)
    )


def parse_pages(
    files: DataFrame, zone: str = RAW_ZONE, fields: ItemFields = ITEM_FIELDS
) -> DataFrame:
    """Parse and validate each file (`object_key`, `content`).

    Adds `tag`, `kind`, `page_no` and `verdict`, plus `has_more` and `items` for valid pages.

    The verdict is the first that applies: "ignored" (not a page key), "invalid_json", "no_items" (not an
    object with an items array), "bad_item" (an element or a declared field has the wrong type), "sound" (valid).
    """
    columns = {
        name: spark_type
        for item_fields in fields.values()
        for name, spark_type in item_fields.items()
    }
    fast_path = _parse_page_fast_path(
        tuple(
            (kind, tuple(item_fields.items())) for kind, item_fields in fields.items()
        )
    )
    # Catalyst would inline a plain projection into every downstream filter. A generator is evaluated only once.
    pages = parse_page_keys(files, zone).select("*", inline_outer(array(fast_path)))

    items_type = pa.list_(pa.struct(dict.fromkeys(columns, pa.binary())))
    fallback_type = pa.struct(
        {"verdict": pa.string(), "has_more": pa.bool_(), "items": items_type}
    )
    fallback = parse_with_python_fallback(
        expr("nvl(content, '')"),
        expr("tag IS NOT NULL AND items IS NULL"),
        lambda page, kind: (
            _parse_page_fallback(page, fields[kind]) if kind in fields else None
        ),
        fallback_type,
        names=frozenset(("items", "has_more", *columns)),
        context=[col("kind")],
    )
    return pages.withColumns(
        {
            "verdict": coalesce(
                expr(_FAST_PATH_VERDICT_EXPR), fallback["verdict"], lit("invalid_json")
            ),
            "has_more": coalesce("has_more", fallback["has_more"]),
            "items": coalesce(
                "items",
                transform(fallback["items"], lambda item: from_bytes(item, columns)),
            ),
        }
    )


def _parse_page_fallback(page: Any, item_fields: Mapping[str, str]) -> dict:
    """Validate a page in Python when Spark rejected it or would have altered it. Converts its items in place."""
    if not (isinstance(page, dict) and isinstance(page.get("items"), list)):
        return {"verdict": "no_items"}
    items = page["items"]
    for index, item in enumerate(items):
        values = None
        if isinstance(item, dict):
            non_null_fields = (
                name for name in item_fields if item.get(name) is not None
            )
            values = {
                name: json_text.to_bytes(item[name], item_fields[name])
                for name in non_null_fields
            }
        if item is not None and (values is None or None in values.values()):
            return {"verdict": "bad_item"}
        items[index] = values
    return {
        "verdict": "sound",
        "has_more": page.get("has_more") is True,
        "items": items,
    }


@functools.cache
def _parse_page_fast_path(
    fields: tuple[tuple[str, tuple[tuple[str, str], ...]], ...],
) -> Column:
    """Build the native Spark expression that parses valid pages. Cached because the expression is large."""
    content = col("content")
    columns = dict(field for _, schema in fields for field in schema)
    by_kind = (
        when(col("kind") == kind, _parse_valid_page(content, dict(schema), columns))
        for kind, schema in fields
    )
    return when(~has_lone_surrogate(content), coalesce(*by_kind))


def _parse_valid_page(
    content: Column, item_fields: Mapping[str, str], columns: Mapping[str, str]
) -> Column:
    """Parse a page into `has_more` and `items` with all `columns`, or null if it does not match `item_fields`."""
    # Read fields as variants because a string column would silently accept any JSON value.
    schema = f"items array<struct<{', '.join(f'{name} variant' for name in item_fields)}>>, has_more variant"

    def matches_schema(item: Column) -> Column:
        mismatches = (
            ~schema_of_variant(item[name]).isin("VOID", _JSON_TYPES[item_fields[name]])
            for name in item_fields
        )
        return ~functools.reduce(operator.or_, mismatches).eqNullSafe(True)

    def extract_field(item: Column, name: str) -> Column:
        value = (
            try_variant_get(item[name], "$", item_fields[name])
            if name in item_fields
            else lit(None)
        )
        return value.cast(columns[name]).alias(name)

    def cast_item(item: Column) -> Column:
        return when(
            isnotnull(item), struct(*(extract_field(item, name) for name in columns))
        )

    def build_page_struct(page: Column) -> Column:
        has_more = to_json(page["has_more"]).eqNullSafe("true").alias("has_more")
        items = transform(page["items"], cast_item).alias("items")
        return when(forall(page["items"], matches_schema), struct(has_more, items))

    return evaluate_once(parse_object(content, schema), build_page_struct)


def explode_items(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per post: `object_key`, `item_index`, `tag`, `kind` and the declared fields."""
    exploded = pages.selectExpr(
        "object_key", "tag", "kind", "posexplode_outer(items) AS (item_index, item)"
    )
    return replace_lone_surrogates(_posts(exploded))


def replace_lone_surrogates(df: DataFrame) -> DataFrame:
    """Replace each lone surrogate with U+FFFD. JSON files can contain lone surrogates, but tables cannot."""
    text_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in ("object_key", "tag", "kind")
    ]
    # `make_valid_utf8` would emit a replacement character for each of the surrogate's three bytes.
    return df.withColumns(
        {
            c: expr(f"IF(NOT is_valid_utf8({c}), format_string('%s', {c}), {c})")
            for c in text_cols
        }
    )


def _posts(exploded: DataFrame) -> DataFrame:
    return exploded.filter("item IS NOT NULL").select(
        "object_key", "item_index", "tag", "kind", "item.*"
    )


@dataclass(frozen=True)
class RawInput:
    """Raw files that have been read and parsed once.

    `pages` has one row per file: its key columns, `verdict`, `has_more`, `item_count`, `null_count` and, if it is
    malformed, its `content`. `posts` matches the output of `explode_items`. `verbatim_posts` is for writing
    documents: it preserves lone surrogates, so its strings may not be valid UTF-8.
    """

    pages: DataFrame
    verbatim_posts: DataFrame

    @classmethod
    def parse(
        cls, files: DataFrame, zone: str = RAW_ZONE, fields: ItemFields = ITEM_FIELDS
    ) -> "RawInput":
        """Parse files into a columnar scratch table, so that later steps read only the columns they need."""
        pages = parse_pages(files, zone, fields).selectExpr(
            *("object_key", "tag", "kind", "page_no", "verdict", "has_more", "items"),
            "bigint(array_size(array_compact(items))) AS item_count",
            "bigint(array_size(filter(items, item -> item IS NULL))) AS null_count",
            "IF(verdict IN ('sound', 'ignored'), NULL, content) AS content",
        )
        exploded = stage(
            pages.selectExpr("*", "posexplode_outer(items) AS (item_index, item)").drop(
                "items"
            )
        )
        return cls(
            exploded.filter("item_index IS NULL OR item_index = 0").drop(
                "item_index", "item"
            ),
            _posts(exploded),
        )

    @property
    def posts(self) -> DataFrame:
        return replace_lone_surrogates(self.verbatim_posts)

    @property
    def broken(self) -> DataFrame:
        """The malformed pages as `object_key`, `reason` and `content`."""
        return self.pages.filter("verdict NOT IN ('sound', 'ignored')").selectExpr(
            "object_key", "verdict AS reason", "content"
        )

    def quarantine(self, store: ObjectStore, strict: bool = False) -> int:
        """Quarantine malformed pages and return their count. If `strict` and there are any, log each and raise."""
        count = store.quarantine(self.broken)
        if strict and count:
            for key, reason in self.broken.select(
                "object_key", "reason"
            ).toLocalIterator():
                logger.error("%s is broken: %s", key, reason)
            raise BrokenPagesError(
                f"{count} broken page(s) were quarantined and logged, the last {key} ({reason})"
            )
        return count


def read_raw(
    store: ObjectStore,
    tags: Tags = None,
    zone: str = RAW_ZONE,
    fields: ItemFields = ITEM_FIELDS,
) -> RawInput:
    """Read the pages for `tags` ("all" for the seven default tags, None for every stored tag) in a single pass."""
    return RawInput.parse(store.fetch(list_pages(store, tags, zone)), zone, fields)
