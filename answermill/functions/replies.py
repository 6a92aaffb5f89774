"""Build chat messages, strip code fences from replies and classify their payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from answermill.functions.strict_json import is_valid_json

# The Markdown fences that models put around JSON.
JSON_FENCE = "```json"
FENCE = "```"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Valid but falsy JSON: an empty object, array or string, false, null, or any representation of zero.
_EMPTY_VALUE_PATTERN = (
    r'\A(\{\s*\}|\[\s*\]|""|false|null|-?0(\.0+)?([eE][+-]?[0-9]+)?)\z'
)


def build_chat_messages(prompt: str, record: Column) -> Column:
    """Build the system prompt message followed by the record as the user message. Null if the record is null."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    return when(
        isnotnull(record),
        array(build_message("system", lit(prompt)), build_message("user", record)),
    )


def strip_fences(reply: Column, keep_inner_fences: bool = False) -> Column:
    """Extract a reply's payload by removing code fences and surrounding whitespace.

    By default all fences are removed, including those inside JSON strings. With `keep_inner_fences`, only one
    leading and one trailing fence are removed, which preserves code blocks within an answer.
    """
    whitespace = lit(WHITE_SPACE)
    if keep_inner_fences:
        stripped = regexp_replace(
            btrim(reply, whitespace), rf"\A({JSON_FENCE}|{FENCE})|{FENCE}\z", ""
        )
    else:
        stripped = replace(replace(reply, lit(JSON_FENCE)), lit(FENCE))
    return btrim(stripped, whitespace)


def extract_payload(reply: str, keep_inner_fences: bool = False) -> str:
    """Apply the `strip_fences` logic to a single reply in Python, within the task that received it."""
    if keep_inner_fences:
        stripped = reply.strip(WHITE_SPACE)
        stripped = stripped.removeprefix(
            JSON_FENCE if stripped.startswith(JSON_FENCE) else FENCE
        ).removesuffix(FENCE)
    else:
        stripped = reply.replace(JSON_FENCE, "").replace(FENCE, "")
    return stripped.strip(WHITE_SPACE)


def classify_payload(payload: Column) -> Column:
    """Classify a payload as "invalid" (not exactly one JSON value), "empty" (a falsy value) or "usable"."""
    return (
        when(~is_valid_json(payload), "invalid")
        .when(payload.rlike(_EMPTY_VALUE_PATTERN), "empty")
        .otherwise("usable")
    )
