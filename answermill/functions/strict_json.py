"""Column expressions for strict RFC 8259 JSON parsing and validation.

Spark's JSON functions ignore anything after the first value, so a file with two records or a reply with trailing
text would be accepted. To detect this, the text is parsed as the first element of an array, followed by a
sentinel: the text's own hash. The sentinel is the second and last element only if the text is exactly one value.

Spark's parser also limits nesting depth and key length, which the JSON spec does not. Validation therefore falls
back to Python, but only for the inputs that Spark rejects.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    schema_of_variant,
    size,
    struct,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from answermill.functions import json_text
from answermill.functions.arrow import in_python

_UNLIMITED_LENGTH_OPTIONS = {
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRICT_OPTIONS = _UNLIMITED_LENGTH_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches an escaped lone surrogate. May produce false positives after a backslash.
_LONE_SURROGATE = r"(?i)\\ud(?:[89ab]..(?!\\ud[c-f])|(?<![^\\]\\ud[89ab]..\\ud)[c-f])"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return get(transform(array(value), func), 0)


def _parse_with_sentinel(
    text: Column,
    element_type: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the text into a [value, sentinel] array of `element_type`. Null if parsing or the sentinel check fails."""
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(
        lit('{"elements":['),
        try_validate_utf8(text),
        format_string(f",{sentinel_format}]}}", sentinel),
    )

    def validate_elements(parsed: Column) -> Column:
        elements = parsed["elements"]
        sentinel_matches = (size(elements) == 2) & (
            get_sentinel(get(elements, 1)) == sentinel
        )
        return when(isnull(parsed["error"]) & sentinel_matches, elements)

    return evaluate_once(
        from_json(
            wrapped, f"elements array<{element_type}>, error string", _STRICT_OPTIONS
        ),
        validate_elements,
    )


def parse_with_python_fallback(
    text: Column,
    needs_fallback: Column,
    extract: Callable[..., Any],
    result_type: pa.DataType,
    if_invalid: Any = None,
    names: frozenset[str] | None = None,
    context: Sequence[Column] = (),
) -> Column:
    """Parse the text in Python and apply `extract` to the decoded value, or return `if_invalid` if parsing fails.

    The text is sent to Python only where `needs_fallback` is true; other rows return null. `extract` also receives
    the row's `context` values. If it reads only certain members, pass their `names` to keep the rest out of memory.
    """

    def parse_and_extract(data: bytes | None, *context_values: Any) -> Any:
        if data is None:
            return None
        try:
            value = json_text.decode(data.decode(), names)
        except ValueError:
            return if_invalid
        return extract(value, *context_values)

    return in_python(
        parse_and_extract,
        result_type,
        when(needs_fallback, text.cast("binary")),
        *context,
    )


def has_lone_surrogate(text: Column) -> Column:
    """Check whether JSON text may contain an escaped lone surrogate, which Spark parses as a question mark."""
    return (text.contains("\\ud") | text.contains("\\uD")) & text.rlike(_LONE_SURROGATE)


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace. Never returns null."""
    needs_fallback = isnull(
        _parse_with_sentinel(text, "string", '"%s"', lambda element: element)
    )
    return coalesce(
        parse_with_python_fallback(
            text, needs_fallback, lambda _: True, pa.bool_(), False
        ),
        isnotnull(text),
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with a DDL `schema` and no Python fallback. Null if Spark rejects the text or a field."""
    elements = _parse_with_sentinel(
        text,
        f"struct<{schema}, _seal string>",
        '{"_seal":"%s"}',
        lambda element: element["_seal"],
    )
    return evaluate_once(get(elements, 0), lambda value: value.dropFields("_seal"))


def read_members(text: Column | str, schema: str) -> Column:
    """Parse already validated JSON with the given `schema`. Members that do not match their type are null."""
    return from_json(text, schema, _UNLIMITED_LENGTH_OPTIONS)


def member_names(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null if the text is not an object."""
    parsed = _parse_with_sentinel(
        text, "map<string, string>", '{"seal":"%s"}', lambda element: element["seal"]
    )

    def extract_names(value: Any) -> list[str] | None:
        return (
            list(map(json_text.printable, value)) if isinstance(value, dict) else None
        )

    fallback_result = parse_with_python_fallback(
        text, isnull(parsed), extract_names, pa.list_(pa.string())
    )
    return coalesce(fallback_result, array_distinct(map_keys(get(parsed, 0))))


def missing_names(text: Column, required: Sequence[str]) -> Column:
    """Return the missing `required` keys, or null if the text is not an object. Null values count as present."""
    return array_except(lit(list(required)).cast("array<string>"), member_names(text))


def parse_typed_members(text: Column, types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct. A member is null unless it exactly matches its type, "string" or "bigint".

    Returns null if the text is not an object. Lone surrogates are preserved as in `json_text.to_bytes`.
    """
    variants = parse_object(text, ", ".join(f"{name} variant" for name in types))

    def get_typed_member(members: Column, name: str) -> Column:
        type_matches = schema_of_variant(members[name]) == types[name].upper()
        return when(
            type_matches, try_variant_get(members[name], "$", types[name])
        ).alias(name)

    def to_typed_struct(members: Column) -> Column:
        return when(
            isnotnull(members),
            struct(*(get_typed_member(members, name) for name in types)),
        )

    def extract_members(value: Any) -> dict | None:
        if isinstance(value, dict):
            return {
                name: json_text.to_bytes(value.get(name), spark_type)
                for name, spark_type in types.items()
            }
        return None

    needs_fallback = isnull(variants) | has_lone_surrogate(text)
    fallback_result = parse_with_python_fallback(
        text,
        needs_fallback,
        extract_members,
        pa.struct(dict.fromkeys(types, pa.binary())),
    )
    return coalesce(
        from_bytes(fallback_result, types), evaluate_once(variants, to_typed_struct)
    )


def from_bytes(values: Column, types: Mapping[str, str]) -> Column:
    """Cast a struct of `json_text.to_bytes` results to the given field types."""
    fields = (
        values[name].cast("string").try_cast(spark_type).alias(name)
        for name, spark_type in types.items()
    )
    return when(isnotnull(values), struct(*fields))


def reformat_json(text: Column, indent: int | None = None) -> Column:
    """Convert JSON text to the storage format, or to one line if `indent` is None. Null if the text is invalid."""
    return in_python(
        _reformat_json, pa.string(), try_validate_utf8(text), lit(indent).cast("int")
    )


def _reformat_json(text: str | None, indent: int | None) -> str | None:
    try:
        return json_text.encode(json_text.decode(text), indent)
    except ValueError:
        return None


def is_formatted_json(text: Column, indent: Column) -> Column:
    """Check whether JSON text exactly matches the storage format. Null if the text is invalid."""
    return in_python(_is_formatted_json, pa.bool_(), try_validate_utf8(text), indent)


def _is_formatted_json(text: str | None, indent: int) -> bool | None:
    try:
        return json_text.is_formatted(text, indent)
    except ValueError:
        return None


def encode_json(record: Column, indent: int | None = None) -> Column:
    """Serialize a struct as JSON in the storage format, preserving field order and nulls."""
    return in_python(
        lambda fields: fields and json_text.encode(fields, indent), pa.string(), record
    )
