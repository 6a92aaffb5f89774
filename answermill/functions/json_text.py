"""Parse and serialize individual JSON values inside a task.

Spark's `to_json` cannot produce the byte-exact storage format: keys in insertion order, one member per line,
`": "` after keys, lowercase escapes for everything outside printable ASCII, and no trailing newline.
"""

import codecs
import functools
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from json.encoder import encode_basestring_ascii as quote
from typing import Any, NoReturn


@dataclass(frozen=True, slots=True, eq=False)
class JsonNumber:
    """A JSON number stored as text to preserve arbitrary magnitude and precision."""

    text: str

    def __eq__(self, other: object) -> bool:
        return isinstance(other, JsonNumber) and (self.text == other.text or _numbers_equal(self.text, other.text))

    def __bool__(self) -> bool:
        return bool(self.text.lower().partition("e")[0].strip("-0."))

    @property
    def is_integer(self) -> bool:
        """Whether the number is written without a fraction or an exponent."""
        return self.text.lstrip("-").isdigit()


def _numbers_equal(left: str, right: str) -> bool:
    try:
        return Decimal(left) == Decimal(right)
    except ArithmeticError:
        return False


def _parse_int(text: str) -> JsonNumber:
    return JsonNumber("0" if text == "-0" else text)


def _parse_float(text: str) -> JsonNumber:
    normalized = repr(float(text))
    return JsonNumber(normalized if _numbers_equal(normalized, text) else text)


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


@functools.cache
def _make_decoder(names: frozenset[str] | None) -> json.JSONDecoder:
    prune_members = None if names is None else lambda members: {name: members[name] for name in members if name in names}
    return json.JSONDecoder(parse_int=_parse_int, parse_float=_parse_float, parse_constant=_reject_constant, object_hook=prune_members)


_SCALAR_ENCODER = json.JSONEncoder(allow_nan=False)
_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
_STRING_CHUNK_BYTES = 2**16


def decode(text: str | None, names: frozenset[str] | None = None) -> Any:
    """Parse exactly one RFC 8259 value of any length or depth, or raise `ValueError`.

    Duplicate keys keep their last value. If `names` is given, other members may be dropped from objects.
    """
    if text is None:
        raise ValueError("there is no text")
    try:
        return _make_decoder(names).decode(text)
    except RecursionError:
        return _decode_without_recursion(text)


def _decode_without_recursion(text: str) -> Any:
    """Parse arrays and objects with an explicit stack, delegating only keys and scalars to the `json` module."""
    pos, stack = _WHITESPACE_RE.match(text).end(), [[]]

    def consume(token: str) -> bool:
        nonlocal pos
        if found := text.startswith(token, pos):
            pos = _WHITESPACE_RE.match(text, pos + 1).end()
        return found

    def parse_scalar() -> Any:
        nonlocal pos
        value, end = _make_decoder(None).raw_decode(text, pos)
        pos = _WHITESPACE_RE.match(text, end).end()
        return value

    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            key = parse_scalar() if text.startswith('"', pos) else None
            if key is None or not consume(":"):
                raise json.JSONDecodeError("Expecting a name and a colon", text, pos)
        else:
            key = len(parent)
            parent.append(None)
        value = parent[key] = [] if consume("[") else {} if consume("{") else parse_scalar()
        if isinstance(value, list | dict) and not consume(_brackets(value)[1]):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_brackets(stack[-1])[1]):
            stack.pop()
        if len(stack) == 1 and pos == len(text):
            return stack[0][0]
        if len(stack) == 1 or not consume(","):
            raise json.JSONDecodeError("Expecting a comma or an end", text, pos)


def _brackets(container: list | dict) -> str:
    return "{}" if isinstance(container, dict) else "[]"


def encode(value: Any, indent: int | None = None) -> str:
    """Serialize a value of any depth in the storage format, or on one line if `indent` is None.

    Bytes values must use the encoding produced by `to_bytes`.
    """
    return "".join(_pieces(value, indent))


def encode_to_bytes(value: Any, indent: int | None = None) -> bytes:
    """Serialize like `encode`, but to bytes, without also holding the full string in memory."""
    stream = io.BytesIO()
    stream.writelines(map(str.encode, _pieces(value, indent)))
    return stream.getvalue()


def is_formatted(text: str, indent: int) -> bool:
    """Check whether valid JSON is in the storage format.

    Stops at the first mismatch, because indentation can grow the output quadratically.
    """
    pos = 0
    for chunk in _pieces(decode(text), indent):
        if not text.startswith(chunk, pos):
            return False
        pos += len(chunk)
    return pos == len(text)


def _pieces(value: Any, indent: int | None) -> Iterator[str]:
    stack = [("", value, "" if indent is None else "\n")]
    while stack:
        if isinstance(entry := stack.pop(), str):
            yield entry
            continue
        prefix, value, current_indent = entry
        if isinstance(value, bytes) and len(value) > _STRING_CHUNK_BYTES:
            yield prefix
            yield from _encode_string_chunks(value)
            continue
        if not (isinstance(value, list | dict) and value):
            yield prefix + _encode_scalar(value)
            continue
        opening, closing = _brackets(value)
        yield prefix + opening
        child_indent = current_indent + " " * (indent or 0)
        labels = [f"{quote(name)}: " for name in value] if isinstance(value, dict) else [""] * len(value)
        prefixes = [child_indent + labels[0], *(f",{child_indent or ' '}{label}" for label in labels[1:])]
        members = value.values() if isinstance(value, dict) else value
        stack += current_indent + closing, *zip(reversed(prefixes), reversed(members), [child_indent] * len(value))


def _encode_string_chunks(text: bytes) -> Iterator[str]:
    """Encode a long string in chunks. If decoded at once, a single emoji would force four bytes per character."""
    chunks = (text[offset : offset + _STRING_CHUNK_BYTES] for offset in range(0, len(text), _STRING_CHUNK_BYTES))
    yield '"'
    yield from (quote(chunk)[1:-1] for chunk in codecs.iterdecode(chunks, "utf-8", "surrogatepass"))
    yield '"'


def _encode_scalar(value: Any) -> str:
    if isinstance(value, bytes):
        return quote(value.decode(errors="surrogatepass"))
    return value.text if isinstance(value, JsonNumber) else _SCALAR_ENCODER.encode(value)


def deep_equal(left: Any, right: Any) -> bool:
    """Check whether two decoded values of any depth are equal, comparing numbers by value and ignoring key order."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if isinstance(left, dict) and isinstance(right, dict):
            if left.keys() != right.keys():
                return False
            stack += [(member, right[name]) for name, member in left.items()]
        elif isinstance(left, list) and isinstance(right, list) and len(left) == len(right):
            stack += zip(left, right)
        elif left != right:
            return False
    return True


def printable(name: str) -> str:
    """Replace lone surrogates with U+FFFD so a decoded string can be stored in a table."""
    return name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def to_bytes(value: Any, spark_type: str) -> bytes | None:
    """Convert a decoded value to bytes that can be cast to `spark_type`.

    "bigint" requires a 64-bit integer and all other types require a string; any other value returns None. JSON allows
    lone surrogates but UTF-8 does not, so they are preserved as the three-byte encoding of their code point.
    """
    if spark_type != "bigint":
        return value.encode(errors="surrogatepass") if isinstance(value, str) else None
    is_int64 = isinstance(value, JsonNumber) and value.is_integer and -(2**63) <= Decimal(value.text) < 2**63
    return value.text.encode() if is_int64 else None
