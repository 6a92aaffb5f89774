"""Generate candidate segments from text and extract segment-level features.

Every sequence of up to `MAX_TOKENS` consecutive tokens within a line is a candidate. A token is a run of Unicode
letters and digits, or any other single non-whitespace character.
"""

import functools
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from answermill.llm.pii_patterns import luhn_sum

MAX_TOKENS = 16
FEATURE_BITS = 18

# Context keywords, grouped by class. The model learns weights per class rather than per word.
WORD_CLASSES = {
    "title": "mr mrs ms dr prof herr frau mme monsieur sr sra",
    "given": "adam alice ana anna carlos david elena emma hans james jane jean john jose laura li maria marie mary "
    "michael mohammed olga paul peter pierre priya robert sarah sofia thomas wei yuki",
    "street": "street st road rd avenue ave lane drive boulevard rue calle avenida straße weg platz",
    "month": "january february march april may june july august september october november december",
    "at": "at",
    "dot": "dot",
    "name": "name named dear regards sincerely signed author patient customer nom nombre",
    "birth": "born birth birthday dob geboren née naissance nacimiento",
    "phone": "phone tel telephone mobile cell fax call telefon téléphone teléfono",
    "account": "account card iban ssn passport konto compte cuenta",
    "secret": "token key apikey secret password passwd pwd bearer passwort contraseña",
    "harmless": "isbn doi order invoice version commit checksum sha256 md5 build issue page item",
}
_CLASS_OF_WORD = {
    word: class_id
    for class_id, words in enumerate(WORD_CLASSES.values(), 1)
    for word in words.split()
}
_FIRST_CUE_CLASS = list(WORD_CLASSES).index("name") + 1
_CLASS_FLAGS = (1 << _FIRST_CUE_CLASS) - 1
_CUE_WINDOW = 4
_LONG_WORD = 16
_PUNCTUATION = "@.:-/()[]+_,"

_VISIBLE = 1
_ALNUM = 2
_NOT_SMALL = 4
_CAPITAL = 8
# The padding token, then representatives whose attributes all short, unclassified lowercase or capitalised words share.
_COMMON_TOKENS = ("\n", "word", "Word")

# Number of start positions per block of generated segments.
_STARTS_PER_BLOCK = 4096
_MAX_CACHED_TOKEN_LENGTH = 40
_PADDING = _CUE_WINDOW
_CONTEXT = 2 * _PADDING + MAX_TOKENS - 1
_EXTRA_TOKENS = np.arange(MAX_TOKENS, dtype=np.uint32)[:, None]
_MULTIPLIERS = np.random.RandomState(0).randint(0, 1 << 32, (64, 3), np.uint32) | 1
_POSITIONS = _MULTIPLIERS[:MAX_TOKENS, :1]
_TEMPLATE_KEYS = list(map(tuple, _MULTIPLIERS[MAX_TOKENS:, :, None]))


class Segments(NamedTuple):
    """Candidate segments as parallel arrays: first token index, token count, code point range and hashed features."""

    first: np.ndarray
    length: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


class _TokenAttributes(NamedTuple):
    """Token attributes used for feature extraction. Fields hold scalars for one token, or arrays for many."""

    shape: int = 0
    sort: int = 0
    flags: int = 0
    cue: int = 0
    alnum: int = 0
    plain_word: int = 0
    digits: int = 0
    luhn_even: int = 0
    luhn_odd: int = 0


def _describe_token(token: str) -> _TokenAttributes:
    if token == "\n":
        return _TokenAttributes()
    word_class = _CLASS_OF_WORD.get(token.lower(), 0)
    digits = "".join(re.findall("[0-9]", token))
    if not token.isalnum():
        token_type = shape = token if token in _PUNCTUATION + "=\"'$€%#" else "symbol"
    elif digits == token:
        token_type = "9"
        shape = f"9x{min(len(token), 20)}"
    elif digits:
        token_type = (
            "f9"
            if re.fullmatch("[0-9a-f]+|[0-9A-F]+", token)
            else "A9" if token.isupper() else "a9"
        )
        mostly_digits = token_type == "A9" and 2 * len(digits) > len(token)
        shape = (
            f"{token_type}{'9' * mostly_digits}x{min((len(token) - 1).bit_length(), 6)}"
        )
    else:
        token_type = "a" if token.islower() else "A" if token.isupper() else "Aa"
        length_tag = (
            "i"
            if len(token) == 1 and token_type == "A"
            else "long" if len(token) >= _LONG_WORD and token_type == "a" else ""
        )
        shape = f"{token_type}{word_class}{length_tag}"
    content_class = word_class if word_class < _FIRST_CUE_CLASS else 0
    flag_bit = (
        content_class
        if token.isalnum()
        else _FIRST_CUE_CLASS + 1 + _PUNCTUATION.find(token)
    )
    return _TokenAttributes(
        shape=zlib.crc32(shape.encode()),
        sort=zlib.crc32(token_type.encode()),
        flags=1 << flag_bit if flag_bit else 0,
        cue=word_class - content_class,
        alnum=token.isalnum(),
        plain_word=token_type == "a",
        digits=len(digits),
        luhn_even=luhn_sum(digits),
        luhn_odd=luhn_sum(digits + "0"),
    )


_describe_token_cached = functools.lru_cache(1 << 16)(_describe_token)


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's flags and lowercase form, and for `WORD_CLASSES` keyword signatures."""
    codes = np.arange(0x110000, dtype=np.uint32)
    characters = codes.view("U1")
    lower_codes = codes.copy()
    is_letter = np.strings.isalpha(characters)
    char_flags = _VISIBLE * (~np.strings.isspace(characters) | (characters == "\n"))
    char_flags |= _ALNUM * np.strings.isalnum(characters)
    char_flags |= (
        _NOT_SMALL * (char_flags > 0) * ~(is_letter & np.strings.islower(characters))
    )
    char_flags |= _CAPITAL * (is_letter & np.strings.isupper(characters))
    upper_codes = np.flatnonzero(char_flags & _CAPITAL)
    lower_codes[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    maybe_keyword = np.zeros(1 << 18, bool)
    maybe_keyword[
        [_signature(ord(word[0]), ord(word[-1]), len(word)) for word in _CLASS_OF_WORD]
    ] = True
    return char_flags.astype(np.uint8), lower_codes, maybe_keyword


def _signature(
    first: np.ndarray | int, last: np.ndarray | int, length: np.ndarray | int
) -> np.ndarray | int:
    return (first & 127) << 11 | (last & 127) << 4 | length & 15


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and ID of each token or newline, plus an attribute table with one column per ID."""
    char_flags, lower_codes, maybe_keyword = _character_tables()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    char_flags = char_flags.take(codes)
    continues_token = np.concatenate(
        [[False], char_flags[1:] & char_flags[:-1] & _ALNUM > 0, [False]]
    )
    start = np.flatnonzero((char_flags > 0) & ~continues_token[:-1])
    end = np.flatnonzero((char_flags > 0) & ~continues_token[1:]) + 1

    is_capitalised = (char_flags[start] & _CAPITAL > 0) & (end > start + 1)
    is_common = (is_capitalised | (char_flags[start] & _NOT_SMALL == 0)) & (
        end - start < _LONG_WORD
    )
    is_common[
        np.searchsorted(
            start, np.flatnonzero(continues_token[:-1] & (char_flags & _NOT_SMALL > 0))
        )
        - 1
    ] = False
    rare_indices = np.flatnonzero(
        ~is_common
        | maybe_keyword[
            _signature(
                lower_codes[codes[start]], lower_codes[codes[end - 1]], end - start
            )
        ]
    )
    token_ids = 1 + is_capitalised
    vocab = {token: token_id for token_id, token in enumerate(_COMMON_TOKENS)}
    token_ids[rare_indices] = [
        vocab.setdefault(text[a:b], len(vocab))
        for a, b in zip(start[rare_indices].tolist(), end[rare_indices].tolist())
    ]
    attributes = [
        (
            _describe_token
            if len(token) > _MAX_CACHED_TOKEN_LENGTH
            else _describe_token_cached
        )(token)
        for token in vocab
    ]
    return start, end, token_ids, np.array(attributes, np.uint32).T


def candidate_segments(
    text: str, max_weights: np.ndarray | None = None, min_score: float = 0.0
) -> Iterator[Segments]:
    """Yield a text's candidate segments in blocks. Token indices have gaps at line boundaries.

    `max_weights` holds each feature's maximum contribution to a score. If provided, segments whose upper bound is
    below `min_score` are pruned.
    """
    start, end, token_ids, attributes = _tokenize(f"\n{text}\n")
    # Expand each newline into padding tokens so that context does not leak between lines.
    repeats = np.where(token_ids == 0, _PADDING, 1)
    repeats[-1] += MAX_TOKENS - 1
    start, end, token_ids = (
        column.repeat(repeats) for column in (start - 1, end - 1, token_ids)
    )
    is_padding = token_ids == 0
    space_before = np.append(
        True, (start[1:] != end[:-1]) | is_padding[1:] | is_padding[:-1]
    )

    def compute_features(
        indices: slice | np.ndarray, lookup: Callable
    ) -> list[np.ndarray]:
        return _extract_features(
            _TokenAttributes(*attributes.take(token_ids[indices], axis=1)),
            space_before[indices],
            lookup,
        )

    for offset in range(0, len(start) - _CONTEXT, _STARTS_PER_BLOCK):
        block = slice(offset, offset + _STARTS_PER_BLOCK + _CONTEXT)
        is_candidate = _total(is_padding[block]) == 0
        if max_weights is not None:
            upper_bound = np.zeros(is_candidate.shape, max_weights.dtype)
            for max_weight in compute_features(
                block, lambda ids: max_weights[ids.astype(np.intp)]
            ):
                upper_bound += max_weight
            is_candidate &= upper_bound >= min_score
        if not (rows := np.flatnonzero(is_candidate.any(axis=0))).size:
            continue
        # Recompute features only for tokens in the context windows of the remaining segments.
        context_indices = np.flatnonzero(
            np.bincount((rows[:, None] + np.arange(_CONTEXT + 1)).ravel())
        )
        row, extra_tokens = np.nonzero(is_candidate[:, rows].T)
        column, first = (
            np.searchsorted(context_indices, rows)[row],
            offset + rows[row] + _PADDING,
        )
        ids_by_template = compute_features(offset + context_indices, np.asarray)
        feature_table = np.empty(
            (len(ids_by_template), MAX_TOKENS, len(context_indices) - _CONTEXT),
            np.int32,
        )
        for template, ids in enumerate(ids_by_template):
            feature_table[template] = ids
        yield Segments(
            first - _PADDING,
            extra_tokens + 1,
            start[first],
            end[first + extra_tokens],
            feature_table[:, extra_tokens, column].T,
        )


def _first(values: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return a block's values at each segment's first token, offset by `shift` tokens."""
    return values[_PADDING + shift : len(values) - _CONTEXT + _PADDING + shift]


def _segment_end_view(values: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return a view of the values `shift` tokens after each segment's last token, indexed by length and first token."""
    stride = values.itemsize
    return np.ndarray(
        (MAX_TOKENS, len(values) - _CONTEXT),
        values.dtype,
        values,
        (_PADDING + shift) * stride,
        (stride,) * 2,
    )


def _total(values: np.ndarray) -> np.ndarray:
    """Sum a block's values over each segment."""
    prefix_sums = values.cumsum(dtype=np.uint32)
    return _segment_end_view(prefix_sums) - _first(prefix_sums, -1)


def _accumulate_in_place(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Accumulate in place along the length axis. A row loop is several times faster than `accumulate` on a short axis."""
    for prev_row, row in pairwise(values):
        ufunc(prev_row, row, row)
    return values


def _sequence_hash(values: np.ndarray, space_before: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment's values and the spacing between them."""
    terms = _segment_end_view(values + space_before) * _POSITIONS
    terms[0] = _first(values)
    return _accumulate_in_place(np.add, terms)


def _extract_features(
    tokens: _TokenAttributes, space_before: np.ndarray, lookup: Callable
) -> list[np.ndarray]:
    """Compute each template's hashed feature IDs and map them through `lookup`.

    The returned arrays broadcast to shape (segment lengths, start positions). Templates that depend on only one end
    of a segment are looked up once per token.
    """

    def feature(
        template: int, x: np.ndarray | int = 0, y: np.ndarray | int = 0
    ) -> np.ndarray:
        a, b, c = _TEMPLATE_KEYS[template]
        ids = x * a
        ids += y * b + c
        ids >>= 32 - FEATURE_BITS
        return lookup(ids)

    is_multi_token = _EXTRA_TOKENS > 0
    is_alnum = tokens.alnum > 0
    shape_hash = _sequence_hash(tokens.shape, space_before)
    type_hash = _sequence_hash(tokens.sort, space_before)
    content_flags = _accumulate_in_place(
        np.bitwise_or, _segment_end_view(tokens.flags).copy()
    )
    num_spaces = _total(space_before) - _first(space_before)
    num_words = _total(tokens.plain_word)
    num_digits = _total(tokens.digits)
    is_card_like = is_luhn_valid = False
    if tokens.digits.sum() >= 12:
        is_odd = tokens.digits.cumsum() % 2 == 1
        sums = (tokens.luhn_even, tokens.luhn_odd)
        luhn = np.where(
            _segment_end_view(is_odd),
            _total(np.where(is_odd, *sums)),
            _total(np.where(~is_odd, *sums)),
        )
        is_card_like = (12 <= num_digits) & (num_digits <= 19)
        is_luhn_valid = is_card_like & (luhn // 10 * 10 == luhn)

    cue = _first(tokens.cue, -1)
    for distance in range(2, _CUE_WINDOW + 1):
        cue = np.where(cue, cue, _first(tokens.cue, -distance))
    prev_word_flags = (
        np.where(
            _first(is_alnum, -1), _first(tokens.flags, -1), _first(tokens.flags, -2)
        )
        & _CLASS_FLAGS
    )
    first_type = _first(tokens.sort)
    space_after = np.roll(space_before, -1)
    second_shape = _first(2 * tokens.shape + space_before, 1)
    penultimate_shape = np.roll(2 * tokens.shape + space_after, 1)
    continues_left = (
        ~_first(space_before) & ~_first(space_before, -1) & _first(is_alnum, -2)
    )
    continues_right = _segment_end_view(~space_before, 1) & _segment_end_view(
        ~space_before & is_alnum, 2
    )
    return [
        feature(0),
        feature(1, shape_hash),
        feature(2, type_hash),
        feature(3, content_flags),
        feature(4, content_flags, _EXTRA_TOKENS),
        feature(5, content_flags, num_spaces.clip(0, 6)),
        feature(6, num_digits.clip(0, 24), num_words > 0),
        feature(7, is_card_like, is_luhn_valid),
        feature(8, num_words.clip(0, 6), num_digits > 0),
        feature(9, _first(tokens.shape)),
        _segment_end_view(feature(10, tokens.shape)),
        feature(11, _segment_end_view(tokens.sort), first_type),
        np.where(
            is_multi_token,
            feature(12, first_type, second_shape),
            feature(12, first_type),
        ),
        np.where(
            is_multi_token,
            _segment_end_view(feature(13, tokens.sort, penultimate_shape)),
            feature(13, first_type),
        ),
        feature(14, first_type, _first(2 * tokens.sort + space_after, -1)),
        _segment_end_view(
            feature(15, tokens.sort, np.roll(2 * tokens.sort + space_before, -1))
        ),
        np.where(
            continues_right,
            feature(16, continues_left, True),
            feature(16, continues_left, False),
        ),
        feature(17, prev_word_flags),
        feature(18, content_flags, prev_word_flags + (cue << _FIRST_CUE_CLASS)),
        _segment_end_view(feature(19, tokens.flags), 1),
        feature(20, cue),
        feature(21, type_hash, cue),
    ]
