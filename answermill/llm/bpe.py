"""Byte-level BPE encoding and decoding. The encoder uses longest-match search with backtracking.

A token sequence equals the standard BPE output if and only if every adjacent pair is compatible, meaning that running
the merges on the pair's concatenated bytes yields the same two tokens. The encoder therefore needs no merge queue. It
takes the longest token compatible with the previous one, and backtracks if there is none. Each prefix has a unique
encoding, so no position is reached twice and the running time is linear in the text length.

Token ids are packed as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
"""

import base64
import functools
import os
import re
import struct
from array import array
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from answermill.llm.corpus import map_bytes

# Splits text into pieces that are encoded separately: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Letters and numbers that the regex module recognises but Unicode 16 lacks. To match tiktoken, rank files are applied
# with Unicode 16 character classes, so these code points are split as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_UNSUPPORTED_CHAR_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _AFTER_UNICODE_16.split()
)
_UNSUPPORTED_CHAR_RE = re.compile(rf"[^\x00-\xff](?<=[{_UNSUPPORTED_CHAR_RANGES}])")

# Per-worker cache limits. They affect performance only, not results.
_PAIR_SLOTS = 1_000_003
_REMEMBERED_PIECES = 170_000
_MAX_CACHED_PIECE_LENGTH = 40

_NO_MERGE = 1 << 62


class Codec:
    """BPE codec for one vocabulary. Bytes are represented as Latin-1 characters because the automaton needs strings."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._tokens, self._next_shorter = [""] * len(self._bytes), [None] * len(
            self._bytes
        )
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank], self._next_shorter[rank] = (
                token,
                self._longest_proper_prefix(token),
            )
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._pieces = _PieceCache(self._encode_piece)
        # Direct-mapped cache. Each slot holds the key of its most recent pair: positive if compatible, negated if not.
        self._pairs = array("q", [0]) * _PAIR_SLOTS

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids. Special token strings are treated as ordinary text."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed token ids to bytes. Raise `IndexError` for an id outside the vocabulary."""
        tokens = self._bytes.take(np.frombuffer(packed_ids, "<u4"))
        if tokens.null_count:
            raise IndexError("an id falls into a gap of the vocabulary")
        return tokens.buffers()[2].to_pybytes()

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _UNSUPPORTED_CHAR_RE.search(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                _UNSUPPORTED_CHAR_RE.sub("\ufffd", text)
            )
        ]

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        ids = (
            [self._ranks[latin1_piece]]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, piece: str) -> list[int]:
        end = len(piece)
        tokens = self._tokens
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_matches = [None] * (end + 1)
        for end_index, (offset, rank) in self._automaton.iter(piece):
            longest_matches[end_index - offset] = rank
        ids = []
        position = 0
        candidate = longest_matches[0]
        while position < end:
            if candidate is None:
                position -= len(tokens[ids[-1]])
                candidate = next_shorter[ids.pop()]
            elif not ids or compatible(ids[-1], candidate):
                ids.append(candidate)
                position += len(tokens[candidate])
                candidate = longest_matches[position]
            else:
                candidate = next_shorter[candidate]
        return ids

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _compatible(self, left: int, right: int) -> bool:
        pair_key = left * len(self._tokens) + right + 1
        cached = self._pairs[pair_key % _PAIR_SLOTS]
        if abs(cached) != pair_key:
            cached = (
                pair_key
                if self._stay_apart(self._tokens[left], self._tokens[right])
                else -pair_key
            )
            self._pairs[pair_key % _PAIR_SLOTS] = cached
        return cached > 0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merges on `left + right` (lowest rank first, then leftmost) yield the same two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            merge_ranks = [
                self._ranks.get(first + second, _NO_MERGE)
                for first, second in zip(parts, parts[1:])
            ]
            if (min_rank := min(merge_ranks)) == _NO_MERGE:
                break
            index = merge_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [left, right]


class _PieceCache(dict):
    """Cache of encoded pieces. It is cleared when full, so a cache hit costs only a dictionary lookup."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self._encode_piece(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64-encoded token, a space and its rank, which is also its id."""
    entries = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def encode(
    docs: DataFrame,
    rank_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Add the packed `token_ids` and `n_tokens` of each row's text, with no shuffle.

    `and_decode` also adds `decoded`, the bytes that those ids decode to, in the same pass. `rank_file` is read on the
    driver, by default from the TOKENIZER_DIR directory. Null or empty text has no tokens.
    Rows are encoded independently, so document ids and duplicates have no effect.
    """
    get_codec = _broadcast_codec(docs.sparkSession, rank_file, pattern)
    output_cols = ["token_ids", "decoded"] if and_decode else ["token_ids"]

    def create_encoder() -> Callable[[bytes], tuple[bytes, ...]]:
        codec = get_codec()

        def encode_text(data: bytes) -> tuple[bytes, ...]:
            packed_ids = codec.encode(data.decode(errors="replace"))
            return (
                (packed_ids, codec.decode(packed_ids)) if and_decode else (packed_ids,)
            )

        return encode_text

    result = map_bytes(
        create_encoder,
        pa.struct([(name, pa.binary()) for name in output_cols]),
        col("text"),
    )
    encoded = docs.withColumn("token_ids", result).withColumns(
        {name: col("token_ids")[name] for name in output_cols}
    )
    return encoded.withColumn("n_tokens", expr("octet_length(token_ids) DIV 4"))


def decode(df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode packed `token_ids` (null as empty) into `decoded` bytes. Truncated sequences may not be valid UTF-8."""
    get_codec = _broadcast_codec(df.sparkSession, rank_file, SPLIT_PATTERN)
    return df.withColumn(
        "decoded", map_bytes(lambda: get_codec().decode, pa.binary(), col("token_ids"))
    )


def _broadcast_codec(
    spark: SparkSession, rank_file: str | None, pattern: str
) -> Callable[[], Codec]:
    """Broadcast the rank file's raw bytes, so executors need no local copy, and return a function to get the codec."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    content = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: _get_worker_codec(content.value, pattern)


@functools.lru_cache(maxsize=1)
def _get_worker_codec(content: bytes, pattern: str) -> Codec:
    return Codec(parse_ranks(content), pattern)
