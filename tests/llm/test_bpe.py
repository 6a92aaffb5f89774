import os
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from answermill.llm import bpe, queries
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_bpe_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: struct.pack(
        f"<{len(ids := encoding.encode_ordinary(text))}I", *ids
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def merged(ranks):
    return make_bpe_encoder(ranks)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus, merged):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(corpus, "documents")
    }
    expected = [
        (
            doc_id,
            len(ids := merged(text)) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, corpus), expected)


@settings(max_examples=300, deadline=None)
@given(text=st.text("abeinrst '1é中😀.\n\x1c ", max_size=80))
def test_arbitrary_text_encoding_matches_tiktoken_and_round_trips(codec, merged, text):
    assert codec.encode(text) == merged(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_pretokenization_matches_tiktoken_across_code_points():
    pairs = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b".") for byte in range(256)
    ]
    ranks = BYTE_RANKS | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    codec = bpe.Codec(ranks)
    reference = make_bpe_encoder(ranks)
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = (
        "".join(f"a{c}\n1{c}\n.{c}\n" for c in map(chr, code_points[i : i + 64]))
        for i in range(0, len(code_points), 64)
    )
    assert [
        hex(ord(text[1])) for text in texts if codec.encode(text) != reference(text)
    ] == []


@settings(max_examples=150, deadline=None)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    texts=st.lists(st.text("abc", max_size=40), max_size=10),
)
def test_respects_arbitrary_merge_ranks_with_unreachable_tokens(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert list(map(bpe.Codec(ranks).encode, texts)) == list(
        map(make_bpe_encoder(ranks), texts)
    )


def test_encoding_scales_linearly_with_word_length(ranks):
    def count_pair_checks(repeats):
        codec, pairs = bpe.Codec(ranks), []
        original_compatible = codec._compatible
        codec._compatible = lambda *pair: pairs.append(pair) or original_compatible(
            *pair
        )
        codec.encode("abracadabra" * repeats)
        return len(pairs)

    assert count_pair_checks(20_000) < 10.1 * count_pair_checks(2000)


def test_cache_eviction_does_not_change_encoding(ranks, merged, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 2)
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 3)
    text = "to be or not to be <|endoftext|> to be"
    assert bpe.Codec(ranks).encode(text) == merged(text)


def test_encodes_and_decodes_rows_without_shuffle(spark):
    docs = with_clashing_columns(
        make_df(spark, [(None, "é!", None), (1, None, "a"), (1, None, "a")])
    )
    decoded = bpe.decode(bpe.encode(docs.selectExpr("*", "'stale' AS token_ids")))
    assert_same_rows(
        decoded.select("doc_id", "decoded"), [(None, "é!".encode()), (1, b""), (1, b"")]
    )
    assert_clashing_columns_survive(decoded)
    assert "Exchange" not in get_executed_plan(decoded)


@pytest.mark.parametrize("unknown", [256, 301])
def test_rejects_out_of_vocabulary_token_id(unknown):
    with pytest.raises(IndexError):
        bpe.Codec(BYTE_RANKS | {b"ab": 300}).decode(struct.pack("<2I", 300, unknown))


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Codec({b"a": 0})
