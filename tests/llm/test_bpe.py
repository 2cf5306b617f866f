import base64
import hashlib
import os
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import bpe, queries
from footfall.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_edge_case_documents,
    generate_text,
    table,
)


def load_tokenizers(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = [line.split() for line in path.read_bytes().splitlines()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.load_vocabulary(str(path)), reference.encode_ordinary


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizers(bpe.DEFAULT_RANK_FILE)


def assert_matches_tiktoken(texts, vocabulary, reference_encode):
    token_ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert [
        text
        for text, actual_ids in zip(texts, token_ids.to_pylist())
        if actual_ids != reference_encode(text)
    ] == []
    assert bpe.decode_ids(token_ids, vocabulary.tokens).to_pylist() == [
        text.encode() for text in texts
    ]


def test_token_digests_match_tiktoken(spark, small_dir, tokenizers):
    expected = []
    for doc_id, text in collect_by_id(
        read_table(spark, small_dir, "documents"), "text"
    ).items():
        token_ids = tokenizers[1](text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.token_digests(spark, small_dir), expected)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("ae st'\n\x1c\x85 1!é", max_size=60), min_size=1, max_size=8
    )
)
def test_arbitrary_text_matches_tiktoken(tokenizers, texts):
    assert_matches_tiktoken(texts, *tokenizers)


def test_pretokenization_matches_tiktoken_for_every_code_point(tokenizers):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    assert_matches_tiktoken([f"{character}'s" for character in characters], *tokenizers)


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_varied_piece_lengths_and_merge_ties_match_tiktoken(name):
    letters = generate_text(1, 3000).replace(" ", "").replace(".", "")
    sizes = [*range(1, 70), 127, 128, 129, 255, 256, 257, 10_000]
    texts = [
        text[:size]
        for size in sizes
        for text in (letters, "a" * size, "=" * size, " " * size, "漢" * size)
    ]
    assert_matches_tiktoken([*texts, "<|endoftext|>"], *load_tokenizers(name))


def test_unknown_ids_decode_to_null(spark, tokenizers):
    rows = list(enumerate([[64], [], None, [64, None], [-1], [64, 50256]]))
    decoded = bpe.decode(
        table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32())),
        tokenizers[0],
    )
    assert collect_by_id(decoded, "decoded") == dict(
        enumerate([b"a", b"", None, None, None, None])
    )


def encode_then_decode(docs, vocabulary):
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


@pytest.mark.parametrize("there_and_back", [encode_then_decode, bpe.round_trip])
def test_round_trip_handles_edge_case_rows(spark, tokenizers, there_and_back):
    docs = make_edge_case_documents(spark)
    vocabulary = tokenizers[0]
    result = there_and_back(docs, vocabulary)
    rows = result.collect()
    assert len(rows) == 8
    assert all(row.token_ids == tokenizers[1](row.text or "") for row in rows)
    assert all(row.decoded == (row.text or "").encode() for row in rows)
    assert_extra_columns_preserved(result, replaced=["token_ids"])
    assert there_and_back(docs.limit(0), vocabulary).count() == 0
