"""Tests that the backtracking BPE encoder produces the same token IDs as tiktoken."""

import base64
import random
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carebeacon.llm.queries import (
    BYTE_RANKS,
    byte_bpe_digests,
    read_corpus_table,
    resolve_tokenizer_path,
)
from carebeacon.llm.tokens.byte_bpe import ByteCodec, decode_documents, encode_documents
from carebeacon.llm.tokens.pieces import SPLIT_PATTERN, pinned_split_pattern
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    sha256,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def build_codec_and_reference(
    ranks: dict[bytes, int],
) -> tuple[ByteCodec, tiktoken.Encoding]:
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return ByteCodec(ranks, pinned_split_pattern()), tiktoken.Encoding(
        "test", **encoding_kwargs
    )


def read_ranks(filename: str) -> dict[bytes, int]:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(filename)).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in lines if token != b"="
    }


def assert_same_token_ids(
    encoders: tuple[ByteCodec, tiktoken.Encoding], texts: list[str]
) -> None:
    codec, reference = encoders
    token_ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert token_ids[start:end].tolist() == reference.encode_ordinary(text), ascii(
            text[:80]
        )
    assert codec.decode(token_ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.fixture(scope="module")
def english():
    return build_codec_and_reference(read_ranks(BYTE_RANKS))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\r\x1c\x85\xa0\u2003'stlv1.é"), max_size=6))
def test_matches_tiktoken_on_arbitrary_text(english, texts):
    assert_same_token_ids(english, texts)


def test_matches_tiktoken_with_multilingual_vocabulary():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "Привет, мир! こんにちは世界 مرحبا"
    ]
    assert_same_token_ids(
        build_codec_and_reference(read_ranks("byte_bpe_multi_50k.tiktoken")), texts
    )


def test_pretokenization_matches_tiktoken_across_unicode():
    # Merges never cross a pre-token boundary, so these reveal how the next character was classified.
    tokens = [bytes([value]) for value in range(256)]
    tokens += [
        bytes([first, second]) for first in b"a1" for second in range(0xC2, 0xF5)
    ]
    characters = [
        chr(code_point)
        for code_point in range(0x80, 0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}1{char}" for char in batch)
        for batch in batched(characters, 64)
    ]
    assert_same_token_ids(
        build_codec_and_reference({token: rank for rank, token in enumerate(tokens)}),
        texts,
    )


def test_matches_tiktoken_on_very_long_words(english):
    random_word = "".join(random.Random(0).choices("abe", k=30_000))
    assert_same_token_ids(
        english,
        ["a" * 30_001, "=" * 20_003, "ab" * 9_000, random_word, " " * 999 + "x"],
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_random_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode(): 0 for _ in range(25)
    }
    tokens = [bytes([value]) for value in range(256)] + list(merged_tokens)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    assert_same_token_ids(
        build_codec_and_reference({token: rank for rank, token in enumerate(tokens)}),
        texts,
    )


def test_cache_eviction_does_not_change_token_ids(english):
    small_cache_codec = ByteCodec(
        read_ranks(BYTE_RANKS), pinned_split_pattern(), remembered_words=25
    )
    encoders = small_cache_codec, english[1]
    for start in range(0, 60, 7):
        assert_same_token_ids(
            encoders, [" ".join(f"w{n}" for n in range(start, start + 20))]
        )


def test_edge_case_rows_round_trip(spark, english):
    texts = [*EDGE_CASE_TEXTS, "one", "one"]
    doc_ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 2, 2]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "n_tokens", "decoded"
    )
    path = resolve_tokenizer_path(BYTE_RANKS)
    result_df = decode_documents(encode_documents(docs_df, path), path)
    assert collect_sorted_tuples(
        result_df, "doc_id", "ids", "decoded"
    ) == sort_nulls_first(
        (doc_id, english[1].encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in zip(doc_ids, texts)
    )
    assert encode_documents(documents(spark, []), path).collect() == []


def test_sample_digests_match_tiktoken(spark, sample_dir, english):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = english[1].encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert collect_sorted_tuples(byte_bpe_digests(spark, sample_dir)) == expected
