"""Linear-time byte-level BPE using longest-match search with backtracking.

Two tokens are compatible if applying BPE merges to their concatenated bytes yields the same two
tokens. A token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are
compatible (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore
tries the longest token at each position, then shorter ones, and backtracks when none is compatible.
Only one such sequence reaches any given position, so a failed position is never revisited.
"""

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carebeacon.llm.support.batches import (
    to_binary_array,
    to_list_array,
    ship_package,
    to_utf8_buffers,
    with_arrow_udf_columns,
)
from carebeacon.llm.tokens.pieces import (
    SPLIT_PATTERN,
    pinned_split_pattern,
    parse_ranks,
)
from carebeacon.llm.tokens.word_memo import CachedWordEncoder, select_id_dtype

_MAX_CACHED_PAIRS = 340_000


def encode_documents(
    docs_df: DataFrame, ranks_path: str, with_ids: bool = True
) -> DataFrame:
    """Encode `text` with a `.tiktoken` rank file, without special tokens, and decode it again.

    Adds `n_tokens`, `ids_sha256` (hash of the space-separated decimal ids), `decoded_sha256` (hash
    of the decoded bytes, for verifying a lossless round trip) and, if `with_ids` is set, `ids`.

    Returns one row per input row, regardless of other columns. Existing columns with these names
    are replaced. Null text is treated as empty and produces no ids. Runtime is linear in the text
    length, even for a single long word.
    """
    codec_args = Path(ranks_path).read_bytes(), pinned_split_pattern()

    def encode(texts: pa.Array) -> list:
        codec = load_codec(*codec_args)
        ids, offsets = codec.encode(texts)
        columns = [
            np.diff(offsets),
            _sha256_hex_digests(codec.spell(ids, offsets), skip=1),
            _sha256_hex_digests(codec.decode(ids, offsets)),
        ]
        return (
            [*columns, to_list_array(ids.astype(np.int32), offsets)]
            if with_ids
            else columns
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_arrow_udf_columns(
        docs_df, encode, f"{schema}, ids array<int>" if with_ids else schema, "text"
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into `decoded`, replacing it if present. Null gives empty bytes; unknown ids raise."""
    codec_args = Path(ranks_path).read_bytes(), pinned_split_pattern()
    ship_package(encoded_df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        return (
            load_codec(*codec_args)
            .decode(ids.flatten().to_numpy(), offsets)
            .cast(pa.binary())
        )

    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))


class ByteCodec:
    """Byte-level BPE encoder and decoder for one vocabulary.

    Bytes are stored as Latin-1 characters because the Aho-Corasick automaton matches strings.
    `pattern` is the result of `pinned_split_pattern`, computed once for all tasks.
    """

    def __init__(
        self, ranks: dict[bytes, int], pattern: str, remembered_words: int = 250_000
    ):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._nothing = (
            max(ranks.values()) + 1
        )  # Empty sentinel token that precedes every piece.
        self._tokens = [""] * (self._nothing + 1)
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_proper_prefix(token) for token in self._tokens]
        self._compatible: dict[int, bool] = {}
        self._bytes = pa.array([token.encode("latin-1") for token in self._tokens[:-1]])
        self._decimals = pa.array([f" {rank}" for rank in range(self._nothing)])
        self._split = regex.compile(pattern).findall
        self._split_ascii = regex.compile(
            SPLIT_PATTERN
        ).findall  # Faster, and equivalent on ASCII.
        self._dtype = select_id_dtype(self._nothing)
        self._memo = CachedWordEncoder(
            self._encode_words, self._dtype, remembered_words
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the n + 1 offsets delimiting them."""
        return self._memo.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the decoded bytes of each text."""
        return _concat_token_bytes(self._bytes, ids, offsets)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Format the ids of each text as decimal numbers, each prefixed with a space."""
        return _concat_token_bytes(self._decimals, ids, offsets)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        type_code = self._dtype.char
        for word in words:
            ids = []
            split = self._split_ascii if word.isascii() else self._split
            for piece in split(word.decode()):
                ids += self._encode_piece(piece.encode().decode("latin-1"))
            yield array(type_code, ids).tobytes()

    def _encode_piece(self, piece: str) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        lengths = self._lengths
        prefix_ids = self._shorter
        sentinel = self._nothing
        pair_cache, size = self._compatible, len(piece)
        longest_match = [sentinel] * (size + 1)
        for end_index, (token, end_offset) in self._automaton.iter(piece):
            longest_match[end_index - end_offset] = token

        ids, failed_positions = [sentinel], set()
        position, token = 0, longest_match[0]
        while position < size:
            end = position + lengths[token]
            is_valid = end not in failed_positions and pair_cache.get(
                ids[-1] * sentinel + token
            )
            if is_valid is None:
                is_valid = self._remember_pair(ids[-1], token)
            if is_valid:
                ids.append(token)
                position, token = end, longest_match[end]
            elif prefix_ids[token] != sentinel:
                token = prefix_ids[token]
            else:
                failed_positions.add(position)
                token = ids.pop()
                position -= lengths[token]
        return ids[1:]

    def _remember_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        pair = [token for token in (self._tokens[left], self._tokens[right]) if token]
        is_compatible = self._merge_by_rank("".join(pair)) == pair
        self._compatible[left * self._nothing + right] = is_compatible
        return is_compatible

    def _merge_by_rank(self, text: str) -> list[str]:
        """Apply the standard BPE algorithm. Quadratic, but only run on the bytes of two tokens."""
        parts = list(text)
        get_rank = self._ranks.get
        sentinel = self._nothing
        while ranks := [
            get_rank(left + right, sentinel) for left, right in pairwise(parts)
        ]:
            min_rank = min(ranks)
            if min_rank == sentinel:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self._tokens[min_rank]]
        return parts

    def _longest_proper_prefix(self, token: str) -> int:
        for length in range(len(token) - 1, 0, -1):
            if token[:length] in self._ranks:
                return self._ranks[token[:length]]
        return self._nothing


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes, pattern: str) -> ByteCodec:
    """Build a codec from the contents of a rank file. Each worker caches it across tasks."""
    return ByteCodec(parse_ranks(rank_file), pattern)


def _concat_token_bytes(
    lookup_table: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, byte_offsets = to_utf8_buffers(lookup_table.take(ids))
    return to_binary_array(data, byte_offsets[offsets])


def _sha256_hex_digests(values: pa.Array, skip: int = 0) -> list[str]:
    data, offsets = to_utf8_buffers(values)
    bounds = pairwise(offsets.tolist())
    return [
        hashlib.sha256(data[start + skip : end]).hexdigest() for start, end in bounds
    ]
