"""Tokenizers that return character offsets, backed by a `tokenizer.json` or a tiktoken rank file."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from carebeacon.llm.tokens.pieces import SPLIT_PATTERN, parse_ranks

# By convention, this token takes the first id after those in the rank file.
_END_OF_TEXT = "<|endoftext|>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Equivalent to SPLIT_PATTERN, but matches whitespace in chunks so that long runs don't overflow
# tiktoken's stack.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?>\s{512}(?=\s\s))*\s+(?!\S)"
)


class OffsetTokenizer(Protocol):
    """A tokenizer that reports character offsets. `controls` lists its special tokens."""

    controls: Sequence[str]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the (start, end) range of code points each token overlaps."""

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""


def load_offset_tokenizer(definition: bytes, markers: Sequence[str]) -> OffsetTokenizer:
    """From the content of a `tokenizer.json` or a rank file. Markers that it lacks get new ids."""
    tokenizer_cls = (
        _HuggingFaceTokenizer
        if definition.lstrip().startswith(b"{")
        else _TiktokenTokenizer
    )
    return tokenizer_cls(definition, markers)


class _HuggingFaceTokenizer:
    """Adapter for the Hugging Face `tokenizers` library, which tracks offsets natively."""

    def __init__(self, definition: bytes, markers: Sequence[str]):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(markers))
        self._tokenizer.post_processor = (
            None  # A post-processor could trim spaces from offsets.
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.controls = [token.content for token in added_tokens if token.special]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class _TiktokenTokenizer:
    """Byte-level BPE adapter. Tokens cover the text without gaps, so offsets are cumulative lengths."""

    def __init__(self, definition: bytes, markers: Sequence[str]):
        ranks = parse_ranks(definition)
        self.controls = [_END_OF_TEXT, *markers]
        special_ids = {
            name: rank
            for rank, name in enumerate(self.controls, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_CHUNKED_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        tokens = [b""] * self._encoding.n_vocab
        for token, rank in [
            *ranks.items(),
            *zip(map(str.encode, special_ids), special_ids.values()),
        ]:
            tokens[rank] = token
        # For each token: how many characters start in it, and whether it begins mid-character.
        self._started = np.array(
            [len(tok.translate(None, _UTF8_CONTINUATION_BYTES)) for tok in tokens]
        )
        self._continued = np.array(
            [tok != tok.lstrip(_UTF8_CONTINUATION_BYTES) for tok in tokens]
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._started[ids]
        ends = char_counts.cumsum()
        return ids, np.column_stack([ends - char_counts - self._continued[ids], ends])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())
