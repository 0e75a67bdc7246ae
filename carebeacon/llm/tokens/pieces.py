"""Pre-tokenization pattern and rank file parsing for byte-level BPE."""

import base64
import sys
from functools import cache
from itertools import chain

import numpy as np
import regex
import tiktoken

# Matches contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the contents of a `.tiktoken` file into a token-to-rank mapping."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return {token: rank for token, rank in ranks.items() if token}


@cache
def pinned_split_pattern() -> str:
    """Return `SPLIT_PATTERN` for the `regex` module, pinned to tiktoken's letter and digit classes.

    The two libraries use different Unicode versions. A character that only one of them classifies
    as a letter would be pre-tokenized differently, causing training-serving skew in the token ids.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        regex_codes = _to_code_points("".join(regex.findall(f"{category}+", all_chars)))
        tiktoken_codes = _to_code_points(_match_with_tiktoken(category, all_chars))
        added = _format_char_ranges(np.setdiff1d(tiktoken_codes, regex_codes))
        removed = _format_char_ranges(np.setdiff1d(regex_codes, tiktoken_codes))
        char_class = f"[{category}{added}]"
        pattern = pattern.replace(
            category, f"[{char_class}--[{removed}]]" if removed else char_class
        )
    return f"(?V1){pattern}"


def _match_with_tiktoken(pattern: str, text: str) -> str:
    """Return the text that tiktoken matches. With a single-byte vocabulary, ids are the matched bytes."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(matcher.encode_ordinary(text)).decode()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _format_char_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs if len(run))
