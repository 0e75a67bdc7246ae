"""Hash the words and word shingles of a batch of texts into flat arrays of 64-bit values."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """All words of a batch in input order. `owner` holds the index of each word's source text."""

    hashes: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the resulting words."""
    return hash_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_tokens(token_lists: pa.ListArray) -> WordBatch:
    """Hash the non-empty strings of each list. Every distinct string is hashed once."""
    encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    codes = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    text_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    non_empty = lengths > 0
    return WordBatch(
        hashes[codes[non_empty]], lengths[non_empty], text_indices[non_empty]
    )


def shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each `width`-word shingle. A shorter text is one shingle."""
    n_words = len(words.owner)
    padded_indices = np.append(words.owner, np.full(width, -1))
    padded_hashes = np.append(words.hashes, np.zeros(width, np.uint64))
    hashes = np.zeros(n_words, np.uint64)
    for offset in range(width):
        in_same_text = padded_indices[offset : offset + n_words] == words.owner
        hashes += padded_hashes[offset : offset + n_words] * in_same_text
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    is_shingle_start = in_same_text | run_start_mask(words.owner)
    return hashes[is_shingle_start], words.owner[is_shingle_start]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
