"""Language-agnostic, document-level features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carebeacon.llm.support.batches import to_utf8_buffers
from carebeacon.llm.support.words import (
    hash_tokens,
    run_start_mask,
    shingles,
    split_words,
)

# Character classes by byte value. Unlisted ASCII bytes default to "symbol".
_CHAR_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

FEATURE_NAMES = (
    *(f"{name}_share" for name in _CHAR_CLASSES),
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "top_phrase_share",
    "repeated_line_share",
    "top_line_share",
)

_HASH_BITS = np.uint64(40)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per `FEATURE_NAMES` entry and one column per text.

    All features are zero for an empty text.
    """
    n_texts = len(texts)
    data, offsets = to_utf8_buffers(texts)
    byte_lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(n_texts) * len(_CHAR_CLASSES), byte_lengths)
    flat_indices += _BYTE_TO_CLASS[data]
    class_counts = np.bincount(
        flat_indices, minlength=n_texts * len(_CHAR_CLASSES)
    ).reshape(n_texts, len(_CHAR_CLASSES))

    words = split_words(texts)
    lines = hash_tokens(pc.split_pattern(texts, "\n"))
    n_words = np.bincount(words.owner, minlength=n_texts)
    n_lines = np.bincount(lines.owner, minlength=n_texts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, values, n_texts) / np.maximum(n_words, 1)

    return np.stack(
        [
            *(class_counts.T / np.maximum(byte_lengths, 1)),
            n_words,
            mean_over_words(words.lengths),
            mean_over_words(words.lengths <= 3),
            mean_over_words(words.lengths >= 20),
            n_words / np.maximum(n_lines, 1),
            *_compute_repetition_ratios(words.hashes, words.owner, n_texts),
            *_compute_repetition_ratios(*shingles(words, 3), n_texts),
            *_compute_repetition_ratios(lines.hashes, lines.owner, n_texts),
        ]
    )


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's duplicate-item ratio, both overall and for its most frequent item."""
    keys = np.sort(
        text_indices.astype(np.uint64) << _HASH_BITS
        | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    duplicate_counts = np.diff(run_starts, append=len(keys)) - 1
    run_text_indices = (keys[run_starts] >> _HASH_BITS).astype(np.int64)
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, run_text_indices, duplicate_counts)
    n_items = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.stack(
            [np.bincount(run_text_indices, duplicate_counts, n_texts), max_duplicates]
        )
        / n_items
    )
