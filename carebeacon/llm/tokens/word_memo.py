"""Word-level encoding cache for tokenizers whose tokens never span word boundaries."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from carebeacon.llm.support.batches import to_binary_array, to_utf8_buffers

# Longer words are not cached, which limits each entry to about 150 bytes.
MAX_WORD_BYTES = 40

_SPACE, _NEWLINE = b" \n"

# Leading bytes of characters that are guaranteed not to be whitespace. In UTF-8, non-ASCII
# whitespace starts with C2, E1, E2 or E3.
_IS_WORD_START_BYTE = np.arange(256) > _SPACE
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# Covers every kind of split point used by `CachedWordEncoder`, between words that often co-occur.
_SPLIT_PROBE_TEXTS = [
    "It's one of the  best,\nin the end.\n\nOf 12 34 \n(é)\t x ",
    " a",
    "\nb",
]

# Maps UTF-8 texts to the packed values of each text.
PackFn = Callable[[list[bytes]], Iterable[bytes]]
# Maps n texts to their concatenated values and the n + 1 offsets that delimit them.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def select_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the narrowest little-endian unsigned dtype that fits every token ID."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def make_uncached_encoder(pack_fn: PackFn, dtype: np.dtype) -> EncodeFn:
    """Return an encoder that passes each text to `pack_fn` without splitting it."""

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = list(pack_fn(texts.cast(pa.large_binary()).to_pylist()))
        values, offsets = to_utf8_buffers(pa.array(packed, pa.large_binary()))
        return values.view(dtype), offsets // dtype.itemsize

    return encode


def make_cached_encoder(
    pack_fn: PackFn, dtype: np.dtype, capacity: int, added_tokens: Sequence[str]
) -> EncodeFn:
    """Return a word-caching encoder, or the uncached one if their outputs differ on probe texts."""
    cached_encoder = CachedWordEncoder(pack_fn, dtype, capacity, added_tokens)
    uncached_encoder = make_uncached_encoder(pack_fn, dtype)
    added_token_probes = (
        f"a \n\n{token}  {token} b\n{token}\nc" for token in added_tokens
    )
    probes = pa.array([*_SPLIT_PROBE_TEXTS, *added_token_probes])
    outputs_match = np.array_equal(
        cached_encoder.encode(probes)[0], uncached_encoder(probes)[0]
    )
    return cached_encoder.encode if outputs_match else uncached_encoder


class CachedWordEncoder:
    """Encodes texts word by word, caching the token IDs of previously seen words.

    A word includes its leading space, while a newline before a word is encoded separately.
    `encode_words` takes UTF-8 words and returns the IDs of each as packed values of `dtype`.
    `capacity` is the cache size in words; it trades memory for speed and does not affect the output.

    A tokenizer treats whitespace before one of its `added_tokens` like trailing whitespace, so
    texts are never split where such a token could start.
    """

    def __init__(
        self,
        encode_words: PackFn,
        dtype: np.dtype,
        capacity: int,
        added_tokens: Sequence[str] = (),
    ):
        self._starts_word = _IS_WORD_START_BYTE.copy()
        self._starts_word[[token.encode()[0] for token in added_tokens]] = False
        self._encode_words = encode_words
        self._dtype = dtype
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of n texts and the n + 1 offsets that delimit them."""
        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = _find_word_offsets(data, text_offsets, self._starts_word)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, offsets = to_utf8_buffers(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return (
            ids.view(self._dtype),
            offsets[first_word_indices] // self._dtype.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        packed = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        for _ in range(
            min(len(cache) + len(miss_indices) - self._capacity, len(cache))
        ):
            cache.popitem()  # Evict the newest entries (LIFO), since frequent words are cached early.
        uncached_words = [words[index] for index in miss_indices]
        for index, word, ids in zip(
            miss_indices,
            uncached_words,
            self._encode_words(uncached_words),
            strict=True,
        ):
            packed[index] = ids
            if len(word) <= MAX_WORD_BYTES:
                cache[word] = ids
        return packed


def _find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _NEWLINE))
    separators = separators[
        is_word_start[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == _NEWLINE] + 1] = True
    return np.flatnonzero(is_boundary)
