"""Document fingerprints based on polynomial prefix hashes.

A single pass over a text computes the hashes of all its prefixes. Any two spans can then be
compared in constant time, and the longest common extension of two positions is found by binary
search.

A fingerprint is a compact sample of those hashes, `length:full_hash:prefix_hashes:suffix_hashes`,
taken at checkpoint lengths that grow by about 25%. It can be stored and compared later without the
original texts. The hashes are not cryptographic: they resist accidental collisions only.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carebeacon.llm.support.batches import with_arrow_udf_columns

# (base, prime modulus) for two independent hashes. Products of residues fit in 64 bits.
_HASH_PARAMS = ((911_382_323, 2_147_483_647), (972_663_749, 2_147_483_629))

# Prefix and suffix lengths sampled by a fingerprint. The range covers any possible text length.
_CHECKPOINT_LENGTHS = list(
    accumulate(range(100), lambda length, _: length + max(length // 4, 1), initial=1)
)
_CHARS_PER_CHECKPOINT = 4


class PrefixHashes:
    """Polynomial hashes of every prefix of a text. Positions are measured in code points."""

    def __init__(self, text: str):
        self.length = len(text)
        self._powers = _powers(self.length.bit_length())
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        )
        # Modular reduction is deferred until read: 2^32 residues can be summed without overflow.
        self._sums = np.zeros((len(_HASH_PARAMS), self.length + 1), np.int64)
        for sums, powers, (_, modulus) in zip(self._sums, self._powers, _HASH_PARAMS):
            np.cumsum(code_points * powers[: self.length] % modulus, out=sums[1:])

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the spans of `length` characters at `start` and `other_start` match."""
        max_length = min(self.length - start, other.length - other_start)
        if min(start, other_start, length) < 0 or length > max_length:
            raise IndexError("The span does not lie inside both texts")
        for row, (_, modulus) in enumerate(_HASH_PARAMS):
            self_hash = self._sums.item(row, start + length) - self._sums.item(
                row, start
            )
            other_hash = other._sums.item(row, other_start + length) - other._sums.item(
                row, other_start
            )
            self_hash *= other._powers.item(row, other_start)
            other_hash *= self._powers.item(row, start)
            if (self_hash - other_hash) % modulus:
                return False
        return True

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length of the longest common prefix starting at the given positions."""
        max_length = min(self.length - start, other.length - other_start)
        return _binary_search_max(
            max_length, lambda n: self.spans_equal(start, other, other_start, n)
        )

    def common_extension_before(
        self, end: int, other: "PrefixHashes", other_end: int
    ) -> int:
        """Return the length of the longest common suffix ending at the given positions."""
        max_length = min(end, other_end)
        return _binary_search_max(
            max_length, lambda n: self.spans_equal(end - n, other, other_end - n, n)
        )

    def fingerprint(self) -> str:
        """Return the serialized fingerprint. Equal texts have equal fingerprints."""
        full_hash = "".join(
            f"{sums[-1] % prime:08x}"
            for sums, (_, prime) in zip(self._sums, _HASH_PARAMS)
        )
        sums, (base, modulus) = self._sums[0], _HASH_PARAMS[0]
        checkpoints = np.array(
            _CHECKPOINT_LENGTHS[: bisect_right(_CHECKPOINT_LENGTHS, self.length)],
            np.int64,
        )
        inverse_power = pow(base, -self.length, modulus)
        suffix_hashes = (
            (sums[-1] - sums[self.length - checkpoints]) % modulus * inverse_power
        )
        return f"{self.length}:{full_hash}:{_encode_hashes(sums[checkpoints] % modulus)}:{_encode_hashes(suffix_hashes % modulus)}"


def likeness(left: str, right: str) -> float:
    """Estimate the fraction of the longer text in a common prefix or suffix, from fingerprints.

    The result is 1 only for equal texts, and is otherwise at least 80% of the exact fraction.
    """
    if left == right:
        return 1.0
    lengths, _, prefixes, suffixes = zip(left.split(":"), right.split(":"))
    min_length, max_length = sorted(map(int, lengths))
    return (
        min(
            _matching_prefix_length(*prefixes) + _matching_prefix_length(*suffixes),
            min_length,
        )
        / max_length
    )


def fingerprint_documents(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Add the `fingerprint` of `text` and compare it with each text column in `other_cols`.

    For each column `x`, this adds `x_fingerprint`, the fingerprint similarity `near_x`, and the
    exact common prefix and suffix lengths `x_common_start` and `x_common_end`.

    Each input row produces one output row regardless of its other columns. Existing columns with
    an output name are overwritten. Null text is treated as empty, and two empty texts have
    similarity 1. Memory usage is about 50 bytes per character.
    """

    def fingerprint_row(text: str, *other_texts: str) -> list:
        hashes = PrefixHashes(text)
        row = [hashes.fingerprint()]
        for other in map(PrefixHashes, other_texts):
            fingerprint = other.fingerprint()
            row += [
                fingerprint,
                likeness(row[0], fingerprint),
                hashes.common_extension(0, other, 0),
                hashes.common_extension_before(hashes.length, other, other.length),
            ]
        return row

    def fingerprint_batch(*columns: pa.Array) -> list:
        return list(
            zip(*map(fingerprint_row, *(column.to_pylist() for column in columns)))
        )

    schema_template = "{0}_fingerprint string, near_{0} double, {0}_common_start long, {0}_common_end long"
    schema = ", ".join(["fingerprint string", *map(schema_template.format, other_cols)])
    return with_arrow_udf_columns(docs, fingerprint_batch, schema, "text", *other_cols)


def with_fingerprint_similarity(
    df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add or replace `likeness`, the similarity of two fingerprint columns; null if either is."""

    def compute_similarity(left_values: pa.Array, right_values: pa.Array) -> list:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return [[likeness(*pair) if all(pair) else None for pair in pairs]]

    return with_arrow_udf_columns(
        df, compute_similarity, "likeness double", left_col, right_col
    )


@lru_cache(maxsize=24)
def _powers(bits: int) -> np.ndarray:
    """Return the first 2^bits modular powers of each base."""
    powers = np.ones((len(_HASH_PARAMS), 1 << bits), np.int64)
    for row, (base, modulus) in zip(powers, _HASH_PARAMS):
        for n_filled in (1 << bit for bit in range(bits)):
            row[n_filled : 2 * n_filled] = (
                row[:n_filled] * pow(base, n_filled, modulus) % modulus
            )
    return powers


def _binary_search_max(upper_bound: int, predicate: Callable[[int], bool]) -> int:
    """Return the largest count up to `upper_bound` that satisfies a monotonic predicate, or 0."""
    return bisect_left(
        range(1, upper_bound + 1), True, key=lambda count: not predicate(count)
    )


def _encode_hashes(hashes: np.ndarray) -> str:
    """Encode the low 24 bits of each hash as four base64 characters."""
    low_bytes = hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return base64.urlsafe_b64encode(low_bytes.tobytes()).decode()


def _matching_prefix_length(left: str, right: str) -> int:
    def checkpoint_matches(count: int) -> bool:
        checkpoint = slice(
            _CHARS_PER_CHECKPOINT * (count - 1), _CHARS_PER_CHECKPOINT * count
        )
        return left[checkpoint] == right[checkpoint]

    count = _binary_search_max(
        min(len(left), len(right)) // _CHARS_PER_CHECKPOINT, checkpoint_matches
    )
    return _CHECKPOINT_LENGTHS[count - 1] if count else 0
