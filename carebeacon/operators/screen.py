"""A Bloom filter stored as a table, which rules out most identifiers with no false negatives.

It is a blocked filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): all bits of an identifier are in one row. It is built with a grouped bitwise OR and
probed with an equi-join, so no single node has to hold the whole filter in memory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carebeacon.schemas import IDENTIFIER_KEY

# A block is four 64-bit words, and a member sets two bits in each. At 16 members per block that
# is two bytes per member, with a false positive rate of about 1 in 700.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_MEMBERS_PER_BLOCK = 16
_MIN_BLOCKS_PER_FILE = 4096


def compute_block_count(num_members: int) -> int:
    """Return the number of blocks needed for a filter with `num_members` members."""
    return max(1, math.ceil(num_members / _MEMBERS_PER_BLOCK))


def build_bloom_filter(members: DataFrame, num_blocks: int) -> DataFrame:
    """Build the Bloom filter for a set of identifiers, with one row per non-empty block."""
    return (
        _with_bit_masks(members, num_blocks)
        .groupBy("block")
        .agg(*(expr(f"bit_or(_{word}) AS {word}") for word in _WORD_COLUMNS))
        .coalesce(math.ceil(num_blocks / _MIN_BLOCKS_PER_FILE))
    )


def probe_bloom_filter(
    candidates: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_alert` to distinct identifiers. False is definitive; true needs an exact lookup."""
    all_bits_set = " AND ".join(
        f"({word} & _{word}) = _{word}" for word in _WORD_COLUMNS
    )
    return (
        _with_bit_masks(candidates, num_blocks)
        .join(bloom_filter, "block", "left")
        .selectExpr(*candidates.columns, f"({all_bits_set}) IS TRUE AS maybe_alert")
    )


def _with_bit_masks(identifiers: DataFrame, num_blocks: int) -> DataFrame:
    key_columns = ", ".join(IDENTIFIER_KEY)

    def bit_expr(hash_index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright(_draws, {6 * hash_index}) & 63 AS INT))"

    masks = [
        f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)} AS _{word}"
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    return identifiers.selectExpr(
        "*",
        f"pmod(xxhash64({key_columns}), {num_blocks:d}) AS block",
        f"xxhash64({key_columns}, 'bits') AS _draws",
    ).selectExpr("*", *masks)
