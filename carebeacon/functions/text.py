"""Expressions for cleaning and comparing manually entered text."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

# Maps each precomposed lowercase Latin letter to its unaccented base letter.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes spaces only."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def null_if_blank(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings and null markers such as `NaN` to null."""
    non_blank_pattern = r"(?sU)^\s*+(?!(?i:nan|none|null)\s*+\z)(.*\S)"
    return nullif(regexp_extract(text, non_blank_pattern, 1), lit(""))


def digits_only(text: Column | str) -> Column:
    """Remove everything but ASCII digits. Most values are already clean and skip the regex."""
    text = col(text) if isinstance(text, str) else text
    is_all_digits = ltrim(text, lit(string.digits)) == ""
    return when(is_all_digits, text).otherwise(regexp_replace(text, "[^0-9]+", ""))


def is_placeholder(text: Column | str) -> Column:
    """Check whether the text is empty or one repeated character, like an all-zero card number."""
    return replace(text, substring(text, 1, 1)) == ""


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, remove accents and collapse punctuation and whitespace to single spaces."""
    unaccented = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return trim(
        regexp_replace(regexp_replace(unaccented, r"\p{M}+", ""), r"[^\p{L}0-9]+", " ")
    )


def descending_sort_key(text: Column | str) -> Column:
    """Build a key whose ascending order is the text's descending order, with nulls last.

    Structs compare all fields in the same direction, so `min` over a struct needs this key to
    prefer the highest string. The `G` suffix sorts a prefix after any string that extends it.
    """
    inverted = translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210")
    return coalesce(concat(inverted, lit("G")), lit("H"))
