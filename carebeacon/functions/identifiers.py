"""Normalization of personal identifiers and event provenance sources."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, struct, transform, trim, when

from carebeacon.functions.text import digits_only, strip_whitespace
from carebeacon.vocabulary import NUMERIC_IDENTIFIERS, PROVENANCE_SOURCES


def normalize_identifier(id_type: Column, value: Column) -> Column:
    """Keep only the digits of a CPF or CNS; strip surrounding whitespace from other identifiers."""
    is_numeric = id_type.isin(*NUMERIC_IDENTIFIERS)
    return when(is_numeric, digits_only(value)).otherwise(strip_whitespace(value))


def normalize_pairs(pairs: Column | str) -> Column:
    """Normalize each value in an array of (tipo, valor), preserving order and duplicates."""

    def normalize_pair(pair: Column) -> Column:
        id_type = pair["tipo"]
        value = normalize_identifier(id_type, pair["valor"])
        return struct(id_type.alias("tipo"), value.alias("valor"))

    return transform(pairs, normalize_pair)


def normalize_source(source: Column) -> Column:
    """Return the matching provenance source after normalizing whitespace, or null if unknown."""
    normalized = trim(regexp_replace(source, r"\p{IsWhite_Space}+", " "))
    exact_match = when(source.isin(*PROVENANCE_SOURCES), source)
    return exact_match.when(normalized.isin(*PROVENANCE_SOURCES), normalized)
