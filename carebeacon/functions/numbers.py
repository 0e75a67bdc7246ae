"""Expressions for numeric parsing, lossless casts and exact percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, when
from pyspark.sql.types import DataType, FractionalType


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded with spaces, as a bigint; null if invalid."""
    return regexp_extract(text, r"^ *+([0-9]{1,18}) *+\z", 1).try_cast("bigint")


def as_text(value: Column, stored_type: DataType) -> Column:
    """Cast a value to string, formatting integral floats without a fractional part.

    Tools that store nullable integer columns as floats would otherwise turn id 123 into `123.0`.
    """
    if not isinstance(stored_type, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )


def try_cast_exact(
    value: Column, stored_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to `target_type` via its string form; null if that is invalid for the type."""
    return (
        value
        if stored_type == target_type
        else as_text(value, stored_type).try_cast(target_type)
    )


def percent(numerator: str, denominator: str) -> Column:
    """Compute a percentage to two decimal places, or null if `denominator` is 0.

    Both arguments are SQL expressions. Halves round away from zero. Uses decimal division,
    because in floating point 201 of 20,000 would round to 1.0 instead of 1.01.
    """
    percent_sql = (
        f"CAST({numerator} AS DECIMAL(19, 0)) * 100 / nullif({denominator}, 0)"
    )
    return expr(f"CAST(round({percent_sql}, 2) AS DOUBLE)")
