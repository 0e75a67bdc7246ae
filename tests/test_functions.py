"""Column function tests with hand-computed expected values. All numbers and names are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import Column, col, lit
from pyspark.sql.types import BooleanType

from carebeacon.functions.dates import to_local_date, stored_date, parse_manual_date
from carebeacon.functions.identifiers import normalize_identifier, normalize_source
from carebeacon.functions.numbers import as_text, percent, parse_unsigned_int
from carebeacon.functions.signing import epoch_seconds
from carebeacon.functions.text import (
    descending_sort_key,
    normalize_name,
    is_placeholder,
    null_if_blank,
    strip_whitespace,
)
from carebeacon.sources.tables import create_local_dataframe
from tests.rows import parse_utc, values


@pytest.fixture
def check(spark):
    """Assert that an expression over a column `x` maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "STRING") -> None:
        df = create_local_dataframe(
            spark, [{"x": value} for value in cases], f"x {data_type}"
        )
        if not isinstance(expression, Column):
            expression = expression(df["x"], df.schema["x"].dataType)
        assert dict(zip(cases, df.select(expression).toArrow()[0].to_pylist())) == cases

    return assert_cases


def test_numeric_identifiers_keep_only_ascii_digits(check):
    cases = {
        "000.000.001-02": "00000000102",
        "12": "12",
        "abc": "",
        "１２3": "3",
        None: None,
    }
    check(normalize_identifier(lit("cpf"), col("x")), cases)


def test_other_identifiers_are_only_stripped(check):
    check(normalize_identifier(lit("CPF"), col("x")), {"\t1 -2\xa0": "1 -2"})


def test_strip_whitespace_matches_unicode_definition(spark):
    char_expr = "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS x"
    whitespace_df = (
        spark.range(0xD800)
        .selectExpr("id", char_expr)
        .filter(strip_whitespace("x") == "")
    )
    # Python also treats the four ASCII separators as whitespace; Unicode does not.
    expected = [
        code for code in range(0xD800) if chr(code).isspace() and not 28 <= code <= 31
    ]
    assert values(whitespace_df, "id") == expected


def test_handles_long_whitespace_runs(check):
    spaces = " " * 300_000
    check(
        strip_whitespace("x"),
        {f"{spaces}a{spaces}b{spaces}": f"a{spaces}b", spaces: ""},
    )
    check(
        null_if_blank("x"),
        {
            f"{spaces}nan{spaces}b{spaces}": f"nan{spaces}b",
            f"{spaces}nan{spaces}": None,
        },
    )


def test_blanks_and_null_markers_become_null(check):
    cases = {" NaN ": None, "\t": None, "NULL\n": None, " 07 ": "07", "nano": "nano"}
    check(null_if_blank("x"), cases)


def test_normalize_source_collapses_whitespace_and_is_case_sensitive(check):
    cases = {" e-SUS \t APS": "e-SUS APS", "e-sus aps": None, "SIM": None, None: None}
    check(normalize_source(col("x")), cases)


def test_is_placeholder_detects_single_repeated_character(check):
    check(
        is_placeholder("x"),
        {"": True, "0": True, "0000": True, "..": True, "0010": False},
    )


def test_parse_unsigned_int(check):
    cases = {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "-1": None,
        "1\n": None,
        "1.0": None,
    }
    check(parse_unsigned_int("x"), cases)


def test_as_text_formats_integral_floats_as_integers(check):
    cases = {123.0: "123", 7e14: "700000000000000", 1.5: "1.5", 1e30: "1.0E30"}
    check(as_text, cases, "DOUBLE")


def test_percent_is_exact_and_rounds_half_away_from_zero(check):
    cases = {
        (1, 32): 3.13,
        (201, 20_000): 1.01,
        (-1, 32): -3.13,
        (0, 0): None,
        (2**62,) * 2: 100.0,
    }
    check(percent("x[0]", "x[1]"), cases, "ARRAY<BIGINT>")


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "STRING",
            {
                "2025-03-04T23:59:00-03:00": date(2025, 3, 4),
                "\t20250304": date(2025, 3, 4),
                "20250304  x": None,
                "2025-3-4": None,
                "2025-0304": None,
                "2025": None,
                "2025-02-29": None,
                "0000-01-01": None,
            },
        ),
        (
            "BIGINT",
            {1736860800: date(2025, 1, 14), -1: date(1969, 12, 31), -(2**62): None},
        ),
        (
            "BIGINT",
            {17 * 10**11: None, 17 * 10**14: None, 10**17: None, 17 * 10**17: None},
        ),
        (
            "DOUBLE",
            {86399.5: date(1970, 1, 1), -0.5: date(1969, 12, 31), float("inf"): None},
        ),
        ("TIMESTAMP", {parse_utc("2025-03-04 23:30"): date(2025, 3, 4)}),
        ("TIMESTAMP_NTZ", {datetime(2025, 3, 4, 23, 30): date(2025, 3, 4)}),
    ],
)
def test_stored_date_parses_supported_types(check, kind, cases):
    check(stored_date, cases, kind)


def test_stored_date_rejects_unsupported_types(spark):
    with pytest.raises(TypeError):
        stored_date(lit(True), BooleanType())


def test_parse_manual_date(check):
    expected = date(1990, 2, 1)
    check(
        parse_manual_date("x"),
        {"01/02/1990": expected, " 1990-02-01": expected, "31/02/1990": None, "": None},
    )


def test_to_local_date_uses_given_time_zone(check):
    cases = {
        parse_utc("2026-01-02 02:59"): date(2026, 1, 1),
        parse_utc("2026-01-02 03:00"): date(2026, 1, 2),
    }
    check(to_local_date("x", "America/Sao_Paulo"), cases, "TIMESTAMP")


def test_epoch_seconds_accepts_seconds_and_milliseconds(check):
    cases = {
        "1736860800": 1736860800,
        " +1736860800999 ": 1736860800,
        "999999999999": 999999999999,
        "-1000000000000": -(10**12),
        "9" * 19: None,
        "1.5": None,
        "": None,
    }
    check(epoch_seconds("x"), cases)


def test_normalize_name_folds_case_accents_and_whitespace(check):
    decomposed = "Zoe\N{COMBINING ACUTE ACCENT} D'Aço"
    check(
        normalize_name("x"), {"  ZOÉ \n d'AÇO ": "zoe d aco", decomposed: "zoe d aco"}
    )


def test_descending_sort_key_reverses_string_order_with_nulls_last(spark):
    texts = ["", "1", "10", "9", "a", "a\0", "ab", "é", chr(0xFFEE), chr(0x1F600)]
    df = create_local_dataframe(
        spark, [{"x": text} for text in [None, *texts]], "x STRING"
    )
    ordered = [row.x for row in df.orderBy(descending_sort_key("x")).collect()]
    assert ordered == [*sorted(texts, reverse=True), None]
