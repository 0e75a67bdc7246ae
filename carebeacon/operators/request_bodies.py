"""Strict parsing of lookup bodies: `{"identificadores": [{"tipo": "...", "valor": "..."}]}`.

Spark's JSON parser is more permissive than the service in two ways: it coerces the number 123 to
the string "123", and it ignores trailing content after the first value. Nearly all bodies match the
layout above exactly, which rules out both, and take a fast path. The rest get full validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    regexp_replace,
    when,
)

from carebeacon.functions.identifiers import normalize_pairs
from carebeacon.operators.lookups import MAX_IDENTIFIERS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string. The closing quote is optional so that no input causes backtracking.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.?)*+"?)'

# Matches a valid body without escapes or extra keys. Spaces are placeholders for JSON whitespace.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_ENTRY_PATTERN = (
    rf'\{{ "tipo" : {_PLAIN_STRING_PATTERN} , "valor" : {_PLAIN_STRING_PATTERN} \}}'
)
_ENTRY_LIST_PATTERN = (
    rf"\[ {_ENTRY_PATTERN}(?: , {_ENTRY_PATTERN}){{0,{MAX_IDENTIFIERS - 1}}} \]"
)
_CANONICAL_BODY_PATTERN = (
    rf'^ \{{ "identificadores" : {_ENTRY_LIST_PATTERN} \}} \z'.replace(
        " ", r"[ \t\n\r]*+"
    )
)


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each `request_body` into normalised `identificadores`, or set `error` if it is invalid.

    The error is `bad_json`, `bad_shape`, `empty` or `too_many`. Malformed bodies never raise.
    """
    entries = expr(
        """if(_usual,
              from_json(request_body, 'identificadores ARRAY<STRUCT<tipo STRING, valor STRING>>')
                .identificadores,
              transform(_entries, entry ->
                struct(substr(entry._tipo, 2) AS tipo, substr(entry._valor, 2) AS valor)))"""
    )
    error = expr(f"""CASE WHEN _usual THEN NULL
                 WHEN _well_formed IS NOT TRUE THEN 'bad_json'
                 WHEN forall(_entries, entry -> startswith(entry._tipo, '_')
                             AND startswith(entry._valor, '_')) IS NOT TRUE THEN 'bad_shape'
                 WHEN size(_entries) = 0 THEN 'empty'
                 WHEN size(_entries) > {MAX_IDENTIFIERS} THEN 'too_many' END""")
    return (
        requests.withColumn(
            "_usual", col("request_body").rlike(_CANONICAL_BODY_PATTERN)
        )
        .transform(_with_parsed_entries, expr("if(_usual, NULL, request_body)"))
        .withColumn("error", error)
        .withColumn("identificadores", when(isnull("error"), normalize_pairs(entries)))
        .drop("_usual", "_well_formed", "_entries")
    )


def _with_parsed_entries(requests: DataFrame, body: Column) -> DataFrame:
    """Add a `_well_formed` flag and the body's parsed `_entries`, with strings prefixed by `_`.

    Every string in the body is prefixed, so a parsed value without the prefix was not a string. The
    body is then parsed as the first element of a two-element array. The second is an unprefixed
    sentinel, which the body cannot forge and which is only reached after exactly one valid value.
    """
    wrapped_body = concat(
        lit("["), regexp_replace(body, _JSON_STRING_PATTERN, '"_$1'), lit(',"end"]')
    )
    entries_json_expr = (
        "from_json(get(_frame, 0), '_identificadores STRING')._identificadores"
    )
    return (
        requests.withColumn(
            "_frame", from_json(wrapped_body, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("_list", expr(entries_json_expr))
        .selectExpr(
            "* EXCEPT (_frame, _list)",
            "size(_frame) = 2 AND get(_frame, 1) = 'end' AS _well_formed",
            """from_json(if(startswith(_list, '['), _list, NULL),
                         'ARRAY<STRUCT<_tipo STRING, _valor STRING>>') AS _entries""",
        )
    )
