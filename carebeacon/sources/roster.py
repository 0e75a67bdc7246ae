"""Reader for rosters exported from a spreadsheet as CSV."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_replace

from carebeacon.schemas import TABLE_SCHEMAS, ROSTER, ROSTER_COLUMNS
from carebeacon.sources import files
from carebeacon.sources.threads import map_concurrently
from carebeacon.sources.versions import create_empty_dataframe

# Spreadsheet CSV dialect: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_HIDDEN_FOLDER_PATTERN = re.compile(r"/[_.][^/]*\Z")
_MAX_HEADER_BYTES = 1 << 16
_HEADER_END_PATTERN = re.compile(rb'(?:[^"\r\n]++|"[^"]*+")*+(\r\n?|\n)')


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster file, or a folder of them, into string columns mapped by position.

    Fields may contain newlines, so files are not splittable. Use multiple files for large rosters.
    """
    entries = files.list_files(spark, path, skip=_HIDDEN_FOLDER_PATTERN)
    paths = [entry.path for entry in entries if not entry.is_hidden]
    line_seps = map_concurrently(
        spark, lambda file: _detect_line_separator(spark, file), paths
    )
    dfs = (
        _read_csv(
            spark,
            [file for file, sep in zip(paths, line_seps) if sep == line_sep],
            line_sep,
        )
        for line_sep in sorted(set(line_seps))
    )
    return (
        reduce(DataFrame.union, dfs)
        if paths
        else create_empty_dataframe(spark, TABLE_SCHEMAS[ROSTER])
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    header_match = _HEADER_END_PATTERN.match(
        files.read_head(spark, path, _MAX_HEADER_BYTES)
    )
    return header_match[1].decode() if header_match else "\n"


def _read_csv(spark: SparkSession, paths: list[str], line_sep: str) -> DataFrame:
    """Read CSV files that share a line separator.

    CRLF files are split on LF and the trailing CR is stripped afterwards, because the parser
    would also normalize a two-character separator inside quoted fields.
    """
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "lineSep": line_sep[-1],
        **CSV_OPTIONS,
    }
    if line_sep == "\r\n":
        options["comment"] = (
            "\r"  # Skip blank lines, which are a lone CR after splitting on LF.
        )
    df = spark.read.csv(
        list(map(files.escape_glob, paths)), TABLE_SCHEMAS[ROSTER], **options
    )
    if line_sep != "\r\n":
        return df
    last_col = ROSTER_COLUMNS[-1]
    return df.withColumn(
        last_col, nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    )
