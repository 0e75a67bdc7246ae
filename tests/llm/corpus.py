"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession

from carebeacon.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "naïve café 東京 😀 e\u0301 ΟΔΟΣ İ",
    "it's we'll 'd  x\n\n\ny \n z\u00a0\u00a0w \u3000v \x1c\x00 \u2028end  ",
    "12345 6.7 ½ ٣ <|endoftext|> \\ \x85a \x0bb",
]


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples, with at most `num_partitions` partitions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(num_partitions)


def documents(
    spark: SparkSession, texts: list[str | None], doc_ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame, using sequential IDs unless `doc_ids` is given."""
    return table(
        spark,
        "doc_id long, text string",
        list(zip(doc_ids or range(len(texts)), texts)),
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*column_names, "a.b"))
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    """Generate a string of random alphabetic words."""
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        str(n).translate(str.maketrans("0123456789", "etaoinshrd")) for n in word_ids
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
