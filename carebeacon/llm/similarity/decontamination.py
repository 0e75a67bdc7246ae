"""Benchmark decontamination with a prefix-filtered set join, using native DataFrame functions.

A window is a word n-gram of a benchmark item, or the entire item if it is shorter. A document can
contain a window only if it has all of the window's shingles, so with shingles ordered by corpus
frequency, the prefix filter reduces to the single rarest shingle. Documents are joined on that
shingle, the window is aligned using the shingle's offset, out-of-bounds candidates are dropped, and
the rest are verified by exact word comparison. Full texts are never shuffled.

Null text is treated as empty. Each row is evaluated on its own text, whether its `doc_id` is null,
duplicated or unique, and other columns are ignored. Texts are never truncated. Items without words
match nothing. An item with a null id counts toward matched words but is omitted from `item_ids`,
and items that share an id are treated as one. An empty benchmark flags no documents, and an empty
corpus returns no rows.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from carebeacon.llm.support.batches import text_or_empty
from carebeacon.llm.support.keys import MAX_BROADCAST_KEYS, filter_by_key, row_key
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.scratch import materialize

# In lowercased text, a word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Java regex matches enumerated characters with one table lookup, but ranges with a chain of calls.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
)

_SHINGLE_WORDS = 3


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_shingles: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched words) and sorted `item_ids` for each row.

    `benchmark` must have `item_id` and `text` columns. Its shingles are broadcast as 64-bit hashes
    in blocks of about `block_shingles`; each additional block costs another scan of the documents.
    """
    word_counts, matches, item_windows = _find_windows(
        docs, benchmark, window_words, block_shingles
    )
    hit_counts = (
        matches.selectExpr(
            "key", "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy("key")
        .agg(count_distinct("word").alias("n_hit"))
    )
    hit_items = (
        join_many_to_one(matches.select("key", "phrase"), item_windows, "phrase")
        .groupBy("key")
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )
    return join_many_to_one(
        word_counts, hit_counts.join(hit_items, "key"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_shingles: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows that contain no benchmark window, with all columns unchanged."""
    _, matches, _ = _find_windows(docs, benchmark, window_words, block_shingles)
    return filter_by_key(docs, row_key(), matches.select("key").distinct(), "left_anti")


def _find_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts, all window matches, and the window-to-item mapping."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    window_shingles = materialize(
        _build_window_shingles(item_windows.select("phrase").distinct())
    )
    widths = window_shingles.agg(collect_set("width")).first()[0] or [_SHINGLE_WORDS]
    doc_shingles = _build_document_shingles(docs, widths)

    shingle_counts = _union_all(
        materialize(doc_shingles.join(block, "shingle").groupBy("shingle").count())
        for block in _split_into_broadcast_blocks(window_shingles, block_shingles)
    )
    rarest_shingle = F.min(struct("count", "shingle", "offset"))
    prefixes = materialize(
        join_many_to_one(window_shingles, shingle_counts, "shingle", "left")
        .fillna({"count": 0})
        .groupBy("phrase", "length")
        .agg(rarest_shingle.alias("rarest"))
        .filter("rarest.count > 0")
        .select("phrase", "length", "rarest.shingle", "rarest.offset")
    )

    # The prefix scan also retains one row per document to provide its word count.
    is_first_shingle = expr(f"coalesce(position, 0) = 0 AND width = {widths[0]}")
    context_start = greatest(F.col("position") - window_words + 1, lit(0))
    scans = [
        materialize(
            doc_shingles.join(
                block.withColumn("is_prefix", lit(True)), "shingle", "left"
            )
            .filter(F.col("is_prefix") | is_first_shingle)
            .select(
                "key",
                "shingle",
                "position",
                is_first_shingle.alias("opens_row"),
                size("words").cast("long").alias("n_words"),
                context_start.alias("first"),
                when(
                    F.col("is_prefix"),
                    F.slice("words", context_start + 1, 2 * window_words),
                ).alias("nearby"),
            )
        )
        for block in _split_into_broadcast_blocks(prefixes, block_shingles)
    ]
    matches = (
        join_many_to_one(
            _union_all(scans).filter("nearby IS NOT NULL"), prefixes, "shingle"
        )
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .filter(
            "array_join(slice(nearby, greatest(start - first, 0) + 1, length), ' ') = phrase"
        )
        .select("key", "start", "length", "phrase")
    )
    return (
        scans[0].filter("opens_row").select("key", "n_words"),
        materialize(matches),
        item_windows,
    )


def _words(text_col: str) -> Column:
    return array_remove(
        split(_ascii_lower(text_or_empty(text_col)), f"[{_SEPARATORS}]+"), ""
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged.

    `translate` allocates a string per character, and `lower` also affects non-ASCII letters, so
    non-ASCII text is split into long segments that are either pure ASCII or contain no A-Z.
    """

    def lower_if_ascii(col: Column) -> Column:
        return when(octet_length(col) == length(col), lower(col))

    segments = regexp_extract_all(text, lit(r"[A-Z]\p{ASCII}*|[^A-Z]+"), 0)
    lowered = transform(
        segments, lambda segment: lower_if_ascii(segment).otherwise(segment)
    )
    return lower_if_ascii(text).otherwise(concat_ws("", lowered))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = expr(f"sequence(1, greatest(size(words) - {window_words} + 1, 1))")
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter("size(words) > 0")
        .withColumn("start", explode(starts))
        .selectExpr(
            "item_id", f"array_join(slice(words, start, {window_words}), ' ') AS phrase"
        )
        .distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    return (
        windows.withColumn("words", split("phrase", " "))
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {_SHINGLE_WORDS}) AS width",
        )
        .withColumn("offset", explode(expr("sequence(0, length - width)")))
        .select(
            "phrase",
            "length",
            "width",
            "offset",
            _hash_shingle_at("offset").alias("shingle"),
        )
    )


def _build_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word and width. Codegen passes `words` by reference, without copying."""
    return (
        docs.select(row_key().alias("key"), _words("text").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("shingle", _hash_shingle_at("position"))
    )


def _hash_shingle_at(position_col: str) -> Column:
    word_exprs = (
        f"if({i} < width, get(words, {position_col} + {i}), '')"
        for i in range(_SHINGLE_WORDS)
    )
    return xxhash64(*map(expr, word_exprs))


def _split_into_broadcast_blocks(df: DataFrame, block_shingles: int) -> list[DataFrame]:
    """Count the distinct shingles and split them into blocks small enough to broadcast."""
    shingles = df.select("shingle").distinct()
    n_blocks = shingles.count() // block_shingles + 1
    return [
        broadcast(shingles.filter(f"pmod(shingle, {n_blocks}) = {i}"))
        for i in range(n_blocks)
    ]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
