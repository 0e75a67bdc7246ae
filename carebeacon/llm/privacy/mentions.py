"""Extract seed and candidate identifier mentions from text, along with their context patterns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

_CONTEXT_CHARS = 80
_MIN_CANDIDATE_CHARS = 6

# Capture the one or two words adjacent to a mention, allowing up to four separator characters.
_LEFT_CONTEXT_PATTERN = (
    r"(?<!\p{L})(?:(\p{L}++)[^\p{L}\p{N}]{1,4})?(\p{L}++)[^\p{L}\p{N}]{0,4}\z"
)
_RIGHT_CONTEXT_PATTERN = (
    r"\A[^\p{L}\p{N}]{0,4}(\p{L}++)(?:[^\p{L}\p{N}]{1,4}(\p{L}++))?"
)


class _MentionMatcher(NamedTuple):
    """An extraction regex, a cheaper prefilter regex (`sign`) and a validator for each match.

    The prefilter must match every text that contains a match of `pattern`.
    """

    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Personal data identifiable by format alone. The lookbehinds and possessive quantifiers do not
# change the matches; they keep time linear and stack depth constant on long alphanumeric runs.
_SEED_MATCHERS = {
    "email": _MentionMatcher(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": _MentionMatcher(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip
    ),
    "card": _MentionMatcher(
        r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}", _is_card_number
    ),
    "phone": _MentionMatcher(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
}
SEED_KINDS = tuple(_SEED_MATCHERS)

# Candidate formats that count as identifiers only when supported by context.
_CANDIDATE_PATTERNS = (
    # Obfuscated email addresses with "at" and "dot" spelled out.
    r"[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    # Colon-separated hexadecimal groups, such as IPv6 and MAC addresses.
    r"\p{XDigit}{1,4}(?::{1,2}\p{XDigit}{1,4}){2,7}(?![\p{L}\p{N}])",
    # Groups of digits.
    r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){5,30}(?![._%+@/-]?[\p{L}\p{N}])",
    # Tokens containing a digit or an at sign.
    r"(?=[\p{L}._%+/-]*+[\p{N}@])@?[\p{L}\p{N}]++(?:[._%+@/-]++[\p{L}\p{N}]++)*+",
)
_CANDIDATE_MATCHER = _MentionMatcher(
    r"(?i)(?<![\p{L}\p{N}._%+@/-])(?:" + "|".join(_CANDIDATE_PATTERNS) + ")",
    r"(?i)[\p{N}@]|[\[( ]at[\]) ]",
    lambda value: length(value) >= _MIN_CANDIDATE_CHARS,
)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return the `start`, `end`, `value` and context `patterns` of each mention.

    `texts` must have `key` and `text` columns. `kind` is set for seeds and null for candidates,
    which never overlap a seed. Each pattern holds a `side` and the `phrase_hash` of the one or two
    adjacent words on that side.
    """
    matchers = [*_SEED_MATCHERS.items(), (None, _CANDIDATE_MATCHER)]
    extractions = [
        when(
            col("text").rlike(matcher.sign),
            struct(
                lit(kind).cast("string").alias("kind"),
                regexp_extract_all("text", lit(matcher.pattern), 0).alias("matches"),
                split("text", matcher.pattern).alias("gaps"),
            ),
        )
        for kind, matcher in matchers
    ]
    match_kind, value = col("kind"), col("value")
    is_valid = coalesce(
        *(
            when(match_kind.eqNullSafe(k), matcher.is_valid(value))
            for k, matcher in matchers
        )
    )
    # Zip before exploding so that each match row does not carry the text's entire `gaps` array.
    zip_expr = "arrays_zip(matches, gaps, slice(gaps, 2, size(gaps)))"
    text_before = col("piece.gaps")
    text_after = col("piece.2")
    matches = (
        texts.select("key", inline(array(*extractions)))
        .selectExpr("key", "kind", f"posexplode({zip_expr}) AS (index, piece)")
        .withColumn("value", col("piece.matches"))
        .filter("value IS NOT NULL")
        .withColumn("valid", is_valid)
        .select(
            "key",
            "kind",
            "index",
            (length(text_before) + length("value")).alias("advance"),
            when(col("valid"), col("value")).alias("value"),
            when(col("valid"), _build_context_patterns(text_before, text_after)).alias(
                "patterns"
            ),
        )
        .distinct()
    )
    # `regexp_extract_all` returns no offsets, so use a running sum of the gap and match lengths.
    offset_window = Window.partitionBy("key", "kind").orderBy("index")
    mentions = (
        matches.repartition("key")
        .withColumn("end", F.sum("advance").over(offset_window))
        .filter("value IS NOT NULL")
        .selectExpr(
            "key", "kind", "end - length(value) AS start", "end", "value", "patterns"
        )
    )
    return _drop_candidates_overlapping_seeds(mentions)


def extract_phrase_hashes(texts: DataFrame) -> DataFrame:
    """Return a `phrase_hash` for every word unigram and bigram in the texts."""
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    unigram_hash = xxhash64("word", lit(""))
    bigram_hash = xxhash64("word", "next")
    return (
        texts.select(words.alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
        )
        .select(explode(array(unigram_hash, bigram_hash)).alias("phrase_hash"))
    )


def _build_context_patterns(text_before: Column, text_after: Column) -> Column:
    def build_pattern(
        side: str, required_word: Column, first_word: Column, second_word: Column
    ) -> Column:
        phrase_hash = xxhash64(first_word, second_word).alias("phrase_hash")
        return when(required_word != "", struct(lit(side).alias("side"), phrase_hash))

    left_context = lower(right(text_before, lit(_CONTEXT_CHARS)))
    right_context = lower(left(text_after, lit(_CONTEXT_CHARS)))
    far_left, near_left = (
        regexp_extract(left_context, _LEFT_CONTEXT_PATTERN, group) for group in (1, 2)
    )
    near_right, far_right = (
        regexp_extract(right_context, _RIGHT_CONTEXT_PATTERN, group) for group in (1, 2)
    )
    return array_compact(
        array(
            build_pattern("before", near_left, near_left, lit("")),
            build_pattern("before", far_left, far_left, near_left),
            build_pattern("after", near_right, near_right, lit("")),
            build_pattern("after", far_right, near_right, far_right),
        )
    )


def _drop_candidates_overlapping_seeds(mentions: DataFrame) -> DataFrame:
    is_seed = col("kind").isNotNull()
    asc_window = Window.partitionBy("key").orderBy("start")
    desc_window = Window.partitionBy("key").orderBy(desc("start"))
    return (
        mentions.withColumn(
            "seed_end", F.max(when(is_seed, col("end"))).over(asc_window)
        )
        .withColumn("seed_start", F.min(when(is_seed, col("start"))).over(desc_window))
        .filter(is_seed | expr("(seed_end > start OR seed_start < end) IS NOT TRUE"))
        .drop("seed_end", "seed_start")
    )
