"""Tests that hash-based span comparison agrees with direct string comparison."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carebeacon.llm.similarity.fingerprints import (
    PrefixHashes,
    fingerprint_documents,
    likeness,
    with_fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text("ab\0😀", max_size=40)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXT_STRATEGY, TEXT_STRATEGY, st.data())
def test_longest_common_extension_at_arbitrary_offsets(left, right, data):
    i = data.draw(st.integers(0, len(left)))
    j = data.draw(st.integers(0, len(right)))
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    assert left_hashes.common_extension(i, right_hashes, j) == len(
        commonprefix([left[i:], right[j:]])
    )
    reversed_prefixes = [left[:i][::-1], right[:j][::-1]]
    assert left_hashes.common_extension_before(i, right_hashes, j) == len(
        commonprefix(reversed_prefixes)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_similarity_is_close_lower_bound_on_exact_overlap(
    prefix, left_middle, right_middle, suffix
):
    texts = [prefix + left_middle + suffix, prefix + right_middle + suffix]
    similarity = likeness(*(PrefixHashes(text).fingerprint() for text in texts))
    assert (similarity == 1) == (left_middle == right_middle)
    if left_middle != right_middle:
        common_length = len(commonprefix(texts)) + len(
            commonprefix([text[::-1] for text in texts])
        )
        exact_similarity = min(common_length, *map(len, texts)) / max(map(len, texts))
        assert 0.8 * exact_similarity <= similarity <= exact_similarity


def test_out_of_bounds_span_raises_index_error():
    with pytest.raises(IndexError):
        PrefixHashes("abc").spans_equal(1, PrefixHashes("abc"), 0, 3)


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(0), 500_000)
    pairs = [(text, text or "") for text in EDGE_CASE_TEXTS]
    pairs += [(long_text, long_text[:-1] + "!"), ("a", None), ("a", None)]
    docs_df = with_conflicting_columns(
        table(spark, "text string, old string", pairs), "fingerprint", "near_old"
    )
    fingerprinted_df = fingerprint_documents(docs_df, "old")
    rows = with_fingerprint_similarity(
        fingerprinted_df, "fingerprint", "old_fingerprint"
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        texts = [row.text or "", row.old or ""]
        assert (row.fingerprint == row.old_fingerprint) == (texts[0] == texts[1])
        assert row.old_common_start == len(commonprefix(texts))
        assert row.near_old == row.likeness
    assert 0.8 < next(row.near_old for row in rows if row.text == long_text) < 1


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    invalid_utf8_df = spark.range(1).selectExpr(
        "string(X'61FF') AS text", "'a\ufffd' AS old"
    )
    assert collect_sorted_tuples(
        fingerprint_documents(invalid_utf8_df, "old"), "near_old"
    ) == [(1.0,)]


def test_handles_empty_input_and_null_fingerprint(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    fingerprints_df = table(
        spark, "a string, b string", [(PrefixHashes("x").fingerprint(), None)]
    )
    assert collect_sorted_tuples(
        with_fingerprint_similarity(fingerprints_df, "a", "b"), "likeness"
    ) == [(None,)]
