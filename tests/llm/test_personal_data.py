"""Tests for pattern-based PII detection, context-based bootstrapping of new formats, and masking.

All addresses and numbers are synthetic.
"""

import random
import re

import pytest

from carebeacon.llm.privacy.bootstrap import BootstrapConfig
from carebeacon.llm.privacy.personal_data import find_personal_data, mask_personal_data
from carebeacon.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    sha256,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(value)))
    )
    return (
        16 <= len(digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def spans_by_form(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def learned(result_df) -> set[tuple[str, str]]:
    spans = [
        (span, row.text)
        for row in result_df.collect()
        for span in row.spans
        if span.learned
    ]
    return {(span.kind, text[span.start : span.end]) for span, text in spans}


@pytest.mark.usefixtures("without_broadcast")
def test_pattern_spans_match_reference_regexes(spark):
    fragments = [
        *"a@b.c x.y_z @ . - + _ ( ) 1 25 256 007 😀 é".split(),
        *["4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "+1 (555) 010-0199"],
        *"  \n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4 99999999999.1.1.1 1.2.3.4.5",
    ]
    ids = [*range(len(texts)), None, 5, 5]
    texts += ["x@y.z", texts[5], "other x@y.z"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "key", "spans", "finding", "kind", "start"
    )
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if not span.learned])
        for row in find_personal_data(docs_df).collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        zip(ids, map(spans_by_form, texts))
    )


def test_masking_handles_long_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1 " * 200_000 + "x 1.2.3.4",
        "x@" + "y." * 100_000 + "z",
    ]
    docs_df = documents(spark, [*texts, "é 1.2.3.4;" * 20_000])
    masked_texts = [
        text for _, text in collect_sorted_tuples(mask_personal_data(docs_df))
    ]
    assert [text[-10:] for text in masked_texts[:3]] == [
        "aa <EMAIL>",
        "1 1 x <IP>",
        "<EMAIL>",
    ]
    assert masked_texts[3] == "é <IP>;" * 20_000


def test_bootstrapping_learns_new_formats_across_iterations(spark):
    local_numbers = [f"(555) 010-02{number}0" for number in range(4)]
    texts = [
        *(f"Please ring me on +1 555 010 01{number}0" for number in range(8)),
        *(f"RING ME ON: {number}" for number in local_numbers),
        *(f"{number} is my pager" for number in local_numbers),
        "77-1234-PG is my pager",
        f"Seen elsewhere {local_numbers[0]}",
        # A common word must not be learned as a context, no matter how many seeds follow it.
        # Duplicate documents must not count as extra evidence either.
        *(f"see the 10.0.0.{number}" for number in range(6)),
        *["see the cat and the dog, see the bird"] * 10,
        *["see the 10.0.0.1"] * 200,
        "see the 2024-01-15 release",
    ]
    docs_df = documents(spark, texts)
    first_iteration = {("phone", number) for number in local_numbers}
    assert (
        learned(find_personal_data(docs_df, settings=BootstrapConfig(max_iterations=1)))
        == first_iteration
    )
    assert learned(find_personal_data(docs_df)) == first_iteration | {
        ("phone", "77-1234-PG")
    }


def test_learns_custom_pii_type_from_provided_seeds(spark):
    docs_df = documents(spark, [f"patient no. PX-{number}000" for number in range(6)])
    seeds_df = table(
        spark, "kind string, value string", [("chart", f"PX-{n}000") for n in range(4)]
    )
    assert learned(find_personal_data(docs_df, seeds_df)) == {
        ("chart", f"PX-{n}000") for n in range(6)
    }


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        *(
            (f"Mail 😀 to n{number}@example.org!", "Mail 😀 to <EMAIL>!")
            for number in range(4)
        ),
        ("mail to kim [at] example [dot] org.", "mail to <EMAIL>."),
        ("me@10.0.0.1 or +1 4111 1111", "<EMAIL> or <PHONE>"),
        ("+10.20.30.40 5", "<PHONE>"),
        *[("4111-1111-1111-1111", "<CARD>")] * 2,
        *(
            (text, text)
            for text in [*EDGE_CASE_TEXTS, "Version 2.0, order 4111111111111112"]
        ),
    ]
    docs_df = documents(spark, [text for text, _ in cases], [None] * len(cases))
    docs_df = with_conflicting_columns(docs_df, "key", "finding", "spans")
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted_tuples(masked_df, "text") == sort_nulls_first(
        (text,) for _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_data_yields_only_pattern_spans(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = spans_by_form(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_PATTERNS)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert collect_sorted_tuples(personal_data_spans(spark, sample_dir)) == expected
