"""Tests that the prefix-filtered join flags the same words as a brute-force n-gram scan."""

import random
import re

import pytest

from carebeacon.llm.similarity import decontamination
from carebeacon.llm.similarity.decontamination import (
    WORD_PATTERN,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    generate_random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def compute_expected_report(
    doc_rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1 if words else 0)):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    report = []
    for doc_id, text in doc_rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_nulls_first(report)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(("size", "block_shingles"), [(10, 1000), (4, 25)])
def test_report_matches_brute_force(spark, size, block_shingles):
    rng = random.Random(size)
    items = [
        (item_id, generate_random_text(rng, rng.randint(5, 25), 4))
        for item_id in range(15)
    ]
    items += [
        (20, "Café!"),
        (21, "東京 😀"),
        (22, "?!"),
        (23, None),
        (None, "two words"),
        items[0],
    ]
    items += [(24, items[1][1]), (24, "one")]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(80):
        passage = rng.choice(items[:15])[1].split()[
            rng.randint(0, 3) : rng.randint(9, 16)
        ]
        prefix, suffix = (
            generate_random_text(rng, rng.choice([0, 1, 30]), 4) for _ in range(2)
        )
        texts.append(
            f"{prefix} {rng.choice([' ', ', ', '_']).join(passage).upper()}.{suffix}"
        )
    doc_rows = [*enumerate(texts), (None, texts[20]), (20, texts[20]), (20, texts[21])]
    docs_df = table(spark, "doc_id long, text string", doc_rows)
    docs_df = with_conflicting_columns(
        docs_df, "key", "words", "n_hit", "position", "item_id"
    )
    benchmark_df = with_conflicting_columns(
        table(spark, ITEMS_SCHEMA, items), "phrase", "start", "doc_id"
    )
    report_df = contamination_report(docs_df, benchmark_df, size, block_shingles)
    assert collect_sorted_tuples(report_df) == compute_expected_report(
        doc_rows, items, size
    )


def test_drops_ten_word_overlap_at_end_of_long_text_but_keeps_nine(spark):
    item_text = "one two three four five six seven eight nine ten"
    long_text = generate_random_text(random.Random(0), 300_000)
    texts = [
        f"{long_text} {item_text}",
        f"{long_text} {item_text[4:]}",
        " ".join(reversed(item_text.split())),
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "key")
    clean_df = drop_contaminated(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, f"zero {item_text}")])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,)]


def test_tokenization_splits_on_ascii_separators_and_lowercases_only_ascii(spark):
    # Synthetic random text, including non-ASCII capitals whose Unicode lowercase form is ASCII.
    rng = random.Random(0)
    alphabet = [*map(chr, range(130)), *"ÉéΣς\u0130\u212a\u0300\u00a0東😀" * 4]
    random_texts = (
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"A{character}Z" for character in alphabet),
        *random_texts,
    ]
    actual = collect_sorted_tuples(
        documents(spark, texts).select("doc_id", decontamination._words("text"))
    )
    assert actual == [
        (doc_id, list(tokenize_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_shingle_plan_avoids_per_character_lowercasing(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    shingles_df = decontamination._build_document_shingles(docs_df, [3]).select(
        "shingle"
    )
    plan = shingles_df._jdf.queryExecution().executedPlan().toString()
    assert "translate(" not in plan
    assert re.search(
        r"\*\(\d+\) Generate posexplode", plan
    ), "words would be copied for each word"


def test_handles_empty_inputs(spark):
    empty_benchmark_df = table(spark, ITEMS_SCHEMA, [])
    assert collect_sorted_tuples(
        contamination_report(documents(spark, ["a b"]), empty_benchmark_df)
    ) == [(0, 2, 0, [])]
    assert (
        contamination_report(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
