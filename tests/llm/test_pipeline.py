"""Tests that each pipeline stage changes only the data it targets, using a synthetic corpus."""

import random

import pytest

import corpus_pipeline
from carebeacon.sources.scratch import materialize
from tests.llm.corpus import (
    generate_random_text,
    sha256,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
RNG = random.Random(5)
CLEAN_TEXTS = [generate_random_text(RNG, 120) for _ in range(60)]
LOW_QUALITY_TEXTS = [
    generate_random_text(RNG, 120).upper().replace(" ", "!! ") for _ in range(60)
]
BENCHMARK_QUESTION = generate_random_text(RNG, 30)
PII_BASE_TEXT = generate_random_text(RNG, 120)
INJECTED_DOCUMENTS = {
    200: CLEAN_TEXTS[0],
    201: f"{CLEAN_TEXTS[1]} and more",
    202: f"{generate_random_text(RNG, 100)} {BENCHMARK_QUESTION}",
    203: f"{PII_BASE_TEXT} kim@example.org",
}


def create_documents_df(spark, rows):
    document_rows = [
        (doc_id, text, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, document_rows)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_documents_df(
            spark,
            [*enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS), *INJECTED_DOCUMENTS.items()],
        ),
        "labels": table(
            spark, "doc_id long, quality int", [(n, int(n < 60)) for n in range(120)]
        ),
        "benchmark": table(
            spark, "item_id long, text string", [(0, BENCHMARK_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_end_to_end(spark, corpus_dir):
    expected_docs = [*enumerate(CLEAN_TEXTS), (203, f"{PII_BASE_TEXT} <EMAIL>")]
    original_conf = spark.conf.getAll
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert spark.conf.getAll == original_conf
    assert collect_sorted_tuples(result_df, "doc_id", "decoded_sha256") == [
        (doc_id, sha256(text)) for doc_id, text in expected_docs
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, 1, 1, 2, 2, 3]),
        ("near_duplicates", [None, 1, 2, 2, 3, 4]),
        ("decontamination", [1, 1, 2, 2, 3, 4]),
        ("personal_data", [None, 1, 1, 2, 2, 3, 4]),
        ("byte_bpe", [None, 1, 1, 2, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, INJECTED_DOCUMENTS[202]),
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (2, CLEAN_TEXTS[1]),
        (2, INJECTED_DOCUMENTS[203]),
    ]
    rows += [
        (3, generate_random_text(random.Random(6), 100_000)),
        (4, LOW_QUALITY_TEXTS[0]),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "key", "spans", "set_id", "ids"
    )
    result_df = materialize(stage(spark, docs_df, corpus_dir))
    actual_ids = [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")]
    # The training labels include no empty texts, so the quality stage may keep or drop them.
    assert actual_ids == [*kept, 8, 9] or (name == "quality" and actual_ids == kept)
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "text <> '' AND n_chars <> length(text) OR key <> score"
        ).isEmpty()
    assert materialize(stage(spark, docs_df.limit(0), corpus_dir)).isEmpty()
