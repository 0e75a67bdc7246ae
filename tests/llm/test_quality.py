"""Tests for text features, the additive model and the quality classifier's held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from carebeacon.llm.quality.additive_model import AdditiveModel, fit_additive_model
from carebeacon.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from carebeacon.llm.quality.features import FEATURE_NAMES, extract_text_features
from carebeacon.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def examples():
    """Return synthetic texts and labels: clean text at even IDs, noisy text at odd IDs."""
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, 60).replace(" ", "$$$ " if doc_id % 2 else " ")
        for doc_id in range(200)
    ]
    return texts, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]


def test_features_match_hand_computed_values():
    texts = pa.array(["", "Go go GO go!\nend 12\nend 12"])
    features = dict(zip(FEATURE_NAMES, extract_text_features(texts)))
    assert all(values[0] == 0 for values in features.values())
    assert features["words"][1] == 8
    assert features["upper_share"][1] == 3 / 26
    assert features["repeated_word_share"][1] == 4 / 8
    assert features["top_word_share"][1] == 2 / 8
    assert features["repeated_line_share"][1] == 1 / 3


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4, 6000))
    labels = (features[1] * features[3] > 0).astype(float)

    def fit_and_evaluate(n_pairs: int) -> tuple[AdditiveModel, float]:
        model = fit_additive_model(features[:, :4000], labels[:4000], n_pairs=n_pairs)
        return model, np.mean(
            (model.probabilities(features[:, 4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert fit_and_evaluate(0)[1] < 0.6 and accuracy > 0.95
    assert model.terms[-1].features == (1, 3)
    restored_model = AdditiveModel.from_json(model.to_json())
    assert np.array_equal(
        restored_model.probabilities(features), model.probabilities(features)
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality, min_recall in [(0, 0.85), (1, 0.98)]:
        is_correct = [
            row.predicted == quality for row in rows if row.quality == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, examples):
    texts, labels = examples
    docs_df = documents(spark, [*texts, "disputed", "unlabelled"])
    invalid_labels = [
        (None, 1),
        (200, 0),
        (200, 1),
        (201, None),
        (201, 7),
        *((n, 0) for n in range(900, 999)),
    ]
    baseline_model = fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), max_examples=50
    )
    noisy_df = with_conflicting_columns(
        docs_df.union(docs_df), "label", "quality", "words"
    ).repartition(5)
    model = fit_quality_model(
        noisy_df,
        table(spark, LABELS_SCHEMA, labels * 2 + invalid_labels),
        max_examples=50,
    )
    assert model.to_json() == baseline_model.to_json()


def test_edge_case_scores_depend_only_on_text(spark, examples):
    texts, labels = examples
    model = fit_quality_model(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )
    long_text = generate_random_text(random.Random(2), 500_000)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, texts[0], texts[0], texts[1], long_text],
        [None, 3] * 6,
    )
    docs_df = with_conflicting_columns(docs_df, "score", "predicted")
    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == 12 and all(
        row.score == scores[row.text] for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert scores[None] == scores[""]
    assert scores[texts[1]] < 0.5 < min(scores[texts[0]], scores[long_text])
    filtered_rows = drop_low_quality(docs_df, model).collect()
    assert (
        len(filtered_rows) == sum(row.predicted for row in scored_rows)
        and filtered_rows[0].score == "clutter"
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(score_quality(documents(spark, ["a"]), model)) == [
        (0, "a", 0.5, 1)
    ]
    assert score_quality(documents(spark, []), model).collect() == []
