"""Train a quality classifier on labelled documents and score a corpus using only its text."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from carebeacon.llm.quality.additive_model import AdditiveModel, fit_additive_model
from carebeacon.llm.quality.features import FEATURE_NAMES, extract_text_features
from carebeacon.llm.support.batches import apply_arrow_udf, with_arrow_udf_columns
from carebeacon.sources.scratch import materialize

_SCORE_SCHEMA = "score double, predicted int"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> AdditiveModel:
    """Fit a model on at most `max_examples` labelled documents, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and `quality` columns. Labels other than 0 and 1, conflicting labels and
    labels with no matching document are ignored. Duplicate rows count once. With no valid labels,
    the model scores every text 0.5.
    """
    valid_labels = materialize(
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sort_keys = [normalized_hash, "doc_id"]
    # Prefilter so the single-task limit does not process every label, leaving ample rows to fill it.
    candidate_labels = valid_labels.filter(
        normalized_hash * valid_labels.count() <= 2 * max_examples + 100
    )
    sampled_labels = broadcast(candidate_labels.orderBy(*sort_keys).limit(max_examples))
    examples = (
        with_features(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))
        .select("doc_id", "label", *FEATURE_NAMES)
        .distinct()
        .orderBy(*sort_keys, *FEATURE_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    features = np.stack([examples[name].to_numpy() for name in FEATURE_NAMES])
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, and `predicted` (1 if >= 0.5).

    Each input row produces one output row. Other columns do not affect the score, and existing
    `score` or `predicted` columns are replaced. Null text is scored as an empty string, and long
    text is never truncated.
    """
    return with_arrow_udf_columns(
        docs, partial(_score_batch, model), _SCORE_SCHEMA, "text"
    )


def drop_low_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Keep the rows for which `score_quality` predicts 1, leaving all columns unchanged."""
    prediction = apply_arrow_udf(
        docs.sparkSession, partial(_score_batch, model), _SCORE_SCHEMA, "text"
    )
    return docs.filter(prediction["predicted"] == 1)


def with_features(docs: DataFrame) -> DataFrame:
    """Add or replace one column per model feature, computed from `text`."""
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return with_arrow_udf_columns(
        docs, lambda texts: list(extract_text_features(texts)), schema, "text"
    )


def _score_batch(model: AdditiveModel, texts: pa.Array) -> list:
    scores = model.probabilities(extract_text_features(texts))
    return [scores, (scores >= 0.5).astype(np.int32)]
