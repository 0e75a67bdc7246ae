"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table folder, and processes the
full output of the previous stage. All but the last preserve their input columns, including extra
columns with any name. Text is never truncated, null text is treated as empty, each row is evaluated
on its own text even if its ID is null or duplicated, and every stage accepts empty input.

With whole documents, Spark's default Arrow batch size causes memory pressure on an executor that
runs all five stages. Stages that use Python workers therefore lower it unless the session sets it
explicitly, and `run` restores it on exit. The batch size does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession

from carebeacon.llm.privacy.personal_data import mask_personal_data
from carebeacon.llm.quality.classifier import drop_low_quality
from carebeacon.llm.queries import (
    BYTE_RANKS,
    quality_model,
    read_corpus_table,
    resolve_tokenizer_path,
)
from carebeacon.llm.similarity.decontamination import drop_contaminated
from carebeacon.llm.similarity.jaccard import JaccardConfig, drop_near_duplicates
from carebeacon.llm.support.batches import MAX_BATCH_BYTES
from carebeacon.llm.tokens.byte_bpe import encode_documents
from carebeacon.sources.files import escape_glob
from carebeacon.sources.scratch import create_scratch_folder, scratch_scope

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`.

    All documents are kept if there are no labels.
    """
    _set_default_arrow_batch_size(spark)
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, JaccardConfig(width=5, similarity=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders, keeping all rows and updating `n_chars` if present."""
    return mask_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE token IDs, with SHA-256 hashes of the IDs and decoded text."""
    _set_default_arrow_batch_size(spark)
    encoded_df = encode_documents(docs, resolve_tokenizer_path(BYTE_RANKS))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an
    executor never recomputes an earlier stage. A stage's scratch tables are deleted when it ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    was_unset = _set_default_arrow_batch_size(spark)
    try:
        for name, stage in STAGES:
            path = create_scratch_folder(spark, name)
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(escape_glob(path))
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> bool:
    """Set the Arrow batch size unless already configured. Return True if this call set it."""
    is_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    if is_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
    return is_unset
