"""Queries that run the corpus operators on a directory of tables. Each takes (spark, data_dir)."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from carebeacon.llm.privacy.mentions import SEED_KINDS
from carebeacon.llm.privacy.personal_data import find_personal_data
from carebeacon.llm.quality.additive_model import AdditiveModel
from carebeacon.llm.quality.classifier import fit_quality_model, score_quality
from carebeacon.llm.similarity.decontamination import contamination_report
from carebeacon.llm.similarity.jaccard import JaccardConfig, find_near_duplicate_groups
from carebeacon.llm.tokens.byte_bpe import encode_documents
from carebeacon.llm.tokens.token_files import read_token_files, write_token_files
from carebeacon.llm.web.main_text import extract_main_text
from carebeacon.llm.web.warc_packages import read_index, read_records, write_packages
from carebeacon.sources.files import escape_glob
from carebeacon.sources.scratch import create_scratch_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's location."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir), with_ids=False
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the rule-based spans, plus all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_based_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    rule_based_spans = F.filter("spans", lambda span: ~span.learned)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        sha2(serialize_spans(rule_based_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the resulting records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, create_scratch_folder(spark, "archive"), datetime.now(UTC)
    )
    records = read_records(read_index(spark, packages), with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (3-word shingles, Jaccard threshold 0.9)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, JaccardConfig(width=3, similarity=0.9))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams and the items it matches."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    serialized_item_ids = array_join(
        array_sort(col("item_ids").cast("array<string>")), ","
    )
    return contamination_report(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(serialized_item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
