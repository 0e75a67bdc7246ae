"""Detect and mask personal data spans, either matched by format or learned from context.

Null or empty text has no spans, and long text is never truncated. Each input row produces one
output row based on its own text, whether its `doc_id` is null, duplicated or unique. Other columns
pass through. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from carebeacon.llm.privacy.bootstrap import BootstrapConfig, bootstrap_identifiers
from carebeacon.llm.privacy.mentions import SEED_KINDS, find_mentions
from carebeacon.llm.support.batches import text_or_empty
from carebeacon.llm.support.keys import filter_by_key, row_key, unique_column_name
from carebeacon.operators.joins import join_many_to_one
from carebeacon.sources.scratch import materialize


def find_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add or replace `spans`: structs of `kind`, `start`, `end`, `learned` and `confidence`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by kind (email, ip, card,
    phone, any others) and then by start. Spans of different kinds may overlap, but a learned span
    never overlaps another span. `extra_seeds` can supply additional known identifiers as `kind` and
    `value`, such as a few patient numbers from which to bootstrap the rest.
    """
    kind_rank = nullif(array_position(lit(list(SEED_KINDS)), col("kind")), lit(0))
    span = struct("kind", "start", "end", "learned", "confidence").alias("span")
    ranked_span = struct(coalesce(kind_rank, lit(len(SEED_KINDS) + 1)), span)
    sorted_spans = sort_array(collect_list(ranked_span))["span"].alias("spans")
    spans_by_key = materialize(
        _detect_spans(docs, extra_seeds, settings).groupBy("key").agg(sorted_spans)
    )
    joined, spans_column = _join_findings(docs, spans_by_key)
    return joined.withColumn("spans", coalesce(spans_column, array())).drop(
        spans_column
    )


def mask_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span in `text` with a placeholder such as `<EMAIL>` and update `length_column`.

    Overlapping spans are merged and take the kind of the span that starts first. Texts without
    spans, including nulls, are returned unchanged. They make up most of a corpus, so they bypass
    the join.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replacement = when(expr("start >= kept_from"), struct("kept_from", "start", "kind"))
    replacements = sort_array(collect_list(replacement)).alias("cuts")
    mask_plans = materialize(
        _detect_spans(docs, extra_seeds, settings)
        .withColumn("kept_from", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy("key")
        .agg(struct(replacements, F.max("end").alias("end")).alias("plan"))
    )
    clean_docs = filter_by_key(docs, row_key(), mask_plans.select("key"), "left_anti")
    joined, plan_column = _join_findings(
        filter_by_key(docs, row_key(), mask_plans.select("key"), "left_semi"),
        mask_plans,
    )

    def apply_mask(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        segments = transform(
            col(plan_column)["cuts"],
            lambda span: concat(
                slice_text(span["kept_from"], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            ),
        )
        return concat(
            array_join(segments, ""),
            slice_text(col(plan_column)["end"], size(characters)),
        )

    # Unlike a string, a character array can be sliced at an offset without scanning from the start.
    masked_text = transform(array(split(text_or_empty("text"), "")), apply_mask)[0]
    masked_docs = joined.withColumn("text", masked_text).drop(plan_column)
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        masked_docs = masked_docs.withColumn(length_column, length)
    return clean_docs.union(masked_docs)


def _detect_spans(
    docs: DataFrame, extra_seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), text_or_empty("text").alias("text"))
    mentions = materialize(find_mentions(texts))
    seed_mentions = mentions.filter("kind IS NOT NULL")
    seeds = seed_mentions.select("kind", "value")
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select("kind", "value").dropna())
    known_values = bootstrap_identifiers(texts, mentions, seeds, settings)
    candidates = mentions.filter("kind IS NULL").select("key", "start", "end", "value")
    span_columns = ["key", "kind", "start", "end"]
    return seed_mentions.selectExpr(
        *span_columns, "false AS learned", "1D AS confidence"
    ).union(
        join_many_to_one(candidates, known_values, "value").selectExpr(
            *span_columns, "true", "confidence"
        )
    )


def _join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join materialized findings to `docs`; return the result and the finding column's name.

    The join key is a separate column, so `text` is not shuffled unless it is selected downstream.
    Both sides are plain scans, so adaptive query execution can split partitions skewed by heavily
    duplicated rows.
    """
    join_key = unique_column_name(docs, "key")
    finding_column = unique_column_name(docs, "finding")
    renamed_findings = findings.toDF(join_key, finding_column)
    return (
        docs.withColumn(join_key, row_key())
        .join(renamed_findings, join_key, "left")
        .drop(join_key),
        finding_column,
    )
