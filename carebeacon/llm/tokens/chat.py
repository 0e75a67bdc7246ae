"""Tokenize conversations and build loss masks aligned by character offsets.

Each conversation is rendered in full and encoded once. The spans of the turns to train on are then
intersected with the token spans using binary search. Template markers are added to the tokenizer as
special tokens, so no token crosses a turn boundary.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, coalesce, col, count, floor, lit

from carebeacon.llm.support.batches import (
    list_views,
    map_batches,
    split_batches,
    text_or_empty,
)
from carebeacon.llm.support.keys import broadcast_if_small, get_shuffle_partitions
from carebeacon.llm.tokens.chat_template import MARKERS, ChatTemplate, Turn, TurnSpan
from carebeacon.llm.tokens.offsets import OffsetTokenizer, load_offset_tokenizer
from carebeacon.sources.scratch import materialize

_OUTPUT_BATCH_ROWS = 64


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    loss_roles: Iterable[str] = ("assistant",),
    learn_closing_marker: bool = False,
    max_turns: int = 2048,
) -> DataFrame:
    """Build `formatted`, `input_ids` and `loss_mask` from `conv_id`, `turn`, `role` and `text`.

    `tokenizer_path` points to a `tokenizer.json` or to a `.tiktoken` rank file, which is faster.

    Each conversation produces one row with `whole` set to true. Conversations with more than
    `max_turns` turns are split across tasks and returned as several rows, which contain all turns
    in order when sorted by `part`.

    A null text or role is treated as empty, and texts are never truncated. Null `turn` values sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    definition = Path(tokenizer_path).read_bytes()
    loss_role_set = frozenset(loss_roles)

    def get_loss_spans(
        conversation: list[Turn], spans: list[TurnSpan]
    ) -> list[tuple[int, int]]:
        return [
            (span.start, span.closed if learn_closing_marker else span.end)
            for turn, span in zip(conversation, spans)
            if turn.role in loss_role_set
        ]

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer, template = load_chat_tokenizer(definition)
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns))
            for batch in split_batches(batches, "text")
        )
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            for chunk_index, chunk in enumerate(batched(section_rows, max_turns)):
                conversation = [Turn(*row[2:]) for row in chunk]
                rendered, spans = template.render(conversation)
                ids, offsets = tokenizer.encode(rendered)
                mask = overlap_mask(offsets, get_loss_spans(conversation, spans))
                yield conv_id, section << 32 | chunk_index, rendered, ids, mask

    def format_sections(sections_df: DataFrame, whole: bool) -> DataFrame:
        sorted_df = (
            sections_df.repartition(
                get_shuffle_partitions(turns_df.sparkSession), "conv_id", "section"
            )
            .sortWithinPartitions(
                "conv_id", "section", asc_nulls_last("turn"), "role", "text"
            )
            .select("conv_id", "section", "role", "text")
        )
        schema = (
            f"conv_id {dict(sorted_df.dtypes)['conv_id']}, part long, formatted string, "
            "input_ids array<int>, loss_mask array<boolean>"
        )
        result_df = map_batches(
            sorted_df,
            lambda batches: _to_column_batches(format_partition(batches)),
            schema,
        )
        return result_df.withColumn("whole", lit(whole))

    short_df, long_df = _partition_turns(turns_df, max_turns)
    return format_sections(short_df, whole=True).union(
        format_sections(long_df, whole=False)
    )


def audit_conversations(formatted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the token ids and loss mask to verify the trainer's inputs and loss targets.

    Returns per `conv_id`: `n_turns`; `turns_sha256` over each role and text, each followed by a
    newline; `loss_chars` and `loss_sha256` of the unescaped text selected by the loss mask;
    `formatted_chars`; `n_tokens` and `n_loss_tokens`. Long conversations are hashed incrementally,
    one part at a time.
    """
    definition = Path(tokenizer_path).read_bytes()

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer, template = load_chat_tokenizer(definition)
        rows = chain.from_iterable(
            zip(batch["conv_id"].to_pylist(), *map(list_views, batch.columns[1:]))
            for batch in batches
        )
        for conv_id, parts in groupby(rows, itemgetter(0)):
            yield conv_id, *_audit_conversation(
                tokenizer, template, (part[1:] for part in parts)
            )

    multipart_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = (
        f"conv_id {dict(formatted_df.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long, "
        "n_loss_tokens long"
    )
    whole_audit_df, multipart_audit_df = (
        map_batches(
            df.select("conv_id", "input_ids", "loss_mask"),
            lambda batches: _to_column_batches(audit_partition(batches)),
            schema,
        )
        for df in (formatted_df.filter("whole"), multipart_df)
    )
    return whole_audit_df.union(multipart_audit_df)


def overlap_mask(token_spans: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted (start, end) pairs."""
    starts, ends = (
        np.array([span for span in spans if span[0] < span[1]], int).reshape(-1, 2).T
    )
    deltas = np.zeros(len(token_spans) + 1, np.int32)
    np.add.at(deltas, np.searchsorted(token_spans[:, 1], starts, side="right"), 1)
    np.add.at(deltas, np.searchsorted(token_spans[:, 0], ends, side="left"), -1)
    return deltas[:-1].cumsum() > 0


@lru_cache(maxsize=1)
def load_chat_tokenizer(definition: bytes) -> tuple[OffsetTokenizer, ChatTemplate]:
    """Return the tokenizer with missing markers added, and a template escaping its special tokens.

    Call this once per task, since even a cache hit compares the entire definition.
    """
    tokenizer = load_offset_tokenizer(definition, MARKERS)
    return tokenizer, ChatTemplate(tokenizer.controls)


def _partition_turns(
    turns_df: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Split turns into short and long conversations. A `section` is an equal-width range of `turn`."""
    df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_number = col("turn").cast("double")
    turn_ranges_df = df.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(count("*") / max_turns).alias("sections"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("extent"),
    )
    long_convs_df = broadcast_if_small(
        materialize(turn_ranges_df.filter("sections > 1"))
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    section = floor((turn_number - col("first")) / col("extent") * col("sections"))
    return (
        df.join(long_convs_df, join_condition, "left_anti").withColumn(
            "section", lit(0)
        ),
        df.join(long_convs_df, join_condition).withColumn(
            "section", coalesce(section, "sections")
        ),
    )


def _audit_conversation(
    tokenizer: OffsetTokenizer,
    template: ChatTemplate,
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_loss_tokens = 0
    for ids, mask in parts:
        rendered = tokenizer.decode(ids)
        for role, text in template.parse(rendered):
            turns_digest.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for start, end in np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2):
            loss_text = template.unescape(tokenizer.decode(ids[start:end]))
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(rendered)
        n_tokens += len(ids)
        n_loss_tokens += int(mask.sum())
    digests = turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest()
    return n_turns, *digests, formatted_chars, n_tokens, n_loss_tokens


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    return (list(zip(*batch)) for batch in batched(rows, _OUTPUT_BATCH_ROWS))
