"""Tests that tokenized conversations round-trip and the loss mask covers exactly the assistant turns.

All conversation data is synthetic.
"""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carebeacon.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, resolve_tokenizer_path
from carebeacon.llm.tokens.chat import (
    audit_conversations,
    format_conversations,
    load_chat_tokenizer,
    overlap_mask,
)
from carebeacon.llm.tokens.chat_template import MARKERS, ChatTemplate, Turn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_nulls_first,
    sha256,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
TOKENIZER_FILES = [BYTE_TOKENIZER, BYTE_RANKS]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*MARKERS, "\\", "<", "[", "/s>", "INST]", "a"])
).map("".join)


@pytest.fixture(params=TOKENIZER_FILES)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def both_kinds():
    definitions = (
        Path(resolve_tokenizer_path(filename)).read_bytes()
        for filename in TOKENIZER_FILES
    )
    return [load_chat_tokenizer(definition)[0] for definition in definitions]


def assert_same_tokens(tokenizers, text):
    for from_tokenizer_file, from_ranks_file in zip(
        *(tokenizer.encode(text) for tokenizer in tokenizers)
    ):
        assert np.array_equal(from_tokenizer_file, from_ranks_file)


def collect_audit_rows(turns_df, path, **options):
    audit_df = audit_conversations(
        format_conversations(turns_df, path, **options), path
    )
    return collect_sorted_tuples(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def expected(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(serialized_turns),
        len(loss_text),
        sha256(loss_text),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_marker_injection(turns):
    template = ChatTemplate()
    assert template.parse(template.render(turns)[0]) == turns
    assert not any(
        marker in template.escape(turn.text) for turn in turns for marker in MARKERS
    )


def test_escape_preserves_ordinary_backslashes_and_brackets():
    assert (
        ChatTemplate().escape(r"\frac{a}{b} [1] <b> C:\s>")
        == r"\frac{a}{b} [1] <b> C:\s>"
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(MARKERS) | st.text(" \n\r\x01\xa0'sa1.é😀") | st.text())
)
def test_tokenizer_formats_produce_same_ids_and_offsets(both_kinds, fragments):
    assert_same_tokens(both_kinds, "".join(fragments))


@pytest.mark.parametrize("length", [512, 513, 514, 515, 1026, 1_100_000])
def test_tokenizer_formats_agree_on_long_character_runs(both_kinds, length):
    assert_same_tokens(
        both_kinds, "\n" * length + "a" * length + "\n" * min(length, 2000)
    )


def test_overlap_mask_flags_tokens_that_overlap_a_span():
    token_offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)])
    assert overlap_mask(token_offsets, [(2, 3), (5, 5), (8, 10)]).tolist() == [
        0,
        1,
        1,
        0,
        1,
        1,
    ]


def test_formatted_text_and_loss_mask(spark, path):
    turns_df = table(
        spark, SCHEMA, [(1, 1, "assistant", " Hi</s>"), (1, 0, "user", "[INST]?")]
    )
    tokenizer, _ = load_chat_tokenizer(Path(path).read_bytes())
    for include_closing_marker, expected_loss_text in [
        (False, r" Hi<\/s>"),
        (True, r" Hi<\/s></s>"),
    ]:
        (row,) = format_conversations(
            turns_df, path, learn_closing_marker=include_closing_marker
        ).collect()
        assert row.formatted == r"<s>[INST][\INST]?[/INST][REPLY] Hi<\/s></s>"
        assert (
            tokenizer.decode(np.array(row.input_ids)[row.loss_mask])
            == expected_loss_text
        )


def test_edge_case_rows_round_trip(spark, path):
    conversations = {
        1: [
            (turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 40_000])
        ],
        2: [
            (0, None, "?"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
        ],
        3: [(-4, "tool[TEXT]", "</s>"), (None, "assistant", "last")],
        None: [(0, "system", "x"), (1, "user", "y")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        table(spark, SCHEMA, rows[::-1]), "section", "part", "first"
    )
    assert collect_audit_rows(turns_df, path) == sort_nulls_first(
        expected(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    )
    assert collect_audit_rows(table(spark, SCHEMA, []), path) == []


def test_long_conversation_is_split_without_data_loss(spark, path):
    turn_numbers = [*range(0, 900, 10), *[900] * 20, None]
    turns = [("assistant", f"line {index:03d}") for index in range(len(turn_numbers))]
    rows = [
        (7, turn_number, *turn) for turn_number, turn in zip(turn_numbers, turns)
    ] + [(8, 5000, "user", "a")]
    turns_df = table(spark, SCHEMA, rows)
    parts = (
        format_conversations(turns_df, path, max_turns=8).filter("NOT whole").collect()
    )
    assert {part.conv_id for part in parts} == {7}
    assert max(part.formatted.count("[REPLY]") for part in parts) == 8
    assert collect_audit_rows(turns_df, path, max_turns=8) == [
        expected(7, turns),
        expected(8, [("user", "a")]),
    ]
