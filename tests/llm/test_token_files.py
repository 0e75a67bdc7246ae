"""Tests that token files match the tokenizer's output for full texts, ordered by document ID."""

import json
import random
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import AddedToken, Tokenizer

from carebeacon.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_corpus_table,
    token_file_index,
    resolve_tokenizer_path,
)
from carebeacon.llm.support import task_files
from carebeacon.llm.tokens.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    generate_random_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

WORD_TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)


def compute_expected_token_ids(
    tokenizer_path: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [(WORD_TOKENIZER, 2, "<u2"), (BYTE_TOKENIZER, 70_000, "<u4")],
)
def test_edge_case_rows_round_trip_as_flat_token_arrays(
    spark, tmp_path, name, end_id, dtype
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(0), 60_000),
        "same",
        "same",
        "tie",
        "x",
        "y",
    ]
    doc_ids = [*range(9, 0, -1), 2**62, 2**62, 2**62, None, -5]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids), "ids", "start")
    write_token_files(docs_df, str(tmp_path), resolve_tokenizer_path(name), end_id)

    tokens_df = read_token_files(spark, str(tmp_path))
    expected_tokens = compute_expected_token_ids(
        resolve_tokenizer_path(name), texts, end_id
    )
    assert collect_sorted_tuples(tokens_df, "doc_id", "ids") == sort_nulls_first(
        zip(doc_ids, expected_tokens)
    )
    rows = tokens_df.orderBy("start").collect()
    assert [(row.doc_id,) for row in rows] == sort_nulls_first(zip(doc_ids))
    flat_tokens = np.concatenate(
        [np.memmap(path, dtype) for path in sorted(tmp_path.glob("s*.tokens"))]
    )
    assert len(flat_tokens) == sum(map(len, expected_tokens))
    assert all(
        flat_tokens[row.start : row.start + row.n_tokens].tolist() == row.ids
        for row in rows
    )


def test_tokenizer_with_prepend_normalizer_receives_unsplit_texts(spark, tmp_path):
    tokenizer_config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).to_str()
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    tokenizer_path = tmp_path / "tokenizer.json"
    output_dir = str(tmp_path / "out")
    tokenizer_path.write_text(json.dumps(tokenizer_config))
    write_token_files(
        documents(spark, EDGE_CASE_TEXTS), output_dir, str(tokenizer_path), 2
    )
    actual = collect_sorted_tuples(read_token_files(spark, output_dir), "doc_id", "ids")
    assert actual == list(
        enumerate(compute_expected_token_ids(str(tokenizer_path), EDGE_CASE_TEXTS, 2))
    )


@pytest.mark.parametrize(
    "added",
    [[], [AddedToken("<mask>", lstrip=True, rstrip=True)], [AddedToken("two words")]],
    ids=["special", "swallows_spaces", "holds_a_space"],
)
def test_handles_whitespace_around_added_tokens(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_tokens(added)
    tokenizer_path = str(tmp_path / "tokenizer.json")
    output_dir = str(tmp_path / "out")
    tokenizer.save(tokenizer_path)
    texts = ["a\n\n<|endoftext|>\n\nb", "a  <mask>  b", "just two words"]
    write_token_files(documents(spark, texts), output_dir, tokenizer_path, 2)
    actual = collect_sorted_tuples(read_token_files(spark, output_dir), "doc_id", "ids")
    assert actual == list(
        enumerate(compute_expected_token_ids(tokenizer_path, texts, 2))
    )


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), WORD_TOKENIZER_PATH, 2
        )


def test_truncated_file_raises_error(spark, tmp_path):
    write_token_files(
        documents(spark, ["some words"]), str(tmp_path), WORD_TOKENIZER_PATH, 2
    )
    next(tmp_path.glob("s*.tokens")).write_bytes(b"\0\0")  # Simulate a truncated shard.
    with pytest.raises(PythonException, match="outside a file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_failed_write_does_not_overwrite_committed_file(tmp_path):
    path = tmp_path / "shard"
    with task_files.create(str(path)) as stream:
        stream.write(b"whole")
    with pytest.raises(ConnectionError), task_files.create(str(path)) as stream:
        stream.write(b"wh")
        raise ConnectionError
    assert path.read_bytes() == b"whole"


def test_index_matches_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected, offset = [], 0
    for doc_id, tokens in zip(
        doc_ids, compute_expected_token_ids(WORD_TOKENIZER_PATH, texts, 2)
    ):
        expected.append(
            (doc_id, offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        )
        offset += len(tokens)
    assert collect_sorted_tuples(token_file_index(spark, sample_dir)) == expected
