"""Write and read a corpus as flat files of token ids that a trainer can memory-map.

The directory contains three little-endian files per shard, and a manifest that is written last:

    shard-00007.tokens    concatenated token ids of the shard's documents, unsigned 16- or 32-bit
    shard-00007.offsets   n + 1 unsigned 64-bit offsets into the token ids
    shard-00007.docs      the n document ids, signed 64-bit
    manifest.json         the token id dtype, and each shard's counts and `base`

Shards are range-partitioned by `doc_id`. A shard's base is the total token count of all preceding
shards, so tasks can write shard-local document offsets without waiting for each other.
"""

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from carebeacon.llm.support import task_files
from carebeacon.llm.support.batches import (
    to_list_array,
    map_batches,
    slices,
    split_batches,
    text_or_empty,
)
from carebeacon.llm.tokens.word_memo import (
    EncodeFn,
    select_id_dtype,
    make_cached_encoder,
)
from carebeacon.sources import files

_MANIFEST_FILE = "manifest.json"
_ENCODE_CHUNK_BYTES = 1 << 14
_MAX_CACHED_WORDS = 1_300_000


def write_token_files(
    docs_df: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode every `text`, append `end_id`, and write the ids in ascending order of `doc_id`.

    `output_dir` must be new or empty, and accessible to all executors. Null or empty text produces
    only `end_id`. Every row is written: null `doc_id` values sort first, and ties are broken by a
    hash of the text. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = select_id_dtype(
        max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    )
    output_dir = task_files.create_output_dir(spark, output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encode = _load_encoder(definition)
        shard_id = TaskContext.get().partitionId()
        stem = _shard_stem(output_dir, shard_id)
        n_docs = n_null_ids = n_tokens = 0
        with (
            task_files.create(f"{stem}.tokens") as token_file,
            task_files.create(f"{stem}.offsets") as offset_file,
            task_files.create(f"{stem}.docs") as doc_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in split_batches(chain([first_batch], batches), "text"):
                ids, offsets = encode(batch["text"])
                ends = n_tokens + np.cumsum(np.diff(offsets) + 1)
                token_file.write(
                    np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
                )
                offset_file.write(ends.astype("<u8"))
                doc_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
                n_docs += len(batch)
                n_null_ids += batch["doc_id"].null_count
                n_tokens = int(ends[-1])
        yield [[shard_id], [n_docs], [n_null_ids], [n_tokens]]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    stats_schema = "number int, n_docs long, n_null_ids long, n_tokens long"
    shard_stats = sorted(
        map_batches(sorted_df, write_shard, stats_schema).collect()
    )  # One row per shard.
    base_offsets = accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    shards = [
        {**shard.asDict(), "base": base}
        for shard, base in zip(shard_stats, base_offsets)
    ]
    manifest = {"dtype": dtype.str, "end_id": end_id, "shards": shards}
    files.create_text(spark, f"{output_dir}/{_MANIFEST_FILE}", json.dumps(manifest))


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the total token count of all preceding documents. The checksum is computed over the
    ids as little-endian 32-bit values, regardless of their stored width. Truncated files raise.
    """
    input_dir = files.qualify_path(spark, input_dir)
    manifest = json.loads(files.read_text(spark, f"{input_dir}/{_MANIFEST_FILE}"))
    shards = manifest["shards"]
    dtype = np.dtype(manifest["dtype"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                for columns in _read_shard(input_dir, shards[index], dtype):
                    yield columns if with_ids else columns[:-1]

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    shard_index_df = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return map_batches(
        shard_index_df,
        read_partition,
        f"{schema}, ids array<long>" if with_ids else schema,
    )


def _read_shard(
    input_dir: str, shard: dict[str, int], dtype: np.dtype
) -> Iterator[list]:
    stem = _shard_stem(input_dir, shard["number"])
    n_docs = shard["n_docs"]
    with (
        task_files.open_random_access(f"{stem}.tokens") as token_file,
        task_files.open_random_access(f"{stem}.offsets") as offset_file,
        task_files.open_random_access(f"{stem}.docs") as doc_file,
    ):
        offsets = _read_values(offset_file, np.dtype("<u8"), 0, n_docs + 1).astype(
            np.int64
        )
        raw_doc_ids = _read_values(doc_file, np.dtype("<i8"), 0, n_docs).copy()
        doc_ids = pa.array(raw_doc_ids, mask=np.arange(n_docs) < shard["n_null_ids"])
        for chunk in slices(np.diff(offsets)):
            bounds = offsets[chunk.start : chunk.stop + 1]
            ids = _read_values(token_file, dtype, bounds[0], bounds[-1]).astype("<u4")
            local_offsets = bounds - bounds[0]
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(local_offsets.tolist())
            ]
            starts = shard["base"] + bounds[:-1]
            yield [
                doc_ids[chunk],
                starts,
                np.diff(bounds),
                checksums,
                to_list_array(ids, local_offsets),
            ]


def _read_values(
    source: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    width = dtype.itemsize
    return np.frombuffer(
        task_files.read_range(source, start * width, (end - start) * width), dtype
    )


def _shard_stem(directory: str, shard_id: int) -> str:
    return f"{directory}/shard-{shard_id:05d}"


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> EncodeFn:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task gets one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = select_id_dtype(tokenizer.get_vocab_size())

    def encode_to_bytes(texts: list[bytes]) -> Iterator[bytes]:
        for chunk in slices(
            np.fromiter(map(len, texts), np.int64), _ENCODE_CHUNK_BYTES
        ):
            decoded = [text.decode() for text in texts[chunk]]
            for encoding in tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield array(dtype.char, encoding.ids).tobytes()

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return make_cached_encoder(encode_to_bytes, dtype, _MAX_CACHED_WORDS, added_tokens)
