"""Write WACZ-style ZIP packages of web archives and read them without extraction.

A package stores uncompressed ZIP members for its WARC files under `archive/`, and CDXJ indexes
under `indexes/`. The reader builds a DataFrame of byte ranges from the ZIP central directory and
the indexes. Callers can filter that DataFrame so that only the remaining ranges are read.
"""

import gzip
import json
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, expr, sha2, struct, unhex

from carebeacon.llm.support import task_files
from carebeacon.llm.support.batches import (
    MAX_BATCH_BYTES,
    map_batches,
    split_batches,
    text_or_empty,
)
from carebeacon.llm.support.keys import get_shuffle_partitions
from carebeacon.llm.web import zip_directory
from carebeacon.llm.web.warc_records import (
    GZIP_MAGIC,
    PageMetadata,
    build_record,
    parse_record,
    payload_digest,
)
from carebeacon.sources import files
from carebeacon.sources.scratch import materialize
from carebeacon.sources.tables import create_local_dataframe

_ARCHIVE_PATH = "archive/data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_INDEX_PATH_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")

# Records in each split of this size go to one task, so large packages are read in parallel.
_MAX_READ_BYTES = 4 << 20
# Byte ranges separated by at most this gap are coalesced into one request.
_MAX_GAP_BYTES = 16 << 10


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> list[str]:
    """Write pages as WARC records, one package per partition, and return the package paths.

    `pages` must have `page_id`, `url` and `html` columns. Payloads of at least `min_revisit_bytes`
    are deduplicated: the lowest id gets the response record and the others get revisit records.
    `output_dir` must be new or empty, and accessible to all executors.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Null ids sort last.
    Every row gets a record, and rows that tie for the lowest id are all responses. Payloads are
    never truncated, other columns are ignored, and an empty DataFrame produces no packages.
    """
    output_dir = task_files.create_output_dir(pages.sparkSession, output_dir)
    captured_at = captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns))
            for batch in split_batches(batches, "payload")
        )
        if first_row := next(rows, None):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.wacz"
            with task_files.create(path) as stream:
                _write_package(
                    stream, chain([first_row], rows), captured_at, compression_level
                )
            yield [[path]]

    paths_df = map_batches(
        _with_revisit_originals(pages, min_revisit_bytes),
        write_partition,
        "path string",
    )
    return sorted(row.path for row in paths_df.collect())


def find_packages(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the `.wacz` and `.zip` files in a directory."""
    directory = files.qualify_path(spark, directory)
    return [
        f"{directory}/{name}"
        for name in files.matches(spark, directory, "*.{wacz,zip}")
    ]


def read_index(spark: SparkSession, packages: Sequence[str]) -> DataFrame:
    """Return the `package`, byte `offset`, `length`, `url` and `timestamp` of each indexed record.

    The read fails if a package is corrupt, has no index or applies ZIP compression to its WARCs.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for package in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            try:
                entries = list(_read_index_entries(package))
            except (ValueError, EOFError) as error:
                raise ValueError(f"{package}: {error}") from error
            if entries:
                yield list(zip(*entries))

    paths_df = create_local_dataframe(
        spark, [{"package": package} for package in packages], "package string"
    )
    schema = "package string, offset long, length long, url string, timestamp string"
    return map_batches(paths_df, read_partition, schema)


def read_records(index_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records referenced by `read_index` rows using range reads.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the original page of a revisit),
    `payload_bytes`, `payload_digest` and, if `with_payload` is set, `payload` (null for revisits).
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for package, package_rows in groupby(rows, itemgetter(0)):
            with task_files.open_random_access(package) as source:
                for ranges in _coalesce_ranges(row[1:] for row in package_rows):
                    read_start, read_end = ranges[0][0], max(end for _, end in ranges)
                    data = task_files.read_range(
                        source, read_start, read_end - read_start
                    ).to_pybytes()
                    raw_records = (
                        data[start - read_start : end - read_start]
                        for start, end in ranges
                    )
                    columns = list(zip(*map(parse_record, raw_records)))
                    yield columns if with_payload else columns[:-1]

    split_id = expr(f"offset DIV {_MAX_READ_BYTES}")
    sorted_ranges_df = (
        index_df.selectExpr("package", "offset", "offset + length AS end")
        .repartition(get_shuffle_partitions(index_df.sparkSession), "package", split_id)
        .sortWithinPartitions("package", "offset")
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string"
    )
    return map_batches(
        sorted_ranges_df,
        read_partition,
        f"{schema}, payload binary" if with_payload else schema,
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for revisits, the `original` page.

    Only duplicate payloads are materialized for the join. Spark broadcasts that table if it is
    small. Otherwise it joins two plain scans, which lets AQE split skewed partitions caused by
    heavily duplicated payloads.
    """
    payload = encode(text_or_empty("html"), "UTF-8")
    hashed_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("min(struct(page_id IS NULL, page_id, url)) AS first"),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
        .select("content", struct("first.page_id", "first.url").alias("original"))
    )
    return hashed_df.join(materialize(duplicates_df), "content", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )


def _write_package(
    stream: pa.NativeFile,
    rows: Iterator[tuple],
    captured_at: datetime,
    compression_level: int,
) -> None:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    filename = basename(_ARCHIVE_PATH)
    index_lines = []
    offset = 0
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(
            zipfile.ZipInfo(_ARCHIVE_PATH), "w", force_zip64=True
        ) as archive:
            for page_id, url, payload, original in rows:
                page, digest = PageMetadata(page_id, url), payload_digest(payload)
                original_page = original and PageMetadata(**original)
                length = archive.write(
                    build_record(
                        page,
                        payload,
                        digest,
                        original_page,
                        warc_date,
                        compression_level,
                    )
                )
                entry = {
                    "url": page.uri,
                    "mime": "warc/revisit" if original else "text/html",
                    "status": "200",
                    "digest": f"sha1:{digest}",
                    "filename": filename,
                    "offset": offset,
                    "length": length,
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                offset += length
        package.writestr(
            zipfile.ZipInfo(_INDEX_PATH),
            "".join(sorted(index_lines)),
            zipfile.ZIP_DEFLATED,
            1,
        )
        resources = [
            {
                "name": basename(member.filename),
                "path": member.filename,
                "bytes": member.file_size,
            }
            for member in package.infolist()
        ]
        manifest = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))


def _surt_key(uri: str) -> str:
    """Return the URI's SURT key, which reverses the host so that a domain's pages sort together."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _read_index_entries(package: str) -> Iterator[tuple]:
    with task_files.open_random_access(package) as source:
        members = zip_directory.list_members(source)
        archives = {
            basename(member.name): (
                zip_directory.data_offset(source, member),
                member.size,
            )
            for member in members
            if member.name.startswith("archive/")
            and member.method == zip_directory.STORED
        }
        indexes = [
            member for member in members if _INDEX_PATH_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise ValueError("There is no index")
        for index in indexes:
            content = zip_directory.read_member(source, index)
            decompressed = (
                gzip.decompress(content) if content.startswith(GZIP_MAGIC) else content
            )
            for line in decompressed.splitlines():
                if line and not line.startswith(b"!"):
                    yield package, *_parse_index_line(line.decode(), archives)


def _parse_index_line(
    line: str, archives: dict[str, tuple[int, int]]
) -> tuple[int, int, str | None, str]:
    _, timestamp, entry_json = line.split(" ", 2)
    entry = json.loads(entry_json)
    name = basename(entry["filename"])
    offset = int(entry["offset"])
    length = int(entry["length"])
    if name not in archives:
        raise ValueError(f"{name} is missing, or is not stored uncompressed")
    archive_offset, archive_size = archives[name]
    if not 0 <= offset <= offset + length <= archive_size:
        raise ValueError(f"The index points outside {name}")
    return archive_offset + offset, length, entry.get("url"), timestamp


def _coalesce_ranges(
    ranges: Iterator[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges into read requests with bounded size and gaps."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES or end - group[0][0] > MAX_BATCH_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group
