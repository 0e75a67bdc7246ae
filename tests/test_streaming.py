"""Tests for streaming jobs with restarts, retried batches and late data. All traffic is synthetic."""

import os
import uuid
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from carebeacon import schemas
from carebeacon.plans.demo import POLICY
from carebeacon.schemas import EVENTS, LOOKUPS, REQUESTS, TEXT_RESULT_SCHEMA
from carebeacon.sources.tables import read_table
from carebeacon.streaming import requests
from tests.comparison import connect
from tests.rows import (
    NOW,
    parse_utc,
    event,
    identifier,
    lookup,
    request,
    result,
    table,
    values,
    write_registry,
    write_rows,
)


@pytest.fixture
def registry(spark, tmp_path) -> str:
    identifiers = [identifier(1, "11"), identifier(2, "22")]
    return write_registry(tmp_path / "registry", identifiers, [event(1)])


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def write_input_file(input_dir: str, table_name: str, *rows: dict) -> None:
    staging_path = Path(input_dir) / "_unfinished"
    write_rows(staging_path, schemas.TABLE_SCHEMAS[table_name], rows)
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4()}.parquet"))


def write_result_partition(input_dir: str, file_seq: int, *rows: dict) -> None:
    staging_dir = Path(input_dir) / "_unfinished"
    write_rows(staging_dir / "rows.parquet", TEXT_RESULT_SCHEMA, rows)
    staging_dir.rename(staging_dir.with_name(f"file_seq={file_seq}"))


def run(start):
    query = start()
    query.awaitTermination()
    return query


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commit_file = max(Path(output_dir).glob("_checkpoints/*/commits/[0-9]*"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink()


def test_late_normal_traffic_clears_suspected_identifier_scan(
    spark, inbox, registry, output
):
    def process_batch(*rows: dict) -> list:
        write_input_file(inbox, REQUESTS, *rows)
        run(
            partial(
                requests.track_identifier_scans, spark, inbox, registry, POLICY, output
            )
        )
        return values(
            read_table(spark, output, requests.IDENTIFIER_SCANS),
            "lookups",
            "unknown_pairs",
        )

    scan_requests = [request(request_id, f"9{request_id}") for request_id in range(5)]
    assert process_batch(*scan_requests[:3]) == []
    assert process_batch(*scan_requests, request(5, "11")) == [(6, 5), (6, 5)]
    assert process_batch(request(6, "22")) == []


def test_watermark_bounds_state_size(spark, inbox, output):
    job = partial(requests.track_auth_failures, spark, inbox, POLICY, output, "1 hour")
    tomorrow = NOW + timedelta(days=1)
    write_input_file(
        inbox, REQUESTS, request(1, api_key=None), request(2, when=tomorrow, skew=999)
    )
    state_operators = run(job).lastProgress["stateOperators"]
    assert [operator["numRowsTotal"] for operator in state_operators] == [1, 1]
    windows_df = read_table(spark, output, requests.AUTH_FAILURES)
    assert values(windows_df, "window_start", "stale") == [(NOW, 0), (tomorrow, 1)]
