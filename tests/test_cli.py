"""Tests for the command-line interface. All credentials are synthetic."""

import json

import pytest

from carebeacon import schemas
from carebeacon.cli.commands import COMMANDS
from carebeacon.cli.main import main
from carebeacon.jobs.requests import VERDICTS
from carebeacon.plans.demo import POLICY
from carebeacon.sources.tables import read_table
from tests.rows import lookup, request, result, values, write_registry, write_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the exit code."""
    monkeypatch.setattr("carebeacon.cli.main.build_session", lambda: spark)
    return lambda command_line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"carebeacon {command}" in capsys.readouterr().out


def test_failed_load_exits_nonzero_without_leaking_identifiers(run, tmp_path, capsys):
    write_registry(tmp_path / "registry")
    rows = [result(person_id, "12345678900") for person_id in (1, 2)]
    write_rows(tmp_path / "a.parquet", schemas.TEXT_RESULT_SCHEMA, rows)
    assert run("load @a.parquet --registry @registry --strict") == 1
    output = "".join(capsys.readouterr())
    assert "conflict" in output and "12345678900" not in output


def test_reads_credentials_from_environment(spark, run, tmp_path, monkeypatch):
    rows = [request(1), request(2, api_key="")]
    write_rows(tmp_path / "a.parquet", schemas.TABLE_SCHEMAS[schemas.REQUESTS], rows)
    monkeypatch.setenv("CAREBEACON_API_KEYS", f"other, {POLICY.api_keys[0]},")
    monkeypatch.delenv("CAREBEACON_API_SECRET", raising=False)
    with pytest.raises(SystemExit, match="CAREBEACON_API_SECRET"):
        run("audit-requests @a.parquet --output @out")
    monkeypatch.setenv("CAREBEACON_API_SECRET", POLICY.secret)
    assert run("audit-requests @a.parquet --output @out") == 0
    assert values(read_table(spark, str(tmp_path / "out"), VERDICTS), "status") == [
        200,
        401,
    ]


def test_rejects_unknown_query_parameter(run):
    with pytest.raises(SystemExit, match="since"):
        run("query report_monthly_trend --data @ --set until 2026-01-01")
