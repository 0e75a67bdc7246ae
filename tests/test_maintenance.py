"""Tests for erasure, compaction, schema upgrades and the roster audit. All personal data is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carebeacon import schemas
from carebeacon.jobs import maintenance
from carebeacon.jobs.roster import ROSTER_QUARANTINE, ROSTER_REPORT, audit_roster_file
from carebeacon.operators import roster
from carebeacon.operators.alerts import select_best_events
from carebeacon.sources.roster import read_roster
from carebeacon.sources.tables import read_table, create_shallow_clone
from carebeacon.vocabulary import NO_METHOD, SEMANTIC_METHOD
from tests.rows import (
    event,
    identifier,
    result,
    table,
    values,
    write_registry,
    write_rows,
)


def test_compaction_preserves_alerts_and_is_idempotent(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, schemas.EVENTS)
    registry = create_shallow_clone(spark, awkward_dir, [schemas.EVENTS])
    compacted_df = maintenance.compact_events(spark, registry)
    assert (
        compacted_df.count() < sum(values(compacted_df, "copies")) == events_df.count()
    )
    assert values(select_best_events(compacted_df)) == values(
        select_best_events(events_df)
    )
    assert set(values(maintenance.compact_events(spark, registry), "copies")) == {1}


def test_event_upgrade_handles_mixed_schema_versions_and_is_idempotent(spark, tmp_path):
    legacy_schema = (
        "id INT, individuo_id INT, tipo_evento STRING, data_identificacao DATE"
    )
    write_rows(
        tmp_path / "old/a.parquet", f"{legacy_schema}, created_at TIMESTAMP", [event(1)]
    )
    current_schema = schemas.TABLE_SCHEMAS[schemas.EVENTS]
    write_rows(
        tmp_path / "old/b.parquet",
        current_schema,
        [event(2, SEMANTIC_METHOD, record="7")],
    )
    output_dir = str(tmp_path / "new")
    upgraded_df = maintenance.upgrade_events(
        spark, [str(tmp_path / "old")], output_dir
    ).read(schemas.EVENTS)
    rerun_df = maintenance.upgrade_events(spark, [output_dir], output_dir).read(
        schemas.EVENTS
    )
    columns = (
        "individuo_id",
        "metodo_identificacao",
        "id_registro_identificacao",
        "gera_alerta",
    )
    assert values(upgraded_df, *columns) == [
        (1, NO_METHOD, None, False),
        (2, SEMANTIC_METHOD, "7", True),
    ]
    assert values(rerun_df) == values(upgraded_df)

    invalid_path = write_rows(tmp_path / "other.parquet", legacy_schema, [event(3)])
    with pytest.raises(ValueError, match="created_at"):
        maintenance.upgrade_events(spark, [invalid_path], output_dir)


def test_counter_upgrade_merges_files_with_and_without_method_column(spark, tmp_path):
    day = date(2026, 1, 1)
    row = {
        "endpoint": "/",
        "tipo_evento": "x",
        "dia": day,
        "data": day,
        "total_chamadas": 2,
    }
    current_schema = schemas.TABLE_SCHEMAS[schemas.COUNTERS]
    legacy_schema = current_schema.replace("metodo_identificacao STRING, dia", "data")
    paths = [
        write_rows(tmp_path / "a.parquet", legacy_schema, [row]),
        write_rows(
            tmp_path / "b.parquet",
            current_schema,
            [row, row | {"metodo_identificacao": ""}],
        ),
    ]
    counters_df = maintenance.upgrade_counters(spark, paths, str(tmp_path)).read(
        schemas.COUNTERS
    )
    assert values(counters_df, "metodo_identificacao", "total_chamadas") == [
        ("", 2),
        (NO_METHOD, 4),
    ]


def test_roster_audit_report_is_sorted_by_row_id(spark, tmp_path):
    events = [event(1, NO_METHOD), event(2, gera_alerta=False)]
    registry = write_registry(tmp_path / "registry", [identifier(3, "33")], events)
    name = ' Ana "Teste",\nde\0Exemplo \\'
    person_ids_by_row = {"": "", "10": "1", "9": " 2 ", "2": "3", "1": "4", "5": "#N/D"}
    with open(tmp_path / "roster.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file)
        writer.writerow([f"Column {i}" for i in range(19)])
        writer.writerows(
            [row_id, name, "", "", person_id, *[""] * 14]
            for row_id, person_id in person_ids_by_row.items()
        )

    audit = audit_roster_file(
        spark, str(tmp_path / "roster.csv"), registry, str(tmp_path / "out")
    )
    part_files = sorted(Path(audit.paths(ROSTER_REPORT)[0]).glob("*.parquet"))
    report = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert [(row["row_id"], row["status"]) for row in report] == [
        ("1", roster.NOT_REGISTERED),
        ("2", roster.NO_EVENTS),
        ("9", roster.NOT_ALERTED),
        ("10", roster.ALERTED),
        (None, roster.NO_ID),
    ]
    assert {row["nome"] for row in report} == {name}
    assert values(audit.read(ROSTER_QUARANTINE), "id_pessoa") == ["#N/D"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_roster_preserves_multiline_fields_for_all_line_terminators(
    spark, tmp_path, quoting
):
    names = ["a\r\nb", "a\nb", "a\rb", ' "x", y ', "True", ""]
    terminators = ["\r\n", "\n", "\r"]
    for i, terminator in enumerate(terminators):
        with (tmp_path / f"{i}.csv").open("w", newline="") as file:
            writer = csv.writer(file, lineterminator=terminator, quoting=quoting)
            writer.writerows(
                [schemas.ROSTER_COLUMNS, *(["1", *[name] * 18] for name in names)]
            )
            file.write(terminator)
    roster_df = read_roster(spark, str(tmp_path)).fillna("")
    assert values(roster_df, "nome", "is_match_exato") == sorted(
        [(name, name) for name in names] * 3
    )
