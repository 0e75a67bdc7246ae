"""Test that ingestion writes every log line to a table, using a synthetic log with malformed lines."""

from datetime import date

from carebeacon.jobs.service_logs import LOG_QUARANTINE, LOG_SUMMARY, ingest_logs
from tests.rows import values

LOG_LINES = [
    b'INFO:app.request:{"event":"request","request_id":"r1","method":"POST","path":"/a\\n\\"",'
    b'"status_code":200,"duration_ms":1.5}',
    b'INFO:app.request:{"event":"request","request_id":2,"status_code":"?","duration_ms":null}\r',
    b'ERROR:app.errors:{"event":"internal_error","method":"GET","path":"/b"}',
    b"Traceback (most recent call last):",
    b'WARNING:app.metricas:{"event":"identificadores_conflitantes","tipo_evento":"violencia",'
    b'"individuos":[1,2],"pares":[["cpf","11"]]}',
    b'INFO:app.request:{"event":"request","path":"/cut"',
    b"INFO:app.request:[1]",
    b'INFO:app.other:{"event":"started"}',
    b"\xff\x00",
]


def test_parses_known_events_and_quarantines_other_lines(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/service-2026-09-01.log").write_bytes(b"\n".join(LOG_LINES))
    read = ingest_logs(spark, [str(tmp_path / "logs")], str(tmp_path / "tables")).read
    assert values(read("requests").drop("dia", "level", "logger")) == [
        ("2", None, None, None, None),
        ("r1", "POST", '/a\n"', 200, 1.5),
    ]
    assert values(read("errors"), "dia", "path") == [(date(2026, 9, 1), "/b")]
    assert values(read("conflicts"), "individuos", "pares.valor") == [([1, 2], ["11"])]
    assert values(read(LOG_QUARANTINE), "event") == [
        "started",
        *["unreadable"] * 2,
        None,
        None,
    ]
    assert values(read(LOG_SUMMARY).drop("dia")) == [
        ("identificadores_conflitantes", "", 0, 1, None),
        ("internal_error", "/b", 0, 1, None),
        ("request", "", 0, 1, None),
        ("request", '/a\n"', 200, 1, 1.5),
        ("started", "", 0, 1, None),
        ("unreadable", "", 0, 2, None),
    ]
