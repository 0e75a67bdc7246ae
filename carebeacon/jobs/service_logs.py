"""Parse the lookup service's text logs into tables. Malformed lines never fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    regexp_extract,
    try_parse_json,
    try_variant_get,
    when,
)

from carebeacon.sources.files import escape_glob
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.versions import Version, publish

LOG_SUMMARY = "log_summary"
LOG_QUARANTINE = "log_quarantine"

UNREADABLE = "unreadable"

# A record is a line of the form LEVEL:logger:{JSON object}.
_LOG_RECORD_PATTERN = r"(?s)^(DEBUG|INFO|WARNING|ERROR|CRITICAL):([\w.]+):(.*)"
_PATH_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"
_LOG_FIELD_TYPES = {
    "event": "STRING",
    "request_id": "STRING",
    "method": "STRING",
    "path": "STRING",
    "status_code": "INT",
    "duration_ms": "DOUBLE",
    "endpoint": "STRING",
    "tipo_evento": "STRING",
    "individuos": "ARRAY<BIGINT>",
    "pares": "ARRAY<ARRAY<STRING>>",
}

# Output table name -> (event types to include, column expressions to select).
_LOG_TABLE_SPECS = {
    "requests": (
        ["request"],
        ["request_id", "method", "path", "status_code", "duration_ms"],
    ),
    "errors": (
        ["error", "internal_error", "metric_write_failed"],
        ["event", "request_id", "method", "path", "endpoint", "tipo_evento"],
    ),
    "conflicts": (
        ["identificadores_conflitantes"],
        [
            "tipo_evento",
            "individuos",
            "transform(pares, par -> struct(get(par, 0) AS tipo, get(par, 1) AS valor)) AS pares",
        ],
    ),
}


def read_log_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each log `line` with its source `file` and parsed fields.

    `event` is null for lines that do not match the record format. Records have no timestamp, so
    `dia` is taken from the last date in the file path, if there is one.
    """
    lines = spark.read.text(
        [escape_glob(folder) for folder in folders], recursiveFileLookup=True
    )
    level, logger, payload = (
        regexp_extract("line", _LOG_RECORD_PATTERN, group) for group in (1, 2, 3)
    )
    fields = [
        try_variant_get("json", f"$.{name}", data_type)
        for name, data_type in _LOG_FIELD_TYPES.items()
    ]
    return (
        lines.selectExpr("value AS line", "_metadata.file_path AS file")
        .withColumns(
            {
                "dia": regexp_extract("file", _PATH_DATE_PATTERN, 1).try_cast("date"),
                "level": level,
                "logger": logger,
                "json": try_parse_json(payload),
            }
        )
        .withColumns(dict(zip(_LOG_FIELD_TYPES, fields)))
        .withColumn(
            "event", expr(f"if(level <> '', coalesce(event, '{UNREADABLE}'), NULL)")
        )
        .drop("json")
    )


def summarize_records(lines: DataFrame) -> DataFrame:
    """Aggregate the record count and maximum duration by day, event, path and status code."""
    return (
        lines.filter("event IS NOT NULL")
        .fillna({"path": "", "status_code": 0})
        .groupBy("dia", "event", "path", "status_code")
        .agg(expr("count(*) AS records"), expr("max(duration_ms) AS max_ms"))
    )


@scratch_scope()
def ingest_logs(spark: SparkSession, folders: Sequence[str], output: str) -> Version:
    """Write the request, error, conflict and summary tables, and quarantine all other lines."""
    is_known_event = col("event").isin(
        [event for events, _ in _LOG_TABLE_SPECS.values() for event in events]
    )
    quarantined_line = when(~is_known_event | isnull("event"), col("line"))
    lines = materialize(
        read_log_lines(spark, folders).withColumn("line", quarantined_line)
    )
    tables = {
        name: lines.filter(col("event").isin(events)).selectExpr(
            "dia", "level", "logger", *fields
        )
        for name, (events, fields) in _LOG_TABLE_SPECS.items()
    }
    tables[LOG_QUARANTINE] = lines.filter("line IS NOT NULL").select(
        "dia", "file", "event", "line"
    )
    return publish(spark, output, {**tables, LOG_SUMMARY: summarize_records(lines)})
