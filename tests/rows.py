"""Helpers for building small test tables. All people, numbers and credentials are synthetic."""

import hashlib
import hmac
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carebeacon import schemas
from carebeacon.plans.demo import POLICY
from carebeacon.sources.tables import create_local_dataframe
from carebeacon.vocabulary import CLASSIFIER_METHOD, PRIMARY_CARE_SOURCE, VIOLENCE

ENDPOINT = "/api/v1/relacao/violencia"

_id_counter = count(1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


LONG_AGO = parse_utc("2020-01-01")
NOW = parse_utc("2026-09-01 12:00")


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return create_local_dataframe(spark, rows, schemas.TABLE_SCHEMAS[table_name])


def write_rows(path: Path, schema: str, rows: Sequence[Mapping]) -> str:
    """Write rows as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )
    return str(path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as a Parquet file in `output_dir`."""
    for table_name, rows in tables.items():
        write_rows(
            output_dir / f"{table_name}.parquet",
            schemas.TABLE_SCHEMAS[table_name],
            rows,
        )
    return str(output_dir)


def write_registry(
    output_dir: Path,
    identifiers: Sequence[Mapping] = (),
    events: Sequence[Mapping] = (),
) -> str:
    """Write a registry with the given identifiers and events and the individuals they reference."""
    person_ids = sorted({row["individuo_id"] for row in (*identifiers, *events)})
    individuals = [
        {"id": person_id, "created_at": LONG_AGO} for person_id in person_ids
    ]
    tables = zip(schemas.REGISTRY_TABLES, (individuals, identifiers, events))
    return write_tables(output_dir, dict(tables))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several. Defaults to all columns."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def identifier(
    person_id: int, value: str, identifier_type: str = "cpf", **overrides
) -> dict:
    """Build a row for the registry's identifiers table."""
    return {
        "id": next(_id_counter),
        "individuo_id": person_id,
        "tipo_identificador": identifier_type,
        "valor_identificador": value,
        "created_at": LONG_AGO,
    } | overrides


def event(
    person_id: int,
    method: str = CLASSIFIER_METHOD,
    day: str = "2026-01-01",
    record: str | None = None,
    **overrides,
) -> dict:
    """Build a row for the registry's events table, with the alert flag set by default."""
    return {
        "id": next(_id_counter),
        "individuo_id": person_id,
        "tipo_evento": VIOLENCE,
        "metodo_identificacao": method,
        "data_identificacao": date.fromisoformat(day),
        "banco_origem_identificacao": record and PRIMARY_CARE_SOURCE,
        "id_registro_identificacao": record,
        "gera_alerta": True,
        "created_at": LONG_AGO,
    } | overrides


def result(
    person_id: int | None, cpf: str | None, record: str | None = None, **overrides
) -> dict:
    """Build a result file row with the date and record ID as strings."""
    return {
        "id_pessoa": person_id,
        "tipo_evento": VIOLENCE,
        "metodo_identificacao": CLASSIFIER_METHOD,
        "data_identificacao": "2026-01-01",
        "tipo_identificador": "cpf",
        "valor_identificador": cpf,
        "banco_origem_identificacao": record and PRIMARY_CARE_SOURCE,
        "id_registro_identificacao": record,
        "gera_alerta": True,
    } | overrides


def lookup(request_id: int, *cpfs: str, when: datetime = NOW, **overrides) -> dict:
    """Build a decoded lookup row for the given CPFs."""
    return {
        "request_id": request_id,
        "request_ts": when,
        "endpoint": ENDPOINT,
        "tipo_evento": VIOLENCE,
        "identificadores": [{"tipo": "cpf", "valor": cpf} for cpf in cpfs],
    } | overrides


def body(*cpfs: str) -> str:
    """Build the JSON request body for a lookup of the given CPFs."""
    return json.dumps(
        {"identificadores": [{"tipo": "cpf", "valor": cpf} for cpf in cpfs]}
    )


def signature(row: Mapping, epoch_seconds: int, secret: str = POLICY.secret) -> str:
    """Compute a request's HMAC-SHA256 signature using the standard library."""
    body_digest = hashlib.sha256((row["request_body"] or "").encode()).hexdigest()
    target = (
        f"{row['http_method'].upper()}\n{row['url_path']}\n{row.get('url_query') or ''}"
    )
    return hmac.digest(
        secret.encode(), f"{epoch_seconds}\n{target}\n{body_digest}".encode(), "sha256"
    ).hex()


def request(
    request_id: int, *cpfs: str, when: datetime = NOW, skew: int = 0, **overrides
) -> dict:
    """Build a captured request, correctly signed by a client whose clock is `skew` seconds ahead."""
    epoch_seconds = int(when.timestamp()) + skew
    row = {
        "request_id": request_id,
        "received_at": when,
        "http_method": "POST",
        "url_path": ENDPOINT,
        "request_body": body(*cpfs),
        "api_key": POLICY.api_keys[0],
        "x_timestamp": str(epoch_seconds),
    } | overrides
    return {"x_signature": signature(row, epoch_seconds)} | row
