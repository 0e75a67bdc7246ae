"""Clean and validate raw result rows before they are merged into the registry."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from carebeacon.functions.dates import stored_date
from carebeacon.functions.identifiers import normalize_source
from carebeacon.functions.numbers import as_text, try_cast_exact
from carebeacon.functions.text import digits_only, null_if_blank
from carebeacon.schemas import PROVENANCE_COLUMNS, RESULT_COLUMNS
from carebeacon.vocabulary import METHODS, NUMERIC_IDENTIFIERS

# Placeholder that registries store for events with a null type.
UNTYPED_EVENT = "None"

_TEXT_COLUMNS = (
    "tipo_evento",
    "metodo_identificacao",
    "tipo_identificador",
    "valor_identificador",
    *PROVENANCE_COLUMNS,
)


def find_missing_columns(
    schema: StructType, required: Iterable[str] = RESULT_COLUMNS
) -> list[str]:
    """Return the sorted names of the required columns that are missing from `schema`."""
    return sorted(set(required) - set(schema.names))


def validate_rows(results: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Clean every input row and add validation columns. Invalid values never raise.

    `results` has `file_seq` and the RESULT_COLUMNS, in their source types. The output has the same
    columns cast to the registry's types, plus:

    - `has_person`: the raw person id is not null;
    - `loadable`: the row also has a CPF or CNS; other rows are skipped without validation;
    - `reason`: why a loadable row failed validation, or null;
    - `delivered`: the raw row, as a struct of strings.
    """
    if missing := find_missing_columns(results.schema):
        raise ValueError(f"Result rows lack the columns {', '.join(missing)}")
    raw_columns = {
        field.name: (results[field.name], field.dataType) for field in results.schema
    }
    text_columns = {name: as_text(*raw_columns[name]) for name in _TEXT_COLUMNS}
    source, record_id = PROVENANCE_COLUMNS
    raw_fields_sql = ", ".join(
        f"CAST({name} AS STRING) AS {name}" for name in RESULT_COLUMNS
    )
    cleaned_columns = {
        **text_columns,
        "id_pessoa": try_cast_exact(*raw_columns["id_pessoa"], LongType()),
        "tipo_evento": coalesce(text_columns["tipo_evento"], lit(UNTYPED_EVENT)),
        "data_identificacao": stored_date(
            *raw_columns["data_identificacao"], time_zone
        ),
        "valor_identificador": coalesce(
            digits_only(text_columns["valor_identificador"]), lit("")
        ),
        source: normalize_source(text_columns[source]),
        record_id: null_if_blank(text_columns[record_id]),
        "gera_alerta": try_cast_exact(*raw_columns["gera_alerta"], BooleanType()),
        "has_person": isnotnull("id_pessoa"),
        "has_date": isnotnull("data_identificacao"),
        "has_flag": isnotnull("gera_alerta"),
        "delivered": expr(f"struct({raw_fields_sql})"),
    }
    has_numeric_identifier = f"tipo_identificador IS NOT NULL AND tipo_identificador IN {NUMERIC_IDENTIFIERS}"
    is_loadable = f"has_person AND {has_numeric_identifier}"
    validation_exprs = {
        # Partial provenance cannot identify a source record, so null both columns if either is null.
        source: f"if({record_id} IS NULL, NULL, {source})",
        record_id: f"if({source} IS NULL, NULL, {record_id})",
        "loadable": is_loadable,
        "reason": f"""CASE WHEN NOT ({is_loadable}) THEN NULL
                           WHEN id_pessoa IS NULL THEN 'bad_person'
                           WHEN NOT has_date THEN 'null_date'
                           WHEN data_identificacao IS NULL THEN 'bad_date'
                           WHEN (metodo_identificacao IN {METHODS}) IS NOT TRUE THEN 'bad_method'
                           WHEN NOT has_flag THEN 'null_flag'
                           WHEN gera_alerta IS NULL THEN 'bad_flag' END""",
    }
    validation_columns = {name: expr(sql) for name, sql in validation_exprs.items()}
    return (
        results.withColumns(cleaned_columns)
        .withColumns(validation_columns)
        .drop("has_date", "has_flag")
    )


def filter_loadable_rows(validated: DataFrame) -> DataFrame:
    """Return the cleaned rows that can be merged into the registry, including duplicates."""
    return validated.filter("loadable AND reason IS NULL").selectExpr(
        "file_seq", *RESULT_COLUMNS
    )


def select_raw_values(validated: DataFrame) -> DataFrame:
    """Return each row's raw values as strings, with its validation failure `reason`, if any."""
    return validated.select("file_seq", "delivered.*", "reason")


def bad_rows(validated: DataFrame) -> DataFrame:
    """Return the raw values of the invalid rows that would fail a load."""
    return select_raw_values(validated.filter("reason IS NOT NULL"))


def compute_file_stats(validated: DataFrame) -> DataFrame:
    """Compute per-file counts of rows with a person id, valid rows and bad rows, plus a checksum.

    The checksum covers the cleaned rows and is order-independent, so it is stable across rewrites.
    """
    row_hash = f"CAST(xxhash64({', '.join(RESULT_COLUMNS)}) AS DECIMAL(19))"
    return validated.groupBy("file_seq").agg(
        expr("count_if(has_person) AS rows_copiadas"),
        expr("count_if(loadable AND reason IS NULL) AS rows_staged"),
        expr("count(reason) AS bad_rows"),
        expr(f"sum({row_hash}) AS checksum"),
    )
