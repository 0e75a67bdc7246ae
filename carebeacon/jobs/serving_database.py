"""Build reports and update counters for a registry stored in the serving database."""

from datetime import datetime

from pyspark.sql import DataFrame

from carebeacon.jobs.lookups import RESPONSES, index_of
from carebeacon.jobs.roster import build_roster_tables
from carebeacon.jobs.snapshot import snapshot_registry
from carebeacon.operators import usage_reports
from carebeacon.operators.counters import count_responses
from carebeacon.operators.lookups import RESPONSE_COLUMNS, answer_lookups
from carebeacon.schemas import COUNTERS, DATABASE_COLUMN_NAMES
from carebeacon.sources.database import Database
from carebeacon.sources.scratch import scratch_scope
from carebeacon.sources.versions import Version, publish

USAGE_REPORTS = {
    "positivity_summary": usage_reports.positivity_summary,
    "method_distribution": usage_reports.method_distribution,
    "monthly_trend": usage_reports.monthly_trend,
}

_COUNTED_BATCHES_TABLE = "counted_batches"
_STRING_KEY_COLUMNS = ("endpoint", "tipo_evento", "metodo_identificacao")
_COUNT_COLUMNS = ("total_chamadas", "respostas_positivas")


@scratch_scope()
def report_from_database(
    database: Database, lookups: DataFrame, roster: DataFrame, output: str
) -> Version:
    """Snapshot the registry and counters to `output`; add responses, roster audit and reports."""
    snapshot = snapshot_registry(lookups.sparkSession, database, output)
    counters = usage_reports.filter_report_scope(snapshot.read(COUNTERS))
    tables = {
        RESPONSES: answer_lookups(lookups, index_of(snapshot)).select(
            *RESPONSE_COLUMNS
        ),
        **build_roster_tables(roster, snapshot),
        **{
            name: build_report(counters) for name, build_report in USAGE_REPORTS.items()
        },
    }
    return publish(snapshot.spark, output, tables)


def add_counts_to_database(
    responses: DataFrame,
    database: Database,
    batch_name: str,
    run_time: datetime,
    time_zone: str = "UTC",
) -> int:
    """Upsert a batch's response counts and return the number of counters incremented.

    Increments run inside the database, so concurrent updates from the live service are not lost.
    The batch name is recorded in the same transaction, which makes retries idempotent.
    """
    spark = responses.sparkSession
    counts = count_responses(responses, time_zone).withColumnsRenamed(
        DATABASE_COLUMN_NAMES
    )
    batches_table = database.name(_COUNTED_BATCHES_TABLE)
    database.create_table(
        spark, _COUNTED_BATCHES_TABLE, "batch_name VARCHAR(1000) PRIMARY KEY"
    )
    with database.staging_table(spark, COUNTERS, counts.columns) as staging_table:
        database.stage(counts, staging_table)
        with database.transaction(spark) as transaction:
            is_new_batch = transaction.execute(
                f"INSERT INTO {batches_table} SELECT CAST(? AS VARCHAR(1000)) FROM (VALUES (1)) one (n)"
                f" WHERE NOT EXISTS (SELECT 1 FROM {batches_table} WHERE batch_name = ?)",
                batch_name,
                batch_name,
            )
            if not is_new_batch:
                return 0
            insert_sql, update_sql = _build_upsert_statements(
                database.name(COUNTERS), database.name(staging_table)
            )
            transaction.execute(insert_sql)
            return transaction.execute(update_sql, run_time)


def _build_upsert_statements(
    counters_table: str, staging_table: str
) -> tuple[str, str]:
    """Build an INSERT for missing counters (at zero) and an UPDATE adding each staged count once."""
    day_column = DATABASE_COLUMN_NAMES["dia"]
    key_columns = ", ".join([*_STRING_KEY_COLUMNS, day_column])
    # The appended dot keeps trailing spaces significant where the database would ignore them.
    string_conditions = (
        f"s.{name} = c.{name} AND s.{name} || '.' = c.{name} || '.'"
        for name in _STRING_KEY_COLUMNS
    )
    join_condition = " AND ".join(
        [f"s.{day_column} = c.{day_column}", *string_conditions]
    )
    from_clause = f"FROM {staging_table} s WHERE {join_condition}"
    set_clause = ", ".join(
        f"{name} = c.{name} + (SELECT max(s.{name}) {from_clause})"
        for name in _COUNT_COLUMNS
    )
    return (
        f"INSERT INTO {counters_table} ({key_columns}, {', '.join(_COUNT_COLUMNS)}, updated_at)"
        f" SELECT {key_columns}, 0, 0, CURRENT_TIMESTAMP FROM (SELECT DISTINCT row_hash, {key_columns}"
        f" FROM {staging_table}) s WHERE NOT EXISTS (SELECT 1 FROM {counters_table} c WHERE {join_condition})",
        f"UPDATE {counters_table} c SET {set_clause}, updated_at = ? WHERE EXISTS (SELECT 1 {from_clause})",
    )
