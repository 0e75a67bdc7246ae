"""Filter the stored events that raise alerts and rank them to select the one a lookup reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, struct

from carebeacon.functions.dates import to_local_date, format_year_month
from carebeacon.functions.numbers import percent
from carebeacon.functions.text import descending_sort_key
from carebeacon.operators.joins import join_many_to_one
from carebeacon.schemas import EVIDENCE_COLUMNS, IDENTIFIER_KEY
from carebeacon.vocabulary import (
    METHODS,
    NO_METHOD,
    NOTIFICATION_METHOD,
    SEMANTIC_METHOD,
    VIOLENCE,
)


class AlertIndex(NamedTuple):
    """Lookup index holding the searchable identifiers and each person's top-ranked event."""

    owners: DataFrame
    alerts: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> "AlertIndex":
        """Rebuild the index from the output of `as_table`."""
        alerts = table.filter("metodo_identificacao IS NOT NULL").select(
            "individuo_id", *EVIDENCE_COLUMNS
        )
        return cls(filter_searchable_identifiers(table), alerts.distinct())

    def as_table(self) -> DataFrame:
        """Return every identifier with its owner and the owner's top-ranked event, if any.

        Identifiers without an alert are kept because they are needed to detect lookup conflicts.
        """
        joined = join_many_to_one(self.owners, self.alerts, "individuo_id", "left")
        return joined.selectExpr(*IDENTIFIER_KEY, "individuo_id", *EVIDENCE_COLUMNS)


def filter_alertable_events(
    events: DataFrame, event_type: str | None = None
) -> DataFrame:
    """Return flagged events that have a detection method, optionally filtered by event type."""
    alertable = events.filter(f"gera_alerta AND metodo_identificacao <> '{NO_METHOD}'")
    return (
        alertable
        if event_type is None
        else alertable.filter(col("tipo_evento") == event_type)
    )


def method_priority() -> Column:
    """Return 0 for an official notification, 1 for an explicit text match and 2 otherwise."""
    return expr(
        f"CASE metodo_identificacao WHEN '{NOTIFICATION_METHOD}' THEN 0 WHEN '{SEMANTIC_METHOD}' THEN 1"
        " ELSE 2 END AS priority"
    )


def event_rank_struct() -> Column:
    """Return a sortable struct containing EVIDENCE_COLUMNS, whose minimum is the event to report.

    Priority sorts before recency, so an old notification outranks a recent model detection. The
    remaining fields are deterministic tie-breakers. Unlike a window ordering, a struct supports
    map-side aggregation and can be stored in streaming state or carried forward over a timeline.
    """
    return struct(
        method_priority(),
        expr("-unix_date(data_identificacao) AS age"),
        descending_sort_key("id_registro_identificacao").alias("record_order"),
        expr("banco_origem_identificacao IS NULL AS no_source"),
        "banco_origem_identificacao",
        "metodo_identificacao",
        "data_identificacao",
        "id_registro_identificacao",
    )


def evidence_columns(struct_col: str) -> list[str]:
    """Return the paths of the EVIDENCE_COLUMNS nested in a struct column."""
    return [f"{struct_col}.{name}" for name in EVIDENCE_COLUMNS]


def select_best_events(events: DataFrame, event_type: str | None = None) -> DataFrame:
    """Return the top-ranked alertable event per person and type, or per person for `event_type`."""
    key_cols = ["individuo_id"] if event_type else ["individuo_id", "tipo_evento"]
    return select_best_event_per_key(
        filter_alertable_events(events, event_type), *key_cols
    )


def select_best_event_per_key(events: DataFrame, *key_cols: str) -> DataFrame:
    """Return the EVIDENCE_COLUMNS of the top-ranked event per key."""
    best_events = events.groupBy(*key_cols).agg(
        F.min(event_rank_struct()).alias("best")
    )
    return best_events.selectExpr(*key_cols, *evidence_columns("best"))


def filter_searchable_identifiers(identifiers: DataFrame) -> DataFrame:
    """Return non-empty identifiers and their owners. Empty values would match any digit-free text."""
    return identifiers.filter("valor_identificador <> ''").select(
        *IDENTIFIER_KEY, "individuo_id"
    )


def get_reachable_people(identifiers: DataFrame) -> DataFrame:
    """Return the people who have a searchable identifier, with `is_reachable` set to true."""
    people = (
        filter_searchable_identifiers(identifiers).select("individuo_id").distinct()
    )
    return people.withColumn("is_reachable", lit(True))


def build_alert_index(
    identifiers: DataFrame, events: DataFrame, event_type: str = VIOLENCE
) -> AlertIndex:
    """Build the registry's alert index for one event type."""
    return AlertIndex(
        filter_searchable_identifiers(identifiers),
        select_best_events(events, event_type),
    )


def summarize_person_alerts(events: DataFrame) -> DataFrame:
    """Return each person's event count, alert flag, and flagged and unflagged methods.

    All event types and methods are included, so this can show an alert that no lookup reports.
    """
    known_methods = f"array({', '.join(repr(method) for method in METHODS)})"

    def sort_methods(methods: str) -> str:
        other_methods = f"sort_array(array_except({methods}, {known_methods}))"
        return f"if(size({methods}) > 0, array_intersect({known_methods}, {methods}) || {other_methods}, NULL)"

    return (
        events.groupBy("individuo_id")
        .agg(
            expr("count(*) AS n_events"),
            expr("bool_or(gera_alerta) AS esta_no_alerta"),
            expr(
                "collect_set(metodo_identificacao) FILTER (WHERE gera_alerta) AS flagged"
            ),
            expr(
                "collect_set(metodo_identificacao) FILTER (WHERE NOT gera_alerta) AS unflagged"
            ),
        )
        .selectExpr(
            "individuo_id",
            "n_events",
            "esta_no_alerta",
            f"{sort_methods('flagged')} AS metodo_com_alerta",
            f"{sort_methods('unflagged')} AS metodo_avaliado_sem_alerta",
        )
    )


def compute_alert_delays(events: DataFrame, event_type: str = VIOLENCE) -> DataFrame:
    """Compute delay statistics for each person's first alert, by load month and method.

    The delay runs from the date of the first loaded event to its UTC load date, which is the
    earliest that a clinic could have been alerted.
    """
    first_alerts = (
        filter_alertable_events(events, event_type)
        .groupBy("individuo_id")
        .agg(
            expr(
                "min(struct(created_at, data_identificacao, metodo_identificacao)) AS first"
            )
        )
        .select("first.*", to_local_date("first.created_at").alias("loaded_on"))
        .withColumn("days", datediff("loaded_on", "data_identificacao"))
    )
    # An exact percentile keeps one counter per distinct `days` value, so memory use stays low.
    return first_alerts.groupBy(
        format_year_month("loaded_on").alias("mes"), "metodo_identificacao"
    ).agg(
        expr("count(*) AS people"),
        expr("percentile(days, 0.5) AS median_days"),
        expr("max(days) AS max_days"),
        percent("count_if(days <= 30)", "count(*)").alias("within_30_days_pct"),
    )


def flag_flip_impact(events: DataFrame) -> DataFrame:
    """Return the alerts that would be added or changed if every evaluated event were flagged."""
    return (
        events.filter(f"metodo_identificacao <> '{NO_METHOD}'")
        .withColumn("event", event_rank_struct())
        .groupBy("individuo_id", "tipo_evento")
        .agg(
            expr("min(event) FILTER (WHERE gera_alerta) AS old"),
            expr("min(event) AS new"),
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "individuo_id",
            "tipo_evento",
            """CASE WHEN old IS NULL THEN 'new_alert'
                    WHEN old.metodo_identificacao <> new.metodo_identificacao THEN 'other_method'
                    ELSE 'other_event' END AS change""",
            "old.metodo_identificacao AS old_method",
            "old.data_identificacao AS old_date",
            "new.metodo_identificacao AS new_method",
            "new.data_identificacao AS new_date",
        )
    )
