"""Historical lookup analysis: point-in-time answers, identifier hit rates and alert reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lit, row_number, struct, trunc

from carebeacon.functions.dates import to_local_date, format_year_month
from carebeacon.functions.numbers import percent
from carebeacon.functions.text import is_placeholder
from carebeacon.operators.alerts import (
    AlertIndex,
    filter_alertable_events,
    select_best_events,
    evidence_columns,
    event_rank_struct,
    get_reachable_people,
    filter_searchable_identifiers,
)
from carebeacon.operators.joins import join_many_to_one, with_min_as_of
from carebeacon.operators.lookups import (
    ANSWER_COLUMNS,
    answer_lookups,
    explode_identifiers,
    explode_distinct_identifiers,
    resolve_people,
    shape_responses,
    validate_lookups,
)
from carebeacon.schemas import EVIDENCE_COLUMNS, IDENTIFIER_KEY
from carebeacon.sources.scratch import materialize
from carebeacon.vocabulary import VIOLENCE


def answer_as_of_request(
    lookups: DataFrame,
    identifiers: DataFrame,
    events: DataFrame,
    event_type: str = VIOLENCE,
) -> DataFrame:
    """Answer each lookup from the data loaded by its request time, flagging if it has `changed`.

    Most lookups were made after the person's current best event was loaded and use it directly.
    Only the earlier ones need the as-of join.
    """
    event_history = filter_alertable_events(events, event_type).select(
        "individuo_id",
        expr("created_at AS request_ts"),
        event_rank_struct().alias("event"),
    )
    current_best_events = (
        event_history.groupBy("individuo_id")
        .agg(expr("min(struct(event, request_ts AS loaded_at)) AS best"))
        .select("individuo_id", "best.*")
    )
    resolved = _resolve_as_of(validate_lookups(lookups, event_type), identifiers)
    with_current_event = materialize(
        join_many_to_one(
            resolved, current_best_events, "individuo_id", "left"
        ).withColumn("too_early", expr("(request_ts < loaded_at) IS TRUE"))
    )
    with_as_of_event = with_min_as_of(
        with_current_event.filter("too_early").drop("event"),
        event_history,
        "individuo_id",
        "request_ts",
        "event",
    )
    return (
        with_current_event.filter("NOT too_early")
        .unionByName(with_as_of_event)
        .selectExpr(
            "request_id",
            "request_ts",
            "individuo_id",
            "owners",
            *evidence_columns("event"),
            "too_early OR owners_changed AS changed",
        )
        .transform(shape_responses)
        .select(
            "request_id",
            "request_ts",
            "individuo_id",
            "outcome",
            *ANSWER_COLUMNS,
            "changed",
        )
    )


def find_changed_answers(
    lookups: DataFrame, old_index: AlertIndex, new_index: AlertIndex
) -> DataFrame:
    """Return the `request_id` of each lookup whose response differs between two alert indexes."""
    response = struct("outcome", *ANSWER_COLUMNS)
    old_responses, new_responses = (
        answer_lookups(lookups, index).select("request_id", response.alias(version))
        for version, index in (("old", old_index), ("new", new_index))
    )
    return (
        old_responses.join(new_responses, "request_id")
        .filter("old <> new")
        .select("request_id")
    )


def count_answer_transitions(
    lookups: DataFrame, old_index: AlertIndex, new_index: AlertIndex
) -> DataFrame:
    """Count lookups by old and new answer (the method, falling back to the outcome)."""

    def get_answers(index: AlertIndex, prefix: str) -> DataFrame:
        return answer_lookups(lookups, index).selectExpr(
            "request_id",
            f"coalesce(metodo_identificacao, outcome) AS {prefix}_answer",
            f"if(relacionado, struct({', '.join(EVIDENCE_COLUMNS)}), NULL) AS {prefix}_event",
        )

    return (
        get_answers(old_index, "old")
        .join(get_answers(new_index, "new"), "request_id")
        .groupBy("old_answer", "new_answer")
        .agg(
            expr("count(*) AS lookups"),
            expr("count_if(old_event <> new_event) AS event_changed"),
        )
    )


def identifier_hit_rates(lookups: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Count empty, matched and decisive requested identifiers per month and identifier type.

    A type is decisive for a lookup if it matched and no other type did.
    """
    known_identifiers = (
        filter_searchable_identifiers(identifiers).select(*IDENTIFIER_KEY).distinct()
    )
    requested_identifiers = explode_distinct_identifiers(
        validate_lookups(lookups).withColumn(
            "month", trunc(to_local_date("request_ts"), "month")
        ),
        "request_id",
        "month",
    )
    count_cols = ("pairs", "empty_pairs", "matched_pairs", "placeholder_matches")
    lookup_counts = (
        join_many_to_one(
            requested_identifiers,
            known_identifiers.withColumn("known", lit(True)),
            IDENTIFIER_KEY,
            "left",
        )
        .repartition(
            "request_id"
        )  # Share one shuffle between the aggregation and the window.
        .groupBy("request_id", "month", expr("tipo_identificador AS tipo"))
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(valor_identificador = '') AS empty_pairs"),
            expr("count(known) AS matched_pairs"),
            count_if(col("known") & is_placeholder("valor_identificador")).alias(
                count_cols[-1]
            ),
        )
        .withColumn(
            "all_matches", expr("sum(matched_pairs) OVER (PARTITION BY request_id)")
        )
    )
    return lookup_counts.groupBy(format_year_month("month").alias("mes"), "tipo").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_cols),
        expr(
            "count_if(matched_pairs > 0 AND matched_pairs = all_matches) AS decisive_lookups"
        ),
    )


def alert_reach(
    lookups: DataFrame, identifiers: DataFrame, events: DataFrame
) -> DataFrame:
    """Count people with an alert, and how many were looked up, per method and event year."""
    lookups_per_person = (
        resolve_people(
            validate_lookups(lookups), filter_searchable_identifiers(identifiers)
        )
        .groupBy("individuo_id")
        .agg(expr("count(*) AS times_asked"))
    )
    return (
        select_best_events(events, VIOLENCE)
        .join(get_reachable_people(identifiers), "individuo_id", "left")
        .join(lookups_per_person, "individuo_id", "left")
        .groupBy("metodo_identificacao", expr("year(data_identificacao) AS event_year"))
        .agg(
            expr("count(*) AS people"),
            expr("count(is_reachable) AS reachable"),
            expr("count(times_asked) AS reached"),
            expr("coalesce(sum(times_asked), 0) AS lookups"),
        )
        .withColumn("reach_pct", percent("reached", "people"))
    )


def _resolve_as_of(validated: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Resolve each lookup's `owners` and person as of its request time, flagging later changes."""
    # Two owners already make an identifier a conflict, so later owners cannot affect the answer.
    ownership_window = Window.partitionBy(*IDENTIFIER_KEY).orderBy(
        "owned_since", "individuo_id"
    )
    earliest_owners = (
        identifiers.filter("valor_identificador <> ''")
        .groupBy(*IDENTIFIER_KEY, "individuo_id")
        .agg(expr("min(created_at) AS owned_since"))
        .withColumn("seniority", row_number().over(ownership_window))
        .filter("seniority <= 2")
    )
    requested_identifiers = explode_identifiers(validated, "request_id", "request_ts")

    def owner_count_expr(person_col: str) -> str:
        return f"""CASE WHEN count(tipo_identificador) = 0 THEN NULL WHEN count({person_col}) = 0 THEN 0
                        WHEN min({person_col}) = max({person_col}) THEN 1 ELSE 2 END"""

    return (
        join_many_to_one(requested_identifiers, earliest_owners, IDENTIFIER_KEY, "left")
        .withColumn(
            "owner_then", expr("if(owned_since <= request_ts, individuo_id, NULL)")
        )
        .groupBy("request_id", "request_ts")
        .agg(
            expr(f"{owner_count_expr('owner_then')} AS owners"),
            expr(f"{owner_count_expr('individuo_id')} AS owners_today"),
            expr("min(owner_then) AS owner_then"),
        )
        .selectExpr(
            "request_id",
            "request_ts",
            "owners",
            "if(owners = 1, owner_then, NULL) AS individuo_id",
            "owners IS DISTINCT FROM owners_today AS owners_changed",
        )
    )
