"""Answer lookups by resolving their identifiers to a person and returning any alert evidence.

Each lookup has one `outcome`: `invalid`, `unknown` (its identifiers match no one), `conflict`
(they match several people), `no_event` (one person, without an alert) or `related`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, expr, inline_outer, isnull, when

from carebeacon.functions.identifiers import normalize_identifier, normalize_pairs
from carebeacon.operators.alerts import AlertIndex, filter_searchable_identifiers
from carebeacon.operators.joins import join_many_to_one
from carebeacon.schemas import EVIDENCE_COLUMNS, IDENTIFIER_KEY
from carebeacon.vocabulary import VIOLENCE

MAX_IDENTIFIERS = 10

ANSWER_COLUMNS = ("relacionado", *EVIDENCE_COLUMNS)
RESPONSE_COLUMNS = (
    "request_id",
    "request_ts",
    "endpoint",
    "tipo_evento",
    "outcome",
    *ANSWER_COLUMNS,
)

# Spark sorts by a prefix of the first join key and compares full rows only on a tie. The identifier
# type has low cardinality, so the value has to come first.
_REVERSED_IDENTIFIER_KEY = IDENTIFIER_KEY[::-1]


def validate_lookups(lookups: DataFrame, event_type: str = VIOLENCE) -> DataFrame:
    """Set `identificadores` to null where a lookup is invalid.

    A valid lookup requests `event_type` and has 1 to MAX_IDENTIFIERS complete identifiers.
    """
    is_valid = isnull(_validation_error(event_type))
    return lookups.withColumn("identificadores", when(is_valid, col("identificadores")))


def find_invalid_lookups(lookups: DataFrame, event_type: str = VIOLENCE) -> DataFrame:
    """Return the lookups that `validate_lookups` rejects, each with its first validation `error`."""
    return lookups.withColumn("error", _validation_error(event_type)).filter(
        "error IS NOT NULL"
    )


def explode_identifiers(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per normalized identifier. An invalid lookup yields one row of nulls."""
    type_col, value_col = IDENTIFIER_KEY
    exploded = validated.selectExpr(
        *keep_cols, f"inline_outer(identificadores) AS ({type_col}, {value_col})"
    )
    return exploded.withColumn(
        value_col, normalize_identifier(exploded[type_col], exploded[value_col])
    )


def explode_distinct_identifiers(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each valid lookup to one row per distinct normalized identifier."""
    pairs = inline_outer(array_distinct(normalize_pairs("identificadores")))
    return validated.select(*keep_cols, pairs.alias(*IDENTIFIER_KEY)).dropna(
        subset=IDENTIFIER_KEY
    )


def count_identifier_frequencies(lookups: DataFrame) -> DataFrame:
    """Count the valid lookups that contain each non-empty identifier."""
    return (
        explode_distinct_identifiers(validate_lookups(lookups))
        .filter("valor_identificador <> ''")
        .groupBy(*IDENTIFIER_KEY)
        .agg(expr("count(*) AS lookups"))
    )


def get_min_max_owners(owners: DataFrame) -> DataFrame:
    """Return each identifier's distinct min and max owner ids. Other owners cannot affect answers."""
    return (
        owners.groupBy(*_REVERSED_IDENTIFIER_KEY)
        .agg(expr("array(min(individuo_id), max(individuo_id)) AS ends"))
        .selectExpr(*IDENTIFIER_KEY, "explode(array_distinct(ends)) AS individuo_id")
    )


def resolve_people(
    validated: DataFrame,
    owners: DataFrame,
    *,
    reduced: bool = False,
    matched_only: bool = False,
) -> DataFrame:
    """Resolve each lookup to a person, returning one row per lookup with its other columns.

    `owners` is the output of `filter_searchable_identifiers`. The `owners` column is 0, 1, 2 for
    several, or null for an invalid lookup; `individuo_id` is set only if it is 1. The min and max
    owner ids are enough to derive this, so only integers are aggregated and no sort is needed.

    Set `reduced` if `get_min_max_owners` was already applied to `owners`. With `matched_only`,
    lookups that match no stored identifier are dropped before the aggregation.
    """
    lookup_cols = validated.drop("identificadores").columns
    min_max_owners = owners if reduced else get_min_max_owners(owners)
    join_type = "inner" if matched_only else "left"
    owner_count_expr = """CASE WHEN NOT valid THEN NULL WHEN highest IS NULL THEN 0
                    WHEN highest = lowest THEN 1 ELSE 2 END AS owners"""
    return (
        join_many_to_one(
            explode_identifiers(validated, *lookup_cols),
            min_max_owners,
            _REVERSED_IDENTIFIER_KEY,
            join_type,
        )
        .repartition(
            "request_id"
        )  # A lookup has too few rows to benefit from map-side aggregation.
        .groupBy(*lookup_cols)
        .agg(
            expr("bool_or(tipo_identificador IS NOT NULL) AS valid"),
            expr("min(individuo_id) AS lowest"),
            expr("max(individuo_id) AS highest"),
        )
        .selectExpr(
            *lookup_cols,
            owner_count_expr,
            "if(highest = lowest, lowest, NULL) AS individuo_id",
        )
    )


def with_answers(resolved: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build responses by joining resolved lookups to each matched person's best event."""
    return shape_responses(join_many_to_one(resolved, alerts, "individuo_id", "left"))


def shape_responses(resolved: DataFrame) -> DataFrame:
    """Add `outcome` and `relacionado` to resolved lookups, and cast the event date to a string."""
    outcome_expr = """CASE WHEN owners IS NULL THEN 'invalid' WHEN owners = 0 THEN 'unknown'
                      WHEN owners > 1 THEN 'conflict'
                      WHEN metodo_identificacao IS NULL THEN 'no_event' ELSE 'related' END"""
    return resolved.withColumns(
        {
            "outcome": expr(outcome_expr),
            "relacionado": expr(
                "if(owners <= 1, metodo_identificacao IS NOT NULL, NULL)"
            ),
            "data_identificacao": expr("CAST(data_identificacao AS STRING)"),
        }
    ).drop("owners")


def answer_lookups(
    lookups: DataFrame, index: AlertIndex, event_type: str = VIOLENCE
) -> DataFrame:
    """Return one response per lookup, using the index from `build_alert_index` for `event_type`.

    Each response has the lookup's own columns, `individuo_id`, `outcome` and ANSWER_COLUMNS.
    """
    resolved = resolve_people(validate_lookups(lookups, event_type), index.owners)
    return with_answers(resolved, index.alerts)


def find_conflicting_lookups(validated: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return lookups that match several people, with those people and the requested identifiers."""
    owners = filter_searchable_identifiers(identifiers).distinct()
    conflicts = (
        join_many_to_one(
            explode_identifiers(validated, "request_id"), owners, IDENTIFIER_KEY
        )
        .groupBy("request_id")
        .agg(expr("sort_array(collect_set(individuo_id)) AS individuos"))
        .filter("size(individuos) > 1")
    )
    return validated.join(conflicts, "request_id").select(
        "request_id",
        "tipo_evento",
        "individuos",
        normalize_pairs("identificadores").alias("pares"),
    )


def _validation_error(event_type: str) -> Column:
    # `sort_array` puts nulls first. Unlike `exists`, this null check supports whole-stage codegen.
    identifier_error = expr(
        f"""CASE WHEN identificadores IS NULL OR size(identificadores) = 0 THEN 'empty'
                 WHEN size(identificadores) > {MAX_IDENTIFIERS} THEN 'too_many'
                 WHEN get(sort_array(identificadores.tipo), 0) IS NULL
                   OR get(sort_array(identificadores.valor), 0) IS NULL THEN 'incomplete' END"""
    )
    is_known_type = col("tipo_evento") == event_type
    return when(is_known_type, identifier_error).otherwise("unknown_event_type")
