"""Daily counters of calls and positive responses, per endpoint, event type and method."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carebeacon.functions.dates import to_local_date
from carebeacon.schemas import COUNTER_KEY
from carebeacon.vocabulary import NO_METHOD


def count_responses(responses: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Aggregate lookup responses, excluding invalid ones and counting misses under NO_METHOD.

    Calls are grouped by request date, so reprocessing them later produces the same counters.
    """
    return (
        responses.filter("outcome <> 'invalid'")
        .fillna({"metodo_identificacao": NO_METHOD})
        .withColumn("dia", to_local_date("request_ts", time_zone))
        .groupBy(*COUNTER_KEY)
        .agg(
            expr("count(*) AS total_chamadas"),
            expr("count_if(outcome = 'related') AS respostas_positivas"),
        )
    )


def aggregate_counters(counters: DataFrame) -> DataFrame:
    """Sum the counters per key, treating a null method as NO_METHOD."""
    return (
        counters.fillna({"metodo_identificacao": NO_METHOD})
        .groupBy(*COUNTER_KEY)
        .agg(
            expr("sum(total_chamadas) AS total_chamadas"),
            expr("sum(respostas_positivas) AS respostas_positivas"),
            expr("max(updated_at) AS updated_at"),
        )
    )


def add_counts(
    existing_counters: DataFrame, counts: DataFrame, run_time: datetime
) -> DataFrame:
    """Add `counts` and return the full table, setting `updated_at` to `run_time` on affected rows."""
    timestamped_counts = counts.withColumn("added_at", lit(run_time))
    return (
        existing_counters.unionByName(timestamped_counts, allowMissingColumns=True)
        .fillna({"metodo_identificacao": NO_METHOD})
        .groupBy(*COUNTER_KEY)
        .agg(
            expr("sum(total_chamadas) AS total_chamadas"),
            expr("sum(respostas_positivas) AS respostas_positivas"),
            expr("coalesce(max(added_at), max(updated_at)) AS updated_at"),
        )
    )
