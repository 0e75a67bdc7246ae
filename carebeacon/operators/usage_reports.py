"""Reports on service call volume and positivity rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, desc, expr, lead

from carebeacon.functions.dates import format_year_month
from carebeacon.functions.numbers import percent
from carebeacon.vocabulary import NO_METHOD, VIOLENCE

# Default start date of the usage reports.
REPORTING_START = date(2026, 3, 9)


def filter_report_scope(
    counters: DataFrame, event_type: str = VIOLENCE, since: date = REPORTING_START
) -> DataFrame:
    """Filter counters by event type and start date. The reports below take this as their input."""
    return counters.filter((col("tipo_evento") == event_type) & (col("dia") >= since))


def positivity_summary(counters: DataFrame) -> DataFrame:
    """Summarize calls, positives, positivity rate, date range and active days in a single row."""
    return counters.agg(
        expr("sum(total_chamadas) AS total_consultas"),
        expr("sum(respostas_positivas) AS total_positivas"),
        percent("sum(respostas_positivas)", "sum(total_chamadas)").alias(
            "taxa_positividade_pct"
        ),
        expr("min(dia) AS primeiro_dia"),
        expr("max(dia) AS ultimo_dia"),
        expr("count(DISTINCT dia) AS dias_com_atividade"),
    )


def method_distribution(counters: DataFrame) -> DataFrame:
    """Return each method's calls, positives and share of both, sorted by calls descending."""
    return (
        counters.fillna({"metodo_identificacao": NO_METHOD})
        .groupBy("metodo_identificacao")
        .agg(
            expr("sum(total_chamadas) AS chamadas"),
            expr("sum(respostas_positivas) AS positivas"),
        )
        .selectExpr(
            "*", "sum(chamadas) OVER () AS calls", "sum(positivas) OVER () AS positives"
        )
        .withColumns(
            {
                "pct_do_total": percent("chamadas", "calls"),
                "pct_das_positivas": percent("positivas", "positives"),
            }
        )
        .drop("calls", "positives")
        .orderBy(desc("chamadas"), "metodo_identificacao")
    )


def monthly_trend(counters: DataFrame) -> DataFrame:
    """Return calls, positives and positivity rate for each active month, sorted by month."""
    positivity_rate = percent("sum(respostas_positivas)", "sum(total_chamadas)")
    return (
        counters.groupBy(format_year_month("dia").alias("mes"))
        .agg(
            expr("sum(total_chamadas) AS total_consultas"),
            expr("sum(respostas_positivas) AS positivas"),
            positivity_rate.alias("taxa_positividade_pct"),
        )
        .orderBy("mes")
    )


def compute_monthly_method_mix(counters: DataFrame) -> DataFrame:
    """Aggregate calls and positives by month and method, with each share of the month's calls."""
    return (
        counters.fillna({"metodo_identificacao": NO_METHOD})
        .groupBy(format_year_month("dia").alias("mes"), "metodo_identificacao")
        .agg(
            expr("sum(total_chamadas) AS chamadas"),
            expr("sum(respostas_positivas) AS positivas"),
        )
        .withColumn("month_calls", expr("sum(chamadas) OVER (PARTITION BY mes)"))
        .withColumn("pct_do_mes", percent("chamadas", "month_calls"))
        .drop("month_calls")
    )


def rolling_positivity(counters: DataFrame) -> DataFrame:
    """Return zero-filled daily counts per endpoint, with rolling 7-day totals and positivity."""
    endpoint_window = Window.partitionBy("endpoint").orderBy("dia")
    rolling_7d_window = endpoint_window.rowsBetween(-6, 0)
    gap_end_date = coalesce(date_sub(lead("dia").over(endpoint_window), 1), "dia")
    return (
        counters.groupBy("endpoint", "dia")
        .agg(
            expr("sum(total_chamadas) AS calls"),
            expr("sum(respostas_positivas) AS hits"),
        )
        .withColumn("quiet_until", gap_end_date)
        .selectExpr("*", "explode(sequence(dia, quiet_until)) AS calendar_day")
        .selectExpr(
            "endpoint",
            "calendar_day AS dia",
            "if(calendar_day = dia, calls, 0) AS calls",
            "if(calendar_day = dia, hits, 0) AS positives",
        )
        .withColumns(
            {
                "calls_7d": F.sum("calls").over(rolling_7d_window),
                "positives_7d": F.sum("positives").over(rolling_7d_window),
            }
        )
        .withColumn("positivity_7d_pct", percent("positives_7d", "calls_7d"))
    )
