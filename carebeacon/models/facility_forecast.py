"""Forecast each facility's weekly count of violence detections to plan follow-up capacity."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from carebeacon.models import glm
from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_records,
    filter_to_cohort,
)
from carebeacon.operators.detection import RECORD_ID, get_record_findings
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.tables import Linkage
from carebeacon.sources.versions import Replace, Version, open_version

FORECASTS = "forecasts"

HORIZON_WEEKS = 8
BASELINE_WEEKS = 8

# The features are a facility's log mean over each lookback window. Their weights are learned from
# the last `_TRAINING_HORIZONS` forecast horizons.
_LOOKBACK_WEEKS = (BASELINE_WEEKS, 26, 78)
_TRAINING_HORIZONS = 4


def count_weekly_detections(
    linkage: Linkage, first_week: date, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Count cohort records with a finding per facility and `week`; week 0 starts on `first_week`."""
    facility_records_df = filter_eligible_records(linkage, rules).filter(
        "codigo_cnes IS NOT NULL"
    )
    detections_df = facility_records_df.join(
        get_record_findings(linkage), RECORD_ID, "left_semi"
    ).selectExpr(
        "id_pessoa",
        "codigo_cnes",
        f"int(floor(datediff(day, DATE '{first_week}') / 7)) AS week",
    )
    by_facility_week = filter_to_cohort(detections_df, linkage, rules).groupBy(
        "codigo_cnes", "week"
    )
    return by_facility_week.agg(expr("count(*) AS records"))


@scratch_scope()
def forecast_detections(
    linkage: Linkage, first_week: date, output: str, rules: CohortRules = DEFAULT_RULES
) -> Version:
    """Publish a forecast for the weeks starting at `first_week`, using only earlier records.

    `expected` is the mean from a Poisson regression; use it when summing across facilities.
    `forecast` is the distribution's median, the best point estimate for one facility and week.
    When actuals are available, the `quality` metadata compares its mean absolute error with that
    of `baseline`, the mean of the preceding `BASELINE_WEEKS` weeks.
    """
    weekly_df = materialize(count_weekly_detections(linkage, first_week, rules))
    history_weeks = (first_week - rules.since).days / 7
    origins = [-HORIZON_WEEKS * lag for lag in range(1, _TRAINING_HORIZONS + 1)]
    history_df = weekly_df.filter("week < 0")
    constant_rate_prior = [
        ([math.log(rate)] * len(_LOOKBACK_WEEKS), rate) for rate in (0.1, 1.0, 10.0)
    ]
    model = glm.fit(
        _build_examples(history_df, origins, history_weeks),
        "poisson",
        constant_rate_prior,
    )
    # Choi's approximation to the median of a Poisson distribution.
    median_expr = "double(greatest(floor(expected + 1 / 3 - 0.02 / expected), 0))"
    forecasts_df = (
        glm.predict(model, _build_examples(history_df, [0], history_weeks), "expected")
        .withColumn("week", expr(f"explode(sequence(0, {HORIZON_WEEKS - 1}))"))
        .join(weekly_df, ["codigo_cnes", "week"], "left")
        .selectExpr(
            "codigo_cnes",
            f"date_add(DATE '{first_week}', 7 * week) AS week_start",
            "coalesce(records, 0) AS actual",
            "baseline",
            f"{median_expr} AS forecast",
            "expected",
        )
    )
    draft = (
        open_version(weekly_df.sparkSession, output)
        .draft()
        .write({FORECASTS: Replace(forecasts_df)})
    )
    metrics_df = draft.written(FORECASTS).selectExpr(
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
    return draft.publish(quality=metrics_df.first().asDict())


def _build_examples(
    history_df: DataFrame, origins: list[int], history_weeks: float
) -> DataFrame:
    """Build lookback features and a target per facility and forecast origin.

    Features use only weeks before the origin. The target is the weekly mean over the horizon.
    """

    def sum_records_expr(start: str, end: str) -> str:
        return f"sum(if(week >= {start} AND week < {end}, records, 0))"

    log_mean_exprs = (
        f"ln(({sum_records_expr(f'origin - {lookback}', 'origin')} + 0.5D)"
        f" / greatest(least({lookback}, origin + {history_weeks}D), 1))"
        for lookback in _LOOKBACK_WEEKS
    )
    return (
        history_df.withColumn("origin", explode(lit(origins)))
        .groupBy("codigo_cnes", "origin")
        .agg(
            expr("min(week) AS first_seen"),
            expr(f"array({', '.join(log_mean_exprs)}) AS inputs"),
            expr(
                f"{sum_records_expr('origin', f'origin + {HORIZON_WEEKS}')} / {HORIZON_WEEKS} AS target"
            ),
            expr(
                f"{sum_records_expr(f'origin - {BASELINE_WEEKS}', 'origin')} AS recent"
            ),
        )
        .filter("first_seen < origin")
        .selectExpr(
            "codigo_cnes", "inputs", "target", f"recent / {BASELINE_WEEKS} AS baseline"
        )
    )
