"""Rank people for follow-up by their probability of a future official notification."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carebeacon.models import glm
from carebeacon.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_eligible_people,
    filter_eligible_records,
)
from carebeacon.operators.detection import METHOD_FLAGS, get_detected_events
from carebeacon.operators.linkage_quality import MAX_PLAUSIBLE_AGE
from carebeacon.sources.scratch import materialize, scratch_scope
from carebeacon.sources.tables import Linkage
from carebeacon.sources.versions import Replace, Version, open_version
from carebeacon.vocabulary import NOTIFICATION_METHOD

RISK_MODEL = "risk_model"
RISK_SCORES = "risk_scores"

# People whose id is divisible by this value are held out of training for evaluation.
_HOLDOUT_MODULUS = 5

_FEATURE_EXPRS = (
    "log1p(earlier_events)",
    "sign(earlier_events)",
    *(f"log1p({flag})" for flag in METHOD_FLAGS),
    "log1p(records)",
    "least(earlier_events / records, 1D)",
    "coalesce(exp(-days_since_event / 180D), 0D)",
    f"least(age, {MAX_PLAUSIBLE_AGE}) / 100D",
)


def build_person_features(
    linkage: Linkage, cutoff: date, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Build features and a label for each cohort member with a record before `cutoff`.

    `inputs` uses only data before `cutoff`; `label` marks a notification on or after it.
    """
    cutoff_literal = f"DATE '{cutoff}'"
    before_cutoff = f"data_identificacao < {cutoff_literal}"
    record_stats_df = (
        filter_eligible_records(linkage, rules)
        .filter(f"day < {cutoff_literal}")
        .groupBy("id_pessoa")
        .agg(expr("count(*) AS records"), expr("min(idade_pessoa_registro) AS age"))
        .join(filter_eligible_people(linkage, rules), "id_pessoa", "left_semi")
    )
    event_stats_df = (
        get_detected_events(linkage, rules)
        .groupBy("id_pessoa")
        .agg(
            expr(f"count_if({before_cutoff}) AS earlier_events"),
            *(
                expr(
                    f"count_if({before_cutoff} AND metodo_identificacao = '{method}') AS {flag}"
                )
                for flag, method in METHOD_FLAGS.items()
            ),
            expr(
                f"datediff({cutoff_literal}, max(data_identificacao) FILTER (WHERE {before_cutoff}))"
                " AS days_since_event"
            ),
            expr(
                f"bool_or(NOT {before_cutoff} AND metodo_identificacao = '{NOTIFICATION_METHOD}') AS label"
            ),
        )
    )
    return (
        record_stats_df.join(event_stats_df, "id_pessoa", "left")
        .fillna(0, ["earlier_events", *METHOD_FLAGS])
        .selectExpr(
            "id_pessoa",
            f"id_pessoa % {_HOLDOUT_MODULUS} = 0 AS held_out",
            "label IS TRUE AS label",
            "earlier_events",
            f"array({', '.join(_FEATURE_EXPRS)}) AS inputs",
        )
    )


@scratch_scope()
def train_risk_model(
    linkage: Linkage, cutoff: date, output: str, rules: CohortRules = DEFAULT_RULES
) -> Version:
    """Fit a logistic regression and publish it with per-person scores from the saved model.

    The `quality` metadata holds the metrics from `evaluate_holdout`.
    """
    features_df = materialize(build_person_features(linkage, cutoff, rules))
    neutral_prior = [
        ([value] * len(_FEATURE_EXPRS), label)
        for value in (0.0, 1.0)
        for label in (0, 1)
    ]
    training_df = features_df.filter("NOT held_out").selectExpr(
        "inputs", "label AS target"
    )
    draft = open_version(features_df.sparkSession, output).draft()
    glm.fit(training_df, "binomial", neutral_prior).save(
        draft.reserve(RISK_MODEL, "spark-ml")
    )
    draft.write({RISK_SCORES: Replace(score_people(features_df, draft.preview()))})
    return draft.publish(quality=evaluate_holdout(draft.written(RISK_SCORES)))


def score_people(features_df: DataFrame, model_version: Version) -> DataFrame:
    """Add a published model's `score` to the output of `build_person_features` for any cutoff."""
    return glm.predict(
        glm.Model.load(model_version.paths(RISK_MODEL)[0]), features_df, "score"
    )


def evaluate_holdout(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and mean squared error on the holdout set, each with a simple baseline."""
    holdout_df = scores_df.filter("held_out")
    base_rate = scores_df.filter("NOT held_out").agg(expr("avg(int(label))")).scalar()
    metrics_df = holdout_df.withColumn("base_rate", base_rate).agg(
        expr("count(*) AS people"),
        expr("avg(pow(score - int(label), 2)) AS squared_error"),
        expr("avg(pow(base_rate - int(label), 2)) AS squared_error_of_base_rate"),
    )
    auc_cols = {
        "auc": _area_under_roc(holdout_df, "round(score, 5)").scalar(),
        "auc_of_event_count": _area_under_roc(holdout_df, "earlier_events").scalar(),
    }
    return metrics_df.withColumns(auc_cols).first().asDict()


def _area_under_roc(df: DataFrame, score_expr: str) -> DataFrame:
    """Compute ROC AUC from label counts per distinct score, so only aggregated rows are sorted."""
    return (
        df.groupBy(expr(f"{score_expr} AS level"))
        .agg(
            expr("count_if(label) AS positives"),
            expr("count_if(NOT label) AS negatives"),
        )
        .selectExpr(
            "*", "sum(negatives) OVER (ORDER BY level) - negatives / 2 AS outranked"
        )
        .agg(
            expr(
                "try_divide(sum(positives * outranked), 1D * sum(positives) * sum(negatives))"
            )
        )
    )
