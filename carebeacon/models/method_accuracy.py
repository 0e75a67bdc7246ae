"""Estimate the accuracy of each detection method without ground-truth labels.

Uses the latent class model of Dawid and Skene ("Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm", 1979), which assumes that the methods are conditionally
independent given a person's true state. Both detection models read the same visit notes, so their
errors are probably correlated and their accuracy overestimated. Use the estimates to compare
methods rather than as absolute rates.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carebeacon.operators.alerts import method_priority
from carebeacon.operators.detection import METHOD_FLAGS
from carebeacon.sources.tables import create_local_dataframe

_MAX_ITERATIONS = 20_000
_TOLERANCE = 1e-10

# Additive smoothing keeps every estimated rate strictly between 0 and 1.
_PSEUDO_COUNT = 0.5

_SCHEMA = (
    "metodo_identificacao STRING, people_found BIGINT, sensitivity DOUBLE, "
    "false_alarm_rate DOUBLE, precision DOUBLE, precision_rank INT, prevalence DOUBLE"
)


class LatentClassParams(NamedTuple):
    """The estimated prevalence and each method's true positive and false positive rates."""

    prevalence: float
    sensitivity: np.ndarray
    false_alarm_rate: np.ndarray


def estimate_method_accuracy(findings: DataFrame) -> DataFrame:
    """Estimate each method's error rates and check its precision rank against its alert priority.

    `findings` has one flag per method for each person. The model needs only the counts of the
    eight flag combinations, which Spark aggregates in one pass.
    """
    count_rows = sorted(findings.groupBy(*METHOD_FLAGS).count().collect())
    rows = []
    if count_rows:
        contingency_table = np.array(count_rows, dtype=float)
        patterns = contingency_table[:, :-1]
        counts = contingency_table[:, -1]
        model = fit_latent_classes(patterns, counts)
        p_true_positive = model.prevalence * model.sensitivity
        precision = p_true_positive / (
            p_true_positive + (1 - model.prevalence) * model.false_alarm_rate
        )
        rows = [
            {
                "metodo_identificacao": method,
                "people_found": int(counts @ patterns[:, index]),
                "sensitivity": model.sensitivity[index],
                "false_alarm_rate": model.false_alarm_rate[index],
                "precision": precision[index],
                "precision_rank": int((precision > precision[index]).sum()),
                "prevalence": model.prevalence,
            }
            for index, method in enumerate(METHOD_FLAGS.values())
        ]
    return (
        create_local_dataframe(findings.sparkSession, rows, _SCHEMA)
        .select("*", method_priority())
        .withColumn("priority_confirmed", expr("priority = precision_rank"))
    )


def fit_latent_classes(patterns: np.ndarray, counts: np.ndarray) -> LatentClassParams:
    """Fit the model by expectation-maximization, given flag combinations and their person counts."""

    def smoothed_rate(count: np.ndarray, total: float) -> np.ndarray:
        return (count + _PSEUDO_COUNT) / (total + 2 * _PSEUDO_COUNT)

    def likelihood(positive_rate: np.ndarray) -> np.ndarray:
        return np.where(patterns == 1, positive_rate, 1 - positive_rate).prod(axis=1)

    # Initialize from the methods' vote share to avoid label switching between the two classes.
    posterior = patterns.mean(axis=1)
    for _ in range(_MAX_ITERATIONS):
        affected = counts * posterior
        unaffected = counts * (1 - posterior)
        model = LatentClassParams(
            float(smoothed_rate(affected.sum(), counts.sum())),
            smoothed_rate(affected @ patterns, affected.sum()),
            smoothed_rate(unaffected @ patterns, unaffected.sum()),
        )
        joint_affected = model.prevalence * likelihood(model.sensitivity)
        joint_unaffected = (1 - model.prevalence) * likelihood(model.false_alarm_rate)
        prev_posterior = posterior
        posterior = joint_affected / (joint_affected + joint_unaffected)
        if np.abs(posterior - prev_posterior).max() < _TOLERANCE:
            break
    return model
