"""Generalized linear models (GLMs), which need only a few passes over the training data."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from carebeacon.sources.scratch import cached
from carebeacon.sources.tables import create_local_dataframe

Model = GeneralizedLinearRegressionModel

_L2_REG_PARAM = 1e-3


def fit(
    df: DataFrame, family: str, prior: Sequence[tuple[Sequence[float], float]]
) -> Model:
    """Fit a GLM that predicts `target` from the `inputs` array column.

    `prior` holds a few (inputs, target) pseudo-observations. Real data quickly outweighs them, but
    they keep the fit well defined with empty data, a single outcome or a constant feature.
    """
    prior_df = create_local_dataframe(
        df.sparkSession,
        [{"inputs": list(inputs), "target": target} for inputs, target in prior],
        "inputs ARRAY<DOUBLE>, target DOUBLE",
    )
    training_df = df.selectExpr("inputs", "CAST(target AS DOUBLE)").union(
        prior_df.coalesce(1)
    )
    estimator = GeneralizedLinearRegression(
        family=family, labelCol="target", regParam=_L2_REG_PARAM, tol=1e-3
    )
    with cached(_with_features(training_df).drop("inputs")) as features_df:
        return estimator.fit(features_df)


def predict(model: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as `output_col` and drop `inputs`."""
    predictions_df = model.transform(_with_features(df)).withColumnRenamed(
        "prediction", output_col
    )
    return predictions_df.drop("inputs", "features")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
