"""MLlib linear and logistic regression, with the fitted model returned as a column expression.

Features must not be null; use indicator variables and log-transform unbounded values. A ridge
penalty of 1/n keeps the fit well defined for constant or collinear features and separable outcomes.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

from firstrung.sinks.scratch import materialize

# Coefficients are rounded because digits beyond this precision depend on task completion order.
_DECIMALS = 8


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Return a fitted expression that predicts `target` from the features; null if `df` is empty."""
    training_df = _prepare_training_data(df, features, target)
    row_count, min_label, max_label = _label_range(training_df)
    if min_label == max_label:
        return lit(min_label).cast("double")
    estimator = LinearRegression(regParam=1 / row_count, standardization=False)
    return _linear_predictor(features, estimator.fit(training_df))


def fit_logistic(df: DataFrame, features: Sequence[Column], outcome: Column) -> Column:
    """Return the fitted probability of a boolean `outcome`; null unless both classes occur."""
    training_df = _prepare_training_data(df, features, outcome)
    row_count, min_label, max_label = _label_range(training_df)
    if min_label == max_label:
        return lit(None).cast("double")
    estimator = LogisticRegression(regParam=1 / row_count, standardization=False)
    return 1 / (1 + exp(-_linear_predictor(features, estimator.fit(training_df))))


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], target: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return materialize(
        df.select(vector.alias("features"), target.cast("double").alias("label"))
    )


def _label_range(training_df: DataFrame) -> tuple[int, float | None, float | None]:
    return training_df.agg(count("*"), F.min("label"), F.max("label")).first()


def _linear_predictor(
    features: Sequence[Column], model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    coefs = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (feature.cast("double") * coef for feature, coef in zip(features, coefs))
    return sum(terms, lit(round(model.intercept, _DECIMALS)))
