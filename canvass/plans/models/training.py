"""Linear models, fitted across the cluster and returned as plain column expressions.

Scoring with an expression stays inside generated code, with no vector built per row.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from canvass.session import materialize

# A light ridge penalty keeps the fit finite on few or perfectly separable examples.
REG_PARAM = 0.01


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature columns as the vector column `features`."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """The chance that a 0/1 label is 1. Without examples of both outcomes it is a constant."""
    examples = materialize(examples.select(*features, label))
    count, positives = examples.agg(F.count("*"), count_if(col(label) == 1)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    learner = LogisticRegression(labelCol=label, regParam=REG_PARAM, tol=1e-4)
    log_odds = _linear_predictor(
        learner.fit(with_feature_vector(examples, features)), features
    )
    return 1 / (1 + exp(-log_odds))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """A least-squares estimate of the label; 0 without any example."""
    examples = materialize(examples.select(*features, label))
    if examples.isEmpty():
        return lit(0.0)
    learner = LinearRegression(labelCol=label, regParam=REG_PARAM, solver="normal")
    return _linear_predictor(
        learner.fit(with_feature_vector(examples, features)), features
    )


def _linear_predictor(model, features: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (col(name) * weight for name, weight in zip(features, weights, strict=True))
    return sum(terms, lit(model.intercept))
