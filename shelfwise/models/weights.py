"""Least-squares weights of the success score's inputs."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfwise.operators.correlations import complete

SCORE_INPUTS = ("positive_ratings", "average_playtime", "owners_numeric")


def fit_linear(df: DataFrame, features=SCORE_INPUTS, target: str = "success_metric"):
    """Least squares with intercept and no regularisation over rows complete in all columns."""
    rows = df.where(complete(*features, target))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(rows)
    model = LinearRegression(
        featuresCol="_x", labelCol=target, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal"
    )
    return model.fit(assembled)


def normalised_weights(coefficients) -> list:
    """Coefficients divided by their sum; all null when the sum is 0."""
    total = float(sum(coefficients))
    if total == 0:
        return [None for _ in coefficients]
    return [float(c) / total for c in coefficients]
