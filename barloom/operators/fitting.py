"""Small models fitted on all rows and applied as plain column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps coefficients finite when features are collinear or classes separable.
_PENALTY = 1e-4


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    terms = (f"{weight!r}D * {name}" for name, weight in zip(features, weights))
    return F.expr(" + ".join([f"{intercept!r}D", *terms]))


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> Column:
    """Fit a ridge regression on ``label`` and return the prediction as a column expression.

    Both the weights and the intercept are regularized. The penalty is fixed, so it dominates on
    small training sets and matters less as they grow.
    """
    terms = ["1D", *features]
    sums = [
        f"nvl(sum({row} * {column}), 0)"
        for row in terms
        for column in [*terms, "label"]
    ]
    moments = np.reshape(train_df.selectExpr(*sums).first(), (len(terms), -1))
    coefficients = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(len(terms)), moments[:, -1]
    )
    intercept, *weights = coefficients.tolist()
    return _linear_predictor(intercept, weights, features)


def fit_probability(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression on the boolean ``label`` and return the predicted probability.

    Falls back to the Laplace-smoothed positive rate if the label is constant.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    labelled = _assemble_features(train_df, features).selectExpr(
        "features", "double(label) AS label"
    )
    model = LogisticRegression(regParam=_PENALTY, tol=1e-5).fit(labelled)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(model.intercept, model.coefficients.tolist(), features)
        )
    )


def with_segments(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Run k-means on the standardized features and add each row's cluster as ``segment``."""
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in features]
    standardized = {
        f"_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, df.agg(*moments).first())
        if stddev
    }
    if not standardized:
        return df.withColumn("segment", F.lit(0))
    points = _assemble_features(df.withColumns(standardized), standardized)
    model = KMeans(k=k, maxIter=200, tol=1e-3, seed=seed, predictionCol="segment").fit(
        points
    )
    return model.transform(points).select(*df.columns, "segment")
