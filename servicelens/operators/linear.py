"""Least-squares regression on labelled points."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.operators.matrix import row_dot


def fit_least_squares(points: DataFrame, label: str = "label", features: str = "features",
                      intercept: bool = False):
    """Exact least squares (normal equations, no penalty, unscaled features)."""
    data = points.select(F.col(label).alias("label"), array_to_vector(features).alias("x"))
    lr = LinearRegression(featuresCol="x", labelCol="label", fitIntercept=intercept,
                          regParam=0.0, standardization=False, solver="normal")
    return lr.fit(data)


def weights_and_mse(points: DataFrame, n_features: int, label: str = "label",
                    features: str = "features") -> DataFrame:
    """One row per feature index: fitted weight and the mean squared residual."""
    spark = points.sparkSession
    model = fit_least_squares(points, label, features)
    w = [float(x) for x in model.coefficients.toArray()]
    weights = F.array(*[F.lit(x) for x in w])
    mse = points.agg(F.avg(F.pow(row_dot(F.col(features), weights) - F.col(label), 2))).first()[0]
    return spark.createDataFrame([(i, w[i], mse) for i in range(n_features)],
                                 "feature_index int, weight double, mse double")
