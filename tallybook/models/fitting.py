"""Shared model-fitting utilities: robust per-group quartiles and linear models as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, rint, when

from tallybook.session import materialize

QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}
# Floating-point sums vary slightly with row order, so round coefficients to keep results reproducible.
COEFFICIENT_DECIMALS = 4


def build_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
    times: Column | int = 1,
) -> DataFrame:
    """Count each group's positive values in log-scale bins of relative width ``tolerance``, weighted by ``times``.

    Each bin is represented by its minimum value. The number of rows per group is bounded regardless of group size.
    """
    return (
        df.filter(col(value_col) > 0)
        .groupBy(*keys, rint(log(value_col) / tolerance).cast("int").alias("bin"))
        .agg(F.sum(lit(times)).alias("in_bin"), F.min(value_col).alias(value_col))
    )


def compute_quartiles(
    bins: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's count (``observed``), ``low``, ``median`` and ``high`` from ``build_histogram`` output."""
    group_window = Window.partitionBy(*keys).orderBy("bin")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = col("reached")
    return (
        bins.withColumn(
            "reached",
            F.sum("in_bin").over(running_window) / F.sum("in_bin").over(full_window),
        )
        .groupBy(*keys)
        .agg(
            F.sum("in_bin").alias("observed"),
            *[
                F.min(when(cdf >= quantile, col(value_col))).alias(name)
                for name, quantile in QUARTILES.items()
            ],
        )
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        feature * round(weight, COEFFICIENT_DECIMALS)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(round(intercept, COEFFICIENT_DECIMALS)))


def fit_ridge(
    examples: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit a ridge regression in a single pass and return the prediction as a column expression.

    The L2 ``penalty`` is not scaled by the number of examples, so the prediction is zero for an empty training set
    and regularization has less effect as the training set grows.
    """
    terms = examples.select(array(lit(1.0), *features, label).alias("x"))
    n_coefs = len(features) + 1
    sums = terms.selectExpr(
        *[
            f"nvl(sum(x[{i}] * x[{j}]), 0)"
            for i in range(n_coefs)
            for j in range(n_coefs + 1)
        ]
    ).first()
    moments = np.reshape(tuple(sums), (n_coefs, n_coefs + 1))
    intercept, *weights = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(n_coefs), moments[:, -1]
    ).tolist()
    return _linear_predictor(intercept, weights, features)


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    grid_step: float,
    prior: Mapping[tuple, float],
) -> Column:
    """Fit a logistic regression and return the log odds as a column expression.

    Training features are rounded to multiples of ``grid_step`` and duplicates are aggregated into weighted rows, so
    each iteration reads a table of bounded size. ``prior`` maps feature vectors to expected probabilities. Each entry
    adds pseudo-observations with a total weight of 1, so the fit is defined even for an empty training set.
    """
    feature_names = [f"feature_{i}" for i in range(len(features))]
    rounded_df = examples.select(
        *[rint(feature / grid_step) * grid_step for feature in features],
        label.cast("double"),
    )
    prior_rows = [
        (*values, *outcome)
        for values, prob in prior.items()
        for outcome in ((1, prob), (0, 1 - prob))
    ]
    prior_df = examples.sparkSession.sql("VALUES " + ", ".join(map(str, prior_rows)))
    train_df = materialize(
        rounded_df.toDF(*feature_names, "label")
        .groupBy(*feature_names, "label")
        .count()
        .union(prior_df)
    )
    estimator = LogisticRegression(regParam=0.001, weightCol="count")
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*feature_names)))
    )
    return _linear_predictor(
        model.intercept, model.coefficients.toArray().tolist(), features
    )
