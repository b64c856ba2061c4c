"""Regularized logistic regression shared by the classifiers.

Training rows have a ``label`` of 0 or 1 and a ``weight``. If either class is missing, no model is
fitted and every row is scored with the smoothed positive rate.
"""

import warnings
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

# Relative convergence tolerance. The iteration limit is only a safeguard and warns when reached.
TOLERANCE = 1e-3
MAX_ITERATIONS = 500

# Elastic net L1 ratio for large sparse feature sets. Zeroes uninformative features such as names.
SPARSITY = 0.2

# Tasks sum gradients in nondeterministic order, which only affects digits far beyond these.
COEFFICIENT_DECIMALS = 4


def _to_double_expressions(features: Mapping[str, str]) -> list[str]:
    return [f"coalesce(CAST({sql} AS DOUBLE), 0D)" for sql in features.values()]


def with_features(rows: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a ``features`` vector built from named SQL expressions, replacing nulls with 0."""
    values = expr(f"array({', '.join(_to_double_expressions(features))})")
    return rows.withColumn("features", array_to_vector(values))


def warn_if_not_converged(iterations: int) -> None:
    """Warn if training stopped at `MAX_ITERATIONS` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"No convergence in {iterations} iterations", RuntimeWarning, stacklevel=2
        )


def _fit(
    train_df: DataFrame, penalty: float, sparsity: float
) -> LogisticRegressionModel | float:
    weights = train_df.selectExpr(
        "coalesce(sum(weight * label), 0)", "coalesce(sum(weight), 0)"
    )
    positive_weight, total_weight = weights.collect()[0]
    if positive_weight in (0, total_weight):
        return (positive_weight + 1) / (total_weight + 2)
    regression = LogisticRegression(
        regParam=penalty, elasticNetParam=sparsity, tol=TOLERANCE
    )
    model = regression.setMaxIter(MAX_ITERATIONS).setWeightCol("weight").fit(train_df)
    warn_if_not_converged(model.summary.totalIterations)
    return model


def fit_probability_expression(
    train_df: DataFrame, features: Mapping[str, str], penalty: float
) -> Column:
    """Fit a model and return the probability of label 1 as a reproducible SQL expression."""
    model = _fit(with_features(train_df, features), penalty, sparsity=0.0)
    if isinstance(model, float):
        return lit(model)
    terms = zip(
        [model.intercept, *model.coefficients], ["1", *_to_double_expressions(features)]
    )
    log_odds = " + ".join(
        f"{coef:.{COEFFICIENT_DECIMALS}f}D * {sql}" for coef, sql in terms
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_and_score(train_df: DataFrame, rows: DataFrame, penalty: float) -> DataFrame:
    """Add the fitted probability of label 1 as ``score``. Both inputs need sparse ``features``."""
    model = _fit(train_df, penalty, SPARSITY)
    if isinstance(model, float):
        return rows.withColumn("score", lit(model))
    score = vector_to_array(col("probability"))[1]
    return model.transform(rows).select(*rows.columns, score.alias("score"))
