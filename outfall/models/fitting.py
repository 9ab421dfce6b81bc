"""Fit linear models with Spark ML and apply them as plain column expressions.

Both models are fitted by solving normal equations, so they need only a few passes over the data, and only a
features-by-features matrix is sent to the driver. Features must be finite and non-null.
"""

import logging
from collections.abc import Collection

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit

logger = logging.getLogger(__name__)

MIN_EXAMPLES = 10
DEFAULT_PASSES = 25
_HOLD_OUT_ONE_IN = 5
_REG_PARAM = 1e-4
_TOLERANCE = 1e-3


def is_held_out(id_column: str) -> Column:
    """Flag rows held out of training for evaluation. Holdout rows are still scored."""
    return col(id_column) % _HOLD_OUT_ONE_IN == 0


def warn_if_not_converged(num_passes: int, max_passes: int) -> None:
    """Log a warning if training reached the iteration limit."""
    if num_passes >= max_passes:
        logger.warning(
            "the fit was stopped after %d passes and may not have settled; raise max_passes",
            num_passes,
        )


def fit_probability(
    examples: DataFrame,
    features: Collection[str],
    label: Column,
    fallback: Column,
    max_passes: int = DEFAULT_PASSES,
) -> Column:
    """Fit a binary logistic regression and return its probability, or ``fallback`` if either class is too small."""
    train_df = _assemble_features(examples, features, label).persist()
    try:
        class_sizes = [
            row["count"] for row in train_df.groupBy("label").count().collect()
        ]
        if len(class_sizes) < 2 or min(class_sizes) < MIN_EXAMPLES:
            return _use_fallback(fallback)
        return 1 / (
            1
            + exp(
                -_fit_linear_predictor(
                    train_df,
                    features,
                    family="binomial",
                    maxIter=max_passes,
                    tol=_TOLERANCE,
                )
            )
        )
    finally:
        train_df.unpersist()


def fit_robust_regression(
    examples: DataFrame,
    features: Collection[str],
    label: Column,
    fallback: Column,
    huber_delta: float = 0.2,
) -> Column:
    """Fit a robust linear regression and return its prediction, or ``fallback`` if there are too few examples.

    The model is fitted twice. The second fit downweights examples whose absolute residual exceeds
    ``huber_delta`` (Huber weights), limiting the influence of outliers such as leaks and misplaced decimal points.
    """
    train_df = _assemble_features(examples, features, label)
    if len(train_df.take(MIN_EXAMPLES)) < MIN_EXAMPLES:
        return _use_fallback(fallback)
    abs_residual = F.abs(col("label") - _fit_linear_predictor(train_df, features))
    weighted_df = train_df.withColumn(
        "weight", huber_delta / greatest(abs_residual, lit(huber_delta))
    )
    return _fit_linear_predictor(weighted_df, features, weightCol="weight")


def _use_fallback(fallback: Column) -> Column:
    logger.warning(
        "fewer than %d examples to learn from; a fixed rule is used instead",
        MIN_EXAMPLES,
    )
    return fallback


def _assemble_features(
    examples: DataFrame, features: Collection[str], label: Column
) -> DataFrame:
    labelled = examples.select(label.cast("double").alias("label"), *features).filter(
        "label IS NOT NULL"
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )


def _fit_linear_predictor(
    train_df: DataFrame, features: Collection[str], **glm_params
) -> Column:
    model = GeneralizedLinearRegression(regParam=_REG_PARAM, **glm_params).fit(train_df)
    warn_if_not_converged(model.summary.numIterations, model.getMaxIter())
    terms = (
        col(name) * weight
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))
