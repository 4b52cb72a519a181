"""Generalized linear models that return predictions as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.scratch import materialize, scratch_scope

# Minimal regularization to keep coefficients finite with constant features or perfectly separable labels.
L2_PENALTY = 1e-3
_INVERSE_LINKS = {"binomial": lambda logit: 1 / (1 + F.exp(-logit)), "poisson": F.exp}


def fit(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    prior: float,
    weight: Column | None = None,
) -> Column:
    """Fit a GLM on ``df`` and return the predicted ``label`` as an expression of ``features``.

    ``family`` is 'binomial' or 'poisson'. Iteratively reweighted least squares converges in a few passes.
    Constant labels carry no signal about the features, so the prediction then falls back to the
    label mean, smoothed with one pseudo-observation of ``prior``.
    """
    with scratch_scope(df.sparkSession):
        train_df = materialize(
            df.select(
                F.array(*(feature.cast("double") for feature in features)).alias(
                    "features"
                ),
                label.cast("double").alias("label"),
                (F.lit(1.0) if weight is None else weight).alias("weight"),
            )
        )
        has_label_variance, smoothed_mean = train_df.agg(
            F.min("label") < F.max("label"),
            (F.coalesce(F.sum("label"), F.lit(0)) + prior) / (F.count("*") + 1),
        ).first()
        if not has_label_variance:
            return F.lit(smoothed_mean)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=L2_PENALTY, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return _INVERSE_LINKS[family](sum(terms, F.lit(model.intercept)))
