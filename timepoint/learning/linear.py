"""Linear regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    reg_param: float = 0.01,
) -> Column:
    """Fit a ridge regression in one distributed pass and return its prediction column, or 0 if `train_df` is empty.

    Null features are imputed as 0, so add a missing-value indicator for any nullable feature.
    """
    if train_df.isEmpty():
        return lit(0.0)
    imputed = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = train_df.select(
        array_to_vector(array(*imputed)).alias("features"), target.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=reg_param).fit(examples)
    terms = [
        value * float(weight)
        for value, weight in zip(imputed, model.coefficients.toArray())
        if weight
    ]
    return sum(terms, lit(model.intercept))
