"""Binary classifier shared by the cart conversion and churn models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on non-null features, and return it as a column expression.

    If either class is missing, no model can be fitted, so return the smoothed positive rate.
    """
    train_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    n_examples, n_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        return lit((n_positives + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
