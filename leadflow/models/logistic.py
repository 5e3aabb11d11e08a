"""Logistic regression on low-cardinality features, fitted from counts and applied as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.workspace import checkpoint_with_metrics

L2_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str, untrained: Column
) -> Column:
    """Fit a model and return the probability that ``label_col`` is true, or ``untrained`` if either class is absent.

    Features must have low cardinality. A single pass aggregates the training data into a table of weighted
    patterns whose size is bounded regardless of row count, and the solver iterates over that table. The
    patterns are sorted so that the model does not depend on input partitioning.
    """
    patterns_df, metrics = checkpoint_with_metrics(
        train_df.groupBy(
            F.array(*features).cast("array<double>").alias("pattern"),
            F.expr(f"double({label_col}) AS label"),
        )
        .agg(F.expr("count(*) AS weight"))
        .repartition(1)
        .sortWithinPartitions("pattern", "label"),
        has_both=F.expr("(min(label) < max(label)) IS TRUE"),
    )
    if not metrics["has_both"]:
        return untrained
    estimator = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY, tol=1e-4, family="binomial"
    )
    model = estimator.fit(
        patterns_df.withColumn("features", array_to_vector("pattern"))
    )
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
