"""Probability estimates from L2-regularised logistic regression."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

_CATEGORY_HASH_BUCKETS = 256
_MAX_ITERATIONS = 50


def with_probability(
    examples: DataFrame,
    is_training: Column,
    output_col: str,
    penalty: float,
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit `label` on `inputs` and `categorical_cols` using the training rows, then score every row.

    `examples` is read several times and should be materialised. `penalty` is the L2 weight relative
    to the summed loss, so its effect shrinks as the data grows. If either class is missing from
    the training rows, every row gets the Laplace-smoothed positive rate.
    """
    row_count, positives = (
        examples.filter(is_training)
        .selectExpr("count(*)", "count_if(label = 1)")
        .first()
    )
    if positives in (0, row_count):
        return examples.withColumn(output_col, lit((positives + 1) / (row_count + 2)))

    features_df = _with_features(examples, categorical_cols)
    estimator = LogisticRegression(
        regParam=penalty / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(features_df.filter(is_training))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the fit of {output_col} had not converged after {_MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    predictions = model.transform(features_df)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _with_features(examples: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    if not categorical_cols:
        return examples.withColumn("features", array_to_vector("inputs"))
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="hashed",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    hashed_df = hasher.transform(
        examples.withColumn("numbers", array_to_vector("inputs"))
    )
    return VectorAssembler(
        inputCols=["numbers", "hashed"], outputCol="features"
    ).transform(hashed_df)
