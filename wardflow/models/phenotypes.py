"""Stay phenotyping by k-means clustering of first-day features."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col

from wardflow.models.features import with_first_day_features, standardize
from wardflow.operators.concurrency import run_concurrently
from wardflow.sources.workspace import materialize

_MAX_ITERATIONS = 100


def stay_phenotypes(
    cohort: DataFrame,
    first_day: DataFrame,
    variables: Sequence[str],
    num_clusters: int = 4,
    num_restarts: int = 4,
) -> DataFrame:
    """Return each stay's `cluster_no` and its Euclidean `distance` from the cluster centroid.

    The features are the standardised first-day means of each variable. K-means can converge to a
    poor local optimum, so it is fitted with several seeds and the lowest-cost model is kept.
    """
    means = materialize(
        with_first_day_features(
            cohort.select("icustay_id"), first_day, variables, ["value_mean"]
        )
    )
    features = standardize(means, means).withColumn(
        "features", array_to_vector("inputs")
    )
    if features.isEmpty():
        return features.selectExpr("icustay_id", "0 AS cluster_no", "0D AS distance")

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01, solver="row"
        )
        return kmeans.setPredictionCol("cluster_no").fit(features)

    models = run_concurrently(cohort.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"the clusters were still moving after {_MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    assignments = best_model.transform(features)
    centroid = array(*(avg(col("inputs")[index]) for index in range(len(variables))))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = "zip_with(inputs, centre, (x, mean) -> pow(x - mean, 2))"
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "icustay_id",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)) AS distance",
    )
