"""Behavioural segmentation using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from churn_spark.domain import SEED
from churn_spark.models.fitting import repartition_deterministically
from churn_spark.operators.scaling import fit_scaler
from churn_spark.session import run_in_parallel, materialize

N_SEGMENTS = 4
# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
N_STARTS = 5


def with_segments(
    df: DataFrame, features: Sequence[str], n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` column to complete rows, numbered from 0 in descending order of cluster size.

    Spend is heavy-tailed, so features are log-transformed and standardised before clustering. Otherwise
    a few high-spend outliers would each form their own cluster.
    """
    log_cols = {
        f"_log_{name}": log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in features
    }
    log_df = materialize(df.withColumns(log_cols))
    n_rows = log_df.count()
    if not n_rows:
        return log_df.select(*df.columns, lit(0).alias("segment"))
    vector = array_to_vector(array(*fit_scaler(log_df, list(log_cols)).columns()))
    vectors_df = materialize(
        repartition_deterministically(log_df, n_rows).select(
            *df.columns, vector.alias("features")
        )
    )

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=SEED + seed_offset, maxIter=100, tol=1e-3).fit(
            vectors_df
        )

    candidates = run_in_parallel(df.sparkSession, fit_kmeans, range(N_STARTS))
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    sizes = best_model.summary.clusterSizes
    centroids = best_model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centroids)), key=lambda i: (-sizes[i], centroids[i].tolist())
    )
    segment = (array_position(lit(clusters_by_size), col("prediction")) - 1).cast("int")
    return best_model.transform(vectors_df).select(
        *df.columns, segment.alias("segment")
    )
