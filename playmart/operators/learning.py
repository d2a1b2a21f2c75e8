"""Deterministic MLlib training: the same input rows always produce the same model."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from playmart.sources.scratch import cached

_ROWS_PER_PARTITION = 25_000
_MAX_PARTITIONS = 4_096
# Once k * k * dimensions reaches this, MLlib's row solver computes pairwise centroid distances in
# k tasks and collects them on the driver in every iteration. The block solver does not need them.
_BLOCK_SOLVER_THRESHOLD = 1_000_000
# Per-task size of the distance matrix between a block of points and all centroids.
_DISTANCE_MATRIX_MB = 8


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by the unique `keys`, independently of input order and cluster size.

    MLlib's random sampling depends on partitioning and row order, so a seed alone is not enough.
    """
    num_partitions = min(max(ceil(row_count / _ROWS_PER_PARTITION), 1), _MAX_PARTITIONS)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fit_kmeans(
    points: DataFrame, keys: Sequence[str], k: int, steps: int
) -> KMeansModel | None:
    """Fit k-means on the `features` and `weight` columns, or return None if `points` is empty.

    The prediction column is `cluster`. Random initialization can miss a cluster entirely, so
    callers request more clusters than they need and merge them afterwards.
    """
    row_count = points.count()
    if row_count == 0:
        return None
    kmeans = KMeans(
        k=k, initMode="random", maxIter=steps, tol=1e-3, seed=0, weightCol="weight"
    )
    with cached(repartition_deterministically(points, keys, row_count)) as training_df:
        dimensions = len(training_df.first().features)
        if (
            k * k * dimensions >= _BLOCK_SOLVER_THRESHOLD
            and _has_distinct_initial_centroids(kmeans, training_df)
        ):
            kmeans.setSolver("block").setMaxBlockSizeInMB(
                _DISTANCE_MATRIX_MB * dimensions / k
            )
        else:
            kmeans.setSolver("row")
        return kmeans.fit(training_df).setPredictionCol("cluster")


def _has_distinct_initial_centroids(kmeans: KMeans, training_df: DataFrame) -> bool:
    """Return whether all k initial centroids are distinct. The block solver fails otherwise."""
    return (
        len(kmeans.fit(training_df, {kmeans.maxIter: 0}).clusterCenters())
        == kmeans.getK()
    )
