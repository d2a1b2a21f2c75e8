"""Listener segmentation by time-of-day activity."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, lit, when

from playmart.events import timestamped_user_events
from playmart.functions.epoch import utc_hour
from playmart.operators.learning import fit_kmeans
from playmart.sources.scratch import materialize

# Inclusive UTC hour range of each day part.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}
_CLUSTERS_PER_SEGMENT = 5


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, min_plays: int = 10
) -> DataFrame:
    """Return each listener's share of plays per day part and their `segment`.

    K-means produces fine-grained clusters, which are then merged into segments. Segments are
    numbered from 0, ordered from earliest to latest listening time.
    """
    hour = utc_hour("ts")
    shares = (
        count_if(hour.between(*hour_range)) / count("*")
        for hour_range in DAY_PARTS.values()
    )
    listeners = materialize(
        timestamped_user_events(plays)
        .groupBy("user_id")
        .agg(count("*"), *shares)
        .toDF("user_id", "plays", *DAY_PARTS)
        .where(col("plays") >= min_plays)
    )
    features = array_to_vector(array(*DAY_PARTS)).alias("features")
    # Deduplicate feature vectors into weighted points so that the initial centroids are distinct.
    weighted_points = listeners.groupBy(*DAY_PARTS).agg(
        count("*").alias("weight"), features
    )
    model = fit_kmeans(
        weighted_points, list(DAY_PARTS), _CLUSTERS_PER_SEGMENT * num_segments, steps=10
    )
    if model is None:
        return listeners.select("user_id", *DAY_PARTS, lit(0).alias("segment"))

    clustered = model.transform(listeners.select("*", features))
    cluster_stats = clustered.groupBy("cluster").agg(
        count("*"), array(*map(avg, DAY_PARTS))
    )
    groups = [
        _ClusterGroup([i], size, np.array(centroid))
        for i, size, centroid in sorted(cluster_stats.collect())
    ]
    sorted_groups = sorted(
        _merge_closest_clusters(groups, num_segments), key=_ClusterGroup.lateness
    )
    segment_cases = (
        when(col("cluster").isin(group.clusters), i)
        for i, group in enumerate(sorted_groups)
    )
    return clustered.select(
        "user_id", *DAY_PARTS, coalesce(*segment_cases).alias("segment")
    )


@dataclass(eq=False)
class _ClusterGroup:
    """A group of k-means clusters with its listener count and centroid."""

    clusters: list[int]
    size: int
    centre: np.ndarray

    def lateness(self) -> float:
        return self.centre @ np.arange(len(DAY_PARTS))


def _merge_closest_clusters(
    groups: list[_ClusterGroup], num_groups: int
) -> list[_ClusterGroup]:
    """Repeatedly merge the pair that least increases the sum of squared distances (Ward's method)."""

    def merge_cost(pair: tuple[_ClusterGroup, _ClusterGroup]) -> float:
        a, b = pair
        return ((a.centre - b.centre) ** 2).sum() * a.size * b.size / (a.size + b.size)

    while len(groups) > num_groups:
        a, b = min(combinations(groups, 2), key=merge_cost)
        centroid = np.average([a.centre, b.centre], axis=0, weights=[a.size, b.size])
        merged = _ClusterGroup(a.clusters + b.clusters, a.size + b.size, centroid)
        groups = [merged, *(group for group in groups if group not in (a, b))]
    return groups
