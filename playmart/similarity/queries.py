"""Similarity reports on a delivery folder.

Duplicate facts do not affect these reports, so they use the matched plays before deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.queries import join_plays_catalog
from playmart.similarity import colistening, identity, nearby
from playmart.sources.delivery import DeliveryReader


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's top ten co-occurring songs, normalized by popularity."""
    return colistening.similar_songs(join_plays_catalog(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and triples of artists that frequently co-occur in a session."""
    return colistening.frequent_artist_sets(join_plays_catalog(spark, data_dir))


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five nearest neighbours within 50 km."""
    return nearby.find_nearest_artists(DeliveryReader(spark, data_dir).catalog)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names, as candidates for merging."""
    return identity.group_artists_by_shared_name(
        DeliveryReader(spark, data_dir).catalog
    )
