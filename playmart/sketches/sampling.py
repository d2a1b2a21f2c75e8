"""Referentially consistent samples of the inputs, for test runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playmart.events import is_play, user_events
from playmart.functions.values import is_non_empty, uniform_hash
from playmart.operators.joins import lookup
from playmart.plans.star import (
    TRACK_JOIN_KEYS,
    TRACK_COLUMN_MAPPING,
    select_catalog_tracks,
)
from playmart.sources.feeds import CATALOG_FEED, LOG_FEED, read_feed, write_feed


def write_sample(
    log: DataFrame, catalog: DataFrame, root: str, fraction: float = 0.1, seed: int = 0
) -> None:
    """Write all events for a `fraction` of the users, and the catalog records matching their plays.

    Sampling is deterministic: it depends only on the user id and `seed`. The batch jobs can read
    `root` as an input root.
    """
    sampled_events = log.where(
        is_non_empty("userId") & (uniform_hash(lit(seed), "userId") < fraction)
    )
    played_tracks = (
        sampled_events.where(is_play())
        .select(*TRACK_JOIN_KEYS)
        .distinct()
        .toDF(*TRACK_COLUMN_MAPPING)
    )
    write_feed(sampled_events, root, LOG_FEED)
    write_feed(
        lookup(catalog, played_tracks, list(TRACK_COLUMN_MAPPING), "left_semi"),
        root,
        CATALOG_FEED,
    )


def describe_sample(spark: SparkSession, root: str) -> DataFrame:
    """Read a sample and count each user's log rows and catalog-matched plays."""
    log, catalog = (
        read_feed(spark, root, replace(feed, allow_non_finite=True))
        for feed in (LOG_FEED, CATALOG_FEED)
    )
    catalog_tracks = select_catalog_tracks(catalog).withColumn("listed", lit(True))
    return (
        lookup(user_events(log), catalog_tracks, TRACK_JOIN_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("log_rows"),
            count_if(is_play() & col("listed")).alias("matched_rows"),
        )
    )
