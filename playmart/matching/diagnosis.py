"""Diagnose plays that match no catalog song or multiple songs.

Only the affected plays are deduplicated and counted. Aggregating to one row per track keeps popular
tracks from skewing later stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    when,
)

from playmart.operators.joins import lookup, salted_lookup
from playmart.plans.star import (
    TRACK_JOIN_KEYS,
    TRACK_COLUMN_MAPPING,
    select_catalog_tracks,
    fingerprint_plays,
)
from playmart.sources.scratch import materialize


def count_plays_per_track(
    plays: DataFrame, group_columns: Sequence[str] = TRACK_JOIN_KEYS
) -> DataFrame:
    """Count distinct `plays` per track in the output of `fingerprint_plays`."""
    return plays.distinct().groupBy(*group_columns).agg(count("*").alias("plays"))


def find_unmatched_tracks(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played tracks excluded from the fact table, each with the first applicable reason."""
    catalog_tracks = catalog.withColumnsRenamed(TRACK_COLUMN_MAPPING)
    titles = catalog_tracks.select(
        "artist", "song", lit(True).alias("title_known")
    ).distinct()
    artists = catalog_tracks.select(
        "artist", lit(True).alias("artist_known")
    ).distinct()

    plays = fingerprint_plays(log, *TRACK_JOIN_KEYS)
    unmatched = count_plays_per_track(
        salted_lookup(
            plays, select_catalog_tracks(catalog), TRACK_JOIN_KEYS, "left_anti"
        )
    )
    unmatched = lookup(unmatched, titles, ["artist", "song"], "left")
    unmatched = lookup(unmatched, artists, ["artist"], "left")
    reason = (
        when(isnull("artist") | isnull("song") | isnull("length"), "missing_field")
        .when(isnull("artist_known"), "unknown_artist")
        .when(isnull("title_known"), "unknown_title")
        .otherwise("length_differs")
    )
    return unmatched.select(*TRACK_JOIN_KEYS, reason.alias("reason"), "plays")


def find_ambiguous_tracks(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return catalog tracks with multiple song ids, and how many plays fan out when joined to each."""
    ambiguous_tracks = materialize(
        select_catalog_tracks(catalog.where(col("song_id").isNotNull()), "song_id")
        .groupBy(*TRACK_JOIN_KEYS)
        .agg(
            count("*").alias("song_count"),
            array_sort(collect_list("song_id")).alias("song_ids"),
        )
        .where(col("song_count") > 1)
    )
    plays = fingerprint_plays(log, *TRACK_JOIN_KEYS)
    ambiguous_plays = salted_lookup(
        plays, ambiguous_tracks.select(*TRACK_JOIN_KEYS), TRACK_JOIN_KEYS, "left_semi"
    )
    return ambiguous_tracks.join(
        count_plays_per_track(ambiguous_plays), TRACK_JOIN_KEYS, "left"
    ).select(
        *(
            col(log_name).alias(catalog_name)
            for catalog_name, log_name in TRACK_COLUMN_MAPPING.items()
        ),
        "song_count",
        "song_ids",
        coalesce("plays", lit(0)).alias("plays"),
    )
