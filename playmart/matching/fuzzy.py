"""Fuzzy matching of misspelled titles to catalog songs.

Candidates are generated with the Pass-Join partition filter (Li, Deng, Wang and Feng, 2011). If a
title is split into `max_edits + 1` segments, any string within that edit distance contains at least
one segment unchanged, near its original position. An equi-join on segments therefore finds every
match without comparing all title/typo pairs for artists with large catalogs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    xxhash64,
)

from playmart.functions.values import all_not_null
from playmart.matching.diagnosis import count_plays_per_track
from playmart.operators.joins import lookup, salted_lookup
from playmart.plans.star import fingerprint_plays


def suggest_titles(log: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Suggest the same artist's closest catalog title within `max_edits` for each unmatched title.

    Uses the Levenshtein distance between the lowercased titles.
    Ties are broken by the smallest `song_id`, then title.
    """
    title_keys = ["artist", "song"]
    catalog_tracks = catalog.withColumnRenamed("artist_name", "artist")
    known_titles = catalog_tracks.select(
        "artist", col("title").alias("song")
    ).distinct()
    plays = fingerprint_plays(log, *title_keys).where(all_not_null(*title_keys))
    unmatched_plays = salted_lookup(plays, known_titles, title_keys, "left_anti")
    unmatched_titles = count_plays_per_track(unmatched_plays, title_keys).withColumn(
        "text", lower("song")
    )
    catalog_titles = (
        catalog_tracks.where(all_not_null("artist", "title", "song_id"))
        .groupBy("artist", lower("title").alias("listed_text"))
        .agg(F.min(struct("song_id", "title")).alias("listed"))
    )

    segments = catalog_titles.withColumn(
        "part", explode(lit(list(range(max_edits + 1))))
    ).select(
        *catalog_titles.columns,
        _segment_key(col("listed_text"), length("listed_text"), lit(0), max_edits),
    )
    probes = unmatched_titles.select("*", inline(_segment_positions(max_edits))).select(
        *unmatched_titles.columns,
        _segment_key(
            col("text"), length("text") - col("growth"), col("shift"), max_edits
        ),
    )
    return (
        lookup(probes, segments, ["artist", "segment"])
        .withColumn("distance", levenshtein("text", "listed_text", max_edits))
        .where(col("distance") >= 0)
        .groupBy(*title_keys, "plays")
        .agg(F.min(struct("distance", "listed.song_id", "listed.title")).alias("best"))
        .select(*title_keys, "best.song_id", "best.title", "best.distance", "plays")
    )


def _segment_positions(max_edits: int) -> Column:
    """Enumerate the possible offsets of a title's segments in a string `growth` characters longer.

    At least one unchanged segment has at most `part` edits before it and `max_edits - part` after
    it, and each edit shifts it by at most one character.
    """
    offsets = range(-max_edits, max_edits + 1)
    positions = (
        struct(lit(length_diff), lit(segment_index), lit(shift))
        for length_diff in offsets
        for segment_index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    )
    return array(*positions).cast("array<struct<growth: int, part: int, shift: int>>")


def _segment_key(
    text: Column, title_length: Column, shift: Column, max_edits: int
) -> Column:
    """Hash the substring of `text` at segment `part` for the given title length, offset by `shift`."""
    start, end = (
        floor(title_length * (col("part") + i) / (max_edits + 1)) for i in (0, 1)
    )
    segment = text.substr((start + shift + 1).cast("int"), (end - start).cast("int"))
    return xxhash64(title_length, "part", segment).alias("segment")
