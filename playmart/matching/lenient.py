"""Matching that ignores case, spacing and Unicode form, and tolerates small duration differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, struct, when

from playmart.functions.text import normalize_unicode, normalize_case_and_whitespace
from playmart.functions.values import all_not_null, is_finite
from playmart.matching.diagnosis import count_plays_per_track
from playmart.operators.ordered import Running, scan
from playmart.operators.unions import union_all
from playmart.plans.star import (
    TRACK_JOIN_KEYS,
    select_catalog_tracks,
    fingerprint_plays,
)
from playmart.sources.scratch import materialize

_DURATION_BUCKET_SECONDS = 4


def match_leniently(
    log: DataFrame, catalog: DataFrame, tolerance_seconds: float = 2.0
) -> DataFrame:
    """Match each played track with non-null join keys to the catalog song closest in duration.

    Artist names and titles are compared after NFC normalization, lowercasing and collapsing
    whitespace. Ties are broken by the smallest `song_id`. Both `song_id` and `seconds_off` are null
    if there is no match within `tolerance_seconds`.

    Played and catalog tracks with the same artist and title are sorted by length, and each played
    track is compared with the nearest catalog track on either side. A title with many versions
    therefore needs only a sort rather than an all-pairs comparison.
    """
    played_tracks = count_plays_per_track(
        fingerprint_plays(log, *TRACK_JOIN_KEYS).where(all_not_null(*TRACK_JOIN_KEYS))
    )
    catalog_tracks = select_catalog_tracks(
        catalog.where(all_not_null("song_id") & is_finite("duration")), "song_id"
    )
    match_keys = {
        f"{name}_key": normalize_case_and_whitespace(normalize_unicode(name))
        for name in ("artist", "song")
    }
    tracks = materialize(
        union_all([played_tracks, catalog_tracks]).withColumns(match_keys)
    )

    def nearest_song(distance: Column, frame: str) -> Running:
        candidate = struct(distance.alias("distance"), "song_id", "length")
        return Running("min", when(isnotnull("song_id"), candidate), frame)

    def match_within_tolerance(side: str) -> Column:
        seconds_off = F.abs(col(side)["length"] - col("length")).alias("seconds_off")
        return when(
            seconds_off <= tolerance_seconds, struct(seconds_off, f"{side}.song_id")
        )

    tracks_with_neighbours = scan(
        tracks,
        list(match_keys),
        "length",
        _DURATION_BUCKET_SECONDS,
        shorter=nearest_song(-col("length"), "through"),
        longer=nearest_song(col("length"), "onward"),
    )
    return (
        tracks_with_neighbours.where(isnotnull("plays"))
        .withColumn(
            "best",
            least(match_within_tolerance("shorter"), match_within_tolerance("longer")),
        )
        .select(*TRACK_JOIN_KEYS, "plays", "best.song_id", "best.seconds_off")
    )
