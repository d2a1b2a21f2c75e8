"""Star schema: the songplays fact table and the songs, artists, users and time dimensions.

Rows are deduplicated on all columns, never by id. A user with two levels or an artist with two
locations keeps both rows, and null or empty ids are not filtered out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, weekofyear
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.events import is_play
from playmart.functions import epoch
from playmart.functions.values import all_not_null, content_key
from playmart.operators.distinct import fingerprint_rows, distinct_then_select
from playmart.operators.joins import prefilter, partial_broadcast_lookup
from playmart.operators.partitioning import repartition_by_size

# Play events have no song id, so they join to the catalog on an exact match of these columns
# (catalog column -> log column).
TRACK_COLUMN_MAPPING = {"artist_name": "artist", "title": "song", "duration": "length"}
TRACK_JOIN_KEYS = list(TRACK_COLUMN_MAPPING.values())


@dataclass(frozen=True)
class Star:
    """The five star schema tables, either built from the inputs or read from storage."""

    songs: DataFrame
    artists: DataFrame
    users: DataFrame
    time: DataFrame
    songplays: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return {name: getattr(self, name) for name in schemas.STAR_TABLES}


def build_star(log: DataFrame, catalog: DataFrame) -> Star:
    """Build all five tables as lazily evaluated DataFrames."""
    return Star(
        songs=build_songs(catalog),
        artists=build_artists(catalog),
        users=build_users(log),
        time=build_time(log),
        songplays=build_songplays(log, catalog),
    )


def build_songs(catalog: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Build the song dimension. `keep_duplicates` keeps one row per catalog record."""
    return _build_dimension(catalog, schemas.SONGS, keep_duplicates)


def build_artists(catalog: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Build the artist dimension. `keep_duplicates` keeps one row per catalog record."""
    return _build_dimension(catalog, schemas.ARTISTS, keep_duplicates)


def build_users(log: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Build the user dimension from all event types. `keep_duplicates` keeps one row per event."""
    return _build_dimension(log, schemas.USERS, keep_duplicates)


def build_plays(log: DataFrame) -> DataFrame:
    """Return the deduplicated play events with all their columns."""
    return log.where(is_play()).distinct()


def fingerprint_plays(log: DataFrame, *columns: str) -> DataFrame:
    """Return plays with `ts`, `columns` and a fingerprint of the rest, keeping duplicates."""
    return fingerprint_rows(log.where(is_play()), ["ts", *columns])


def select_plays(log: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of `build_plays` without shuffling the other columns."""
    return distinct_then_select(log.where(is_play()), *columns)


def build_time(log: DataFrame) -> DataFrame:
    """Build the UTC time dimension from all play timestamps, including unmatched plays."""
    return with_calendar(_get_distinct_start_times(log), "start_time")


def build_local_time(log: DataFrame, timezone: str) -> DataFrame:
    """Build a time dimension local to `timezone`, with native timestamp and date columns.

    `utc_offset_minutes` disambiguates the hour that repeats when daylight saving time ends.
    """
    start_times = _get_distinct_start_times(log.where(col("ts").isNotNull()))
    local_date = epoch.utc_date("wall_clock")
    offset_minutes = (col("wall_clock") - col("start_time")) / epoch.MINUTE_MS
    return start_times.withColumn(
        "wall_clock", epoch.to_local_ms("start_time", timezone)
    ).select(
        "start_time",
        epoch.event_time("start_time").alias("event_time"),
        local_date.alias("local_date"),
        epoch.utc_hour("wall_clock").alias("hour"),
        weekofyear(local_date).alias("week"),
        dayofweek(local_date).alias("weekday"),
        offset_minutes.cast("int").alias("utc_offset_minutes"),
    )


def build_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table, with one row per distinct match of a play to a catalog song.

    Unmatched plays are dropped, and a play that matches two song ids produces two rows. Plays that
    differ only in non-fact columns, such as a retry's item number, are deduplicated.
    """
    return with_month_and_year(match_plays(log, catalog).distinct())


def fingerprint_facts(log: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per fact with `columns` from `schemas.FACT` and a fingerprint of the rest."""
    plays = fingerprint_rows(
        _prepare_plays_for_join(log), [*TRACK_JOIN_KEYS, "start_time", *columns]
    )
    return repartition_by_size(
        fingerprint_rows(_join_songs(plays, catalog), columns)
    ).distinct()


def select_facts(log: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Return the given `schemas.FACT` columns of `build_songplays` without shuffling the rest."""
    return fingerprint_facts(log, catalog, *columns).select(*columns)


def match_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to the catalog and return the `schemas.FACT` columns, keeping duplicates.

    Queries that are unaffected by duplicates can use this to avoid the fact table's wide shuffle.
    """
    return _join_songs(_prepare_plays_for_join(log), catalog).select(
        *schemas.FACT.names
    )


def select_catalog_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return distinct tracks as non-null join keys, named as in the log, plus `columns`."""
    tracks = catalog.withColumnsRenamed(TRACK_COLUMN_MAPPING).select(
        *TRACK_JOIN_KEYS, *columns
    )
    return tracks.where(all_not_null(*TRACK_JOIN_KEYS)).distinct()


def select_fact_inputs(log: DataFrame) -> DataFrame:
    """Select the log rows and columns needed to build the fact table."""
    columns = ["page", "ts", "userId", "level", "sessionId", "location", "userAgent"]
    return log.where(is_play()).select(*TRACK_JOIN_KEYS, *columns)


def prefilter_catalog(
    log_batch: DataFrame, catalog: DataFrame, reused: bool = False
) -> DataFrame:
    """Filter the catalog to a superset of the records that `log_batch` can match.

    With `reused`, later uses of the result do not rescan a small batch; see `prefilter`.
    """
    played_tracks = (
        log_batch.where(is_play()).select(*TRACK_JOIN_KEYS).toDF(*TRACK_COLUMN_MAPPING)
    )
    return prefilter(catalog, played_tracks, reused)


def with_calendar(rows: DataFrame, time: str) -> DataFrame:
    """Add time dimension columns from the epoch milliseconds in `time`, truncated to seconds."""
    truncated_df = rows.withColumn("_second", epoch.truncate_to_second(time))
    return truncated_df.withColumns(epoch.calendar_parts("_second")).drop("_second")


def with_month_and_year(facts: DataFrame) -> DataFrame:
    """Add the UTC `month` and `year` of `start_time` to the `schemas.FACT` columns."""
    date_parts = {
        "month": epoch.utc_month("start_time"),
        "year": epoch.utc_year("start_time"),
    }
    return facts.withColumns(date_parts).select(*schemas.SONGPLAYS.names)


def with_songplay_id(songplays: DataFrame) -> DataFrame:
    """Prepend `songplay_id`, a surrogate key that is stable across runs and loads."""
    return songplays.select(content_key(*schemas.FACT.names).alias("songplay_id"), "*")


def with_warehouse_names(dimension: DataFrame) -> DataFrame:
    """Rename the columns of the user or artist dimension to their warehouse names."""
    return dimension.withColumnsRenamed(schemas.WAREHOUSE_COLUMN_MAPPING)


def _build_dimension(
    source_df: DataFrame, schema: StructType, keep_duplicates: bool
) -> DataFrame:
    df = source_df.withColumnRenamed("userId", "userid").select(*schema.names)
    return df if keep_duplicates else df.distinct()


def _prepare_plays_for_join(log: DataFrame) -> DataFrame:
    """Select the track join keys and fact columns from play events."""
    return log.where(is_play()).select(
        *TRACK_JOIN_KEYS,
        col("ts").alias("start_time"),
        col("userId").alias("user_id"),
        "level",
        col("sessionId").alias("session_id"),
        "location",
        col("userAgent").alias("user_agent"),
    )


def _join_songs(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    songs = select_catalog_tracks(catalog, "song_id", "artist_id")
    return partial_broadcast_lookup(plays, songs, TRACK_JOIN_KEYS).drop(
        *TRACK_JOIN_KEYS
    )


def _get_distinct_start_times(log: DataFrame) -> DataFrame:
    return repartition_by_size(
        log.where(is_play()).select(col("ts").alias("start_time"))
    ).distinct()
