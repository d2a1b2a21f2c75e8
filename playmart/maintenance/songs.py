"""Upserts into the song dimension, and resolution of conflicting artist records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.geo import is_valid_coordinate
from playmart.functions.values import is_non_empty
from playmart.operators.joins import lookup
from playmart.operators.unions import union_with_source
from playmart.plans.star import build_songs
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.scratch import materialize
from playmart.sources.tables import ParquetTable


def upsert_songs(
    songs: MergeOnReadTable, catalog_delta: DataFrame, reject_table: ParquetTable
) -> DataFrame:
    """Upsert songs, replacing all existing rows for each incoming `song_id`.

    Rows with a null id go to `reject_table`. Returns `song_id` and `change` (`inserted` or
    `updated`) for each id whose rows changed. Only rows for those ids are written.
    """
    incoming_df = materialize(build_songs(catalog_delta))
    reject_table.append_missing(incoming_df.where(isnull("song_id")))

    valid_df = songs.base.layout.as_stored(incoming_df.where(isnotnull("song_id")))
    existing_df = songs.rows_of(valid_df.select("song_id").distinct())
    changes = materialize(
        union_with_source({"stored": existing_df, "delivered": valid_df}, "side")
        .groupBy(*valid_df.columns)
        .agg(
            bool_or(col("side") == "stored").alias("stored"),
            bool_or(col("side") == "delivered").alias("delivered"),
        )
        .groupBy("song_id")
        .agg(
            when(~bool_or("stored"), "inserted")
            .when(bool_or(col("stored") != col("delivered")), "updated")
            .alias("change")
        )
        .where(isnotnull("change"))
    )
    if not changes.isEmpty():
        songs.revise(lookup(valid_df, changes, ["song_id"], "left_semi"))
    return changes


def resolve_artists(catalog: DataFrame) -> DataFrame:
    """Deduplicate to one row per artist, so joins to the fact table cannot inflate counts.

    Name, location and coordinate pair are each resolved to the most frequent valid value across
    distinct catalog records. Ties are broken by the smallest value.
    """
    value_cols = ["text", "latitude", "longitude"]

    def build_candidate(attribute: str, is_valid: Column, **columns: str) -> Column:
        fields = (
            (col(columns[c]) if c in columns else lit(None)).alias(c)
            for c in value_cols
        )
        return when(is_valid, struct(lit(attribute).alias("subject"), *fields))

    def most_frequent(attribute: str) -> Column:
        return F.min(
            when(col("subject") == attribute, struct(-col("count"), *value_cols))
        )

    coordinate_cols = {"latitude": "artist_latitude", "longitude": "artist_longitude"}
    candidates = array(
        build_candidate("name", is_non_empty("artist_name"), text="artist_name"),
        build_candidate(
            "location", is_non_empty("artist_location"), text="artist_location"
        ),
        build_candidate(
            "point", is_valid_coordinate(**coordinate_cols), **coordinate_cols
        ),
        build_candidate("song", isnotnull("song_id"), text="song_id"),
    )
    return (
        catalog.where(is_non_empty("artist_id"))
        .distinct()
        .select("artist_id", inline(candidates))
        .groupBy("artist_id", "subject", *value_cols)
        .count()
        .groupBy("artist_id")
        .agg(
            most_frequent("name")["text"].alias("name"),
            most_frequent("location")["text"].alias("location"),
            most_frequent("point")["latitude"].alias("latitude"),
            most_frequent("point")["longitude"].alias("longitude"),
            count_if(col("subject") == "song").alias("songs"),
            count_if(col("subject") == "name").alias("name_variants"),
        )
    )
