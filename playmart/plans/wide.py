"""Denormalized songplays table for dashboards that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.events import user_events
from playmart.functions.epoch import calendar_parts, truncate_to_second
from playmart.maintenance.songs import resolve_artists
from playmart.operators.joins import salted_lookup
from playmart.plans.star import build_songplays
from playmart.schemas import DOUBLE, INT, LONG, STRING, schema_of
from playmart.sources.layouts import Layout, by_columns
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.tables import ParquetTable

_DIMENSION_ATTRIBUTES = schema_of(
    title=STRING,
    release_year=LONG,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    gender=STRING,
    hour=INT,
    day=INT,
    week=INT,
    weekday=INT,
)
WIDE_SONGPLAYS_LAYOUT = Layout(
    StructType([*schemas.SONGPLAYS, *_DIMENSION_ATTRIBUTES]),
    by_columns("year", "month"),
    sort_by="start_time",
    whole_days=True,
)


def publish_wide(log: DataFrame, catalog: DataFrame, path: str) -> ParquetTable:
    """Overwrite the table at `path` with all facts and their song, artist, user and time columns.

    Each dimension is first reduced to one row per key, so the joins neither drop nor duplicate
    facts. Conflicts resolve to the minimum title, positive year and gender; artist attributes come
    from `resolve_artists`.
    """
    table = ParquetTable(log.sparkSession, path, WIDE_SONGPLAYS_LAYOUT)
    release_year = F.min(when(col("year") > 0, col("year"))).alias("release_year")
    artist_columns = (
        col(schemas.WAREHOUSE_COLUMN_MAPPING[c]).alias(c)
        for c in schemas.ARTISTS.names[1:]
    )
    dimensions = {
        "song_id": catalog.groupBy("song_id").agg(
            F.min("title").alias("title"), release_year
        ),
        "artist_id": resolve_artists(catalog).select("artist_id", *artist_columns),
        "user_id": user_events(log)
        .groupBy("user_id")
        .agg(F.min("gender").alias("gender")),
    }
    calendar = calendar_parts(truncate_to_second("start_time"))
    calendar_columns = {
        name: calendar[name] for name in ("hour", "day", "week", "weekday")
    }
    with scratch_scope(log.sparkSession):
        wide_df = materialize(build_songplays(log, catalog))
        for join_key, dimension in dimensions.items():
            wide_df = salted_lookup(wide_df, materialize(dimension), [join_key], "left")
        table.replace(wide_df.withColumns(calendar_columns))
    return table
