"""Queries that build and publish the star schema from a delivery directory.

Queries that persist data write to a new scratch directory and return the data read back from it.
Except for `keyed_refresh`, jobs use the monthly layout, where row volume does not add partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart import schemas
from playmart.functions import epoch
from playmart.functions.values import null_if_empty
from playmart.operators.unions import union_with_source
from playmart.plans import all_fields, jobs, star, views, wide
from playmart.plans.warehouse import Warehouse
from playmart.sources import exports
from playmart.sources.archive import restore_feeds
from playmart.sources.delivery import DeliveryReader
from playmart.sources.scratch import create_scratch_folder, scratch_scope

_LARGE_SCALE_OPTIONS = jobs.JobOptions(layout="monthly")


def catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish songs and artists from the JSON catalog, and return both stored tables."""
    output_root = Warehouse.in_scratch(spark).root
    with scratch_scope(spark):
        input_root = restore_feeds(DeliveryReader(spark, data_dir).catalog_archive)
        warehouse = jobs.run_catalog_job(
            spark, input_root, output_root, _LARGE_SCALE_OPTIONS
        )
    published = union_with_source(
        {name: warehouse.read(name) for name in jobs.CATALOG_OUTPUTS}
    )
    # Partitioning by artist cannot distinguish an empty ID from null, so use null in every layout.
    return published.withColumn("artist_id", null_if_empty("artist_id"))


def activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plays, users, time and songplays from the JSON feeds, and return the fact table."""
    delivery = DeliveryReader(spark, data_dir)
    output_root = Warehouse.in_scratch(spark).root
    with scratch_scope(spark):
        input_root = restore_feeds(delivery.catalog_archive, delivery.log_archive)
        warehouse = jobs.run_activity_job(
            spark, input_root, output_root, _LARGE_SCALE_OPTIONS
        )
    return warehouse.read("songplays")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the JSON feeds, and return row and key counts per output."""
    delivery = DeliveryReader(spark, data_dir)
    output_root = Warehouse.in_scratch(spark).root
    with scratch_scope(spark):
        input_root = restore_feeds(delivery.catalog_archive, delivery.log_archive)
        warehouse = jobs.run_full_refresh(
            spark, input_root, output_root, _LARGE_SCALE_OPTIONS
        )
    return warehouse.count_outputs()


def keyed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema partitioned by artist and by user, and count rows per partition."""
    delivery = DeliveryReader(spark, data_dir)
    output_root = Warehouse.in_scratch(spark).root
    with scratch_scope(spark):
        input_root = restore_feeds(delivery.catalog_archive, delivery.log_archive)
        warehouse = jobs.run_full_refresh(spark, input_root, output_root)
    partition_cols = ["year", "month", "artist_id", "userid"]
    return warehouse.count_partitions().select(
        "table_name", *partition_cols, "row_count"
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension from distinct records, so an ID with two variants has two rows."""
    return star.build_songs(DeliveryReader(spark, data_dir).catalog)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension: one row per distinct artist ID, name and location."""
    return star.build_artists(DeliveryReader(spark, data_dir).catalog)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: one row per distinct user, name, gender and level on any page."""
    return star.build_users(DeliveryReader(spark, data_dir).log)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: UTC date parts for each distinct millisecond play timestamp."""
    return star.build_time(DeliveryReader(spark, data_dir).log)


def dim_time_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build the time dimension in the local time of a reporting time zone."""
    return star.build_local_time(DeliveryReader(spark, data_dir).log, zone)


def dims_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs, artists and users without deduplication, one row per input record."""
    delivery = DeliveryReader(spark, data_dir)
    return union_with_source(
        {
            "songs": star.build_songs(delivery.catalog, keep_duplicates=True),
            "artists": star.build_artists(delivery.catalog, keep_duplicates=True),
            "users": star.build_users(delivery.log, keep_duplicates=True),
        }
    )


def dims_warehouse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and artists with the warehouse's column names."""
    dimensions = {
        "users": dim_users(spark, data_dir),
        "artists": dim_artists(spark, data_dir),
    }
    return union_with_source(
        {name: star.with_warehouse_names(df) for name, df in dimensions.items()}
    )


def stage_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated play events with all their columns."""
    return star.build_plays(DeliveryReader(spark, data_dir).log)


def plays_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays, matched or not, with epoch seconds, date and date part columns."""
    return star.with_calendar(stage_plays(spark, data_dir), "ts").withColumns(
        {"epoch_seconds": col("ts") / epoch.SECOND_MS, "date": epoch.utc_date("ts")}
    )


def join_plays_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play event to every matching catalog song, without deduplicating."""
    delivery = DeliveryReader(spark, data_dir)
    return star.match_plays(delivery.log, delivery.catalog)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining distinct plays to songs on artist, title and duration."""
    delivery = DeliveryReader(spark, data_dir)
    return star.build_songplays(delivery.log, delivery.catalog)


def fact_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with a `songplay_id` surrogate key, stable across runs and loads."""
    return star.with_songplay_id(fact_songplays(spark, data_dir))


def export_plays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated plays as CSV, and read them back."""
    path = create_scratch_folder(spark, "plays").path
    exports.write_csv(stage_plays(spark, data_dir), path)
    return exports.read_csv(spark, path, schemas.LOG)


def sql_over_raw_feeds(
    spark: SparkSession, data_dir: str, sql: str = views.TRAFFIC_BY_PAGE_SQL
) -> DataFrame:
    """Run SQL directly on the JSON feeds. Defaults to traffic by page and authentication status."""
    delivery = DeliveryReader(spark, data_dir)
    return views.query_feeds(
        spark, restore_feeds(delivery.catalog_archive, delivery.log_archive), sql
    )


def sql_over_star_views(
    spark: SparkSession, data_dir: str, sql: str = views.PLAYS_BY_ARTIST_LOCATION_SQL
) -> DataFrame:
    """Run SQL on the input and star schema views. Defaults to plays by artist location."""
    delivery = DeliveryReader(spark, data_dir)
    return views.query_star(delivery.log, delivery.catalog, sql)


def read_star_month(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 12
) -> DataFrame:
    """Write the fact table and time dimension partitioned by month, and read one month back."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.store(
        {
            "songplays": fact_songplays(spark, data_dir),
            "time": dim_time(spark, data_dir),
        }
    )
    return warehouse.read_month(year, month)


def publish_compact_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as a few large files, and return row and file counts per partition."""
    delivery = DeliveryReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "compact")
    warehouse.store(star.build_star(delivery.log, delivery.catalog).tables())
    return warehouse.count_files()


def publish_wide_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized fact table with song, artist, user and calendar attributes."""
    delivery = DeliveryReader(spark, data_dir)
    return wide.publish_wide(
        delivery.log, delivery.catalog, create_scratch_folder(spark, "wide").path
    ).read()


def fact_by_start_time(
    spark: SparkSession, data_dir: str, layout: str = "daily"
) -> DataFrame:
    """Write the eight-column fact table for lookup by start time, and read it back.

    The `instant` layout creates one partition per start time instead of one per day.
    """
    table = Warehouse.in_scratch(spark, layout).table("songplays")
    table.replace(fact_songplays(spark, data_dir))
    return table.read()


def time_by_timestamp(
    spark: SparkSession, data_dir: str, layout: str = "daily"
) -> DataFrame:
    """Write the time dimension for lookup by timestamp string, and read it back.

    The `instant` layout creates one partition per timestamp instead of one per day.
    """
    table = Warehouse.in_scratch(spark, layout).table("time")
    table.replace(dim_time(spark, data_dir))
    return table.read()
