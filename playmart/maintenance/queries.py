"""Incremental loads that read from a delivery directory.

Each load writes the base table from the initial delivery to a new scratch directory, then applies
the incremental change to that table.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from playmart import schemas
from playmart.maintenance import erasure, merges, songs, users, withdrawal
from playmart.maintenance.jobs import run_withdrawal
from playmart.operators.joins import lookup
from playmart.operators.unions import union_all
from playmart.plans import star
from playmart.plans.jobs import parse_feeds
from playmart.plans.warehouse import Warehouse
from playmart.sources.archive import restore_feeds
from playmart.sources.delivery import DeliveryReader
from playmart.sources.layouts import Layout
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.scratch import materialize, create_scratch_folder
from playmart.sources.tables import ParquetTable


def songplays_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log delta into the fact table and return the full table."""
    reader = DeliveryReader(spark, data_dir)
    table = Warehouse.in_scratch(spark).table("songplays")
    table.replace(star.build_songplays(reader.log, reader.catalog))
    merges.merge_log_delivery(table, reader.log_delta, reader.catalog)
    return table.read()


def songplays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table using the catalog delta and return the inserted rows."""
    reader = DeliveryReader(spark, data_dir)
    table = Warehouse.in_scratch(spark).table("songplays")
    table.replace(star.build_songplays(reader.log, reader.catalog))
    return merges.backfill_catalog_delivery(table, reader.log, reader.catalog_delta)


def star_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both deltas into all five tables and return their row and key counts."""
    reader = DeliveryReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.store(star.build_star(reader.log, reader.catalog).tables())
    merges.merge_star(
        warehouse, reader.log_delta, reader.catalog.union(reader.catalog_delta)
    )
    merges.backfill_catalog_delivery(
        warehouse.table("songplays"), reader.log, reader.catalog_delta
    )
    return warehouse.count_tables()


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog delta into the song dimension and return each row with its change type."""
    reader = DeliveryReader(spark, data_dir)
    table = Warehouse.in_scratch(spark).table("songs")
    reject_table = ParquetTable(spark, f"{table.path}_rejected", Layout(schemas.SONGS))
    table.replace(star.build_songs(reader.catalog))
    target_table = MergeOnReadTable(table, ("song_id",))
    changes = songs.upsert_songs(target_table, reader.catalog_delta, reject_table)
    return _with_change_type(target_table.read(), changes, "song_id")


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log delta into the current users and return each row with its change type."""
    reader = DeliveryReader(spark, data_dir)
    table = ParquetTable(
        spark, create_scratch_folder(spark, "users").path, users.CURRENT_USERS
    )
    table.replace(users.current_users(reader.log))
    target_table = MergeOnReadTable(table, ("user_id",))
    changes = users.upsert_users(target_table, reader.log_delta)
    return _with_change_type(target_table.read(), changes, "user_id")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription periods (SCD Type 2).

    Unlike in `dim_users`, exactly one period is valid at any time since the user's first event.
    """
    return users.build_level_history(DeliveryReader(spark, data_dir).log)


def artists_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension deduplicated to one row per artist.

    Unlike `dim_artists`, it can be joined to the fact table without fan-out.
    """
    return songs.resolve_artists(DeliveryReader(spark, data_dir).catalog)


def purge_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the user and fact tables and return per-table erasure counts."""
    reader = DeliveryReader(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.store(
        {
            "users": star.build_users(reader.log),
            "songplays": star.build_songplays(reader.log, reader.catalog),
        }
    )
    results = erasure.erase_from_warehouse(
        warehouse, erasure.closed_accounts(reader.log)
    )
    report = [
        {"table_name": name, **counts._asdict()} for name, counts in results.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report))


def _with_change_type(df: DataFrame, changes: DataFrame, join_key: str) -> DataFrame:
    joined_df = lookup(df, changes, [join_key], "left")
    return joined_df.select(
        *df.columns, coalesce("change", lit("unchanged")).alias("change")
    )
