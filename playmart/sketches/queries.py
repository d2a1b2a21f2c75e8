"""Approximate queries and sampling on a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.queries import join_plays_catalog
from playmart.plans.star import select_facts
from playmart.sketches import audiences, distributions, lookalikes, sampling
from playmart.sources.delivery import DeliveryReader
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.tables import ParquetTable


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct listeners for each artist.

    Low cardinalities are almost exact, and high ones have a standard error of 1.6%.
    """
    return audiences.estimate_monthly_artist_listeners(
        join_plays_catalog(spark, data_dir)
    )


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily listener sketches of the log, merge in the delta, and roll them up by period.

    Rollups do not rescan the log, and redelivered rows do not inflate the counts. The standard
    error is 0.8%.
    """
    delivery = DeliveryReader(spark, data_dir)
    table = ParquetTable(
        spark,
        create_scratch_folder(spark, "audiences").path,
        audiences.DAILY_AUDIENCES_LAYOUT,
    )
    audiences.merge_daily_sketches(table, delivery.log)
    audiences.merge_daily_sketches(table, delivery.log_delta)
    return audiences.estimate_listeners_by_period(table.read_or_empty())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared listeners for each pair of the 50 most played artists.

    The artist ranking is exact. The standard error is below 1% of a pair's combined audience.
    """
    delivery = DeliveryReader(spark, data_dir)
    return audiences.estimate_audience_overlap(
        select_facts(delivery.log, delivery.catalog, "user_id", "artist_id")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median and tail percentiles of session duration.

    Each value is an observed duration, with a rank error of at most 0.05% of the week's sessions.
    """
    return distributions.estimate_session_duration_quantiles(
        DeliveryReader(spark, data_dir).log
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter tracks in the raw log, with estimated counts.

    Every track with at least one in 500 play rows is listed. These hot keys cause skew in a load.
    """
    return distributions.find_heavy_hitter_tracks(DeliveryReader(spark, data_dir).log)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts with similar song sets.

    These suggest shared playlists or play farms. The false negative rate is about 2% at the
    similarity threshold.
    """
    return lookalikes.find_similar_listeners(join_plays_catalog(spark, data_dir))


def sample_inputs_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% user sample as JSON feeds for test runs, and return row counts per user."""
    delivery = DeliveryReader(spark, data_dir)
    root = create_scratch_folder(spark, "sample").path
    sampling.write_sample(delivery.log, delivery.catalog, root)
    return sampling.describe_sample(spark, root)
