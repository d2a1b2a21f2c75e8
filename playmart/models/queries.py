"""Models trained on a delivery directory. Cutoff dates are interpreted as midnight UTC."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.epoch import midnight_ms
from playmart.models import forecast, propensity, recommend, release_years, segments
from playmart.plans.queries import join_plays_catalog
from playmart.plans.star import select_plays
from playmart.sources.delivery import DeliveryReader


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 11)
) -> DataFrame:
    """Recommend ten songs per listener that they had not played before the cutoff."""
    return recommend.recommend_songs(
        join_plays_catalog(spark, data_dir), midnight_ms(cutoff)
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 12, 28)
) -> DataFrame:
    """Predict each recent listener's probability of no plays in the four weeks from the cutoff."""
    return propensity.predict_churn(
        DeliveryReader(spark, data_dir).log, midnight_ms(cutoff)
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 12, 28)
) -> DataFrame:
    """Predict each free user's probability of upgrading in the four weeks from the cutoff."""
    return propensity.predict_upgrade(
        DeliveryReader(spark, data_dir).log, midnight_ms(cutoff)
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.segment_listeners(
        select_plays(DeliveryReader(spark, data_dir).log, "ts", "userId")
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 11)
) -> DataFrame:
    """Forecast hourly play counts for the two weeks from the cutoff."""
    plays = select_plays(DeliveryReader(spark, data_dir).log, "ts")
    return forecast.forecast_hours(plays, midnight_ms(cutoff))


def impute_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a release year for every song.

    About an eighth of the known years are held out so that the imputation error can be measured.
    """
    return release_years.impute_release_years(DeliveryReader(spark, data_dir).catalog)
