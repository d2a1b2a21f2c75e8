"""Hourly play count forecasts for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    try_subtract,
    when,
)

from playmart.functions.epoch import HOUR_MS, WEEK_MS, floor_div
from playmart.sources.scratch import materialize

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS
# Weekly exponential decay factors: volume changes quickly, while seasonality changes slowly.
_VOLUME_DECAY = 0.6
_SEASONALITY_DECAY = 0.95


def forecast_hours(
    plays: DataFrame, cutoff_ms: int, hours: int = 2 * _HOURS_PER_WEEK
) -> DataFrame:
    """Return the `forecast`, `baseline` and `actual` play counts for each hour from the cutoff.

    The forecast is the recent weekly volume times the seasonal share for that hour of the week.
    Both are exponentially weighted averages over past weeks. The baseline is the count for the same
    hour in the last week before the cutoff.
    """
    hourly_counts = materialize(
        plays.where(col("ts") < cutoff_ms + hours * HOUR_MS)
        .groupBy(floor_div(try_subtract("ts", lit(cutoff_ms)), HOUR_MS).alias("hour"))
        .count()
    )
    hour_of_week = pmod("hour", lit(_HOURS_PER_WEEK))
    count = col("count")
    history = hourly_counts.where(col("hour") < 0).withColumn(
        "age", -1 - floor_div("hour", _HOURS_PER_WEEK)
    )

    weekly_counts = history.groupBy("age").agg(F.sum(count).alias("count"))
    volume_weight = F.pow(lit(_VOLUME_DECAY), "age")
    seasonal_weight = F.pow(lit(_SEASONALITY_DECAY), "age")
    volume = try_divide(F.sum(volume_weight * count), F.sum(volume_weight))
    scale = weekly_counts.agg(
        try_divide(volume, F.sum(seasonal_weight * count))
    ).scalar()
    seasonality = history.groupBy(hour_of_week.alias("slot")).agg(
        F.sum(seasonal_weight * count).alias("pattern"),
        F.sum(when(col("age") == 0, count)).alias("baseline"),
    )

    horizon = (
        plays.sparkSession.range(hours, numPartitions=1)
        .toDF("hour")
        .withColumn("slot", hour_of_week)
    )
    return (
        horizon.join(seasonality, "slot", "left")
        .join(hourly_counts, "hour", "left")
        .select(
            (cutoff_ms + col("hour") * HOUR_MS).alias("hour_start"),
            coalesce(col("pattern") * scale, lit(0.0)).alias("forecast"),
            coalesce("baseline", lit(0)).alias("baseline"),
            coalesce(count, lit(0)).alias("actual"),
        )
    )
