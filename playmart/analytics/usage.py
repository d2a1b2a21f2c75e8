"""Usage metrics by time and platform, and weekly music discovery metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from playmart.events import count_listeners, is_play
from playmart.functions.epoch import utc_hour, utc_weekday, week_start
from playmart.functions.text import client_platform
from playmart.functions.values import is_non_empty
from playmart.operators.distinct import distinct_then_select


def usage_by_weekday_and_hour(plays: DataFrame) -> DataFrame:
    """Count plays and listeners by level, UTC weekday and hour, with play share within a level."""
    hourly_counts = (
        plays.where(isnotnull("ts"))
        .groupBy(
            "level", utc_weekday("ts").alias("weekday"), utc_hour("ts").alias("hour")
        )
        .agg(count("*").alias("plays"), count_listeners("userId").alias("listeners"))
    )
    level_window = Window.partitionBy("level")
    return hourly_counts.withColumn(
        "share", col("plays") / F.sum("plays").over(level_window)
    )


def usage_by_platform(log: DataFrame) -> DataFrame:
    """Count distinct events, plays, failed requests and listeners by client platform and level."""
    enriched_log = log.withColumns(
        {
            "platform": client_platform("userAgent"),
            "listener": when(is_play(), col("userId")),
        }
    )
    return (
        distinct_then_select(
            enriched_log, "platform", "level", "page", "status", "listener"
        )
        .groupBy("platform", "level")
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(col("status") >= 400).alias("errors"),
            count_listeners("listener").alias("listeners"),
        )
    )


def discovery_by_week(songplays: DataFrame) -> DataFrame:
    """Count listeners' first plays of songs and artists by week, with the share of repeat plays."""
    facts = songplays.where(
        isnotnull("start_time")
        & is_non_empty("user_id")
        & is_non_empty("song_id")
        & is_non_empty("artist_id")
    ).withColumn("week", week_start("start_time"))
    # Compute weekly totals and each user's first play per song and per artist in a single pass.
    grouping_sets = [["week"], ["user_id", "song_id"], ["user_id", "artist_id"]]
    aggregated = facts.groupingSets(
        grouping_sets, "week", "user_id", "song_id", "artist_id"
    ).agg(F.min("start_time").alias("first_time"), count("*").alias("plays"))
    return (
        aggregated.groupBy(week_start("first_time").alias("week_start"))
        .agg(
            F.sum(when(isnull("user_id"), col("plays"))).alias("plays"),
            count("song_id").alias("new_songs"),
            count("artist_id").alias("new_artists"),
        )
        .withColumn("repeat_share", (col("plays") - col("new_songs")) / col("plays"))
    )
