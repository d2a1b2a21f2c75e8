"""Song and artist rankings, with ties broken by ascending ID.

All functions take the fact table. Windows run over counts pre-aggregated by period, so window
partitions do not grow with a song's play count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from playmart.events import PAID, count_listeners
from playmart.functions.epoch import (
    day_to_date,
    epoch_day,
    utc_month,
    utc_year,
    week_start,
)
from playmart.functions.values import all_not_null, is_non_empty
from playmart.operators.joins import lookup
from playmart.operators.ranking import (
    with_global_row_number,
    top_k_per_group,
    top_k_rows,
)


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` songs by plays, computing titles and listener counts only for those."""
    counts = songplays.where(isnotnull("song_id")).groupBy("song_id").count()
    top_k = broadcast(
        top_k_rows(counts.toDF("song_id", "plays"), [desc("plays"), "song_id"], k)
    )
    song_listeners = songplays.select("song_id", "user_id")
    song_titles = songs.select("song_id", "title")
    return (
        song_listeners.unionByName(song_titles, allowMissingColumns=True)
        .join(top_k, "song_id")
        .groupBy("position", "song_id", "plays")
        .agg(F.min("title").alias("title"), count_listeners().alias("listeners"))
        .select("position", "song_id", "title", "plays", "listeners")
    )


def build_weekly_chart(songplays: DataFrame, size: int = 40) -> DataFrame:
    """Rank each week's top songs, with last week's position, peak position and weeks on chart."""
    counts = (
        songplays.where(all_not_null("start_time", "song_id"))
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(count("*").alias("plays"))
    )
    chart = top_k_per_group(counts, ["week_start"], [desc("plays"), "song_id"], size)
    song_window = Window.partitionBy("song_id").orderBy(unix_date("week_start"))
    return chart.select(
        "week_start",
        "position",
        "song_id",
        "plays",
        F.min("position")
        .over(song_window.rangeBetween(-7, -7))
        .alias("previous_position"),
        F.min("position").over(song_window).alias("peak_position"),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def detect_daily_spikes(
    songplays: DataFrame, min_plays: int = 5, factor: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find days when a song's plays exceed `factor` times its trailing daily average."""
    lookback_window = (
        Window.partitionBy("song_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    plays = col("plays")
    prior_plays = col("prior_plays")
    return (
        songplays.where(all_not_null("start_time", "song_id"))
        .groupBy("song_id", epoch_day("start_time").alias("day"))
        .agg(count("*").alias("plays"))
        .withColumn(
            "prior_plays", coalesce(F.sum("plays").over(lookback_window), lit(0))
        )
        .where((plays >= min_plays) & (lookback_days * plays > factor * prior_plays))
        .withColumn("day", day_to_date("day"))
    )


def rank_songs_by_plays(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank all songs by plays, including unplayed songs, with the cumulative share of plays."""
    counts = (
        songplays.select("song_id", lit(1).alias("plays"))
        .union(songs.select("song_id", lit(0)))
        .where(isnotnull("song_id"))
        .groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = with_global_row_number(
        counts, [desc("plays"), "song_id"], cumulative_plays="plays"
    )
    total_plays = ranked.agg(F.sum("plays")).scalar()
    return ranked.withColumn(
        "cumulative_share", try_divide("cumulative_plays", total_plays)
    )


def top_artists_by_location(songplays: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most played artists per location.

    `share` is the artist's fraction of plays in that location, and `lift` is the ratio of that
    share to their global share.
    """
    counts = (
        songplays.where(is_non_empty("location") & is_non_empty("artist_id"))
        .groupBy("location", "artist_id")
        .agg(count("*").alias("plays"))
    )
    top_k = top_k_per_group(counts, ["location"], [desc("plays"), "artist_id"], k)
    for key in ("location", "artist_id"):
        top_k = lookup(
            top_k, counts.groupBy(key).agg(F.sum("plays").alias(f"{key}_plays")), [key]
        )
    local_share = col("plays") / col("location_plays")
    global_share = col("artist_id_plays") / counts.agg(F.sum("plays")).scalar()
    return top_k.select(
        "location",
        "position",
        "artist_id",
        "plays",
        local_share.alias("share"),
        (local_share / global_share).alias("lift"),
    )


def paid_share_by_month(songplays: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays under two common payout models.

    `play_share` (pro rata) weights all plays equally. `listener_share` (user-centric) splits one
    unit per listener among artists in proportion to that listener's plays.
    """
    month_cols = ["year", "month"]
    counts = (
        songplays.where((col("level") == PAID) & isnotnull("start_time"))
        .where(is_non_empty("user_id") & is_non_empty("artist_id"))
        .withColumns({"year": utc_year("start_time"), "month": utc_month("start_time")})
        .groupBy(*month_cols, "user_id", "artist_id")
        .agg(count("*").alias("plays"))
    )
    user_totals = counts.groupBy(*month_cols, "user_id").agg(
        F.sum("plays").alias("user_plays")
    )
    monthly_totals = user_totals.groupBy(*month_cols).agg(
        F.sum("user_plays").alias("all_plays"), count("*").alias("all_users")
    )
    payout_units = F.sum(col("plays") / col("user_plays"))
    artist_totals = (
        lookup(counts, user_totals, [*month_cols, "user_id"])
        .groupBy(*month_cols, "artist_id")
        .agg(F.sum("plays").alias("plays"), payout_units.alias("units"))
    )
    return lookup(artist_totals, monthly_totals, month_cols).select(
        *month_cols,
        "artist_id",
        "plays",
        (col("plays") / col("all_plays")).alias("play_share"),
        (col("units") / col("all_users")).alias("listener_share"),
    )
