"""Listener analytics: profiles, activity, retention and paid conversion.

Windows run over one row per listener per day or week, so window partitions do not grow with a
listener's play count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playmart import events
from playmart.events import is_play, timestamped_user_events, user_events
from playmart.functions.epoch import day_to_date, epoch_day, week_start
from playmart.operators.joins import lookup
from playmart.operators.ordered import as_of

PLAN_CHANGE_PAGES = [
    events.CONFIRM_UPGRADE,
    events.CONFIRM_DOWNGRADE,
    events.CLOSE_ACCOUNT,
]
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def build_listener_profiles(plays: DataFrame) -> DataFrame:
    """Summarize each listener's play totals, artist count, top artist and longest daily streak."""
    plays = user_events(plays)
    play_stats = (
        plays.groupBy("user_id", "artist")
        .agg(count("*").alias("plays"), events.sum_seconds().alias("seconds"))
        .withColumn(
            "standing", when(isnotnull("artist"), struct(-col("plays"), "artist"))
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            count("artist").alias("artists"),
            F.min("standing")["artist"].alias("top_artist"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive_day = col("day").eqNullSafe(lag("day").over(user_window) + 1)
    activity_stats = (
        plays.groupBy("user_id", epoch_day("ts").alias("day"))
        .agg(F.min("ts").alias("first_play"), F.max("ts").alias("last_play"))
        .withColumn("streak_start", when(~is_consecutive_day, col("day")))
        .withColumn("streak", col("day") - F.max("streak_start").over(user_window) + 1)
        .groupBy("user_id")
        .agg(
            count("day").cast("int").alias("active_days"),
            coalesce(F.max("streak"), lit(0)).cast("int").alias("longest_streak"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
        )
    )
    return play_stats.join(activity_stats, "user_id")


def count_rolling_active_listeners(log: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active listener counts for each day with listeners.

    Each active day is forward-filled until the listener's next one, up to the longest window. A
    listener thus appears at most once per day, with `age` as the days since their last activity,
    so counts can be summed without merging sets of distinct users.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    recency_counts = (
        _active_periods(log, epoch_day("ts").alias("day"))
        .withColumn("lasts", least(next_active_day - col("day"), lit(max_window_days)))
        .groupBy("day", "lasts")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
    )
    return (
        recency_counts.groupBy(day_to_date(col("day") + col("age")).alias("day"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("count"))).alias(f"listeners_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            )
        )
        .where(isnotnull("listeners_1d"))
        .withColumn(
            "stickiness", col("listeners_1d") / col(f"listeners_{max_window_days}d")
        )
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of first play."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return (
        _active_periods(log, week_start("ts").alias("week"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active"))
        .withColumn("cohort_size", first("active").over(cohort_window))
        .select("cohort_week", "weeks_later", "cohort_size", "active")
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Count users at each stage of the upgrade funnel, by week of first free play.

    The stages are free play, offer view, upgrade confirmation and paid play. Each must occur
    strictly after the previous one.
    """
    user_log = timestamped_user_events(log)
    level = col("level")
    ts = col("ts")
    free_listeners = (
        user_log.where(is_play())
        .groupBy("user_id")
        .agg(
            F.min(when(level == events.FREE, ts)).alias("reached_at"),
            F.max(when(level == events.PAID, ts)).alias("last_paid_play"),
        )
        .where(isnotnull("reached_at"))
    )

    def get_first_visit_after(previous_stage: DataFrame, page: str) -> DataFrame:
        visits = user_log.where(col("page") == page).select("user_id", "ts")
        later_visits = lookup(visits, previous_stage, ["user_id"]).where(
            ts > col("reached_at")
        )
        return later_visits.groupBy("user_id").agg(F.min(ts).alias("reached_at"))

    viewed = get_first_visit_after(free_listeners, events.UPGRADE)
    confirmed = get_first_visit_after(viewed, events.CONFIRM_UPGRADE)
    return (
        free_listeners.join(viewed.toDF("user_id", "viewed_at"), "user_id", "left")
        .join(confirmed.toDF("user_id", "confirmed_at"), "user_id", "left")
        .groupBy(week_start("reached_at").alias("week_start"))
        .agg(
            count("*").alias("free_listeners"),
            count("viewed_at").alias("viewed"),
            count("confirmed_at").alias("confirmed"),
            count_if(col("last_paid_play") > col("confirmed_at")).alias("played_paid"),
        )
    )


def last_song_before_plan_change(log: DataFrame) -> DataFrame:
    """As-of join each upgrade, downgrade and account closure to the user's last played song."""
    user_log = timestamped_user_events(log)
    is_plan_change = col("page").isin(PLAN_CHANGE_PAGES)
    plan_changes = (
        user_log.where(is_plan_change).select("user_id", "ts", "page").distinct()
    )
    last_change = plan_changes.groupBy("user_id").agg(F.max("ts").alias("last_change"))
    plays = (
        lookup(user_log.where(events.is_play_with_track()), last_change, ["user_id"])
        .where(col("ts") <= col("last_change"))
        .select("user_id", "ts", "artist", "song")
        .distinct()
    )
    return as_of(plan_changes, plays, ["user_id"], "ts").select(
        "user_id",
        col("ts").alias("change_time"),
        "page",
        col("latest.ts").alias("play_time"),
        "latest.artist",
        "latest.song",
    )


def _active_periods(log: DataFrame, period: Column) -> DataFrame:
    return (
        timestamped_user_events(log)
        .where(is_play())
        .select("user_id", period)
        .distinct()
    )
