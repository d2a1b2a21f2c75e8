"""Listening analytics queries that read from a delivery folder."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    breakdown,
    charts,
    listeners,
    sessions,
    subscribers,
    usage,
)
from playmart.plans.star import Star, build_star, select_facts, select_plays
from playmart.sources.delivery import DeliveryReader


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most played songs with their listener counts."""
    reader = DeliveryReader(spark, data_dir)
    return charts.top_songs(
        _load_facts(reader, "song_id", "user_id"), reader.catalog, k
    )


def analyze_song_plays(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("artist_name", "title", "level"),
    top: int | None = None,
) -> DataFrame:
    """Count plays and listeners by star schema attributes (default: artist, title and level)."""
    return breakdown.count_plays_by(
        _build_star_for_attributes(DeliveryReader(spark, data_dir), attributes),
        attributes,
        top,
    )


def plays_cube(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("month", "level", "gender", "decade"),
) -> DataFrame:
    """Count plays and listeners for every combination of the attributes, with all subtotals."""
    return breakdown.build_plays_cube(
        _build_star_for_attributes(DeliveryReader(spark, data_dir), attributes),
        attributes,
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per listener location."""
    facts = _load_facts(DeliveryReader(spark, data_dir), "location", "artist_id")
    return charts.top_artists_by_location(facts)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly top 40, with each song's chart history."""
    return charts.build_weekly_chart(
        _load_facts(DeliveryReader(spark, data_dir), "start_time", "song_id")
    )


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly pro rata and user-centric shares of paid plays."""
    facts = _load_facts(
        DeliveryReader(spark, data_dir), "start_time", "level", "user_id", "artist_id"
    )
    return charts.paid_share_by_month(facts)


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalog by play count, including unplayed songs."""
    reader = DeliveryReader(spark, data_dir)
    return charts.rank_songs_by_plays(_load_facts(reader, "song_id"), reader.catalog)


def song_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each song's daily plays relative to its trailing 7-day average."""
    return charts.detect_daily_spikes(
        _load_facts(DeliveryReader(spark, data_dir), "start_time", "song_id")
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level, weekday and hour."""
    plays = select_plays(DeliveryReader(spark, data_dir).log, "ts", "level", "userId")
    return usage.usage_by_weekday_and_hour(plays)


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening activity and failed requests by client platform."""
    return usage.usage_by_platform(DeliveryReader(spark, data_dir).log)


def weekly_song_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listeners' first-time and repeat plays by week."""
    facts = _load_facts(
        DeliveryReader(spark, data_dir), "start_time", "user_id", "song_id", "artist_id"
    )
    return usage.discovery_by_week(facts)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening profile for each user."""
    plays = select_plays(
        DeliveryReader(spark, data_dir).log, "ts", "userId", "artist", "length"
    )
    return listeners.build_listener_profiles(plays)


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active listener counts for each day."""
    return listeners.count_rolling_active_listeners(DeliveryReader(spark, data_dir).log)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return listeners.cohort_retention(DeliveryReader(spark, data_dir).log)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listeners at each stage of the free-to-paid conversion funnel."""
    return listeners.upgrade_funnel(DeliveryReader(spark, data_dir).log)


def daily_subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day paid subscribers and daily sign-ups, upgrades, downgrades and closures."""
    return subscribers.compute_daily_subscriber_changes(
        DeliveryReader(spark, data_dir).log
    )


def song_before_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last song played before each upgrade, downgrade and account closure."""
    return listeners.last_song_before_plan_change(DeliveryReader(spark, data_dir).log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session's time range, event counts, and entry and exit pages."""
    return sessions.summarize_sessions(DeliveryReader(spark, data_dir).log)


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent sessions in different locations."""
    return sessions.find_concurrent_sessions(DeliveryReader(spark, data_dir).log)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each track is skipped within 30 seconds."""
    return sessions.compute_skip_rates(DeliveryReader(spark, data_dir).log)


def _load_facts(reader: DeliveryReader, *columns: str) -> DataFrame:
    return select_facts(reader.log, reader.catalog, *columns)


def _build_star_for_attributes(
    reader: DeliveryReader, attributes: Sequence[str]
) -> Star:
    facts = _load_facts(reader, *breakdown.required_fact_columns(attributes))
    return replace(build_star(reader.log, reader.catalog), songplays=facts)
