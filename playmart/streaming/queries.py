"""Queries that run a streaming job over a full delivery folder, writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.archive import restore_feeds
from playmart.sources.delivery import DeliveryReader
from playmart.sources.scratch import create_scratch_folder, scratch_scope
from playmart.streaming.counts import HourlyPlays, TrendingSongs
from playmart.streaming.ingest import LiveSongplays, LogIngest
from playmart.streaming.listeners import ListeningSessions, PlayFeedback, UserStates


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table from the event stream."""
    reader = DeliveryReader(spark, data_dir)
    return LiveSongplays(spark, _create_stream_root(spark), reader.catalog).catch_up(
        reader.log_stream
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and listening time by hour and level."""
    return HourlyPlays(spark, _create_stream_root(spark)).catch_up(
        DeliveryReader(spark, data_dir).log_stream
    )


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs in each sliding 24-hour window."""
    reader = DeliveryReader(spark, data_dir)
    return TrendingSongs(spark, _create_stream_root(spark), reader.catalog).catch_up(
        reader.log_stream
    )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays using a 30-minute inactivity gap."""
    return ListeningSessions(spark, _create_stream_root(spark)).catch_up(
        DeliveryReader(spark, data_dir).log_stream
    )


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current level and last song."""
    return UserStates(spark, _create_stream_root(spark)).catch_up(
        DeliveryReader(spark, data_dir).log_stream
    )


def stream_play_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes and dislikes to the plays they refer to."""
    return PlayFeedback(spark, _create_stream_root(spark)).catch_up(
        DeliveryReader(spark, data_dir).log_stream
    )


def _create_stream_root(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path
