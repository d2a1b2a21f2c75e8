"""Activity log constants, filters and aggregates for pages, plays, listeners and sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from playmart.functions.values import is_finite, is_non_empty, null_if_empty

# Values of the log's `page` column.
PLAY = "NextSong"
LIKE = "Like"
DISLIKE = "Dislike"
ADVERT = "Advert"
ERROR = "Error"
UPGRADE = "Upgrade"
CONFIRM_UPGRADE = "Confirm Upgrade"
DOWNGRADE = "Downgrade"
CONFIRM_DOWNGRADE = "Confirm Downgrade"
CLOSE_ACCOUNT = "Close Account"

# Values of the log's `level` column.
FREE = "free"
PAID = "paid"

# Session IDs are not unique across users, so sessions need a composite key.
SESSION_KEY = ["user_id", "session_id"]


def is_play() -> Column:
    """Return a predicate for song plays. The page match is case- and whitespace-sensitive."""
    return col("page") == PLAY


def is_play_with_track() -> Column:
    """Return a predicate for plays with a non-null artist and song."""
    return is_play() & col("artist").isNotNull() & col("song").isNotNull()


def count_listeners(user_col: str = "user_id") -> Column:
    """Return an aggregate for the exact distinct count of signed-in users."""
    return count_distinct(null_if_empty(user_col))


def sum_seconds() -> Column:
    """Return an aggregate for total play duration, summing only finite, positive lengths."""
    is_valid_length = is_finite("length") & (col("length") > 0)
    return F.sum(when(is_valid_length, col("length")).otherwise(0.0))


def user_events(log: DataFrame) -> DataFrame:
    """Filter the log to signed-in users and rename the ID columns to `user_id` and `session_id`."""
    return log.where(is_non_empty("userId")).withColumnsRenamed(
        {"userId": "user_id", "sessionId": "session_id"}
    )


def timestamped_user_events(log: DataFrame) -> DataFrame:
    """Return the `user_events` with a non-null timestamp."""
    return user_events(log).where(col("ts").isNotNull())


def in_session() -> Column:
    """Return a predicate for rows with a non-empty `user_id` and a non-null `session_id`."""
    return is_non_empty("user_id") & col("session_id").isNotNull()


def session_events(log: DataFrame) -> DataFrame:
    """Return the `timestamped_user_events` with a non-null session ID."""
    return timestamped_user_events(log).where(col("session_id").isNotNull())
