"""Session analytics: summaries, skip rates and concurrent sessions per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    try_subtract,
    when,
)

from playmart.events import SESSION_KEY, is_play, session_events
from playmart.functions.epoch import HOUR_MS
from playmart.functions.values import all_not_null, is_non_empty
from playmart.operators.distinct import distinct_then_select
from playmart.operators.ordered import Running, scan


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return each session's time range, distinct event and play counts, and entry/exit pages."""
    sort_key = struct("ts", "itemInSession", "page")
    return (
        distinct_then_select(
            session_events(log), *SESSION_KEY, "ts", "itemInSession", "page"
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_time"),
            F.max("ts").alias("end_time"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def compute_skip_rates(log: DataFrame, skip_threshold_ms: int = 30_000) -> DataFrame:
    """Compute the fraction of each track's plays followed by another within `skip_threshold_ms`.

    A session's last play has no next play, so it counts in `starts` but not in the skip rate.
    """
    plays = (
        session_events(log)
        .where(is_play())
        .select(*SESSION_KEY, "ts", "artist", "song")
    )
    next_ts = Running("min", col("ts"), "after")
    return (
        scan(plays.distinct(), SESSION_KEY, "ts", HOUR_MS, next_ts=next_ts)
        .where(all_not_null("artist", "song"))
        .groupBy("artist", "song")
        .agg(
            count("*").alias("starts"),
            count("next_ts").alias("judged"),
            count_if(try_subtract("next_ts", "ts") < skip_threshold_ms).alias("skips"),
        )
        .withColumn("skip_rate", try_divide("skips", "judged"))
    )


def find_concurrent_sessions(log: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions in different locations.

    Overlapping pairs are counted without a self-join. A session's overlap count is the difference
    of two running counts: sessions that start at or before its end, minus those that end before
    its start. Subtracting the same-location count from the account-wide count gives the number of
    cross-location overlaps.
    """
    sessions = (
        session_events(log)
        .where(is_non_empty("location"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.min("location").alias("place"),
        )
    )
    account_scope = lit("")
    boundaries = sessions.unpivot(
        [*SESSION_KEY, "place"], ["start", "end"], "side", "ts"
    ).withColumn("scope", explode(array(account_scope, "place")))
    is_start = col("side") == "start"
    running_counts = scan(
        boundaries,
        ["user_id", "scope"],
        "ts",
        HOUR_MS,
        started=Running("sum", is_start.cast("int"), "through"),
        ended=Running("sum", (~is_start).cast("int"), "before"),
    )
    overlap_delta = when(is_start, -col("ended")).otherwise(col("started"))
    cross_location_delta = when(col("scope") == account_scope, overlap_delta).otherwise(
        -overlap_delta
    )
    return (
        running_counts.groupBy(*SESSION_KEY, "place")
        .agg(F.sum(cross_location_delta).alias("clashes"))
        .where(col("clashes") > 0)
        .groupBy("user_id")
        .agg(
            expr("sum(clashes) div 2").alias("clashes"),
            count("*").alias("sessions"),
            count_distinct("place").alias("places"),
        )
    )
