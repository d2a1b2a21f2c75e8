"""Approximate quantiles and heavy hitters from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    from_json,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_json,
    try_subtract,
)

from playmart.events import SESSION_KEY, is_play_with_track, session_events
from playmart.functions.epoch import week_start

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Number of partition sketches per intermediate merge, so that no single task merges them all.
_MERGE_FAN_IN = 256


def estimate_session_duration_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, grouped by the UTC week of the session start."""
    sessions = (
        session_events(log)
        .groupBy(*SESSION_KEY)
        .agg(
            week_start(F.min("ts")).alias("week_start"),
            try_subtract(F.max("ts"), F.min("ts")).alias("duration"),
        )
    )
    quantiles = percentile_approx(
        "duration", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sessions.groupBy("week_start")
        .agg(
            count("*").alias("sessions"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("durations"),
        )
        .select("*", explode("durations").alias("pct", "duration_ms"))
        .select("week_start", "pct", "sessions", "duration_ms")
    )


def find_heavy_hitter_tracks(log: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return tracks with at least `1 / inverse_support` of raw play rows, with estimated counts.

    There are no false negatives, and no track below half the threshold is returned. The error of a
    frequent-items sketch with m items is under 3.5 / m of all rows, here at most a fifth of the
    threshold.
    """
    max_items_tracked = lit(20 * inverse_support)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("track"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    summary = (
        log.where(is_play_with_track())
        .withColumn("track", to_json(array("artist", "song")))
        .withColumn("merger", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that an empty log yields no rows instead of merging zero sketches.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
    )
    top_tracks = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    track = from_json("item", "array<string>")
    return (
        summary.select("rows", inline(top_tracks))
        .where(col("count") >= 0.75 * col("rows") / inverse_support)
        .select(
            track[0].alias("artist"),
            track[1].alias("song"),
            col("count").alias("plays"),
        )
    )
