"""Approximate distinct listener counts from mergeable sketches, unaffected by duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)
from pyspark.sql.types import BinaryType

from playmart.events import is_play, timestamped_user_events
from playmart.functions.epoch import (
    DAY_MS,
    truncate_to_period,
    utc_date,
    utc_month,
    utc_year,
)
from playmart.functions.values import is_non_empty
from playmart.operators.ranking import top_k_rows
from playmart.schemas import LONG, schema_of
from playmart.sources.layouts import Layout, by_month
from playmart.sources.scratch import materialize
from playmart.sources.tables import ParquetTable

DAILY_AUDIENCES_LAYOUT = Layout(
    schema_of(day_start=LONG, audience=BinaryType()), by_month("day_start")
)

# Log2 of the sketch size. The standard error is 1.6% at 12 and 0.8% at 14.
_SMALL_SKETCH_LG_K = 12
_LARGE_SKETCH_LG_K = 14


def estimate_monthly_artist_listeners(facts: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and UTC month using HyperLogLog."""
    month_columns = [
        utc_year("start_time").alias("year"),
        utc_month("start_time").alias("month"),
    ]
    listener_sketch = hll_sketch_agg("user_id", _SMALL_SKETCH_LG_K)
    return (
        facts.where(
            isnotnull("start_time")
            & is_non_empty("user_id")
            & is_non_empty("artist_id")
        )
        .groupBy(*month_columns, "artist_id")
        .agg(hll_sketch_estimate(listener_sketch).alias("listeners"))
    )


def merge_daily_sketches(sketch_table: ParquetTable, log: DataFrame) -> None:
    """Merge listener sketches of `log` into a `DAILY_AUDIENCES_LAYOUT` table (~16 KB per day)."""
    new_sketches = materialize(
        timestamped_user_events(log)
        .where(is_play())
        .groupBy(truncate_to_period("ts", DAY_MS).alias("day_start"))
        .agg(hll_sketch_agg("user_id", _LARGE_SKETCH_LG_K).alias("audience"))
    )

    def union_sketches(existing_sketches: DataFrame) -> DataFrame:
        grouped_by_day = existing_sketches.unionByName(new_sketches).groupBy(
            "day_start"
        )
        return grouped_by_day.agg(hll_union_agg("audience").alias("audience"))

    sketch_table.merge(new_sketches, union_sketches)


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct listener estimates per day, week, month and overall."""
    day = utc_date("day_start")
    grains = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
        "all": lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(grains)
        .unpivot("audience", list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"))
    )


def estimate_audience_overlap(songplays: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate shared and combined listeners for each pair of the `top_n` most played artists.

    Theta sketches support both intersection and union. The self-join runs on at most `top_n`
    sketches rather than on listener-level rows.
    """
    facts = songplays.where(is_non_empty("user_id") & is_non_empty("artist_id"))
    top_artists = top_k_rows(
        facts.groupBy("artist_id").count(), [desc("count"), "artist_id"], top_n
    )
    sketches = materialize(
        facts.join(broadcast(top_artists), "artist_id")
        .groupBy("position", "artist_id")
        .agg(theta_sketch_agg("user_id", _LARGE_SKETCH_LG_K).alias("audience"))
    )
    other_sketches = sketches.toDF("rival_position", "rival_id", "rival_audience")
    intersection_sketch = theta_intersection("audience", "rival_audience")
    union_sketch = theta_union("audience", "rival_audience", _LARGE_SKETCH_LG_K)
    return (
        sketches.where(col("position") > 1)
        .withColumn("rival_position", explode(sequence(lit(1), col("position") - 1)))
        .join(other_sketches, "rival_position")
        .select(
            least("artist_id", "rival_id").alias("artist_id"),
            greatest("artist_id", "rival_id").alias("other_artist_id"),
            theta_sketch_estimate(intersection_sketch).alias("shared_listeners"),
            theta_sketch_estimate(union_sketch).alias("either_listeners"),
        )
    )
