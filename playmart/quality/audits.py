"""Star schema integrity audits and reconciliation of the log with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from playmart.events import SESSION_KEY, in_session, is_play, user_events
from playmart.functions.epoch import utc_date
from playmart.functions.values import null_if_empty
from playmart.operators.distinct import distinct_then_select
from playmart.operators.joins import salted_lookup
from playmart.operators.ordered import missing_runs
from playmart.operators.unions import union_with_source, union_all
from playmart.plans.star import (
    TRACK_JOIN_KEYS,
    Star,
    select_catalog_tracks,
    fingerprint_plays,
    select_facts,
)

# Dimension name -> (dimension key, foreign key in the fact table).
DIMENSION_KEYS = {
    "songs": ("song_id", "song_id"),
    "artists": ("artist_id", "artist_id"),
    "users": ("userid", "user_id"),
    "time": ("start_time", "start_time"),
}


def audit_dimension_keys(star: Star) -> DataFrame:
    """Return one row per dimension with counts of blank, duplicate and unused keys.

    `orphan_facts` counts facts whose foreign key is missing from the dimension. `paired_rows` is
    the row count of a fact-to-dimension join, derived from per-key counts without running the join.
    """
    tables = star.tables()
    dimension_keys = union_with_source(
        {
            name: tables[name].select(col(key).cast("string").alias("key"))
            for name, (key, _) in DIMENSION_KEYS.items()
        },
        "dimension",
    )
    fact_keys = star.songplays.select(
        *(
            col(key).cast("string").alias(name)
            for name, (_, key) in DIMENSION_KEYS.items()
        )
    ).unpivot([], list(DIMENSION_KEYS), "dimension", "key")
    # Zero-count placeholder rows ensure that empty dimensions still appear in the report.
    placeholders = star.songplays.sparkSession.range(1).select(
        explode(lit(list(DIMENSION_KEYS))).alias("dimension")
    )
    counts_by_key = (
        union_all(
            [
                dimension_keys.withColumn("in_dimension", lit(True)),
                fact_keys.withColumn("in_facts", lit(True)),
                placeholders,
            ]
        )
        .groupBy("dimension", null_if_empty("key").alias("key"))
        .agg(count("in_dimension").alias("rows"), count("in_facts").alias("facts"))
    )
    has_key = col("key").isNotNull()
    dim_count = col("rows")
    fact_count = col("facts")
    return counts_by_key.groupBy("dimension").agg(
        F.sum(dim_count).alias("row_count"),
        F.sum(when(~has_key, dim_count).otherwise(0)).alias("blank_rows"),
        count_if(has_key & (dim_count > 0)).alias("key_count"),
        count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
        count_if(has_key & (fact_count == 0)).alias("unused_keys"),
        F.sum(when(has_key & (dim_count == 0), fact_count).otherwise(0)).alias(
            "orphan_facts"
        ),
        F.sum(when(has_key, dim_count * fact_count).otherwise(0)).alias("paired_rows"),
    )


def reconcile_by_day(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows per UTC day at each pipeline step from the raw log to the fact table."""
    catalog_tracks = select_catalog_tracks(catalog).withColumn("listed", lit(True))
    plays = salted_lookup(
        fingerprint_plays(log, *TRACK_JOIN_KEYS),
        catalog_tracks,
        TRACK_JOIN_KEYS,
        "left",
    )
    plays = distinct_then_select(plays, "ts", "listed")
    day = utc_date("ts").alias("day")
    step_counts = union_all(
        [
            log.groupBy(day).agg(
                count("*").alias("log_rows"), count_if(is_play()).alias("play_rows")
            ),
            plays.groupBy(day).agg(
                count("*").alias("plays"), count("listed").alias("matched_plays")
            ),
            select_facts(log, catalog, "start_time")
            .groupBy(utc_date("start_time").alias("day"))
            .agg(count("*").alias("facts")),
        ]
    )
    return step_counts.groupBy("day").agg(
        *(coalesce(F.sum(step), lit(0)).alias(step) for step in step_counts.columns[1:])
    )


def find_missing_events(log: DataFrame) -> DataFrame:
    """Detect missing events from gaps in each session's `itemInSession` sequence."""
    session_items = (
        user_events(log)
        .where(in_session() & (col("itemInSession") >= 0))
        .select(*SESSION_KEY, "itemInSession")
        .distinct()
    )
    gaps = missing_runs(session_items, SESSION_KEY, "itemInSession")
    return gaps.withColumn(
        "missing_items", col("last_missing") - col("first_missing") + 1
    )
