"""Streaming play counts per hour and per 24-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from playmart.events import count_listeners, is_play, sum_seconds
from playmart.functions.epoch import DAY_MS, HOUR_MS
from playmart.operators.distinct import FINGERPRINT_COLUMNS, fingerprint_rows
from playmart.operators.partitioning import repartition_by_size
from playmart.operators.ranking import top_k_per_group
from playmart.operators.unions import union_all
from playmart.plans.star import prefilter_catalog, fingerprint_facts, select_fact_inputs
from playmart.schemas import DOUBLE, LOG, LONG, STRING, schema_of
from playmart.sources.layouts import Layout, by_day, by_month, may_overlap_periods
from playmart.sources.scratch import materialize
from playmart.streaming.job import StreamJob, rows_of_periods, get_affected_periods

# For each play or fact, store only the aggregation inputs and a fingerprint for deduplication.
PLAYS_LAYOUT = Layout(
    schema_of(
        ts=LONG, level=STRING, userId=STRING, length=DOUBLE, **FINGERPRINT_COLUMNS
    ),
    by_day("ts"),
    sort_by="ts",
)
FACTS_LAYOUT = Layout(
    schema_of(start_time=LONG, song_id=STRING, **FINGERPRINT_COLUMNS),
    by_day("start_time"),
    sort_by="start_time",
)
HOURLY_COUNTS_LAYOUT = Layout(
    schema_of(
        hour_start=LONG, level=STRING, plays=LONG, listeners=LONG, seconds=DOUBLE
    ),
    by_month("hour_start"),
)
SLOT_COUNTS_LAYOUT = Layout(
    schema_of(slot_start=LONG, song_id=STRING, plays=LONG), by_day("slot_start")
)
WINDOW_COUNTS_LAYOUT = Layout(
    schema_of(window_start=LONG, song_id=STRING, plays=LONG), by_day("window_start")
)

SLIDE_MS = 6 * HOUR_MS
SLOTS_PER_WINDOW = 4
SLOTS_PER_DAY = DAY_MS // SLIDE_MS


class HourlyPlays(StreamJob):
    """Aggregates log events into exact plays, listeners and listening time per UTC hour and level."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.plays = self.table("seen_plays", PLAYS_LAYOUT)
        self.hours = self.revised_table("hours", HOURLY_COUNTS_LAYOUT, "hour_start")

    def narrow(self, stream: DataFrame) -> DataFrame:
        plays_df = stream.where(is_play() & isnotnull("ts")).select(*LOG.names)
        return fingerprint_rows(plays_df, PLAYS_LAYOUT.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        plays_df = materialize(batch.distinct())
        self.plays.append_missing(plays_df)
        self.hours.revise(
            rows_of_periods(
                self.plays,
                get_affected_periods(plays_df, [], "ts", HOUR_MS),
                "ts",
                HOUR_MS,
            )
            .groupBy((col("period") * HOUR_MS).alias("hour_start"), "level")
            .agg(
                count("*").alias("plays"),
                count_listeners("userId").alias("listeners"),
                sum_seconds().alias("seconds"),
            )
        )

    def result(self) -> DataFrame:
        """Return the stored hourly aggregates."""
        return self.hours.read()


class TrendingSongs(StreamJob):
    """Counts plays per song from log events, in 24-hour windows that slide every six hours.

    Each batch counts plays for the affected songs and six-hour slots, then sums their windows.
    Stored facts and slots are read only for days that already had facts; for new days, the batch
    holds all the data.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, k: int = 5):
        super().__init__(spark, root)
        self.catalog = catalog.where(isnotnull("song_id"))
        self.k = k
        self.facts = self.table("seen_facts", FACTS_LAYOUT)
        self.slots = self.revised_table(
            "slots", SLOT_COUNTS_LAYOUT, "slot_start", "song_id"
        )
        self.windows = self.revised_table(
            "windows", WINDOW_COUNTS_LAYOUT, "window_start", "song_id"
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return select_fact_inputs(stream.where(isnotnull("ts")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        catalog_df = prefilter_catalog(batch, self.catalog, reused=True)
        facts_df = materialize(
            fingerprint_facts(batch, catalog_df, "start_time", "song_id")
        )
        # List partitions before appending. A replayed batch finds its own days and recounts them.
        existing_days = sorted(day for (day,) in self.facts.stored_partitions())
        self.facts.append_missing(facts_df)
        period = col("period")
        max_offset = SLOTS_PER_WINDOW - 1
        period_start = period * SLIDE_MS
        on_existing_day = may_overlap_periods(
            period, period, existing_days, SLOTS_PER_DAY
        )
        near_existing_day = may_overlap_periods(
            period - max_offset, period + max_offset, existing_days, SLOTS_PER_DAY
        )

        batch_counts_df = get_affected_periods(
            facts_df, ["song_id"], "start_time", SLIDE_MS, count_as="plays"
        )
        affected_slots_df = batch_counts_df.drop("plays")
        recomputed_counts_df = (
            rows_of_periods(
                self.facts,
                affected_slots_df.where(on_existing_day),
                "start_time",
                SLIDE_MS,
            )
            .groupBy("song_id", "period")
            .agg(count("*").alias("plays"))
        )
        slot_counts_df = union_all(
            [recomputed_counts_df, batch_counts_df.where(~on_existing_day)]
        )
        self.slots.revise(slot_counts_df.withColumn("slot_start", period_start))

        lookup_slots_df = affected_slots_df.where(near_existing_day)
        stored_counts_df = rows_of_periods(
            self.slots, lookup_slots_df, "slot_start", SLIDE_MS, max_offset
        )
        stored_counts_df = stored_counts_df.where(on_existing_day).drop("slot_start")
        new_counts_df = batch_counts_df.withColumn(
            "plays", when(~on_existing_day, col("plays"))
        )
        flagged_counts_df = union_all(
            [stored_counts_df, new_counts_df.withColumn("changed", lit(True))]
        )
        # Each song has one count per slot, so popular songs cause no skew when partitioning by
        # song, and the window aggregation needs no further shuffle.
        self.windows.revise(
            repartition_by_size(flagged_counts_df, "song_id", growth=SLOTS_PER_WINDOW)
            .withColumn("period", explode(sequence(period - max_offset, period)))
            .groupBy(period_start.alias("window_start"), "song_id")
            .agg(F.sum("plays").alias("plays"), bool_or("changed").alias("changed"))
            .where("changed")
        )

    def result(self) -> DataFrame:
        """Return the `k` most played songs in each window."""
        order_by = [desc("plays"), "song_id"]
        top_songs_df = top_k_per_group(
            self.windows.read(), ["window_start"], order_by, self.k
        )
        return top_songs_df.select("window_start", "position", "song_id", "plays")
