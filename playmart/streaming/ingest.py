"""Streaming ingestion of JSON files into the event table, and of events into the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from playmart import schemas
from playmart.events import is_play
from playmart.functions.epoch import utc_date
from playmart.functions.jsonlines import parse_lines
from playmart.maintenance.merges import merge_log_delivery
from playmart.operators.unions import union_with_source
from playmart.plans.star import select_fact_inputs
from playmart.plans.warehouse import Warehouse
from playmart.sources.layouts import Layout, by_columns, by_month
from playmart.sources.scratch import materialize
from playmart.streaming.job import StreamJob

EVENTS_LAYOUT = Layout(schemas.LOG, by_month("ts"), sort_by="ts", whole_days=True)
QUARANTINE_LAYOUT = Layout(
    schemas.schema_of(line=schemas.STRING, batch=schemas.LONG), by_columns("batch")
)


class LogIngest(StreamJob):
    """Ingests a stream of JSON lines, deduplicating events and quarantining malformed lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = self.table("events", EVENTS_LAYOUT)
        self.quarantine = self.table("quarantine", QUARANTINE_LAYOUT)

    def narrow(self, stream: DataFrame) -> DataFrame:
        malformed_line = when(isnull("record"), col("line")).alias("line")
        return parse_lines(stream, schemas.LOG).select("record.*", malformed_line)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch)
        self.events.append_missing(
            parsed_df.where(isnull("line")).drop("line").distinct()
        )
        # Malformed lines are not deduplicated, so a replayed batch overwrites its own partition.
        malformed_df = parsed_df.where(isnotnull("line")).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        self.quarantine.replace_partitions(malformed_df)

    def result(self) -> DataFrame:
        """Return event and play counts per UTC day, plus one row counting the quarantined lines."""
        record_count = count("*").alias("records")
        events_by_day = self.events.read_or_empty().groupBy(utc_date("ts").alias("day"))
        counts_by_outcome = {
            "stored": events_by_day.agg(
                record_count, count_if(is_play()).alias("plays")
            ),
            "quarantined": self.quarantine.read_or_empty().agg(
                record_count, lit(0).alias("plays")
            ),
        }
        return union_with_source(counts_by_outcome, "outcome")


class LiveSongplays(StreamJob):
    """Appends new facts from a stream of log events to `<root>/songplays`.

    If `root` points to a published star schema, facts are appended to its existing fact table.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self.catalog = catalog
        self.songplays = Warehouse(spark, root).table("songplays")

    def narrow(self, stream: DataFrame) -> DataFrame:
        return select_fact_inputs(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_log_delivery(self.songplays, batch, self.catalog)

    def result(self) -> DataFrame:
        """Return the stored fact table."""
        return self.songplays.read_or_empty()
