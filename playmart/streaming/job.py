"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.epoch import DAY_MS, floor_div
from playmart.operators.joins import lookup, prefilter
from playmart.sources.files import join_path
from playmart.sources.layouts import (
    Layout,
    may_overlap_periods,
    collect_distinct_periods,
)
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.tables import ParquetTable

_RANGE_JOIN_BIN_FACTOR = 16


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables under `root`.

    A job restarted on the same root resumes from its checkpoint. Different jobs use different
    table names, so they can share a root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the required rows and columns. Pushdown to the source is only possible here."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of `narrow` output into the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `5 minutes`), or `availableNow` if unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.narrow(stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        checkpoint_path = join_path(self.root, "_progress", type(self).__name__)
        return writer.option("checkpointLocation", checkpoint_path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, layout: Layout) -> ParquetTable:
        """Return the named Parquet table under the job's root."""
        return ParquetTable(self.spark, join_path(self.root, name), layout)

    def revised_table(
        self, name: str, layout: Layout, *key_cols: str
    ) -> MergeOnReadTable:
        """Return the named merge-on-read table, whose rows are upserted by `key_cols`."""
        return MergeOnReadTable(self.table(name, layout), key_cols)


def get_affected_periods(
    df: DataFrame,
    key_cols: list[str],
    time_col: str,
    period_ms: int,
    count_as: str | None = None,
) -> DataFrame:
    """Materialize the distinct combinations of `key_cols` and the `period` index of `time_col`.

    If `count_as` is set, add a column of that name with each combination's row count.
    """
    periods_df = df.select(*key_cols, floor_div(time_col, period_ms).alias("period"))
    if count_as:
        return materialize(
            periods_df.groupBy(*periods_df.columns).agg(count("*").alias(count_as))
        )
    return materialize(periods_df.distinct())


def with_adjacent_periods(
    periods_df: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Expand `get_affected_periods` output with `before` earlier and `after` later periods."""
    period_range = sequence(col("period") - before, col("period") + after)
    return periods_df.withColumn("period", explode(period_range)).distinct()


def rows_of_periods(
    table: ParquetTable | MergeOnReadTable,
    periods_df: DataFrame,
    time_col: str,
    period_ms: int,
    reach: int = 0,
) -> DataFrame:
    """Read the rows of a day-partitioned table that match the keys and periods in `periods_df`.

    The result includes a `period` column. `reach` extends each match by that many periods in both
    directions. Other days are pruned without being listed, other periods are skipped using Parquet
    statistics, and other keys are filtered out before any shuffle.
    """
    period_range = sequence(col("period") - reach, col("period") + reach)
    expanded_df = (
        periods_df.withColumn("period", explode(period_range)) if reach else periods_df
    )
    periods = collect_distinct_periods(expanded_df, col("period"))
    days = sorted({(period * period_ms // DAY_MS,) for period in periods})
    df = table.read(days).where(
        may_overlap_periods(col(time_col), col(time_col), periods, period_ms)
    )
    df = prefilter(df.withColumn("period", floor_div(time_col, period_ms)), expanded_df)
    if reach:
        return _filter_by_period_range(df, periods_df, reach)
    return lookup(df, periods_df, periods_df.columns, "left_semi")


def _filter_by_period_range(
    df: DataFrame, periods_df: DataFrame, reach: int
) -> DataFrame:
    """Filter with a binned range semi-join, shuffling each `periods_df` row at most twice."""
    bin_size = _RANGE_JOIN_BIN_FACTOR * reach
    endpoint_bins = array(
        *(floor_div(col("period") + offset, bin_size) for offset in (-reach, reach))
    )
    binned_df = periods_df.withColumn("stretch", explode(array_distinct(endpoint_bins)))
    join_conditions = [
        *(
            col(f"rows.{key}") == col(f"wanted.{key}")
            for key in periods_df.drop("period").columns
        ),
        floor_div("rows.period", bin_size) == col("wanted.stretch"),
        F.abs(col("rows.period") - col("wanted.period")) <= reach,
    ]
    return df.alias("rows").join(
        binned_df.alias("wanted"), join_conditions, "left_semi"
    )
