"""Table layouts: partitioning, sort order and file sizing."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    map_from_entries,
    pmod,
    struct,
    substring_index,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from playmart import schemas
from playmart.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    epoch_day,
    floor_div,
    utc_month,
    utc_year,
)
from playmart.functions.values import null_if_empty
from playmart.sources.file_sizing import repartition_by_output_file

# The partition column values that identify one partition of a low-cardinality layout.
Partition = tuple[int | None, ...]

# Numeric period or bucket columns, whose cardinality does not grow with the row count.
_LOW_CARDINALITY_PARTITION_COLUMNS = ("year", "month", "epoch_day", "bucket", "batch")
# The partition value that Spark writes for null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum number of time ranges in a predicate over non-contiguous periods.
_MAX_RANGES = 32


@dataclass(frozen=True)
class PartitionField:
    """A partition column called `name`, populated from the `source` column.

    If `derive` is set, the value is a transform of `source` and is not part of the table schema.
    """

    name: str
    source: str
    derive: Callable[[Column], Column] | None = None
    data_type: DataType = schemas.LONG

    def value_of(self, source: Column) -> Column:
        """Return the partition value for a value of the source column."""
        return self.derive(source).cast(self.data_type) if self.derive else source


def by_columns(*names: str) -> tuple[PartitionField, ...]:
    """Partition by the values of the named columns."""
    return tuple(PartitionField(name, name) for name in names)


def by_day(time_col: str) -> tuple[PartitionField, ...]:
    """Partition by the UTC day of an epoch-millisecond column."""
    return (PartitionField("epoch_day", time_col, epoch_day),)


def by_month(time_col: str) -> tuple[PartitionField, ...]:
    """Partition by the UTC year and month of an epoch-millisecond column."""
    return (
        PartitionField("year", time_col, utc_year),
        PartitionField("month", time_col, utc_month),
    )


def by_date_text(timestamp_col: str) -> tuple[PartitionField, ...]:
    """A folder for each date of a column of text such as `2021-01-01 00:00:00`."""
    return (
        PartitionField(
            "date",
            timestamp_col,
            lambda value: substring_index(value, " ", 1),
            schemas.STRING,
        ),
    )


def by_bucket(key: str, num_buckets: int) -> tuple[PartitionField, ...]:
    """Partition into hash buckets of `key`. `num_buckets` must not change once a table exists."""
    return (
        PartitionField(
            "bucket", key, lambda value: pmod(xxhash64(value), lit(num_buckets))
        ),
    )


def collect_distinct_periods(df: DataFrame, period: Column) -> list[int]:
    """Collect the distinct non-null period numbers (hours, days, etc.) in ascending order."""
    return sorted(
        number for (number,) in df.select(period).dropna().distinct().collect()
    )


def may_overlap_periods(
    start: Column, end: Column, periods: list[int], period_ms: int
) -> Column:
    """Build a predicate matching at least every interval that overlaps the sorted `periods`.

    It compares plain columns with literals, so it can be pushed down to skip files and row groups.
    """
    if not periods:
        return lit(False)
    gaps = (
        (before, after)
        for before, after in zip(periods, periods[1:])
        if after - before > 1
    )
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        periods[0],
        *(bound for gap in largest_gaps for bound in gap),
        periods[-1],
    ]
    lower_bounds = (max(first * period_ms, -(2**63)) for first in bounds[::2])
    upper_bounds = (min((last + 1) * period_ms - 1, 2**63 - 1) for last in bounds[1::2])
    return reduce(
        or_,
        (
            (end >= low) & (start <= high)
            for low, high in zip(lower_bounds, upper_bounds)
        ),
    )


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns and per-file sort column.

    With `whole_days`, `sort_by` is a time column and rows are clustered by day, so the files of a
    month cover different days. With `rows_per_file`, rows are counted before the write, and each
    partition gets one file per full `rows_per_file` rows, or more files if the rows are too wide
    for one task to sort that many. Otherwise file sizing is left to Spark.
    """

    schema: StructType
    folders: tuple[PartitionField, ...] = ()
    sort_by: str | None = None
    whole_days: bool = False
    rows_per_file: int | None = None

    @property
    def has_few_partitions(self) -> bool:
        """Whether partitions are few enough to list and process individually at any table size."""
        return all(
            name in _LOW_CARDINALITY_PARTITION_COLUMNS for name in self.folder_names
        )

    @property
    def measures_rows(self) -> bool:
        """Whether `arrange` materializes rows in scratch storage to size the files by bytes."""
        return bool(self.rows_per_file) and self.has_few_partitions

    @property
    def folder_names(self) -> list[str]:
        """The partition column names, outermost first."""
        return [field.name for field in self.folders]

    @property
    def stored_schema(self) -> StructType:
        """The table schema followed by the derived partition columns."""
        derived_fields = (
            StructField(f.name, f.data_type) for f in self.folders if f.derive
        )
        return StructType([*self.schema, *derived_fields])

    @property
    def text_folders(self) -> list[str]:
        """The non-derived string partition columns, in which empty strings read back as null."""
        identity_fields = (
            self.schema[field.name] for field in self.folders if not field.derive
        )
        return [
            field.name for field in identity_fields if field.dataType == schemas.STRING
        ]

    def preserves(self, columns: list[str]) -> bool:
        """Return whether `columns` are unchanged by a write/read round trip."""
        return columns == self.schema.names and not self.text_folders

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Normalize `df` to match the result of a write/read round trip."""
        normalized_columns = {name: null_if_empty(name) for name in self.text_folders}
        return df.select(*self.schema.names).withColumns(normalized_columns)

    def folder_values(self) -> dict[str, Column]:
        """Return the partition columns as expressions over the table's columns."""
        return {field.name: field.value_of(col(field.source)) for field in self.folders}

    def path_of(self, partition: Partition) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{name}={HIVE_DEFAULT_PARTITION if value is None else value}"
            for name, value in zip(self.folder_names, partition, strict=True)
        )

    def belongs_in(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate matching rows in any of the given `partitions`."""
        return self._path_of_row().isin(
            [self.path_of(partition) for partition in partitions]
        )

    def near(self, df: DataFrame) -> Column:
        """Build a data-skipping predicate that retains any stored copy of the rows in `df`."""
        if not self.whole_days and self.folders != by_day(self.sort_by):
            return lit(True)
        time_col = col(self.sort_by)
        period_ms = DAY_MS if self.whole_days else HOUR_MS
        periods = collect_distinct_periods(df, floor_div(time_col, period_ms))
        return time_col.isNull() | may_overlap_periods(
            time_col, time_col, periods, period_ms
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition columns, then repartition and sort `df` for writing."""
        output_df = df.select(*self.schema.names).withColumns(self.folder_values())
        # Rebalancing co-locates rows with the same key and splits skewed keys.
        if self.measures_rows:
            output_df = repartition_by_output_file(
                output_df, self.folder_names, self.sort_by, self.rows_per_file
            )
        elif self.rows_per_file:
            output_df = self._one_task_per_file(output_df)
        elif self.whole_days:
            with_day_df = output_df.withColumn("_day", epoch_day(self.sort_by))
            output_df = with_day_df.hint("rebalance", "_day").drop("_day")
        else:
            output_df = output_df.hint("rebalance", *self.folder_names)
        if self.sort_by:
            return output_df.sortWithinPartitions(*self.folder_names, self.sort_by)
        return output_df

    def _one_task_per_file(self, df: DataFrame) -> DataFrame:
        """Hash-distribute each partition's rows over a number of files based on its row count."""
        partition_hash = xxhash64(lit(0), *self.folder_names)
        # The count reuses the input's shuffle, and the map holds only the few large partitions.
        file_counts_df = (
            df.groupBy(partition_hash.alias("partition"))
            .agg(floor(count("*") / self.rows_per_file).alias("files"))
            .where(col("files") > 1)
            .agg(map_from_entries(collect_list(struct("partition", "files"))))
        )
        num_files = coalesce(
            try_element_at(file_counts_df.scalar(), partition_hash), lit(1)
        )
        salted_df = df.withColumn(
            "_file", pmod(xxhash64(*self.schema.names), num_files)
        )
        # Writing many small partitions is slow, so fix the task count to prevent AQE coalescing.
        num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted_df.repartition(num_tasks, *self.folder_names, "_file").drop(
            "_file"
        )

    def _path_of_row(self) -> Column:
        segments = (
            concat(
                lit(f"{name}="),
                coalesce(value.cast("string"), lit(HIVE_DEFAULT_PARTITION)),
            )
            for name, value in self.folder_values().items()
        )
        return concat_ws("/", *segments)


# Star schema rows are distinct and take roughly 4 to 100 bytes each in Parquet.
ROWS_PER_FILE = 2_500_000
_sized_layout = partial(Layout, rows_per_file=ROWS_PER_FILE)

# One partition per artist and per user: cheap point lookups, but very many files for large tables.
KEYED_LAYOUTS = {
    "songs": _sized_layout(schemas.SONGS, by_columns("year", "artist_id")),
    "artists": _sized_layout(schemas.ARTISTS, by_columns("artist_id")),
    "users": _sized_layout(schemas.USERS, by_columns("userid")),
    "time": Layout(
        schemas.TIME, by_columns("year", "month"), "start_time", whole_days=True
    ),
    "songplays": Layout(
        schemas.SONGPLAYS, by_columns("year", "month"), "start_time", whole_days=True
    ),
}

# Few partitions with large files, sorted so that Parquet statistics keep key lookups fast.
COMPACT_LAYOUTS = {
    "songs": _sized_layout(schemas.SONGS, by_columns("year"), "artist_id"),
    "artists": _sized_layout(schemas.ARTISTS, sort_by="artist_id"),
    "users": _sized_layout(schemas.USERS, sort_by="userid"),
    "time": _sized_layout(schemas.TIME, by_columns("year", "month"), "start_time"),
    "songplays": _sized_layout(
        schemas.SONGPLAYS, by_columns("year", "month"), "start_time"
    ),
}

# For a frequently updated star schema: monthly partitions only, and no row-counting pass.
MONTHLY_LAYOUTS = {
    **KEYED_LAYOUTS,
    "songs": Layout(schemas.SONGS, sort_by="song_id"),
    "artists": Layout(schemas.ARTISTS, sort_by="artist_id"),
    "users": Layout(schemas.USERS, sort_by="userid"),
}

# For point lookups by timestamp: daily partitions, and a fact table without `month` and `year`.
DAILY_LAYOUTS = {
    **MONTHLY_LAYOUTS,
    "time": Layout(schemas.TIME, by_date_text("timestamp"), "timestamp"),
    "songplays": Layout(schemas.FACT, by_day("start_time"), "start_time"),
}

# As above, but partitioned by timestamp. That is about one partition per row: small tables only.
INSTANT_LAYOUTS = {
    **KEYED_LAYOUTS,
    "time": _sized_layout(schemas.TIME, by_columns("timestamp")),
    "songplays": _sized_layout(schemas.FACT, by_columns("start_time")),
}

STAR_LAYOUTS = {
    "keyed": KEYED_LAYOUTS,
    "compact": COMPACT_LAYOUTS,
    "monthly": MONTHLY_LAYOUTS,
    "daily": DAILY_LAYOUTS,
    "instant": INSTANT_LAYOUTS,
}
