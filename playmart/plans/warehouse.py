"""Star schema storage: Parquet tables in `<root>/<table>` and CSV exports in `<root>/csv/<table>`.

The state file `<root>/_state/<table>` records each output's layout and whether its write completed.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.functions.epoch import SECOND_MS
from playmart.functions.values import null_if_empty
from playmart.operators.joins import lookup
from playmart.operators.unions import union_with_source
from playmart.plans.star import Star
from playmart.sources import exports, files
from playmart.sources.files import join_path
from playmart.sources.layouts import STAR_LAYOUTS, by_columns
from playmart.sources.scratch import materialize, create_scratch_folder, scratch_scope
from playmart.sources.staging import StagingTable
from playmart.sources.tables import ParquetTable

# Schemas of the CSV exports: the star tables and the deduplicated play events.
EXPORT_SCHEMAS = {**schemas.STAR_TABLES, "plays": schemas.LOG}

# The usual lookup key of each output. The key is unique only in `time`.
KEY_COLUMNS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "userid",
    "time": "start_time",
    "songplays": "start_time",
    "plays": "ts",
}


class IncompleteOutputError(RuntimeError):
    """Raised when a job was interrupted while overwriting an output and must be rerun."""


@dataclass(frozen=True)
class Warehouse:
    """A star schema stored under `root`.

    Full writes use `layout`, one of the `STAR_LAYOUTS`. Existing tables are read and updated in
    the layout they were written with.
    """

    spark: SparkSession
    root: str
    layout: str = "keyed"

    def __post_init__(self):
        if self.layout not in STAR_LAYOUTS:
            raise ValueError(
                f"layout must be one of {list(STAR_LAYOUTS)}: {self.layout!r}"
            )

    @classmethod
    def in_scratch(cls, spark: SparkSession, layout: str = "monthly") -> "Warehouse":
        """Create an empty warehouse rooted at the fully qualified URI of a new scratch folder."""
        return cls(
            spark,
            files.qualify_path(spark, create_scratch_folder(spark, "star").path),
            layout,
        )

    def table(self, name: str) -> ParquetTable:
        """Return one of the five Parquet tables by name."""
        return self._table(name, self._finished_layout(name))

    def export_path(self, name: str) -> str:
        """Return the directory of a CSV export."""
        return join_path(self.root, "csv", name)

    def export_stage(self, name: str) -> StagingTable:
        """Return the staging table used to rewrite a CSV export."""

        def write_export(df: DataFrame, _plan: None) -> None:
            exports.write_csv(df, self.export_path(name), replace=True)

        return StagingTable(
            self.spark, self.export_path(name), EXPORT_SCHEMAS[name], write_export
        )

    def finished_paths(self, name: str) -> list[str]:
        """Return an output's existing directories, or an empty list if its write is incomplete."""
        if self._state(name).get("unfinished"):
            return []
        paths = [self.export_path(name), join_path(self.root, name)]
        return [path for path in paths if files.exists(self.spark, path)]

    def store(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given Parquet tables."""
        writes = (
            partial(self._table(name, self.layout).replace, df)
            for name, df in tables.items()
        )
        with self._replacing(tables, self.layout):
            run_concurrently(self.spark, writes)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the CSV export and, for star tables, the Parquet table, computing each once."""
        with self._replacing(tables, self.layout), scratch_scope(self.spark):
            run_concurrently(
                self.spark, (partial(self._publish, *table) for table in tables.items())
            )

    def revise_export(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite a CSV export with `transform`, if it exists. No data is lost if interrupted."""
        self._finished_layout(name)
        staging_table = self.export_stage(name)
        staging_table.finish()
        if files.exists(self.spark, self.export_path(name)):
            staging_table.rewrite(transform(self.read_export(name)))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table with its original types and column order."""
        return self.table(name).read()

    def read_export(self, name: str) -> DataFrame:
        """Read a CSV export with its original types."""
        self._finished_layout(name)
        if (staging_table := self.export_stage(name)).is_ready():
            return staging_table.read()[0]
        return exports.read_csv(
            self.spark, self.export_path(name), EXPORT_SCHEMAS[name]
        )

    def read_star(self) -> Star:
        """Read all five Parquet tables."""
        return Star(**{name: self.read(name) for name in schemas.STAR_TABLES})

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read the facts for one UTC month of the time dimension, with its calendar attributes.

        Only that month's partitions are scanned, except for January 1970: the time dimension
        assigns the last second of 1969 to it, so the December 1969 fact partition is also read.
        """
        songplays = self.table("songplays")
        time = self.table("time")
        if songplays.layout.folders != by_columns("year", "month"):
            raise ValueError(f"the {self.layout} layout has no folders by month")
        calendar_columns = ["hour", "day", "week", "weekday"]
        facts = songplays.read([(year, month)])
        if (year, month) == (1970, 1):
            in_last_second = col("start_time") > -SECOND_MS
            facts = facts.union(songplays.read([(1969, 12)]).where(in_last_second))
        facts = lookup(
            facts.drop("year", "month"), time.read([(year, month)]), ["start_time"]
        )
        return facts.select(*schemas.SONGPLAYS.names, *calendar_columns)

    def count_tables(self) -> DataFrame:
        """Count rows and distinct non-blank keys in the five Parquet tables."""
        return _count_rows_and_keys(self.read_star().tables())

    def count_outputs(self) -> DataFrame:
        """Count rows and distinct non-blank keys in all eleven outputs, read back from storage."""
        csv_counts = _count_rows_and_keys(
            {name: self.read_export(name) for name in EXPORT_SCHEMAS}
        )
        counts = union_with_source(
            {"csv": csv_counts, "parquet": self.count_tables()}, "format"
        )
        return counts.select("table_name", "format", "row_count", "key_count")

    def count_files(self) -> DataFrame:
        """Count rows and data files per Parquet table, by year and month if partitioned by them."""

        def get_file_stats(name: str) -> DataFrame:
            table = self.table(name)
            partition_columns = table.layout.folder_names
            year, month = (
                col(c) if c in partition_columns else lit(None)
                for c in ("year", "month")
            )
            date_parts = [
                year.cast("long").alias("year"),
                month.cast("int").alias("month"),
            ]
            return table.data_files().select(*date_parts, "rows")

        return (
            union_with_source(
                {name: get_file_stats(name) for name in schemas.STAR_TABLES}
            )
            .groupBy("table_name", "year", "month")
            .agg(F.sum("rows").alias("row_count"), count("*").alias("file_count"))
        )

    def count_partitions(self) -> DataFrame:
        """Return the partition values and row count of each partition in the Parquet tables."""
        counts = union_with_source(
            {name: self.table(name).count_partitions() for name in schemas.STAR_TABLES}
        )
        return counts.select(
            *counts.drop("rows").columns, col("rows").alias("row_count")
        )

    def _table(self, name: str, layout: str) -> ParquetTable:
        return ParquetTable(
            self.spark, join_path(self.root, name), STAR_LAYOUTS[layout][name]
        )

    def _publish(self, name: str, df: DataFrame) -> None:
        if name in schemas.STAR_TABLES:
            table = self._table(name, self.layout)
            is_lossless = table.layout.preserves(df.columns)
            df = df if is_lossless else materialize(df)
            table.replace(df)
            df = table.read() if is_lossless else df
        self.export_stage(name).give_up()
        exports.write_csv(df, self.export_path(name), replace=True)

    @contextmanager
    def _replacing(self, names: Iterable[str], layout: str) -> Iterator[None]:
        """Mark outputs as unfinished until the block exits successfully."""

        def write_state(unfinished: bool) -> None:
            state = json.dumps({"layout": layout, "unfinished": unfinished})
            for name in names:
                files.write_text(self.spark, self._state_path(name), state)

        write_state(unfinished=True)
        yield
        write_state(unfinished=False)

    def _finished_layout(self, name: str) -> str:
        state = self._state(name)
        if state.get("unfinished"):
            raise IncompleteOutputError(
                f"{name} in {self.root} is half written; publish it again"
            )
        return state.get("layout", self.layout)

    def _state(self, name: str) -> dict:
        if not files.exists(self.spark, self._state_path(name)):
            return {}
        text = files.read_text(self.spark, self._state_path(name))
        return json.loads(text) if text else {"unfinished": True}

    def _state_path(self, name: str) -> str:
        return join_path(self.root, "_state", name)


def _count_rows_and_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_keys(name: str) -> DataFrame:
        df = tables[name]
        # A zero-count placeholder row ensures that empty tables still appear in the report.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(lit(""), lit(0))
        keys = df.select(col(KEY_COLUMNS[name]).cast("string"), lit(1))
        return keys.union(placeholder).toDF("key", "rows")

    return (
        union_with_source({name: select_keys(name) for name in tables})
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct(null_if_empty("key")).alias("key_count"),
        )
    )
