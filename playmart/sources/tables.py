"""Partitioned Parquet tables with write operations that are safe to retry after a failure.

Each table supports one writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, lit

from playmart.operators.joins import prefilter, null_safe_anti_join
from playmart.sources import files, key_folders
from playmart.sources.layouts import HIVE_DEFAULT_PARTITION, Layout, Partition
from playmart.sources.scratch import cached, scratch_scope
from playmart.sources.staging import StagingTable


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a known layout."""

    spark: SparkSession
    path: str
    layout: Layout

    @property
    def stage(self) -> StagingTable:
        """The staging table used by `rewrite`."""
        return StagingTable(self.spark, self.path, self.layout.schema, self._copy_in)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path) or self.stage.is_ready()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or the given partitions, with the original types and column order.

        Other partitions are never listed, and missing partitions are treated as empty. Empty
        strings in a partition column read back as null.
        """
        return self._read_with_folders(partitions).select(*self.layout.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if a stream has not created it yet."""
        return self.read() if self.exists() else self.read([])

    def find(self, column: str, value: object) -> DataFrame:
        """Return the rows where `column` equals `value`, pruning partitions where possible."""
        literal = lit(value).cast(self.layout.schema[column].dataType)
        df = self._read_with_folders(None).where(col(column).eqNullSafe(literal))
        for field in self.layout.folders:
            if field.source == column:
                df = df.where(col(field.name).eqNullSafe(field.value_of(literal)))
        return df.select(*self.layout.schema.names)

    def data_files(self) -> DataFrame:
        """Return the partition values, size (`bytes`) and row count (`rows`) per non-empty file."""
        file_size = col("_metadata.file_size").alias("bytes")
        per_file = self._scan(None).groupBy(
            *self.layout.folder_names, "_metadata.file_path", file_size
        )
        return per_file.agg(count("*").alias("rows"))

    def count_partitions(self) -> DataFrame:
        """Return the partition values and row count (`rows`) per non-empty partition."""
        if (
            (root := self._mounted_key_folders())
            and self.exists()
            and not self.stage.is_ready()
        ):
            return key_folders.count_rows_per_partition(self.spark, self.layout, root)
        partition_cols = self.layout.folder_values()
        counts_df = (
            self.read()
            .withColumns(partition_cols)
            .groupBy(*partition_cols)
            .agg(count("*").alias("rows"))
        )
        return counts_df.where(col("rows") > 0)

    def has_leftovers(self) -> bool:
        """Check for staged or uncommitted data from an interrupted job; a full rewrite clears it."""
        uncommitted_glob = f"{self.path}/{{_temporary/*/*,.spark-staging-*}}"
        return self.stage.has_leftovers() or bool(
            files.matching(self.spark, uncommitted_glob)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition] | None:
        """Return the partitions that `df` maps to, or None (all) for high-cardinality layouts."""
        if not self.layout.has_few_partitions:
            return None
        partition_values_df = df.select(*self.layout.folder_values().values())
        return [
            tuple(partition) for partition in partition_values_df.distinct().collect()
        ]

    def stored_partitions(self) -> list[Partition] | None:
        """List the existing partitions, or return None (all) for high-cardinality layouts.

        Listing opens no files. Only the writer should call this: it completes any pending `rewrite`.
        """
        if not self.layout.has_few_partitions:
            return None
        self.finish_rewrite()
        partition_paths = {(): self.path} if self.exists() else {}
        for name in self.layout.folder_names:
            partition_paths = {
                (
                    *parent,
                    None if value == HIVE_DEFAULT_PARTITION else int(value),
                ): f"{path}/{name}={value}"
                for parent, path in partition_paths.items()
                for value in files.folder_values(self.spark, path, name)
            }
        return list(partition_paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, whatever its previous layout. `df` must not read the table."""
        self.stage.give_up()
        self._write(df, "overwrite")

    def replace_partitions(
        self, df: DataFrame, extra_partitions: Iterable[Partition] = ()
    ) -> None:
        """Overwrite only the partitions that `df` maps to. `df` must not read the table.

        `extra_partitions` are also overwritten, and are left empty if `df` has no rows for them.
        """
        self.finish_rewrite()
        self._write_partitions(df, extra_partitions)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, leaving existing files unchanged."""
        self.finish_rewrite()
        self._write(df, "append")

    def missing(
        self, df: DataFrame, partitions: Iterable[Partition] | None
    ) -> DataFrame:
        """Return the rows of `df` not yet in the table. All of `df` must fall within `partitions`."""
        self.finish_rewrite()
        df = self.layout.as_stored(df)
        existing_df = self.read(partitions).where(self.layout.near(df))
        return null_safe_anti_join(df, prefilter(existing_df, df))

    def append_missing(self, df: DataFrame) -> list[Partition] | None:
        """Idempotently append the rows not yet in the table. `df` must already be deduplicated.

        Returns the partitions of all input rows, new or not, so a retry reports the same ones.
        """
        if not self.exists():
            self.append(df)
            if self.layout.folders:
                return self.stored_partitions()
            return self.partitions_of(self.read())
        with cached(df):
            partitions = self.partitions_of(df)
            self.append(self.missing(df, partitions))
        return partitions

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions that `df` maps to by applying `merge_fn` to their existing rows.

        If the table does not exist, it is created from `df`. This is safe to retry if `merge_fn`
        is idempotent, as with a maximum or a set union.
        """
        if not self.exists():
            self.append(df)
            return
        self.finish_rewrite()
        partitions = self.partitions_of(df)
        self.rewrite(merge_fn(self.read(partitions)), partitions)

    def rewrite(self, df: DataFrame, partitions: list[Partition] | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with rows derived from the table.

        The rows are first staged next to the table. If the job is interrupted during the copy,
        readers see the staged rows and the next writer completes it. Call `finish_rewrite`
        before reading the data that `df` is derived from.
        """
        if partitions != []:
            self.stage.rewrite(df, partitions if self.layout.folders else None)

    def finish_rewrite(self) -> None:
        """Complete an interrupted `rewrite`, if there is one."""
        self.stage.finish()

    def _copy_in(self, df: DataFrame, partitions: list[Partition] | None) -> None:
        if partitions is None:
            self._write(df, "overwrite")
        else:
            self._write_partitions(df, partitions)

    def _read_with_folders(self, partitions: Iterable[Partition] | None) -> DataFrame:
        partitions = None if partitions is None else set(partitions)
        if not self.stage.is_ready():
            return self._scan(partitions)
        df, staged_partitions = self.stage.read()
        df = df.withColumns(self.layout.folder_values())
        if staged_partitions is not None:
            df = df.unionByName(
                self._scan(partitions).where(~self.layout.belongs_in(staged_partitions))
            )
        return (
            df if partitions is None else df.where(self.layout.belongs_in(partitions))
        )

    def _scan(self, partitions: Iterable[Partition] | None) -> DataFrame:
        schema = self.layout.stored_schema
        if partitions is None:
            return self.spark.read.schema(schema).parquet(self.path)
        if paths := self._existing_folders(partitions):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def _existing_folders(self, partitions: Iterable[Partition]) -> list[str]:
        relative_paths = sorted(
            self.layout.path_of(partition) for partition in partitions
        )
        return files.list_existing_children(self.spark, self.path, relative_paths)

    def _write_partitions(
        self, df: DataFrame, extra_partitions: Iterable[Partition]
    ) -> None:
        stale_paths = set(self._existing_folders(extra_partitions))
        self._write(df, "overwrite", overwrite_scope="dynamic")
        if stale_paths:
            # Dynamic partition overwrite only replaces partitions that receive rows.
            empty_df = self._scan([]).drop(*self.layout.folder_names)
            for path in stale_paths - set(
                self._existing_folders(self.partitions_of(df))
            ):
                empty_df.write.mode("overwrite").parquet(path)

    def _mounted_key_folders(self) -> str | None:
        """Return the local path if partitioned by a string key on a mounted file system, else None."""
        if self.layout.text_folders:
            scheme, _, path = files.qualify_path(self.spark, self.path).partition(":")
            if scheme == "file":
                return path
        return None

    def _write(self, df: DataFrame, mode: str, overwrite_scope: str = "static") -> None:
        is_full_overwrite = (mode, overwrite_scope) == ("overwrite", "static")
        if is_full_overwrite and (root := self._mounted_key_folders()):
            empty_writer = self._scan([]).write.mode(mode)
            self._save(
                empty_writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                )
            )
            key_folders.write_folders(df, self.layout, root)
            files.write_text(self.spark, files.join_path(self.path, "_SUCCESS"), "")
        else:
            with (
                scratch_scope(self.spark)
                if self.layout.measures_rows
                else nullcontext()
            ):
                self._save(self.layout.arrange(df).write.mode(mode), overwrite_scope)

    def _save(self, writer: DataFrameWriter, overwrite_scope: str = "static") -> None:
        writer = writer.partitionBy(*self.layout.folder_names)
        # Hadoop commits all completed task output under the attempt ID, including output left
        # by a killed job. A unique attempt ID keeps that output out of this write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.option("partitionOverwriteMode", overwrite_scope).parquet(self.path)
