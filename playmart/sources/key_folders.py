"""Write and count Parquet tables partitioned by high-cardinality keys, on a mounted file system.

These tables consist of many small files. Through Hadoop, each file costs several `chmod` processes,
a rename in a single-threaded commit, and an entry in a listing held on one machine. Here each task
writes and reads its own subset of the partitions through Arrow. The folder layout matches that of
Spark's writer.
"""

import os
import re
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.sources.layouts import HIVE_DEFAULT_PARTITION, Layout

# The characters that Spark and Hive escape as `%XX` in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_folders(rows: DataFrame, layout: Layout, root: str) -> None:
    """Write `rows` to the empty table at `root`. Task retries overwrite the same files."""
    partition_columns = layout.folder_names
    sort_columns = (
        [*partition_columns, layout.sort_by] if layout.sort_by else partition_columns
    )
    rows = layout.arrange(rows).sortWithinPartitions(*sort_columns)
    schema = to_arrow_schema(rows.drop(*partition_columns).schema.toNullable())

    def format_partition_segment(name: str, value: str | None) -> str:
        escaped = (
            _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            if value
            else HIVE_DEFAULT_PARTITION
        )
        return f"{name}={escaped}"

    def split_by_partition(batches):
        for batch in batches:
            offset = 0
            data_batch = batch.drop_columns(partition_columns).cast(schema)
            for key, group in groupby(
                zip(*(batch[name].to_pylist() for name in partition_columns))
            ):
                num_rows = sum(1 for _ in group)
                yield key, data_batch.slice(offset, num_rows)
                offset += num_rows

    def write_partitions(batches):
        task = TaskContext.get()
        for file_index, (key, slices) in enumerate(
            groupby(split_by_partition(batches), lambda item: item[0])
        ):
            folder = os.path.join(
                root, *map(format_partition_segment, partition_columns, key)
            )
            os.makedirs(folder, exist_ok=True)
            # Readers skip dot-prefixed files, so a failed task never exposes a partial file.
            temp_path = f"{folder}/.attempt-{task.taskAttemptId()}"
            # Disable statistics: Arrow's omit NaN, so predicate pushdown would skip those rows.
            with (
                pa.OSFile(temp_path, "wb") as file,
                pq.ParquetWriter(
                    file, schema, store_schema=False, write_statistics=False
                ) as writer,
            ):
                for _, batch_slice in slices:
                    writer.write_batch(batch_slice)
            os.replace(
                temp_path,
                f"{folder}/part-{task.partitionId():05}-{file_index}.snappy.parquet",
            )
        yield from ()

    string_keyed_rows = rows.withColumns(
        {name: col(name).cast("string") for name in partition_columns}
    )
    string_keyed_rows.mapInArrow(write_partitions, "nothing int").write.format(
        "noop"
    ).mode("append").save()


def count_rows_per_partition(
    spark: SparkSession, layout: Layout, root: str
) -> DataFrame:
    """Return the partition values and row count (`rows`) of each non-empty partition."""

    def make_partition_lister(name: str):
        def list_partitions(batches):
            for batch in batches:
                for path in batch["path"].to_pylist():
                    child_paths = [
                        f"{path}/{e}"
                        for e in os.listdir(path)
                        if e.startswith(f"{name}=")
                    ]
                    yield pa.record_batch({"path": pa.array(child_paths, pa.string())})

        return list_partitions

    def read_row_count(path: str) -> int:
        data_files = (
            name for name in os.listdir(path) if not name.startswith(("_", "."))
        )
        return sum(pq.read_metadata(f"{path}/{name}").num_rows for name in data_files)

    def parse_partition_values(path: str) -> list[str | None]:
        escaped_values = (
            segment.partition("=")[2] for segment in path[len(root) + 1 :].split("/")
        )
        return [
            None if value == HIVE_DEFAULT_PARTITION else unquote(value)
            for value in escaped_values
        ]

    def count_partition_rows(batches):
        for batch in batches:
            paths = batch["path"].to_pylist()
            values = pa.array(map(parse_partition_values, paths), pa.list_(pa.string()))
            counts = pa.array(map(read_row_count, paths), pa.int64())
            yield pa.record_batch({"values": values, "rows": counts})

    partition_paths = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    for name in layout.folder_names:
        partition_paths = partition_paths.mapInArrow(
            make_partition_lister(name), "path string"
        )
        partition_paths = partition_paths.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    values = (
        col("values")[i].cast(layout.stored_schema[name].dataType).alias(name)
        for i, name in enumerate(layout.folder_names)
    )
    row_counts = partition_paths.mapInArrow(
        count_partition_rows, "values array<string>, rows long"
    )
    return row_counts.where(col("rows") > 0).select(*values, "rows")
