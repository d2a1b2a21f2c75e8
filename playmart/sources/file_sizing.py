"""Split a few large partitions into output files that are neither tiny nor too large to sort."""

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from playmart.sources import files
from playmart.sources.scratch import materialize, create_scratch_folder

# Target in-memory size of one file's rows in the task that sorts them.
SORTED_BYTES = 256 * 1024**2
# Minimum file size when splitting a partition to reduce memory use.
LEAST_FILE_BYTES = 12 * 1024**2

_FILE_PLAN_SCHEMA = pa.schema(
    {"_partition": pa.int64(), "_first": pa.int32(), "_files": pa.int32()}
)


def repartition_by_output_file(
    rows: DataFrame, folders: list[str], sort_by: str | None, rows_per_file: int
) -> DataFrame:
    """Repartition `rows` so that each task writes exactly one output file.

    Each table partition gets one file per full `rows_per_file`. If a file's rows would exceed
    `SORTED_BYTES` in memory, the partition is split further, as long as a sample file shows that
    the files stay above `LEAST_FILE_BYTES`.
    """
    byte_lengths = (
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in byte_lengths), lit(16 * len(rows.columns))
    )
    materialized = materialize(rows).withColumn(
        "_partition", xxhash64(lit(0), *folders)
    )
    file_counts, target_file_counts = {}, {}
    for key, size, memory_bytes in (
        materialized.groupBy("_partition").agg(count("*"), F.sum(row_bytes)).collect()
    ):
        file_counts[key] = max(size // rows_per_file, 1)
        if memory_bytes > file_counts[key] * SORTED_BYTES:
            target_file_counts[key] = ceil(memory_bytes / SORTED_BYTES)
    if target_file_counts:
        for key, size in _measure_sample_file_sizes(
            materialized, target_file_counts, folders, sort_by
        ).items():
            max_files = target_file_counts[key] * size // LEAST_FILE_BYTES
            file_counts[key] = max(
                file_counts[key], min(target_file_counts[key], max_files)
            )
    num_tasks = max(sum(file_counts.values()), 1)
    return (
        _assign_file_ids(materialized, file_counts)
        .repartitionById(num_tasks, "_file")
        .select(*rows.columns)
    )


def _assign_file_ids(rows: DataFrame, file_counts: dict[int, int]) -> DataFrame:
    """Hash the rows of each partition in `file_counts` to `_file` ids starting at its `_first`."""
    plan, first_file_id = [], 0
    for key, num_files in sorted(file_counts.items()):
        plan.append({"_partition": key, "_first": first_file_id, "_files": num_files})
        first_file_id += num_files
    plan = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan, _FILE_PLAN_SCHEMA)
    )
    file_id = col("_first") + pmod(xxhash64(*rows.columns), "_files").cast("int")
    return rows.join(broadcast(plan), "_partition").withColumn("_file", file_id)


def _measure_sample_file_sizes(
    rows: DataFrame,
    file_counts: dict[int, int],
    folders: list[str],
    sort_by: str | None,
) -> dict[int, int]:
    """Write each partition's first file, given `file_counts`, and return the sizes in bytes."""
    spark = rows.sparkSession
    path = create_scratch_folder(rows.sparkSession, "trial").path
    sample_rows = _assign_file_ids(rows, file_counts).where(
        col("_file") == col("_first")
    )
    sample_rows = sample_rows.repartitionById(
        sum(file_counts.values()), "_file"
    ).select(*rows.columns)
    sort_columns = ["_partition", sort_by] if sort_by else ["_partition"]
    sample_rows.sortWithinPartitions(*sort_columns).drop(*folders).write.partitionBy(
        "_partition"
    ).parquet(path)
    return {
        key: files.get_folder_size_bytes(spark, f"{path}/_partition={key}")
        for key in file_counts
    }
