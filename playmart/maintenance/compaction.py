"""Compaction of the small files produced by incremental loads and streaming jobs."""

from dataclasses import replace

from pyspark.sql.functions import avg, col, count

from playmart.sources.layouts import ROWS_PER_FILE, Partition
from playmart.sources.tables import ParquetTable

SMALL_FILE_BYTES = 4 * 1024**2


def compact(
    table: ParquetTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[Partition]:
    """Compact and return the partitions with multiple files averaging under `small_file_bytes`.

    Rows are unchanged, and an interrupted run loses no data. Tables partitioned by a
    high-cardinality key are skipped, since their files are small by design.
    """
    if not table.layout.has_few_partitions:
        return []
    table.finish_rewrite()
    partition_cols = table.layout.folder_names
    fragmented = (
        table.data_files()
        .groupBy(*partition_cols)
        .agg(count("*").alias("files"), avg("bytes").alias("mean_bytes"))
        .where((col("files") > 1) & (col("mean_bytes") < small_file_bytes))
    )
    partitions = [
        tuple(partition) for partition in fragmented.select(*partition_cols).collect()
    ]
    target_table = replace(
        table, layout=replace(table.layout, rows_per_file=ROWS_PER_FILE)
    )
    target_table.rewrite(table.read(partitions), partitions)
    return partitions
