"""Repartitioning with a partition count that scales with the input size."""

from math import ceil

from pyspark.sql import DataFrame

from playmart.functions.values import named

INPUT_BYTES_PER_TASK = 8 * 1024**2
_MAX_TASKS = 50_000


def repartition_by_size(rows: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Hash-partition by `keys` (all columns by default) into partitions of bounded size.

    AQE coalesces shuffle partitions by compressed size, which can put millions of narrow rows in
    one task. That is too many for a task that builds hash tables or explodes rows. If each row is
    known to expand into `growth` rows, the partition count is scaled by that factor.
    """
    return rows.repartition(
        _estimate_partition_count(rows, growth), *map(named, keys or rows.columns)
    )


def _estimate_partition_count(rows: DataFrame, growth: int) -> int:
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    # A source of unknown size reports this default.
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(ceil(input_bytes * growth / INPUT_BYTES_PER_TASK), _MAX_TASKS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)
