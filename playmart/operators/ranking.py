"""Top-k ranking and global row numbering without a single-partition sort of the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from playmart.functions.values import ColumnOrName
from playmart.sources.scratch import materialize


def top_k_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `position`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `position`.

    For `k` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `k` rows of a skewed group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], /, **totals: str
) -> DataFrame:
    """Add a 1-based global row number, `position`, and a running total of each column in `totals`.

    `order_by` must have no ties. Rows are range-partitioned and the partitions are processed in
    parallel, then each one is offset by the totals of the preceding partitions.
    """
    increments = {
        "position": lit(1),
        **{name: col(column) for name, column in totals.items()},
    }
    # Range boundaries are sampled, so materialize the partition IDs before using them twice.
    partitioned = df.repartitionByRange(*order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))

    # One row per shuffle partition, which bounds both this window and the broadcast.
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(f"_{name}")
            for name, value in increments.items()
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        *(
            (F.sum(value).over(running_window) + coalesce(f"_{name}", lit(0))).alias(
                name
            )
            for name, value in increments.items()
        ),
    )
