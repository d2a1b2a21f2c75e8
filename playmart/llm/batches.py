"""Helpers for mapping a function over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 6 * 1024**2


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`. Oversized rows are not split."""
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each non-empty batch. It must return columns matching `schema`."""
    limit_batch_bytes(df.sparkSession)
    output_schema = arrow_schema(schema)

    def transform_batches(batches):
        for batch in batches:
            if batch.num_rows:
                yield from to_arrow_table(transform(batch), output_schema).to_batches()

    return df.mapInArrow(transform_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(columns: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from column lists or arrays, or an empty table if there are none."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types)
    ]
    return pa.table(arrays, schema=schema) if arrays else schema.empty_table()
