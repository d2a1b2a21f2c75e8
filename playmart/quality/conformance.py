"""Validation of DataFrames against an expected schema or expected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import StructField, StructType

from playmart.functions.values import named


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> None:
    """Raise unless the column names, types and order match exactly. Reads no data."""
    if df.schema.simpleString() != expected_schema.simpleString():
        raise SchemaMismatchError(
            f"{table_name} is {df.schema.simpleString()}, expected {expected_schema.simpleString()}"
        )


def build_schema_report(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Report expected and actual types and row, null and empty string counts per expected column.

    A missing column has no actual type and is counted as all null. The input is scanned once.
    """
    actual_types = dict(df.dtypes)

    def profile_column(field: StructField) -> Column:
        actual_type = actual_types.get(field.name)
        value = named(field.name) if actual_type else lit(None)
        is_empty = value == "" if actual_type == "string" else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("expected_type"),
            lit(actual_type).cast("string").alias("actual_type"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    report = df.agg(array(*map(profile_column, expected_schema)).alias("columns"))
    return report.select(inline("columns"))


def compare_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the tables; empty if the tables are equal.

    `side` says whether the row is `missing` or `surplus` in `actual`, and `copies` is the absolute
    count difference. Both tables are compared in a single aggregation of signed counts.
    """
    if sorted(actual.dtypes) != sorted(expected.dtypes):
        raise SchemaMismatchError(
            f"cannot compare {actual.dtypes} with {expected.dtypes}"
        )
    columns = [named(name) for name in expected.columns]
    count_diffs = (
        expected.withColumn("_balance", lit(-1))
        .unionByName(actual.withColumn("_balance", lit(1)))
        .groupBy(*columns)
        .agg(F.sum("_balance").alias("_balance"))
    )
    return count_diffs.where(col("_balance") != 0).select(
        when(col("_balance") < 0, "missing").otherwise("surplus").alias("side"),
        *columns,
        F.abs("_balance").alias("copies"),
    )
