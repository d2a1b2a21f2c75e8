"""Scalar column predicates and conversions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null so that aggregates skip them."""
    text = as_column(text)
    return when(text != "", text)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def content_key(*columns: str) -> Column:
    """Build a deterministic SHA-256 key from the given columns.

    Values are serialized as JSON with field names included and nulls omitted, so null differs
    from an empty string, and moving a value to another column changes the key.
    """
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256)


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
