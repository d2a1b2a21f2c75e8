"""Full-row deduplication for queries that need only a few columns.

Duplicate log events are identified by all columns, but most of the bytes are names and user agents
that no report uses. Those columns are hashed into a fingerprint to reduce shuffle size.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

from playmart.schemas import LONG

FINGERPRINT_COLUMNS = {"fingerprint_high": LONG, "fingerprint_low": LONG}


def fingerprint_rows(df: DataFrame, keep_columns: Collection[str]) -> DataFrame:
    """Replace all columns not in `keep_columns` with a 128-bit hash in `FINGERPRINT_COLUMNS`.

    Identical rows get identical fingerprints. Among a trillion distinct rows, the probability of
    any collision is about one in 10^15.
    """
    hashed_columns = [name for name in df.columns if name not in keep_columns]
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*map(col, hashed_columns), *map(isnull, hashed_columns)]
    hashes = (
        xxhash64(lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    return df.select(*(name for name in df.columns if name in keep_columns), *hashes)


def distinct_then_select(df: DataFrame, *columns: str) -> DataFrame:
    """Return the equivalent of `df.distinct().select(*columns)` while shuffling much less data."""
    return fingerprint_rows(df, columns).distinct().select(*columns)
