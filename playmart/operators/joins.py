"""Equi-joins that handle skewed keys on the left side."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from playmart.functions.values import named
from playmart.sources.scratch import materialize

ROWS_PER_SALT = 200_000
MAX_SALTS = 65_536
# Caps the broadcast table of hot keys (two numbers per key) at about 1 MB.
MAX_SALTED_KEYS = 50_000
# Approximate number of rows sampled per salt when detecting hot keys.
SAMPLE_ROWS_PER_SALT = 2_000
# Avoiding a shuffle of the raw events justifies exceeding Spark's automatic broadcast threshold.
MAX_BROADCAST_BYTES = 256 * 1024**2
# Caps the hashes broadcast by `prefilter` at about 100 MB.
MAX_PREFILTER_ROWS = 2_000_000
# Inputs estimated above this likely have too many rows, so count them before materializing hashes.
MAX_TALLIED_BYTES = MAX_BROADCAST_BYTES // 4


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of numeric, string and binary columns is small enough to broadcast.

    A table fits if Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`.
    Estimates are based on compressed files, so a moderately larger table is measured and compared
    with `MAX_BROADCAST_BYTES`. A negative threshold disables broadcasting in both cases.
    """
    threshold = _get_broadcast_threshold(table)
    estimated_bytes = _estimate_size_bytes(table)
    if estimated_bytes <= threshold:
        return True
    if threshold < 0 or estimated_bytes > MAX_BROADCAST_BYTES / 4:
        return False
    sizes = (
        octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in sizes), lit(16 * len(table.columns))
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that AQE can broadcast or split skewed partitions based on runtime sizes.

    Spark optimizes a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. That excludes the common cases of joining an
    aggregate back to its input, or grouping by the join key afterwards. Adding a hash of the keys
    as an extra join key gives the join its own partitioning, as well as a cheap sort prefix.
    """
    rows, table = _with_key_hash(rows, table, keys)
    return rows.join(table, ["_key_hash", *keys], how).drop("_key_hash")


def size_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], total_state_bytes: int
) -> DataFrame:
    """Join within an iterative algorithm, given the total size of its state across all iterations.

    Every broadcast is first collected on the driver, so the total must be within the broadcast
    threshold. By default, Spark would evaluate each iteration separately.
    """
    if total_state_bytes <= _get_broadcast_threshold(table):
        return rows.join(broadcast(table), list(keys))
    return lookup(rows, table.hint("shuffle_hash"), keys)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join raw events with known key skew to a lookup table, salting the hot keys.

    A small `table` is broadcast. Otherwise, hot keys are detected in a sample. Their rows are
    spread across partitions by a hash of all columns, and only the lookup rows for those keys are
    replicated per salt. Sampling affects partitioning only, never the join result. `how` is
    `inner`, `left`, `left_semi` or `left_anti`.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)

    row_hash = xxhash64(*map(named, rows.columns))
    rows, table = _with_key_hash(rows, table, keys)
    sample_fraction = min(SAMPLE_ROWS_PER_SALT / rows_per_salt, 1.0)
    required_salts = ceil(count("*") / (sample_fraction * rows_per_salt))
    hot_keys = (
        rows.select("_key_hash")
        .sample(sample_fraction, seed=0)
        .groupBy("_key_hash")
        .agg(least(required_salts, lit(MAX_SALTS)).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )
    # Materialize so that both sides use the same salt counts; a recomputed sample may differ.
    hot_keys = broadcast(materialize(hot_keys))
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", pmod(row_hash, num_salts)
    )
    replicated = table.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted.drop("_salts").join(
        replicated.drop("_salts"), ["_key_hash", "_salt", *keys], how
    )
    return joined.drop("_key_hash", "_salt")


def partial_broadcast_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join like `salted_lookup`, for rows that are cheaper to scan twice than to shuffle.

    If `table` is too large to broadcast in full, only the subset matching the most frequent keys
    in a sample of `rows` is broadcast. Only rows with the remaining keys are shuffled.
    """
    if _get_broadcast_threshold(table) < 0:
        return salted_lookup(rows, table, keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys))

    key_hash = xxhash64(*keys)
    hot_keys = materialize(
        rows.select(key_hash.alias("_frequent"))
        .sample(SAMPLE_ROWS_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy("_frequent")
        .count()
        .orderBy(desc("count"), "_frequent")
        .limit(MAX_SALTED_KEYS)
        .drop("count")
    )

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(hot_keys), key_hash == col("_frequent"), how)

    hot_table = materialize(filter_by_hot_keys(table, "left_semi"))
    if not fits_broadcast(hot_table):
        return salted_lookup(rows, table, keys)
    cold_matches = lookup(filter_by_hot_keys(rows, "left_anti"), table, keys)
    return rows.join(broadcast(hot_table), list(keys)).unionByName(cold_matches)


def prefilter(table: DataFrame, keys_df: DataFrame, reused: bool = False) -> DataFrame:
    """Filter `table`, keeping at least the rows that match `keys_df` on all of its columns.

    When a small batch is joined to a large table, a broadcast semi join on the key hashes prunes
    the table during the scan and reduces the later shuffle. Otherwise, `table` is returned as is.

    Set `reused` if the result is used more than once. A single pass over `keys_df` then counts its
    rows and materializes their hashes, which would otherwise be recomputed on each use.
    """
    if not 0 <= _get_broadcast_threshold(table) < _estimate_size_bytes(table):
        return table
    row_hash = xxhash64(*keys_df.columns)
    hashes = keys_df.select(row_hash.alias("_wanted"))
    if reused and _estimate_size_bytes(keys_df) <= MAX_TALLIED_BYTES:
        hashes = materialize(hashes.groupBy("_wanted").count())
        row_count = hashes.agg(F.sum("count")).first()[0] or 0
    else:
        hashes = hashes.distinct()
        row_count = keys_df.count()
    if row_count > MAX_PREFILTER_ROWS:
        return table
    return table.join(broadcast(hashes), row_hash == col("_wanted"), "left_semi")


def null_safe_semi_join(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the `rows` with a match in `other_df`, using null-safe equality on all columns."""
    return _null_safe_join(rows, other_df, "left_semi")


def null_safe_anti_join(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the `rows` with no match in `other_df`, using null-safe equality on all columns."""
    return _null_safe_join(rows, other_df, "left_anti")


def _null_safe_join(rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    conditions = (
        col(f"rows.{name}").eqNullSafe(col(f"others.{name}")) for name in rows.columns
    )
    return rows.alias("rows").join(
        other_df.alias("others"), reduce(and_, conditions), how
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _with_key_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is both {left_types[key]} and {right_types[key]}"
            )
    key_hash = xxhash64(*keys)
    return rows.withColumn("_key_hash", key_hash), table.withColumn(
        "_key_hash", key_hash
    )
