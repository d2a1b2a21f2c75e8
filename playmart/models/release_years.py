"""Imputation of missing song release years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, substring, when

from playmart.functions.values import null_if_empty
from playmart.operators.joins import lookup
from playmart.sources.scratch import materialize

# Grouping keys for median imputation, from most to least informative.
_IMPUTATION_KEYS = ["artist_id", "artist_name"]


def impute_release_years(catalog: DataFrame, holdout_suffixes: str = "01") -> DataFrame:
    """Estimate each song's year as its artist's median, falling back to the global median.

    Songs whose id ends in a character of `holdout_suffixes` are excluded from all medians, so
    comparing their `predicted_year` with their `known_year` measures the error without leakage.
    """
    has_year = isnotnull("known_year")
    is_held_out = col("held_out")
    songs = materialize(
        catalog.where(isnotnull("song_id"))
        .groupBy("song_id")
        .agg(
            F.min(when(col("year") > 0, col("year"))).alias("known_year"),
            *(F.min(null_if_empty(key)).alias(key) for key in _IMPUTATION_KEYS),
        )
        .withColumn(
            "held_out",
            has_year & substring("song_id", -1, 1).isin(list(holdout_suffixes)),
        )
    )
    # An exact median stores one counter per distinct year, regardless of group size.
    training_df = songs.where(has_year & ~is_held_out)
    median = F.median("known_year")
    estimates = songs
    for key in _IMPUTATION_KEYS:
        medians = training_df.groupBy(key).agg(median.alias(f"by_{key}"))
        estimates = lookup(estimates, medians, [key], "left")
    predicted_year = coalesce(
        *(f"by_{key}" for key in _IMPUTATION_KEYS), training_df.agg(median).scalar()
    )
    return estimates.select(
        "song_id", "known_year", "held_out", predicted_year.alias("predicted_year")
    )
