"""Catalog matching reports for a delivery directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import diagnosis, fuzzy, lenient
from playmart.sources.delivery import DeliveryReader


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played tracks excluded from the fact table, with the reason for each."""
    reader = DeliveryReader(spark, data_dir)
    return diagnosis.find_unmatched_tracks(reader.log, reader.catalog)


def ambiguous_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys shared by multiple catalog songs, with the number of plays that fan out."""
    reader = DeliveryReader(spark, data_dir)
    return diagnosis.find_ambiguous_tracks(reader.log, reader.catalog)


def match_plays_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each played track to one song by normalized names and duration within two seconds."""
    reader = DeliveryReader(spark, data_dir)
    return lenient.match_leniently(reader.log, reader.catalog)


def match_titles_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog song for each misspelled title within an edit distance of two."""
    reader = DeliveryReader(spark, data_dir)
    return fuzzy.suggest_titles(reader.log, reader.catalog)
