"""Data quality reports for a delivery directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.operators.unions import union_with_source
from playmart.plans import star
from playmart.quality import audits, conformance
from playmart.sources.archive import restore_feeds
from playmart.sources.delivery import DeliveryReader


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalog, the log and the staged plays against their expected schemas."""
    reader = DeliveryReader(spark, data_dir)
    catalog = reader.read("song_catalog")
    log = reader.read("activity_log")
    return union_with_source(
        {
            "catalog": conformance.build_schema_report(catalog, schemas.CATALOG),
            "log": conformance.build_schema_report(log, schemas.LOG),
            "plays": conformance.build_schema_report(
                star.build_plays(log), schemas.LOG
            ),
        }
    )


def check_expected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the facts built with the catalog delta (actual) and with the log delta (expected)."""
    reader = DeliveryReader(spark, data_dir)
    expected = star.build_songplays(reader.log.union(reader.log_delta), reader.catalog)
    actual = star.build_songplays(
        reader.log, reader.catalog.union(reader.catalog_delta)
    )
    columns = schemas.FACT.names
    return conformance.compare_tables(
        actual.select(*columns), expected.select(*columns)
    )


def check_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys of the four dimensions against the fact table's foreign keys."""
    reader = DeliveryReader(spark, data_dir)
    foreign_keys = (column for _, column in audits.DIMENSION_KEYS.values())
    facts = star.select_facts(reader.log, reader.catalog, *foreign_keys)
    return audits.audit_dimension_keys(
        replace(star.build_star(reader.log, reader.catalog), songplays=facts)
    )


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between the log and the fact table."""
    reader = DeliveryReader(spark, data_dir)
    return audits.reconcile_by_day(reader.log, reader.catalog)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's `itemInSession` sequence."""
    return audits.find_missing_events(DeliveryReader(spark, data_dir).log)
