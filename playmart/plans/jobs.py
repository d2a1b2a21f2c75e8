"""Batch jobs that read JSON feeds from an input root and publish a star schema to an output root.

Each feed is parsed once per job, however many tables are built from it. Every output is fully
overwritten, so an interrupted job can be recovered by rerunning it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import run_concurrently
from playmart.plans import star
from playmart.plans.warehouse import EXPORT_SCHEMAS, Warehouse
from playmart.quality.conformance import validate_schema
from playmart.sources.feeds import CATALOG_FEED, LOG_FEED, Feed, read_feed
from playmart.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

CATALOG_OUTPUTS = ("songs", "artists")
ACTIVITY_OUTPUTS = ("plays", "users", "time", "songplays")
IF_EXISTS_CHOICES = ("replace", "refuse")


@dataclass(frozen=True)
class JobOptions:
    """Read and write options for a job.

    `layout` selects the storage layout; use `compact` for large datasets. With `if_exists` set to
    `refuse`, the job fails before writing anything if completed outputs exist. `keep_duplicates`
    skips deduplication of songs, artists and users, keeping one row per input record.
    """

    layout: str = "keyed"
    if_exists: Literal["replace", "refuse"] = "replace"
    keep_duplicates: bool = False
    catalog_feed: Feed = CATALOG_FEED
    log_feed: Feed = LOG_FEED

    def __post_init__(self):
        if self.if_exists not in IF_EXISTS_CHOICES:
            raise ValueError(
                f"if_exists must be one of {IF_EXISTS_CHOICES}: {self.if_exists!r}"
            )


def run_catalog_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions = JobOptions(),
) -> Warehouse:
    """Publish songs and artists from the catalog feed."""
    return _run_job(spark, input_root, output_root, options, CATALOG_OUTPUTS)


def run_activity_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions = JobOptions(),
) -> Warehouse:
    """Publish plays, users, time and songplays. Also reads the catalog feed to match plays."""
    return _run_job(spark, input_root, output_root, options, ACTIVITY_OUTPUTS)


def run_full_refresh(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions = JobOptions(),
) -> Warehouse:
    """Publish all outputs: six CSV exports and five Parquet tables."""
    return _run_job(
        spark, input_root, output_root, options, CATALOG_OUTPUTS + ACTIVITY_OUTPUTS
    )


def parse_feeds(spark: SparkSession, input_root: str, *feeds: Feed) -> list[DataFrame]:
    """Parse feeds and materialize them as scratch tables for cheap downstream reuse."""
    parse_tasks = (
        partial(materialize, read_feed(spark, input_root, feed)) for feed in feeds
    )
    return run_concurrently(spark, parse_tasks)


def _run_job(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions,
    outputs: Sequence[str],
) -> Warehouse:
    warehouse = Warehouse(spark, output_root, options.layout)
    if options.if_exists == "refuse":
        _fail_if_outputs_exist(warehouse, outputs)

    with scratch_scope(spark):
        feeds = [options.catalog_feed]
        if set(outputs) & set(ACTIVITY_OUTPUTS):
            feeds.append(options.log_feed)
        all_tables = _build_tables(options, *parse_feeds(spark, input_root, *feeds))
        tables = {name: all_tables[name] for name in outputs}
        for name, df in tables.items():
            validate_schema(df, EXPORT_SCHEMAS[name], name)
        warehouse.publish(tables)
    logger.info("published %s to %s", ", ".join(outputs), output_root)
    return warehouse


def _build_tables(
    options: JobOptions, catalog: DataFrame, log: DataFrame | None = None
) -> dict[str, DataFrame]:
    tables = {
        "songs": star.build_songs(catalog, options.keep_duplicates),
        "artists": star.build_artists(catalog, options.keep_duplicates),
    }
    if log is not None:
        tables["plays"] = star.build_plays(log)
        tables["users"] = star.build_users(log, options.keep_duplicates)
        tables["time"] = star.build_time(log)
        tables["songplays"] = star.build_songplays(log, catalog)
    return tables


def _fail_if_outputs_exist(warehouse: Warehouse, outputs: Sequence[str]) -> None:
    if existing_paths := [
        path for name in outputs for path in warehouse.finished_paths(name)
    ]:
        raise FileExistsError(f"outputs exist already: {', '.join(existing_paths)}")
