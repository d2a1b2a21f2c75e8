"""Jobs that update a published star schema in place from its source JSON feeds."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.functions.text import matches_glob
from playmart.maintenance import erasure, merges, withdrawal
from playmart.plans.jobs import JobOptions, parse_feeds
from playmart.plans.warehouse import Warehouse
from playmart.sources.feeds import read_feed, read_feed_by_file
from playmart.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def run_merge(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions = JobOptions(),
) -> Warehouse:
    """Incrementally load new feed files into the Parquet tables.

    Restrict one feed's pattern to its new files and read the other feed in full. Reprocessing
    previously loaded files is safe. CSV exports are not updated.
    """
    warehouse = Warehouse(spark, output_root, options.layout)
    with scratch_scope(spark):
        log, catalog = parse_feeds(
            spark, input_root, options.log_feed, options.catalog_feed
        )
        merges.merge_star(warehouse, log, catalog)
    logger.info("merged %s into %s", input_root, output_root)
    return warehouse


def run_erasure(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    options: JobOptions = JobOptions(),
) -> Warehouse:
    """Erase accounts marked as closed in the log from the tables and exports.

    The source feeds are not modified, so rerun this after every refresh or merge.
    """
    warehouse = Warehouse(spark, output_root, options.layout)
    closed_accounts = erasure.closed_accounts(
        read_feed(spark, input_root, options.log_feed)
    )
    for name, result in erasure.erase_from_warehouse(
        warehouse, closed_accounts
    ).items():
        logger.info("erased %d accounts from %s", result.accounts_removed, name)
    return warehouse


def run_withdrawal(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    withdrawn: Sequence[str],
    options: JobOptions = JobOptions(),
) -> dict[str, DataFrame]:
    """Roll back log files from the Parquet tables, retaining rows also sourced from other files.

    `withdrawn` lists paths relative to the input root and supports `*` and `?` wildcards. The files
    must still exist; remove them from the feed afterwards, or the next load will re-ingest them.
    CSV exports are not updated. Returns the rows exempted from deletion, keyed by table.
    """
    is_withdrawn = reduce(
        or_, (matches_glob("file_path", p) for p in withdrawn), lit(False)
    )
    log = read_feed_by_file(spark, input_root, options.log_feed)
    log = materialize(log.withColumn("withdrawn", is_withdrawn).drop("file_path"))
    (catalog,) = parse_feeds(spark, input_root, options.catalog_feed)
    warehouse = Warehouse(spark, output_root, options.layout)
    log_splits = log.where("withdrawn"), log.where("NOT withdrawn")
    return withdrawal.withdraw_events(warehouse, *log_splits, catalog)
