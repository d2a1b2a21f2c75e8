"""Incremental merges into the stored star schema.

Merges are insert-only: a row is appended only if no identical row exists. Rerunning an interrupted
job therefore adds only the missing rows, and monthly partitions with no new rows are untouched.
"""

from functools import partial

from pyspark.sql import DataFrame

from playmart.concurrency import run_concurrently
from playmart.plans.star import build_songplays, build_star, prefilter_catalog
from playmart.plans.warehouse import Warehouse
from playmart.sources.scratch import materialize
from playmart.sources.tables import ParquetTable


def merge_log_delivery(
    songplays: ParquetTable, log_delta: DataFrame, catalog: DataFrame
) -> None:
    """Append missing fact rows for a batch of events, handling late and redelivered events."""
    songplays.append_missing(
        build_songplays(log_delta, prefilter_catalog(log_delta, catalog))
    )


def backfill_catalog_delivery(
    songplays: ParquetTable, log: DataFrame, catalog_delta: DataFrame
) -> DataFrame:
    """Backfill facts for earlier plays that match new catalog records, and return the new rows."""
    candidates = materialize(build_songplays(log, catalog_delta))
    new_facts = materialize(
        songplays.missing(candidates, songplays.partitions_of(candidates))
    )
    songplays.append(new_facts)
    return new_facts


def merge_star(warehouse: Warehouse, log: DataFrame, catalog: DataFrame) -> None:
    """Build the star schema from `log` and `catalog` and append missing rows to all five tables.

    Pass new events with the full catalog, or new catalog records with the full log. Either way,
    the result matches a full refresh. Dimensions are loaded first so that readers never see
    orphaned fact rows.
    """
    tables = build_star(log, catalog).tables()
    if missing := [name for name in tables if not warehouse.table(name).exists()]:
        raise FileNotFoundError(
            f"{warehouse.root} lacks {', '.join(missing)}; publish it first"
        )
    merge_tasks = {
        n: partial(warehouse.table(n).append_missing, df) for n, df in tables.items()
    }
    merge_facts = merge_tasks.pop("songplays")
    run_concurrently(warehouse.spark, merge_tasks.values())
    merge_facts()
