"""Erasure of personal data for closed accounts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.events import CLOSE_ACCOUNT, user_events
from playmart.operators.joins import lookup
from playmart.plans.warehouse import Warehouse
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.tables import ParquetTable

# Maps each output that contains personal data to its user id column.
USER_COLUMNS = {"users": "userid", "songplays": "user_id", "plays": "userId"}


class IncompleteErasure(RuntimeError):
    """Raised when files not managed by this library may still contain erased accounts."""


class ErasureResult(NamedTuple):
    """Row and account counts from running `erase_accounts` on one table."""

    rows_before: int
    rows_after: int
    accounts_removed: int


def closed_accounts(log: DataFrame) -> DataFrame:
    """Return the distinct `user_id` of every user with an account closure event."""
    return (
        user_events(log)
        .where(col("page") == CLOSE_ACCOUNT)
        .select("user_id")
        .distinct()
    )


def erase_from_warehouse(
    warehouse: Warehouse, accounts: DataFrame
) -> dict[str, ErasureResult]:
    """Erase `accounts` from the user dimension, the fact table and any CSV exports.

    This includes staged or uncommitted data from interrupted jobs. If a staging directory contains
    unmanaged files, the erasure still runs, then raises `IncompleteErasure` listing the paths to
    remove.
    """
    tables = {
        name: warehouse.table(name)
        for name in USER_COLUMNS
        if name in schemas.STAR_TABLES
    }
    with scratch_scope(warehouse.spark):
        accounts = materialize(accounts)
        tasks = (
            partial(erase_accounts, tables[n], USER_COLUMNS[n], accounts)
            for n in tables
        )
        results = run_concurrently(warehouse.spark, tasks)
        for name, user_column in USER_COLUMNS.items():
            warehouse.revise_export(
                name, partial(_exclude_accounts, accounts, user_column)
            )
    staging_areas = [table.stage for table in tables.values()]
    staging_areas += map(warehouse.export_stage, USER_COLUMNS)
    if unmanaged_paths := [path for area in staging_areas for path in area.strays()]:
        raise IncompleteErasure(
            f"erased accounts may remain in {', '.join(unmanaged_paths)}"
        )
    return dict(zip(tables, results, strict=True))


def erase_accounts(
    table: ParquetTable, user_column: str, accounts: DataFrame
) -> ErasureResult:
    """Rewrite a table to physically delete all rows belonging to `accounts`.

    Time-based partitions and tables with no matching rows are left untouched. A full rewrite is
    forced only when an interrupted job has left copies of rows behind.
    """
    table.finish_rewrite()
    existing_df = table.read()
    matched_df = lookup(
        existing_df, accounts.toDF(user_column), [user_column], "left_semi"
    )
    rows_before = existing_df.count()
    accounts_removed = matched_df.select(user_column).distinct().count()
    if table.has_leftovers():
        table.rewrite(_exclude_accounts(accounts, user_column, existing_df))
    elif accounts_removed:
        partitions = table.partitions_of(matched_df)
        table.rewrite(
            _exclude_accounts(accounts, user_column, table.read(partitions)), partitions
        )
    return ErasureResult(rows_before, table.read().count(), accounts_removed)


def _exclude_accounts(
    accounts: DataFrame, user_column: str, rows: DataFrame
) -> DataFrame:
    retained_df = lookup(rows, accounts.toDF(user_column), [user_column], "left_anti")
    return retained_df.select(*rows.columns)
