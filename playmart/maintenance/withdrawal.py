"""Roll back incorrectly delivered log files from the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from playmart.operators.joins import prefilter, null_safe_semi_join, null_safe_anti_join
from playmart.operators.unions import union_with_source
from playmart.plans import star
from playmart.plans.warehouse import Warehouse
from playmart.sources.scratch import materialize
from playmart.sources.tables import ParquetTable

# Maps each log-derived table to a log column that must match for events to produce identical rows.
# The fact table is processed first so that readers never see a fact without its dimensions.
LOG_TABLES = {"songplays": "ts", "time": "ts", "users": "userId"}


def withdraw_events(
    warehouse: Warehouse,
    withdrawn_events: DataFrame,
    remaining_events: DataFrame,
    catalog: DataFrame,
) -> dict[str, DataFrame]:
    """Delete rows derived from `withdrawn_events` unless `remaining_events` also produce them.

    Returns the rows produced by both, keyed by table name. Month partitions with no deletions are
    not rewritten, and reruns are idempotent. Only remaining events that share a timestamp or user
    with a withdrawn event are processed.
    """
    shared_rows = {}
    for table_name, key_column in LOG_TABLES.items():
        table = warehouse.table(table_name)
        candidates = materialize(
            table.layout.as_stored(
                _derive_table_rows(table_name, withdrawn_events, catalog)
            )
        )
        related_events = prefilter(
            remaining_events, withdrawn_events.select(key_column)
        )
        confirmed_rows = table.layout.as_stored(
            _derive_table_rows(table_name, related_events, catalog)
        )
        shared_rows[table_name] = materialize(
            null_safe_semi_join(confirmed_rows, _prevent_broadcast(candidates))
        )
        _delete_unconfirmed_rows(table, candidates, shared_rows[table_name])
    return shared_rows


def count_by_month(tables: dict[str, DataFrame], count_column: str) -> DataFrame:
    """Count each table's rows as `count_column`, grouped by `year` and `month` where present."""
    periods = {
        table_name: df.select(
            *(column for column in ("year", "month") if column in df.columns)
        )
        for table_name, df in tables.items()
    }
    return (
        union_with_source(periods)
        .groupBy("table_name", "year", "month")
        .agg(count("*").alias(count_column))
    )


def _derive_table_rows(
    table_name: str, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the rows that `events` produce for one of the `LOG_TABLES`."""
    if table_name == "songplays":
        plays = materialize(star.select_fact_inputs(events))
        return star.build_songplays(plays, star.prefilter_catalog(plays, catalog))
    return star.build_time(events) if table_name == "time" else star.build_users(events)


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since broadcast rows take many times their on-disk size."""
    return df.hint("merge")


def _delete_unconfirmed_rows(
    table: ParquetTable, candidates: DataFrame, confirmed_rows: DataFrame
) -> None:
    """Delete stored rows that match `candidates`, except those in `confirmed_rows`."""
    table.finish_rewrite()
    stored_rows = table.read(table.partitions_of(candidates)).where(
        table.layout.near(candidates)
    )
    # Partitioning by key stores empty and null ids identically, so duplicate counts matter.
    matched_rows = null_safe_semi_join(
        prefilter(stored_rows, candidates), _prevent_broadcast(candidates)
    )
    to_delete = materialize(matched_rows.exceptAll(confirmed_rows))
    if not to_delete.isEmpty():
        partitions = table.partitions_of(to_delete)
        unaffected = null_safe_anti_join(
            table.read(partitions), _prevent_broadcast(to_delete)
        )
        table.rewrite(
            unaffected.unionByName(
                null_safe_semi_join(confirmed_rows, _prevent_broadcast(to_delete))
            ),
            partitions,
        )
