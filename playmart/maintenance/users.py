"""Current user records and subscription level history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from playmart.events import timestamped_user_events
from playmart.functions.epoch import HOUR_MS
from playmart.operators.ordered import Running, scan, with_previous
from playmart.schemas import LONG, STRING, WAREHOUSE_COLUMN_MAPPING, schema_of
from playmart.sources.layouts import Layout
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.scratch import materialize

CURRENT_USERS = Layout(
    schema_of(
        user_id=STRING,
        first_name=STRING,
        last_name=STRING,
        gender=STRING,
        level=STRING,
        last_seen=LONG,
    ),
    sort_by="user_id",
)

# A user's latest record is the maximum by these columns, so it is independent of arrival order.
_RECENCY_ORDER = ["last_seen", "level", "last_name", "first_name", "gender"]


def current_users(log: DataFrame) -> DataFrame:
    """Return one row per user from their latest event, regardless of page."""
    return (
        timestamped_user_events(log)
        .withColumnsRenamed({**WAREHOUSE_COLUMN_MAPPING, "ts": "last_seen"})
        .groupBy("user_id")
        .agg(F.max(struct(*_RECENCY_ORDER)).alias("latest"))
        .select("user_id", "latest.*")
        .select(*CURRENT_USERS.schema.names)
    )


def upsert_users(users_table: MergeOnReadTable, new_events: DataFrame) -> DataFrame:
    """Upsert `current_users` from new events; late-arriving events never overwrite newer data.

    Returns `user_id` and `change` (`inserted` or `updated`) for each changed user. Only changed
    rows are written.
    """
    incoming_users = materialize(current_users(new_events))
    existing_users = users_table.rows_of(incoming_users.select("user_id"))
    stored_versions = existing_users.select(
        "user_id", struct(*_RECENCY_ORDER).alias("stored")
    )
    changed_users = materialize(
        incoming_users.join(stored_versions, "user_id", "left")
        .where(isnull("stored") | (struct(*_RECENCY_ORDER) > col("stored")))
        .withColumn("change", when(isnull("stored"), "inserted").otherwise("updated"))
        .drop("stored")
    )
    if not changed_users.isEmpty():
        users_table.revise(changed_users)
    return changed_users.select("user_id", "change")


def build_level_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, without gaps or overlaps.

    `valid_to` is exclusive, and null for the current period. If several levels share a timestamp,
    the maximum is used.
    """
    levels_by_ts = (
        timestamped_user_events(log)
        .where(isnotnull("level"))
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    level_changes = materialize(
        with_previous(levels_by_ts, ["user_id"], "ts", HOUR_MS)
        .where(~col("level").eqNullSafe(col("previous.level")))
        .select("user_id", "level", col("ts").alias("valid_from"))
    )
    periods = scan(
        level_changes,
        ["user_id"],
        "valid_from",
        HOUR_MS,
        version=Running("sum", lit(1), "through"),
        valid_to=Running("min", col("valid_from"), "after"),
    )
    return periods.select(
        "user_id",
        col("version").cast("int"),
        "level",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
