"""Daily paid subscriber counts and subscription changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lag, struct, when

from playmart.events import CLOSE_ACCOUNT, PAID, timestamped_user_events
from playmart.functions.epoch import day_to_date, epoch_day


def compute_daily_subscriber_changes(log: DataFrame) -> DataFrame:
    """Count end-of-day `paying` users and state transitions for each UTC day with events.

    A user's state comes from their latest event with a level or an account closure. Timestamp ties
    are broken by closure first, then by the greatest level. Transitions are relative to the
    previous day: `joined` (no state to paid), `upgraded` (any other state to paid), and
    `downgraded` or `closed` (from paid).
    """
    is_closure = col("page").eqNullSafe(CLOSE_ACCOUNT)
    last_event = F.max(struct("ts", is_closure.alias("closes"), "level"))
    state = (
        when(last_event["closes"], "closed")
        .when(last_event["level"] == PAID, "paid")
        .otherwise("other")
    )
    # Both windows have at most one row per day in each partition, regardless of data volume.
    daily_states = (
        timestamped_user_events(log)
        .where(isnotnull("level") | is_closure)
        .groupBy("user_id", epoch_day("ts").alias("day"))
        .agg(state.alias("state"))
        .withColumn(
            "before", lag("state").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    previous_state = col("before")
    current_state = col("state")
    transitions = {
        "joined": previous_state.isNull() & (current_state == "paid"),
        "upgraded": (previous_state != "paid") & (current_state == "paid"),
        "downgraded": (previous_state == "paid") & (current_state == "other"),
        "closed": (previous_state == "paid") & (current_state == "closed"),
    }
    net_change = expr("joined + upgraded - downgraded - closed")
    return (
        daily_states.groupBy("day")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in transitions.items()
            )
        )
        .withColumn("paying", F.sum(net_change).over(Window.orderBy("day")))
        .select(day_to_date("day").alias("day"), "paying", *transitions)
    )
