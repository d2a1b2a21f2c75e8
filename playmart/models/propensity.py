"""Churn and upgrade propensity models for the four weeks following a cutoff.

Features come from each user's activity in the four weeks before the cutoff. The model is a logistic
regression trained on the same features at earlier cutoffs, whose labels are already known.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from playmart import events
from playmart.functions.epoch import DAY_MS, floor_div
from playmart.operators.learning import repartition_deterministically
from playmart.sources.scratch import cached, materialize

PERIOD_DAYS = 28
# Offset of each training cutoff, in days before the prediction cutoff.
_TRAINING_SHIFTS = [PERIOD_DAYS, PERIOD_DAYS + 7, PERIOD_DAYS + 14]
_FEATURE_PAGES = [
    events.PLAY,
    events.LIKE,
    events.DISLIKE,
    events.ADVERT,
    events.ERROR,
    events.UPGRADE,
    events.CONFIRM_UPGRADE,
    events.DOWNGRADE,
    events.CONFIRM_DOWNGRADE,
    events.CLOSE_ACCOUNT,
]


def predict_churn(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return each recent listener's churn `probability` and observed `churned` label."""
    listeners = _build_snapshots(log, cutoff_ms).where(
        _visit_count("before", events.PLAY) > 0
    )
    return _predict(listeners, (_visit_count("after", events.PLAY) == 0), "churned")


def predict_upgrade(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return each recent free user's upgrade `probability` and observed `upgraded` label."""
    free_users = _build_snapshots(log, cutoff_ms).where(col("level") == events.FREE)
    return _predict(
        free_users, _visit_count("after", events.CONFIRM_UPGRADE) > 0, "upgraded"
    )


def _visit_count(counts_column: str, page: str) -> Column:
    return col(counts_column)[_FEATURE_PAGES.index(page)]


def _build_snapshots(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Build one row per user and cutoff in a single log scan; `shift` 0 is the prediction cutoff."""
    start_ms = cutoff_ms - (max(_TRAINING_SHIFTS) + PERIOD_DAYS) * DAY_MS
    level_at = when(isnotnull("level"), struct("ts", "level"))
    daily_activity = (
        events.timestamped_user_events(log)
        .where((col("ts") >= start_ms) & (col("ts") < cutoff_ms + PERIOD_DAYS * DAY_MS))
        .select("user_id", "ts", "page", "level")
        .distinct()
        .groupBy("user_id", floor_div(col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            array(*(count_if(col("page") == page) for page in _FEATURE_PAGES)).alias(
                "visits"
            ),
            F.max(level_at).alias("level_at"),
        )
    )
    relative_day = col("day") + col("shift")
    is_before_cutoff = relative_day < 0

    def sum_visits_if(condition: Column) -> Column:
        page_counts = (
            when(condition, _visit_count("visits", page)).otherwise(0)
            for page in _FEATURE_PAGES
        )
        return array(*map(F.sum, page_counts))

    return (
        daily_activity.withColumn("shift", explode(lit([0, *_TRAINING_SHIFTS])))
        .where(relative_day.between(-PERIOD_DAYS, PERIOD_DAYS - 1))
        .groupBy("user_id", "shift")
        .agg(
            sum_visits_if(is_before_cutoff).alias("before"),
            sum_visits_if(~is_before_cutoff).alias("after"),
            F.max(when(is_before_cutoff, col("level_at")))["level"].alias("level"),
            count_if(is_before_cutoff).alias("active_days"),
            count_if(relative_day.between(-7, -1)).alias("active_days_last_week"),
            F.min(when(is_before_cutoff, relative_day)).alias("first_day"),
            F.max(when(is_before_cutoff, relative_day)).alias("last_day"),
        )
    )


def _feature_vector() -> Column:
    # Smooth the denominator with a pseudocount so that one event cannot produce an extreme rate.
    smoothed_plays = _visit_count("before", events.PLAY) + 20
    rate_pages = (events.LIKE, events.DISLIKE, events.ADVERT, events.UPGRADE)
    return array_to_vector(
        array(
            *(log1p(_visit_count("before", page)) for page in _FEATURE_PAGES),
            *(_visit_count("before", page) / smoothed_plays for page in rate_pages),
            log1p("active_days"),
            log1p("active_days_last_week"),
            col("first_day"),
            col("last_day"),
            col("level").eqNullSafe(events.PAID).cast("double"),
        )
    )


def _predict(snapshots: DataFrame, label: Column, label_name: str) -> DataFrame:
    examples = materialize(
        snapshots.select(
            "user_id",
            "shift",
            _feature_vector().alias("features"),
            label.cast("double").alias("label"),
        )
    )
    training_df = examples.where("shift > 0")
    scoring_df = examples.where("shift = 0")
    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        with cached(
            repartition_deterministically(
                training_df, ["user_id", "shift"], num_examples
            )
        ) as cached_df:
            model = LogisticRegression(regParam=0.1, maxIter=50, tol=1e-4).fit(
                cached_df
            )
        # Round off floating-point noise from the nondeterministic summation order across tasks.
        probability = F.round(vector_to_array(col("probability"))[1], 9)
        scoring_df = model.transform(scoring_df)
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "user_id",
        probability.alias("probability"),
        (col("label") == 1).alias(label_name),
    )
