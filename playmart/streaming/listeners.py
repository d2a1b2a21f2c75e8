"""Streaming jobs for user state, listening sessions and reactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, struct, when

from playmart import events
from playmart.events import (
    SESSION_KEY,
    is_play,
    is_play_with_track,
    timestamped_user_events,
)
from playmart.functions.epoch import HOUR_MS, MINUTE_MS, floor_div
from playmart.operators.joins import lookup, prefilter, null_safe_anti_join
from playmart.operators.ordered import as_of_within, merge_spans
from playmart.schemas import LONG, STRING, schema_of
from playmart.sources.layouts import (
    Layout,
    by_day,
    may_overlap_periods,
    collect_distinct_periods,
)
from playmart.sources.scratch import materialize
from playmart.streaming.job import (
    StreamJob,
    rows_of_periods,
    get_affected_periods,
    with_adjacent_periods,
)

USER_STATES_LAYOUT = Layout(
    schema_of(
        user_id=STRING,
        first_seen=LONG,
        last_seen=LONG,
        last_level=schema_of(ts=LONG, level=STRING),
        last_play=schema_of(ts=LONG, artist=STRING, song=STRING),
    ),
    sort_by="user_id",
)
PLAY_TIMESTAMPS_LAYOUT = Layout(
    schema_of(user_id=STRING, ts=LONG), by_day("ts"), sort_by="ts"
)
SESSION_SPANS_LAYOUT = Layout(
    schema_of(user_id=STRING, start_time=LONG, end_time=LONG, plays=LONG),
    by_day("start_time"),
)
SESSION_FRAGMENTS_LAYOUT = Layout(
    schema_of(
        user_id=STRING, hour_start=LONG, start_time=LONG, end_time=LONG, plays=LONG
    ),
    by_day("hour_start"),
)
SESSION_EVENTS_LAYOUT = Layout(
    schema_of(
        user_id=STRING,
        session_id=LONG,
        ts=LONG,
        page=STRING,
        artist=STRING,
        song=STRING,
    ),
    by_day("ts"),
    sort_by="ts",
)
REACTIONS_LAYOUT = Layout(
    schema_of(
        user_id=STRING,
        session_id=LONG,
        reaction_time=LONG,
        reaction=STRING,
        play_time=LONG,
        artist=STRING,
        song=STRING,
    ),
    by_day("reaction_time"),
)

SESSION_GAP_MS = 30 * MINUTE_MS
MAX_REACTION_DELAY_MS = 10 * MINUTE_MS


class UserStates(StreamJob):
    """Maintain one row per user with their current level and last song, from log events.

    Each value is stored with its event time, so a late event cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.users = self.revised_table("user_states", USER_STATES_LAYOUT, "user_id")

    def narrow(self, stream: DataFrame) -> DataFrame:
        return timestamped_user_events(stream).select(
            "user_id",
            col("ts").alias("first_seen"),
            col("ts").alias("last_seen"),
            when(isnotnull("level"), struct("ts", "level")).alias("last_level"),
            when(is_play_with_track(), struct("ts", "artist", "song")).alias(
                "last_play"
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(self._combine(batch))
        existing = materialize(self.users.rows_of(incoming.select("user_id")))
        changed = materialize(
            null_safe_anti_join(self._combine(existing.unionByName(incoming)), existing)
        )
        if not changed.isEmpty():
            self.users.revise(changed)

    def result(self) -> DataFrame:
        """Return the current state of each user."""
        return self.users.read().select(
            "user_id",
            "first_seen",
            "last_seen",
            "last_level.level",
            col("last_play.artist").alias("last_artist"),
            col("last_play.song").alias("last_song"),
        )

    @staticmethod
    def _combine(states: DataFrame) -> DataFrame:
        latest_aggs = (
            F.max(name).alias(name) for name in ("last_seen", "last_level", "last_play")
        )
        return states.groupBy("user_id").agg(
            F.min("first_seen").alias("first_seen"), *latest_aggs
        )


class ListeningSessions(StreamJob):
    """Sessionize each user's play events, splitting on inactivity gaps of over 30 minutes.

    A late play can extend a session or merge two sessions of any length. To avoid rereading their
    plays, each user-hour is stored as at most two session fragments in `pieces`. A batch recomputes
    the fragments of its affected user-hours and re-merges only the sessions near those hours.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.instants = self.table("seen_instants", PLAY_TIMESTAMPS_LAYOUT)
        self.pieces = self.revised_table(
            "session_pieces", SESSION_FRAGMENTS_LAYOUT, "user_id", "hour_start"
        )
        self.sessions = self.revised_table(
            "sessions", SESSION_SPANS_LAYOUT, "user_id", "start_time"
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return timestamped_user_events(stream).where(is_play()).select("user_id", "ts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        play_times = materialize(batch.distinct())
        self.instants.append_missing(play_times)
        affected_hours = get_affected_periods(play_times, ["user_id"], "ts", HOUR_MS)
        self.pieces.revise(
            self._cut(rows_of_periods(self.instants, affected_hours, "ts", HOUR_MS))
        )

        stale_sessions = materialize(self._sessions_near(affected_hours))
        hour_start = col("period") * HOUR_MS
        time_ranges = materialize(
            self._by_hour(stale_sessions, margin=0).union(
                affected_hours.select(
                    "user_id", hour_start, hour_start + (HOUR_MS - 1), "period"
                )
            )
        )
        hours = time_ranges.select(*affected_hours.columns).distinct()
        fragments = rows_of_periods(self.pieces, hours, "hour_start", HOUR_MS)
        # A session's first and last hour can also contain a fragment of an unaffected session.
        matched = lookup(
            fragments,
            time_ranges.toDF("user_id", "first", "last", "period"),
            affected_hours.columns,
        )
        matched = matched.where("start_time BETWEEN first AND last").select(
            *SESSION_SPANS_LAYOUT.schema.names
        )
        sessions = merge_spans(matched.distinct(), ["user_id"], "plays", SESSION_GAP_MS)
        self.sessions.revise(sessions, removed=stale_sessions)

    def result(self) -> DataFrame:
        """Return the stored sessions, including those that may still be open."""
        return self.sessions.read()

    def _sessions_near(self, affected_hours: DataFrame) -> DataFrame:
        """Return the stored sessions within one hour of their user's affected hours."""
        hours = collect_distinct_periods(
            with_adjacent_periods(affected_hours.select("period"), 1, 1), col("period")
        )
        may_overlap = may_overlap_periods(
            col("start_time"), col("end_time"), hours, HOUR_MS
        )
        candidates = prefilter(
            self.sessions.read().where(may_overlap), affected_hours.select("user_id")
        )
        matched = lookup(
            self._by_hour(candidates, margin=1),
            affected_hours,
            affected_hours.columns,
            "left_semi",
        )
        return matched.drop("period").distinct()

    @staticmethod
    def _by_hour(sessions: DataFrame, margin: int) -> DataFrame:
        first_hour, last_hour = (
            floor_div(time_col, HOUR_MS) for time_col in ("start_time", "end_time")
        )
        hours = explode(sequence(first_hour - margin, last_hour + margin)).alias(
            "period"
        )
        return sessions.select("user_id", "start_time", "end_time", hours)

    @staticmethod
    def _cut(play_times: DataFrame) -> DataFrame:
        spans = play_times.select(
            "user_id", col("period") * HOUR_MS, "ts", "ts", lit(1)
        )
        key_cols = ["user_id", "hour_start"]
        return merge_spans(
            spans.toDF(*SESSION_FRAGMENTS_LAYOUT.schema.names),
            key_cols,
            "plays",
            SESSION_GAP_MS,
        )


class PlayFeedback(StreamJob):
    """Attribute each like or dislike to the last song started in the preceding ten minutes.

    Plays and reactions arrive in one stream of log events. A play that arrives after its reaction
    updates the stored row.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = self.table("seen_session_events", SESSION_EVENTS_LAYOUT)
        self.reactions = self.revised_table(
            "reactions", REACTIONS_LAYOUT, *SESSION_KEY, "reaction_time"
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        is_relevant = is_play_with_track() | col("page").isin(
            events.LIKE, events.DISLIKE
        )
        return (
            events.session_events(stream)
            .where(is_relevant)
            .select(*SESSION_EVENTS_LAYOUT.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        self.events.append_missing(incoming)
        # A play can affect reactions in its own period and the next; both need a one-period lookback.
        batch_periods = get_affected_periods(
            incoming, SESSION_KEY, "ts", MAX_REACTION_DELAY_MS
        )
        read_periods = with_adjacent_periods(batch_periods, 1, 1)
        update_periods = with_adjacent_periods(batch_periods, after=1)
        stored_events = materialize(
            rows_of_periods(self.events, read_periods, "ts", MAX_REACTION_DELAY_MS)
        )
        plays = stored_events.where(is_play()).select(
            *SESSION_KEY, "ts", "artist", "song"
        )
        reactions = lookup(
            stored_events.where(~is_play()),
            update_periods,
            batch_periods.columns,
            "left_semi",
        )
        reactions = reactions.select(*SESSION_KEY, "ts", "page")
        self.reactions.revise(
            as_of_within(
                reactions, plays, SESSION_KEY, "ts", MAX_REACTION_DELAY_MS
            ).select(
                *SESSION_KEY,
                col("ts").alias("reaction_time"),
                col("page").alias("reaction"),
                col("latest.ts").alias("play_time"),
                "latest.artist",
                "latest.song",
            )
        )

    def result(self) -> DataFrame:
        """Return the stored reactions."""
        return self.reactions.read()
