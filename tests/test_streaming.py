"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from collections import Counter
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from playmart.events import LIKE
from playmart.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.sources.files import build_stream_reader
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.scratch import materialize
from playmart.sources.tables import ParquetTable
from playmart.streaming import counts, listeners, queries
from playmart.streaming.counts import HourlyPlays, TrendingSongs
from playmart.streaming.ingest import LiveSongplays
from playmart.streaming.job import rows_of_periods
from playmart.streaming.listeners import ListeningSessions, PlayFeedback, UserStates
from tests.support import (
    NEW_YEAR_MS,
    SimulatedJobFailure,
    to_multiset,
    make_catalog_df,
    data_files,
    make_event,
    run_and_get_plan,
    make_df,
    make_log_df,
    count_rows_read,
    song,
)

QUERIES = {
    LiveSongplays: queries.stream_songplays,
    TrendingSongs: queries.stream_trending_songs,
    HourlyPlays: queries.stream_hourly_plays,
    ListeningSessions: queries.stream_listening_sessions,
    UserStates: queries.stream_user_state,
    PlayFeedback: queries.stream_play_feedback,
}


def feed(job, events: list[dict]):
    job.apply(job.narrow(make_log_df(job.spark, events)), batch_id=0)
    return to_multiset(job.result())


def test_stream_reads_log_from_multi_file_directory(spark, tmp_path):
    log_df = make_log_df(spark, [make_event(userId=str(user)) for user in range(5)])
    log_df.repartition(3).write.parquet(str(tmp_path / "activity_log.parquet"))
    assert queries.stream_user_state(spark, str(tmp_path)).count() == 5


def test_late_play_merges_sessions_across_days(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    step_ms = 30 * MINUTE_MS
    first_ts = NEW_YEAR_MS - 2 * DAY_MS + 5
    last_ts = NEW_YEAR_MS + DAY_MS + 5
    late_ts = NEW_YEAR_MS - step_ms + 5
    timestamps = range(first_ts, last_ts + 1, step_ms)
    other_session = ("other", first_ts + DAY_MS // 2, first_ts + DAY_MS // 2, 1)
    events = [make_event(ts=ts) for ts in timestamps if ts != late_ts] + [
        make_event(userId="other", ts=other_session[1])
    ]

    split_sessions = [
        ("7", first_ts, late_ts - step_ms, 95),
        ("7", late_ts + step_ms, last_ts, 49),
        other_session,
    ]
    assert feed(job, events) == to_multiset(split_sessions)
    assert feed(job, [make_event(ts=late_ts)]) == to_multiset(
        [("7", first_ts, last_ts, len(timestamps)), other_session]
    )


def test_late_play_corrects_attribution_of_next_day_reaction(spark, tmp_path):
    job = PlayFeedback(spark, str(tmp_path))
    reaction = ("7", 1, NEW_YEAR_MS, LIKE)
    window_start = NEW_YEAR_MS - 10 * MINUTE_MS
    unattributed = to_multiset([(*reaction, None, None, None)])
    assert (
        feed(job, [make_event(page=LIKE), make_event(ts=window_start - 1)])
        == unattributed
    )
    assert feed(job, [make_event(ts=window_start)]) == to_multiset(
        [(*reaction, window_start, "Ann", "Alpha")]
    )


def test_session_update_leaves_adjacent_session_intact(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    minutes = [40, 65, 110, 135, 160, 185, 210, 235]
    feed(job, [make_event(ts=minute * MINUTE_MS) for minute in minutes])
    expected_sessions = [
        ("7", 40 * MINUTE_MS, 65 * MINUTE_MS, 2),
        ("7", 110 * MINUTE_MS, 260 * MINUTE_MS, 7),
    ]
    assert feed(job, [make_event(ts=260 * MINUTE_MS)]) == to_multiset(expected_sessions)


@pytest.mark.parametrize(
    "job_type", [HourlyPlays, TrendingSongs, ListeningSessions, PlayFeedback]
)
def test_late_event_does_not_reprocess_unrelated_history(
    spark, tmp_path, monkeypatch, job_type
):
    catalog_df = make_catalog_df(spark, [song(), song(song_id="S2", title="Other")])
    job = job_type(spark, str(tmp_path), *[catalog_df] * (job_type is TrendingSongs))
    timestamps = [NEW_YEAR_MS + hour * HOUR_MS for hour in range(24 * 12)]
    history = [
        make_event(ts=ts, userId=user, song="Other")
        for ts in timestamps
        for user in "abc"
    ]
    result_before = feed(
        job,
        [
            *history,
            make_event(ts=timestamps[100]),
            make_event(ts=timestamps[100] + 9, page=LIKE),
        ],
    )
    files_before = data_files(tmp_path)
    reprocessed_counts = []

    def record_reprocessed_count(*args):
        df = rows_of_periods(*args)
        reprocessed_counts.append(df.count())
        return df

    for module in (counts, listeners):
        monkeypatch.setattr(module, "rows_of_periods", record_reprocessed_count)
    assert feed(job, [make_event(ts=timestamps[100] + 5)]) != result_before
    assert 0 < sum(reprocessed_counts) <= 5
    assert files_before.items() < data_files(tmp_path).items()


def test_period_range_lookup_does_not_enumerate_neighbours(
    spark, tmp_path, no_broadcast
):
    slots = [
        (p * counts.SLIDE_MS, song_id, 1) for p in range(-4, 54) for song_id in "ab"
    ]
    table = ParquetTable(spark, str(tmp_path), counts.SLOT_COUNTS_LAYOUT)
    table.replace(make_df(spark, slots, counts.SLOT_COUNTS_LAYOUT.schema))
    lookup_keys = [("a", 0), ("a", 1), ("a", 47), ("b", 20), ("c", 5)]
    keys_df = make_df(spark, lookup_keys, "song_id string, period long")
    result_df = rows_of_periods(table, keys_df, "slot_start", counts.SLIDE_MS, reach=3)
    expected = {
        (song_id, period + offset)
        for song_id, period in lookup_keys[:-1]
        for offset in range(-3, 4)
    }
    assert to_multiset(result_df.select("song_id", "period")) == to_multiset(
        list(expected)
    )
    assert "Aggregate" not in run_and_get_plan(result_df)


def test_trending_songs_do_not_reread_new_day_partitions(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    job = TrendingSongs(spark, str(tmp_path), make_catalog_df(spark, [song()]))
    play_count = 1_000
    for day in (0, 1):
        events = [
            make_event(ts=day * DAY_MS + minute * MINUTE_MS)
            for minute in range(play_count)
        ]
        batch_df = job.narrow(materialize(make_log_df(spark, events)))
        # Allow two scans of the batch, two scans of its facts and a few aggregate rows.
        assert (
            play_count
            < count_rows_read(spark, partial(job.apply, batch_df, day))
            < 4.1 * play_count
        )


@pytest.mark.parametrize(
    "last_step", [(ParquetTable, "append"), (MergeOnReadTable, "revise")]
)
def test_trending_counts_are_correct_across_existing_and_new_days(
    spark, tmp_path, stop_at, last_step
):
    song_ids_by_title = {"Alpha": "S1", "Other": ""}
    songs = [song(), song(), song(song_id="", title="Other"), song(song_id=None)]
    job = TrendingSongs(spark, str(tmp_path), make_catalog_df(spark, songs))
    ignored_events = [make_event(ts=None), make_event(song=None), make_event(page=None)]
    first_batch = [
        make_event(ts=hour * HOUR_MS, userId=None) for hour in (-1, 0, 0, 23, 48, 71)
    ]
    hours = (-25, 23, 24, 47, 72, 96, 200)
    second_batch = first_batch[:2] + [
        make_event(ts=hour * HOUR_MS, song=title)
        for hour in hours
        for title in song_ids_by_title
    ]

    assert not feed(job, ignored_events)
    stop_at(*last_step, after=True)
    with pytest.raises(SimulatedJobFailure):
        feed(job, first_batch)
    for events in (first_batch, second_batch + ignored_events):
        feed(job, events)
    facts = {
        (play["ts"], song_ids_by_title[play["song"]], play["userId"])
        for play in first_batch + second_batch
    }
    expected_counts = Counter(
        ((ts // counts.SLIDE_MS - offset) * counts.SLIDE_MS, song_id)
        for ts, song_id, _ in facts
        for offset in range(4)
    )
    assert to_multiset(job.windows.read()) == to_multiset(
        [(*key, play_count) for key, play_count in expected_counts.items()]
    )
