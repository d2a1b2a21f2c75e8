"""Check report boundary conditions against hand-computed results."""

from datetime import date

import pytest

from playmart.definitions import all_queries
from playmart.events import CLOSE_ACCOUNT, CONFIRM_UPGRADE, UPGRADE
from playmart.functions.epoch import DAY_MS, WEEK_MS, midnight_ms
from tests.awkward import write_delivery
from tests.support import to_multiset, make_event, song

MONDAYS = [date(2021, 1, day) for day in (4, 11, 18, 25)]
T = midnight_ms(MONDAYS[0])


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, log: list[dict], catalog: tuple[dict, ...] = (song(),)):
        data_dir = write_delivery(
            tmp_path, {"activity_log": log, "song_catalog": list(catalog)}
        )
        return to_multiset(all_queries()[name](spark, data_dir))

    return run_report


def test_funnel_stages_require_strictly_increasing_timestamps(report):
    stages = [{}, {"page": UPGRADE}, {"page": CONFIRM_UPGRADE}, {"level": "paid"}]
    offsets = {
        "all": (0, 1, 2, 3),
        "one": (0, 0, 1, 2),
        "two": (0, 1, 1, 2),
        "three": (0, 1, 2, 2),
    }
    log = [
        make_event(userId=u, ts=T + t, **s)
        for u in offsets
        for t, s in zip(offsets[u], stages)
    ]
    assert report("upgrade_funnel", log) == to_multiset([(MONDAYS[0], 4, 3, 2, 1)])


def test_cohorts_start_at_monday_midnight_and_omit_inactive_weeks(report):
    offsets = {
        "a": (0, WEEK_MS - 1, 2 * WEEK_MS),
        "b": (WEEK_MS - 1,),
        "c": (WEEK_MS,),
        "": (0,),
    }
    log = [make_event(userId=user, ts=T + t) for user in offsets for t in offsets[user]]
    expected = [
        (MONDAYS[0], 0, 2, 2, 1.0),
        (MONDAYS[0], 2, 2, 1, 0.5),
        (MONDAYS[1], 0, 1, 1, 1.0),
    ]
    assert report("cohort_retention", log) == to_multiset(expected)


def test_sessions_sharing_an_endpoint_overlap_but_adjacent_sessions_do_not(report):
    intervals = [("A", 0, 10), ("B", 10, 20), ("C", 21, 30), ("C", 25, 26), ("", 0, 30)]
    log = [
        make_event(sessionId=session_id, location=location, ts=T + t)
        for session_id, (location, *endpoints) in enumerate(intervals)
        for t in endpoints
    ]
    assert report("overlapping_sessions", log) == to_multiset([("7", 1, 2, 2)])


def test_previous_position_is_null_after_week_off_chart(report):
    weeks = ["AAB", "B", "ABB", "AB"]
    log = [
        make_event(song=t, ts=T + w * WEEK_MS + n)
        for w in range(4)
        for n, t in enumerate(weeks[w])
    ]
    assert report(
        "weekly_song_chart", log, [song(song_id=t, title=t) for t in "AB"]
    ) == to_multiset(
        [
            (MONDAYS[0], 1, "A", 2, None, 1, 1),
            (MONDAYS[0], 2, "B", 1, None, 2, 1),
            (MONDAYS[1], 1, "B", 1, 2, 1, 2),
            (MONDAYS[2], 1, "B", 2, 1, 1, 3),
            (MONDAYS[2], 2, "A", 1, None, 1, 2),
            (MONDAYS[3], 1, "A", 1, 2, 1, 3),
            (MONDAYS[3], 2, "B", 1, 1, 1, 4),
        ]
    )


def test_play_of_exactly_thirty_seconds_is_not_a_skip(report):
    starts = [("A", 0), ("B", 30_000), ("C", 30_000), (None, 59_999), ("D", 60_000)]
    assert report(
        "song_skip_rates", [make_event(song=s, ts=T + t) for s, t in starts]
    ) == to_multiset(
        [
            ("Ann", "A", 1, 1, 0, 0.0),
            ("Ann", "B", 1, 1, 1, 1.0),
            ("Ann", "C", 1, 1, 1, 1.0),
            ("Ann", "D", 1, 0, 0, None),
        ]
    )


def test_two_second_duration_tolerance_is_inclusive(report):
    catalog = [song(song_id="S2"), song(song_id="S1", duration=204.5)]
    tracks = [
        (" ALPHA\t", 198.5),
        ("Alpha", 198.25),
        ("Alpha", 202.5),
        ("Álpha", 200.5),
    ]
    log = [make_event(song=title, length=length) for title, length in tracks]
    matches = [("S2", 2.0), (None, None), ("S1", 2.0), (None, None)]
    expected = [("Ann", *track, 1, *match) for track, match in zip(tracks, matches)]
    assert report("match_plays_lenient", log, catalog) == to_multiset(expected)


def test_level_history_breaks_timestamp_ties_by_max_level(report):
    levels = [
        (1, "free"),
        (2, "free"),
        (2, "paid"),
        (3, None),
        (4, "paid"),
        (5, "free"),
    ]
    periods = [
        (1, "free", 1, 2, False),
        (2, "paid", 2, 5, False),
        (3, "free", 5, None, True),
    ]
    log = [make_event(ts=ts, level=level) for ts, level in levels]
    assert report("user_level_history", log) == to_multiset(
        [("7", *period) for period in periods]
    )


def test_subscriber_movements_use_end_of_day_state(report):
    log = [
        make_event(userId="a", ts=T, level="free"),
        make_event(userId="a", ts=T + DAY_MS - 1, level="paid"),
        make_event(userId="b", ts=T, level="free"),
        make_event(userId="a", ts=T + DAY_MS, level="paid"),
        make_event(userId="a", ts=T + DAY_MS, level=None, page=CLOSE_ACCOUNT),
        make_event(userId="b", ts=T + DAY_MS, level="paid"),
        make_event(userId="a", ts=T + WEEK_MS, level="paid"),
        make_event(userId="b", ts=T + WEEK_MS, level="closed"),
    ]
    assert report("daily_subscriber_movements", log) == to_multiset(
        [
            (MONDAYS[0], 1, 1, 0, 0, 0),
            (date(2021, 1, 5), 1, 0, 1, 0, 1),
            (MONDAYS[1], 1, 0, 1, 1, 0),
        ]
    )
