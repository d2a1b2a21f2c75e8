"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict
from itertools import combinations
from random import Random
from unittest.mock import Mock

import pytest

from playmart.plans.star import build_songplays
from playmart.sketches import lookalikes, queries
from tests.support import query_reference_rows, to_multiset, make_df


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    """Map each row's leading columns, which must form a unique key, to its last column."""
    values_by_key = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def brute_force_similar_pairs(plays) -> set[tuple]:
    songs_by_user = defaultdict(set)
    for user, song in plays:
        if user and song is not None:
            songs_by_user[user].add(song)
    eligible_users = sorted(
        user for user in songs_by_user if len(songs_by_user[user]) >= 10
    )
    overlaps = (
        (a, b, len(songs_by_user[a] & songs_by_user[b]))
        for a, b in combinations(eligible_users, 2)
    )
    scored_pairs = (
        (a, b, n, n / (len(songs_by_user[a]) + len(songs_by_user[b]) - n))
        for a, b, n in overlaps
    )
    return {pair for pair in scored_pairs if pair[-1] >= 0.5}


def test_monthly_artist_listeners(spark, data_dir):
    sql = """SELECT year, month, artist_id, count(DISTINCT user_id) FROM songplays
             WHERE start_time IS NOT NULL AND user_id <> '' AND artist_id <> '' GROUP BY ALL"""
    exact = index_by_key(query_reference_rows(data_dir, sql))
    estimates = index_by_key(queries.approx_artist_listeners(spark, data_dir).collect())
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_listeners_by_period(spark, data_dir):
    sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), epoch_ms(ts)))::DATE,
               count(DISTINCT userId)
        FROM (FROM activity_log UNION ALL FROM activity_delta),
             unnest(['day', 'week', 'month', 'all']) AS grains(grain)
        WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> '' GROUP BY ALL
    """
    estimates = index_by_key(queries.approx_listener_rollup(spark, data_dir).collect())
    assert estimates == pytest.approx(
        index_by_key(query_reference_rows(data_dir, sql)), rel=0.03, abs=1
    )


def test_audience_overlap(spark, data_dir):
    sql = """SELECT artist_id, list(DISTINCT user_id) FROM songplays
             WHERE user_id <> '' AND artist_id <> ''
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50"""
    audiences = {
        artist: set(users) for artist, users in query_reference_rows(data_dir, sql)
    }
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, intersection_size, union_size in rows:
        exact = len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b])
        assert (intersection_size, union_size) == pytest.approx(
            exact, abs=0.04 * exact[1]
        )


def test_session_quantiles(spark, data_dir):
    sql = """
        SELECT date_trunc('week', epoch_ms(start))::DATE, list(duration ORDER BY duration)
        FROM (SELECT min(ts) AS start, max(ts) - min(ts) AS duration FROM user_events
              WHERE session_id IS NOT NULL GROUP BY user_id, session_id) GROUP BY 1
    """
    durations_by_week = dict(query_reference_rows(data_dir, sql))
    rows = queries.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (w, p) for w in sorted(durations_by_week) for p in (50, 90, 99)
    ]
    for week, percentile, session_count, duration in rows:
        assert session_count == len(durations_by_week[week])
        ranks = [
            rank
            for rank, value in enumerate(durations_by_week[week], start=1)
            if value == duration
        ]
        assert (
            min(abs(rank - session_count * percentile / 100) for rank in ranks)
            <= 0.005 * session_count + 1
        )


def test_heavy_hitter_tracks(spark, data_dir):
    sql = """SELECT artist, song, count(*) FROM activity_log
             WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(query_reference_rows(data_dir, sql))
    total_plays = sum(exact.values())
    estimates = index_by_key(queries.approx_heavy_tracks(spark, data_dir).collect())
    assert {
        track for track, play_count in exact.items() if play_count >= total_plays / 500
    } <= estimates.keys()
    for track, play_count in estimates.items():
        assert abs(play_count - exact[track]) <= total_plays / 1_000 <= exact[track]


def test_similar_listeners(spark, data_dir):
    exact_pairs = brute_force_similar_pairs(
        query_reference_rows(data_dir, "SELECT user_id, song_id FROM songplays")
    )
    found_pairs = to_multiset(queries.approx_similar_listeners(spark, data_dir))
    assert found_pairs <= to_multiset(list(exact_pairs))
    assert len(exact_pairs) - len(found_pairs) <= math.ceil(len(exact_pairs) / 10)


def test_finds_play_farm_and_pairs_at_similarity_threshold(spark):
    rng = Random(0)
    farm_plays = [
        (f"farm{user}", f"F{song}")
        for user in range(15)
        for song in range(12 + user % 2)
    ]
    # Each user pair shares 8 of 16 songs (Jaccard 0.5), including the hit that every user plays.
    pair_plays = [
        (f"{side}{pair_id}", f"C{pair_id}-{song}")
        for pair_id in range(100)
        for side, songs in (("a", range(11)), ("b", range(4, 15)))
        for song in songs
    ]
    random_plays = [
        (f"x{n}", f"X{rng.randrange(500)}") for n in range(100) for _ in range(12)
    ]
    plays = (
        farm_plays
        + pair_plays
        + random_plays
        + [(user, song) for user in ("", None) for _, song in farm_plays]
    )
    plays += [(user, song) for user, _ in plays for song in ("hit", None)]

    exact_pairs = brute_force_similar_pairs(plays)
    found_pairs = to_multiset(
        lookalikes.find_similar_listeners(
            make_df(spark, plays, "user_id string, song_id string")
        )
    )
    assert len(exact_pairs) == 105 + 100 and found_pairs <= to_multiset(
        list(exact_pairs)
    )
    assert all(
        pair in found_pairs for pair in exact_pairs if pair[0].startswith("farm")
    )
    assert len(found_pairs) >= 105 + 92


def test_hot_buckets_are_split_without_losing_recall(spark, monkeypatch):
    # All users play the same seven hits. Only paired users share one more song, giving 8 of 16.
    plays = [
        (f"{side}{pair_id}", song)
        for pair_id in range(300)
        for side in "ab"
        for song in [
            *"ABCDEFG",
            f"both{pair_id}",
            *(f"{side}{pair_id}-{n}" for n in range(4)),
        ]
    ]
    verify_spy = Mock(wraps=lookalikes._verify)
    monkeypatch.setattr(lookalikes, "_verify", verify_spy)
    pairs_within_spy = Mock(wraps=lookalikes.pairs_within)
    monkeypatch.setattr(lookalikes, "pairs_within", pairs_within_spy)

    exact_pairs = brute_force_similar_pairs(plays)
    found_pairs = to_multiset(
        lookalikes.find_similar_listeners(
            make_df(spark, plays, "user_id string, song_id string")
        )
    )
    assert (
        len(exact_pairs) == 300
        and found_pairs <= to_multiset(list(exact_pairs))
        and len(found_pairs) >= 285
    )
    assert (
        max(to_multiset(pairs_within_spy.call_args.args[0].select("bucket")).values())
        <= lookalikes.HOT_BUCKET_THRESHOLD
    )
    assert verify_spy.call_args.args[0].count() < math.comb(600, 2) / 4


def test_sampling_preserves_complete_user_histories(spark, data_dir):
    sql = """
        SELECT userId, count(*), count(*) FILTER (page = 'NextSong' AND EXISTS (
            FROM song_catalog WHERE artist = artist_name AND song = title AND length = duration))
        FROM activity_log WHERE userId <> '' GROUP BY userId
    """
    all_users = to_multiset(query_reference_rows(data_dir, sql))
    sampled_users = to_multiset(queries.sample_inputs_by_user(spark, data_dir))
    assert sampled_users <= all_users
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )
