"""Tests for the five star schema tables: edge-case semantics and query plans."""

import math
import re
from datetime import date

import pytest

from playmart import schemas
from playmart.plans import queries, star, views
from playmart.sources.delivery import DeliveryReader
from tests.support import (
    NEW_YEAR_MS,
    query_reference_rows,
    to_multiset,
    make_catalog_df,
    make_event,
    run_and_get_plan,
    make_log_df,
    song,
)


def make_songplays_df(spark, events, songs):
    return star.build_songplays(
        make_log_df(spark, events), make_catalog_df(spark, songs)
    )


def test_tables_match_published_schemas(spark):
    tables = star.build_star(
        make_log_df(spark, []), make_catalog_df(spark, [])
    ).tables()
    assert {name: df.schema for name, df in tables.items()} == schemas.STAR_TABLES


def test_users_include_all_pages_and_keep_distinct_variants(spark):
    events = [
        make_event(),
        make_event(),
        make_event(level="paid"),
        make_event(page="Home", userId="007"),
    ]
    users_df = star.build_users(
        make_log_df(spark, events + [make_event(userId=""), make_event(userId=None)])
    )
    expected = [
        ("7", "free"),
        ("7", "paid"),
        ("007", "free"),
        ("", "free"),
        (None, "free"),
    ]
    assert to_multiset(users_df.select("userid", "level")) == to_multiset(expected)


def test_plays_require_exact_page_match(spark):
    non_play_events = [
        make_event(page=page) for page in ("nextsong", "NextSong ", None)
    ]
    plays_df = star.build_plays(
        make_log_df(
            spark,
            [make_event(), make_event(), make_event(itemInSession=1), *non_play_events],
        )
    )
    assert to_multiset(plays_df.select("itemInSession")) == to_multiset([(0,), (1,)])


def test_time_includes_unmatched_plays_and_truncates_seconds_toward_zero(spark):
    timestamps = [NEW_YEAR_MS, NEW_YEAR_MS + 999, -1_500, None]
    plays = [make_event(ts=ts, song="Unlisted") for ts in timestamps]
    log_df = make_log_df(spark, [*plays, make_event(page="Home", ts=1)])
    assert to_multiset(star.build_time(log_df)) == to_multiset(
        [
            (NEW_YEAR_MS, "2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 6),
            (NEW_YEAR_MS + 999, "2021-01-01 00:00:00", 0, 1, 53, 1, 2021, 6),
            (-1_500, "1969-12-31 23:59:59", 23, 31, 1, 12, 1969, 4),
            (None,) * 8,
        ]
    )


def test_utc_offset_disambiguates_repeated_dst_hour(spark):
    before_dst_end_ms = 1_604_208_600_000
    log_df = make_log_df(
        spark,
        [
            make_event(ts=before_dst_end_ms),
            make_event(ts=before_dst_end_ms + 3_600_000),
            make_event(ts=None),
        ],
    )
    time_df = star.build_local_time(log_df, "America/New_York")
    expected = [(date(2020, 11, 1), 1, -240), (date(2020, 11, 1), 1, -300)]
    assert to_multiset(
        time_df.select("local_date", "hour", "utc_offset_minutes")
    ) == to_multiset(expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_catalog_join_requires_exact_key_match(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    songs = [
        song(),
        song(song_id="nan", duration=math.nan),
        song(song_id="zero", duration=0.0),
        song(song_id="null", title=None),
    ]
    unmatched_events = [
        make_event(artist="ann"),
        make_event(song="Alpha "),
        make_event(length=200.50001),
        make_event(song=None),
    ]
    facts_df = make_songplays_df(
        spark,
        [*unmatched_events, make_event(length=math.nan), make_event(length=-0.0)],
        songs,
    )
    assert to_multiset(facts_df.select("song_id")) == to_multiset([("nan",), ("zero",)])


def test_reissues_fan_out_and_retries_are_deduplicated(spark):
    songs = [song(), song(), song(year=1999), song(song_id="S2"), song(song_id=None)]
    facts_df = make_songplays_df(
        spark, [make_event(), make_event(), make_event(itemInSession=5)], songs
    )
    assert to_multiset(facts_df.select("song_id")) == to_multiset(
        [("S1",), ("S2",), (None,)]
    )


def test_projected_facts_match_full_fact_row_counts(spark):
    catalog_df = make_catalog_df(
        spark, [song(), song(title="Beta"), song(artist_id="A2")]
    )
    log_df = make_log_df(
        spark,
        [
            make_event(),
            make_event(song="Beta"),
            make_event(location=""),
            make_event(location=None),
        ],
    )
    expected_df = star.build_songplays(log_df, catalog_df).select("song_id")
    assert (
        to_multiset(star.select_facts(log_df, catalog_df, "song_id"))
        == to_multiset(expected_df)
        == {("S1",): 6}
    )


def test_songplay_ids_are_unique_and_leave_facts_unchanged(spark, awkward_dir):
    keyed_rows = queries.fact_surrogate_key(spark, awkward_dir).collect()
    assert len({row.songplay_id for row in keyed_rows} - {None}) == len(keyed_rows)
    assert to_multiset([row[1:] for row in keyed_rows]) == to_multiset(
        query_reference_rows(awkward_dir, "FROM songplays")
    )


def test_songplay_id_does_not_depend_on_other_rows(spark):
    single_play_df = star.with_songplay_id(
        make_songplays_df(spark, [make_event()], [song()])
    )
    events = [make_event(ts=n) for n in range(20)] + [make_event(), make_event()]
    assert (
        single_play_df.first()
        in star.with_songplay_id(make_songplays_df(spark, events, [song()])).collect()
    )


def test_reregistering_view_replaces_it(spark):
    catalog_df = make_catalog_df(spark, [song()])
    sql = "SELECT userid FROM users JOIN log_data USING (userid)"
    assert to_multiset(
        views.query_star(make_log_df(spark, [make_event()]), catalog_df, sql)
    ) == {("7",): 1}
    assert to_multiset(
        views.query_star(make_log_df(spark, [make_event(userId="8")]), catalog_df, sql)
    ) == {("8",): 1}


def test_fact_plan_uses_predicate_pushdown_and_column_pruning(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = run_and_get_plan(queries.fact_songplays(spark, small_dir))
    assert "EqualTo(page,NextSong)" in plan
    for forbidden_term in (
        "firstName",
        "artist_location",
        "Python",
        "NestedLoop",
        "Cartesian",
    ):
        assert forbidden_term not in plan


def test_reports_do_not_shuffle_track_or_user_agent_columns(spark, small_dir):
    reader = DeliveryReader(spark, small_dir)
    plan = run_and_get_plan(star.select_facts(reader.log, reader.catalog, "song_id"))
    (shuffle,) = re.findall(r"Exchange hashpartitioning.*fingerprint.*", plan)
    assert "user_agent" not in shuffle and "length" not in shuffle
