"""Tests for report options and edge cases not covered by the SQL definitions alone."""

from random import Random

import pytest

from playmart.analytics import queries as analytics
from playmart.definitions import get_sql_definition
from playmart.matching import queries as matching
from playmart.plans.queries import join_plays_catalog
from playmart.similarity import colistening
from playmart.similarity import queries as similarity
from tests.awkward import write_delivery
from tests.support import (
    query_reference_rows,
    assert_same_table,
    to_multiset,
    make_event,
    count_rows_per_task,
    run_sql,
    song,
)


def assert_matches_sql_definition(result_df, query, data_dir: str) -> None:
    expected = run_sql(data_dir, get_sql_definition(query))
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: four sessions covering most of the catalog, plus many short ones."""
    rng = Random(0)
    catalog = [
        song(song_id=f"S{n}", title=f"T{n}", artist_id=f"A{n % 40}") for n in range(120)
    ]
    session_sizes = [100, 90, 80, 70] + [rng.randrange(1, 7) for _ in range(80)]
    events = [
        make_event(sessionId=session_id, song=f"T{n}")
        for session_id, size in enumerate(session_sizes)
        for n in rng.sample(range(120 if size > 10 else 30), size)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_delivery(data_dir, {"song_catalog": catalog, "activity_log": events})


@pytest.mark.parametrize("name", ["similar_songs", "frequent_artist_sets"])
def test_oversized_sessions_are_counted_without_pair_expansion(
    spark, crowded_dir, name
):
    result_df = getattr(colistening, name)(
        join_plays_catalog(spark, crowded_dir), giant_items=20
    )
    assert_matches_sql_definition(result_df, getattr(similarity, name), crowded_dir)


@pytest.mark.parametrize("giants", [40, 100])
def test_overlapping_oversized_sessions_are_paired_across_multiple_tasks(
    spark, tmp_path, monkeypatch, giants
):
    rng = Random(giants)
    session_sizes = [rng.randrange(30, 110) for _ in range(giants)] + [4] * 50
    tables = {
        "song_catalog": [song(song_id=f"S{n}", title=f"T{n // 2}") for n in range(300)],
        "activity_log": [
            make_event(sessionId=session_id, song=f"T{n}")
            for session_id, size in enumerate(session_sizes)
            for n in rng.sample(range(150), size)
        ],
    }
    data_dir = write_delivery(tmp_path, tables)
    tile_dfs = []
    original_tiles_between = colistening.tiles_between
    monkeypatch.setattr(colistening, "_TILE_MASKS", 70)
    monkeypatch.setattr(
        colistening,
        "tiles_between",
        lambda *args: tile_dfs.append(original_tiles_between(*args)) or tile_dfs[0],
    )
    result_df = colistening.similar_songs(
        join_plays_catalog(spark, data_dir), giant_items=20
    )
    assert_matches_sql_definition(result_df, similarity.similar_songs, data_dir)
    assert len(count_rows_per_task(tile_dfs[0])) == 8


def test_nearest_neighbours_are_exact_in_dense_and_sparse_regions(spark, tmp_path):
    rng = Random(1)
    spreads = [0.0] * 40 + [0.00005] * 80 + [0.01] * 80 + [1.5] * 100
    catalog = [
        song(
            artist_id=f"A{n}",
            artist_latitude=60 + rng.uniform(-spread, spread),
            artist_longitude=rng.choice([-1, 1]) * (180 - rng.uniform(0, spread)),
        )
        for n, spread in enumerate(spreads)
    ]
    data_dir = write_delivery(tmp_path, {"song_catalog": catalog})
    assert_matches_sql_definition(
        similarity.nearby_artists(spark, data_dir), similarity.nearby_artists, data_dir
    )


def test_segment_filter_keeps_all_titles_within_edit_distance_two(spark, tmp_path):
    rng = Random(2)

    def make_random_title() -> str:
        return "".join(rng.choices("abC🎵", k=rng.randrange(9)))

    tables = {
        "song_catalog": [
            song(song_id=f"S{n}", title=make_random_title()) for n in range(60)
        ],
        "activity_log": [make_event(song=make_random_title()) for _ in range(600)],
    }
    data_dir = write_delivery(tmp_path, tables)
    query = matching.match_titles_fuzzy
    assert_matches_sql_definition(query(spark, data_dir), query, data_dir)


def test_plays_cube_accepts_custom_attributes(spark, awkward_dir):
    cube_df = analytics.plays_cube(spark, awkward_dir, ["location", "hour"])
    reference_sql = """
        SELECT grouping(location, h), location, h, count(*), count(DISTINCT nullif(user_id, ''))
        FROM (SELECT *, hour(epoch_ms(start_time)) AS h FROM songplays) GROUP BY CUBE (location, h)
    """
    assert to_multiset(cube_df) == to_multiset(
        query_reference_rows(awkward_dir, reference_sql)
    )


def test_breakdown_limits_to_top_n_and_rejects_unknown_attributes(spark, awkward_dir):
    top_df = analytics.analyze_song_plays(spark, awkward_dir, ["user_id"], top=3)
    reference_sql = (
        "SELECT user_id, count(*) FROM songplays GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3"
    )
    assert [row[1:3] for row in sorted(top_df.collect())] == query_reference_rows(
        awkward_dir, reference_sql
    )
    with pytest.raises(ValueError, match="unknown attributes"):
        analytics.analyze_song_plays(spark, awkward_dir, ["colour"])
