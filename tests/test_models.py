"""Tests that evaluate models on held-out data or synthetic plays with known structure."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from playmart import schemas
from playmart.functions.epoch import HOUR_MS, MINUTE_MS, WEEK_MS, midnight_ms
from playmart.models import (
    forecast,
    propensity,
    queries,
    recommend,
    release_years,
    segments,
)
from playmart.operators import joins, learning
from playmart.sources.delivery import DeliveryReader
from tests.support import (
    query_reference_rows,
    to_multiset,
    make_catalog_df,
    make_event,
    make_df,
    make_log_df,
    song,
)

CHURN_CUTOFF = midnight_ms(date(2020, 12, 28))
LISTENING_CUTOFF = midnight_ms(date(2021, 1, 11))
BEFORE_CUTOFF_SQL = f"ts >= {CHURN_CUTOFF - 4 * WEEK_MS} AND ts < {CHURN_CUTOFF}"
AFTER_CUTOFF_SQL = f"ts >= {CHURN_CUTOFF} AND ts < {CHURN_CUTOFF + 4 * WEEK_MS}"
LABEL_QUERIES = {
    "predict_churn": f"""
        SELECT user_id, NOT bool_or({AFTER_CUTOFF_SQL}) FROM user_events WHERE page = 'NextSong'
        GROUP BY user_id HAVING bool_or({BEFORE_CUTOFF_SQL})""",
    "predict_upgrade": f"""
        SELECT user_id, count(*) FILTER (page = 'Confirm Upgrade' AND {AFTER_CUTOFF_SQL}) > 0 FROM user_events
        GROUP BY user_id
        HAVING last(level ORDER BY ts, level) FILTER (level IS NOT NULL AND {BEFORE_CUTOFF_SQL}) = 'free'""",
}


@pytest.fixture(scope="module")
def planted_facts(spark):
    """Build sessions that each favour one of five genres (the song and artist ID prefix)."""
    rng, facts = Random(0), []
    for session_id in range(800):
        preferred_genre = rng.choice("abcde")
        for step in range(8):
            genre = preferred_genre if rng.random() < 0.85 else rng.choice("abcde")
            artist_id = f"{genre}{rng.randrange(15)}"
            song_id = f"{artist_id}-{rng.randrange(3)}"
            facts.append(
                (
                    step * MINUTE_MS,
                    f"u{session_id % 90}",
                    None,
                    song_id,
                    artist_id,
                    session_id,
                )
            )
    facts += [
        (None, "u1", None, "a1-1", "a1", 1),
        (5, "", None, "x", "x", 1),
        (None,) * 6,
    ]
    return make_df(spark, [(*fact, None, None) for fact in facts], schemas.FACT)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def get_validated_recommendations(spark, data_dir: str) -> tuple[dict, dict, dict]:
    """Validate recommendations and return the recommended, training and held-out songs by user."""
    sql = f"""SELECT user_id, song_id, start_time < {LISTENING_CUTOFF} FROM songplays
              WHERE user_id <> '' AND song_id IS NOT NULL AND start_time IS NOT NULL"""
    train = defaultdict(set)
    held_out = defaultdict(set)
    rows_by_user = defaultdict(list)
    for user, song_id, is_train in query_reference_rows(data_dir, sql):
        (train if is_train else held_out)[user].add(song_id)
    for row in sorted(queries.recommend_songs(spark, data_dir).collect()):
        rows_by_user[row.user_id].append(row)

    candidates = set().union(*train.values())
    assert rows_by_user.keys() <= train.keys()
    recommended = {user: {row.song_id for row in rows_by_user[user]} for user in train}
    for user, played in train.items():
        expected_count = min(10, len(candidates) - len(played))
        scores = [row.score for row in rows_by_user[user]]
        assert [row.position for row in rows_by_user[user]] == list(
            range(1, expected_count + 1)
        )
        assert len((recommended[user] & candidates) - played) == expected_count
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return recommended, train, held_out


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommended, train, held_out = get_validated_recommendations(spark, large_dir)
    listener_counts = Counter(
        song_id for played in train.values() for song_id in played
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline = {
        user: set(islice((s for s in ranked_songs if s not in train[user]), 10))
        for user in train
    }

    def count_hits(songs_by_user: dict) -> int:
        return sum(len(songs_by_user[user] & held_out[user]) for user in train)

    assert count_hits(recommended) > 1.2 * count_hits(baseline)


def test_recommendation_count_is_limited_by_available_candidates(spark, awkward_dir):
    recommended, _, _ = get_validated_recommendations(spark, awkward_dir)
    assert (
        min(map(len, recommended.values())) < 10 == max(map(len, recommended.values()))
    )


def test_recommendations_ignore_post_cutoff_plays_and_row_order(planted_facts):
    cutoff = 6 * MINUTE_MS
    train_df = planted_facts.where(col("start_time") < cutoff).repartition(3)
    full_result, train_result = (
        to_multiset(recommend.recommend_songs(df, cutoff))
        for df in (planted_facts, train_df)
    )
    assert full_result == train_result and len(full_result) == 90 * 10


@pytest.mark.parametrize(
    ("name", "least_area"), [("predict_churn", 0.7), ("predict_upgrade", 0.6)]
)
def test_propensity_models_meet_minimum_auc(spark, large_dir, name, least_area):
    result_df = getattr(queries, name)(spark, large_dir)
    assert to_multiset(result_df.drop("probability")) == to_multiset(
        query_reference_rows(large_dir, LABEL_QUERIES[name])
    )
    predictions = (
        result_df.toDF("user_id", "probability", "outcome").toArrow().to_pandas()
    )
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions.probability, predictions.outcome) >= least_area


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_propensity_models_handle_edge_case_rows(spark, awkward_dir, name):
    result_df = getattr(queries, name)(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(result_df.drop("probability")) == to_multiset(
        query_reference_rows(awkward_dir, LABEL_QUERIES[name])
    )


@pytest.mark.parametrize(
    "predict", [propensity.predict_churn, propensity.predict_upgrade]
)
def test_propensity_models_have_no_post_cutoff_data_leakage(spark, medium_dir, predict):
    log_df = DeliveryReader(spark, medium_dir).log
    full_result, train_result = (
        to_multiset(predict(df, CHURN_CUTOFF).select("user_id", "probability"))
        for df in (log_df, log_df.where(col("ts") < CHURN_CUTOFF))
    )
    assert (
        full_result == train_result
        and len({probability for _, probability in full_result}) > 10
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    rows = queries.forecast_hourly_plays(spark, large_dir).collect()
    sql = "SELECT ts - ts % 3600000, count(*) FROM plays GROUP BY 1"
    play_counts = Counter(dict(query_reference_rows(large_dir, sql)))
    hour_starts = range(LISTENING_CUTOFF, LISTENING_CUTOFF + 2 * WEEK_MS, HOUR_MS)
    baseline = [play_counts[start - WEEK_MS] for start in hour_starts[:168]] * 2
    expected = list(
        zip(hour_starts, baseline, (play_counts[start] for start in hour_starts))
    )
    assert (
        sorted((row.hour_start, row.baseline, row.actual) for row in rows) == expected
    )
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < 0.95 * sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_repeats_weekly_pattern_and_ignores_post_cutoff_plays(spark):
    history = [
        week * WEEK_MS + hour * HOUR_MS for week in (-3, -2, -1) for hour in (0, 0, 5)
    ]
    plays_df = make_df(
        spark, [(ts,) for ts in [*history, None, *[HOUR_MS] * 50]], "ts long"
    )
    rows = (
        forecast.forecast_hours(plays_df, cutoff_ms=0, hours=6)
        .orderBy("hour_start")
        .collect()
    )
    assert [row.forecast for row in rows] == pytest.approx([2, 0, 0, 0, 0, 1])


def test_release_year_imputation_beats_median_on_held_out_songs(spark, large_dir):
    songs = queries.impute_release_year(spark, large_dir).collect()
    median = statistics.median(
        s.known_year for s in songs if s.known_year and not s.held_out
    )
    held_out = [s for s in songs if s.held_out]
    error = sum(abs(s.predicted_year - s.known_year) for s in held_out)
    assert len(held_out) > 100 and error < 0.6 * sum(
        abs(median - s.known_year) for s in held_out
    )


def test_held_out_years_do_not_leak_into_imputation(spark):
    catalog = [
        song(song_id="S0", year=1900),
        song(song_id="S2", year=2000),
        song(song_id="S2", year=2005),
        song(song_id="S3", year=0),
        song(song_id="S4", year=1980, artist_id="A2", artist_name="Bo"),
        song(song_id="S5", year=None, artist_id="", artist_name="Bo"),
        song(song_id="S1", year=-5, artist_id=None, artist_name=None),
        song(song_id=None),
    ]
    assert to_multiset(
        release_years.impute_release_years(make_catalog_df(spark, catalog * 2))
    ) == to_multiset(
        [
            ("S0", 1900, True, 2000),
            ("S2", 2000, False, 2000),
            ("S3", None, False, 2000),
            ("S4", 1980, False, 1980),
            ("S5", None, False, 1980),
            ("S1", None, False, 1990),
        ]
    )


def test_segments_explain_most_variance_in_day_part_shares(spark, large_dir):
    users = queries.listener_segments(spark, large_dir).toArrow().to_pandas()
    shares = users[list(segments.DAY_PARTS)]
    within_cluster_sse = (
        ((shares - shares.groupby(users.segment).transform("mean")) ** 2).sum().sum()
    )
    assert set(users.segment) == {0, 1, 2, 3} and np.allclose(shares.sum(axis=1), 1)
    assert within_cluster_sse < 0.4 * ((shares - shares.mean()) ** 2).sum().sum()


def test_segments_are_numbered_from_night_to_evening(spark):
    hour_by_user = {
        "owl": 5,
        "twin": 0,
        "lark": 6,
        "noon": 12,
        "late": 23,
        "": 3,
        None: 3,
    }
    plays = [
        make_event(userId=user, ts=h * HOUR_MS + n)
        for user, h in hour_by_user.items()
        for n in range(10)
    ]
    plays += [make_event(userId="rare", ts=ts) for ts in [*range(9), None]]
    result_df = segments.segment_listeners(make_log_df(spark, plays)).select(
        "user_id", "segment"
    )
    assert dict(result_df.collect()) == {
        "owl": 0,
        "twin": 0,
        "lark": 1,
        "noon": 2,
        "late": 3,
    }


def test_pruned_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    interactions = {
        (f"u{u}", int(90 ** rng.random())) for u in range(60) for _ in range(1 + u)
    }
    listener_counts = Counter(song_id for _, song_id in interactions)
    community_counts = Counter(song_id % 7 for _, song_id in interactions)
    expected = []
    for user in sorted({user for user, _ in interactions}):
        user_counts = Counter(
            song_id % 7 for listener, song_id in interactions if listener == user
        )
        weights = {
            c: (user_counts[c] / community_counts[c] + 5 / len(interactions))
            / (user_counts.total() + 5)
            for c in community_counts
        }
        candidates = (
            song_id
            for song_id in listener_counts
            if (user, song_id) not in interactions
        )
        top_k = sorted(
            (-weights[song_id % 7] * listener_counts[song_id], str(song_id))
            for song_id in candidates
        )[:4]
        expected += [
            (user, rank, song_id) for rank, (_, song_id) in enumerate(top_k, 1)
        ]

    rows = [(user, str(song_id), str(song_id % 7)) for user, song_id in interactions]
    result_df = recommend.recommend_top_k_songs(
        make_df(spark, rows, "user_id string, song_id string, artist_id string"),
        make_df(
            spark, [(str(c), c) for c in range(6)], "artist_id string, community int"
        ),
        k=4,
    )
    assert to_multiset(result_df.drop("score")) == to_multiset(expected)


def test_recommendations_broadcast_only_required_candidates(spark, monkeypatch):
    lookup_row_counts = []

    def salted_lookup_spy(df, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return joins.salted_lookup(df, lookup_df, *args)

    monkeypatch.setattr(recommend, "salted_lookup", salted_lookup_spy)
    rows = [(f"u{song_id // 2}", str(song_id), "a") for song_id in range(400)]
    result_df = recommend.recommend_top_k_songs(
        make_df(spark, rows, "user_id string, song_id string, artist_id string"),
        make_df(spark, [("a", 0)], "artist_id string, community int"),
        k=3,
    )
    assert result_df.count() == 200 * 3 and max(lookup_row_counts) <= 10


def make_weighted_points(
    spark, num_points: int, num_distinct: int, dimensions: int = 100
):
    vectors = np.random.default_rng(0).normal(size=(num_distinct, dimensions)).tolist()
    rows = [
        (node, vectors[node % num_distinct], 1.0 + node % 3)
        for node in range(num_points)
    ]
    points_df = make_df(spark, rows, "node long, features array<double>, weight double")
    return points_df.withColumn("features", array_to_vector(col("features")))


def test_kmeans_with_large_k_avoids_one_task_per_centroid(spark):
    points_df = make_weighted_points(spark, 600, 600, dimensions=16).coalesce(1)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "many centres")
    try:
        learning.fit_kmeans(points_df, ["node"], k=260, steps=2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many centres"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 8


@pytest.mark.parametrize(("count", "distinct"), [(600, 600), (600, 150), (90, 90)])
def test_kmeans_with_large_k_matches_default_solver_centroids(spark, count, distinct):
    points_df = make_weighted_points(spark, count, distinct)
    reference = KMeans(
        k=120, initMode="random", maxIter=2, tol=1e-3, seed=0, weightCol="weight"
    )
    reference.setSolver("row")
    expected = reference.fit(
        learning.repartition_deterministically(points_df, ["node"], count)
    ).clusterCenters()
    actual = learning.fit_kmeans(points_df, ["node"], k=120, steps=2).clusterCenters()
    assert np.allclose(actual, expected, rtol=0, atol=1e-12)
