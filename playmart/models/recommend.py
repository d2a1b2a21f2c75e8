"""Song recommendations based on each listener's affinity for learned genres.

A song's score is the listener's affinity for its genre times the song's share of that genre's
listening. The ranking within a genre is the same for all listeners, so the exact top unplayed songs
can be found from the first gaps in a listener's played ranks, without scoring the whole catalog.
In genres that a listener has never played, scores follow overall popularity, so a single global
ranking covers all of them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from playmart.events import SESSION_KEY
from playmart.functions.values import is_non_empty
from playmart.models.genres import communities_by_play_order
from playmart.operators.joins import lookup, salted_lookup
from playmart.operators.ordered import missing_runs
from playmart.operators.ranking import with_global_row_number, top_k_per_group
from playmart.sources.scratch import materialize

# Smoothing prior: a pseudocount of songs per listener, following the global genre distribution.
_PRIOR_SONGS = 5
_NO_GENRE = -1
_ALL_SONGS = -2


def recommend_songs(
    facts: DataFrame, cutoff_ms: int, k: int = 10, max_genres: int | None = None
) -> DataFrame:
    """Recommend each listener's top `k` songs among those only others played before the cutoff.

    `max_genres` limits the number of learned genres; by default it is derived from the data.
    """
    training_plays = materialize(
        facts.where(col("start_time") < cutoff_ms)
        .where(is_non_empty("user_id") & isnotnull("song_id"))
        .select(*SESSION_KEY, "start_time", "song_id", "artist_id")
    )
    artist_id = F.min("artist_id").alias("artist_id")
    interactions = materialize(
        training_plays.groupBy("user_id", "song_id").agg(artist_id)
    )
    return recommend_top_k_songs(
        interactions, communities_by_play_order(training_plays, max_genres), k
    )


def recommend_top_k_songs(
    interactions: DataFrame, communities: DataFrame, k: int
) -> DataFrame:
    """Return each listener's top `k` unplayed songs from user-song pairs and artist genres."""
    rankings = _rank_songs_by_genre(interactions, communities)
    played_ranks = materialize(
        lookup(interactions, rankings, ["song_id"]).select("user_id", "genre", "rank")
    )
    affinities = materialize(
        _prune_candidate_genres(
            materialize(_compute_genre_affinities(played_ranks, rankings)), rankings, k
        )
    )

    # Add a sentinel just past the end of each ranking to detect the gap after the last played rank.
    keys = ["user_id", "genre"]
    played_ranks = lookup(played_ranks, affinities, keys, "left_semi").select(
        *keys, "rank"
    )
    gaps = missing_runs(
        played_ranks.union(affinities.select(*keys, "chart_size")), keys, "rank"
    )
    gap_start = col("first_missing")
    unplayed_ranks = top_k_per_group(gaps, keys, [gap_start], k).select(
        *keys,
        explode(sequence(gap_start, least(gap_start + k - 1, "last_missing"))).alias(
            "rank"
        )
    )
    candidates = materialize(
        top_k_per_group(unplayed_ranks, keys, ["rank"], k).join(affinities, keys)
    )
    scored_songs = (
        _join_ranked_songs(candidates, rankings)
        .groupBy("user_id", "song_id")
        .agg(F.max(col("weight") * col("listeners")).alias("score"))
    )
    recommendations = top_k_per_group(
        scored_songs, ["user_id"], [desc("score"), "song_id"], k
    )
    return recommendations.select("user_id", "position", "song_id", "score")


def _rank_songs_by_genre(interactions: DataFrame, communities: DataFrame) -> DataFrame:
    """Assign each song a zero-based `rank` by `listeners`, both within its `genre` and globally."""
    songs = interactions.groupBy("song_id").agg(
        count("*").alias("listeners"), F.min("artist_id").alias("artist_id")
    )
    genres = array(coalesce("community", lit(_NO_GENRE)), lit(_ALL_SONGS))
    songs = lookup(songs, communities, ["artist_id"], "left").select(
        "song_id", "listeners", explode(genres).alias("genre")
    )
    numbered_songs = with_global_row_number(
        songs, ["genre", desc("listeners"), "song_id"]
    )
    genre_offsets = numbered_songs.groupBy("genre").agg(F.min("position").alias("top"))
    rank = (col("position") - col("top")).alias("rank")
    return materialize(
        lookup(numbered_songs, genre_offsets, ["genre"]).select(*songs.columns, rank)
    )


def _compute_genre_affinities(
    played_ranks: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Compute a `weight` per user and played genre that converts listener counts to song scores."""
    genre_stats = rankings.groupBy("genre").agg(
        count("*").alias("chart_size"),
        F.sum("listeners").alias("volume"),
        F.max("listeners").alias("top_listeners"),
    )
    total_volume = (
        rankings.where(col("genre") == _ALL_SONGS).agg(F.sum("listeners")).scalar()
    )
    user_genre_counts = played_ranks.groupBy("user_id", "genre").agg(
        count("*").alias("heard")
    )
    user_song_count = F.max("heard").over(Window.partitionBy("user_id"))
    user_share = when(col("genre") == _ALL_SONGS, 0).otherwise(
        col("heard") / col("volume")
    )
    weight = (user_share + _PRIOR_SONGS / total_volume) / (
        user_song_count + _PRIOR_SONGS
    )
    affinities = salted_lookup(user_genre_counts, materialize(genre_stats), ["genre"])
    return affinities.withColumn("weight", weight)


def _prune_candidate_genres(
    affinities: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Drop genres whose top song scores too low to reach a listener's top `k`.

    The first `heard` + `k` songs of a ranking include at least `k` unplayed songs, so the score of
    the last one is a lower bound on the listener's `k`-th best score.
    """
    threshold_ranks = affinities.withColumn("rank", col("heard") + k - 1)
    lower_bound = F.max(col("weight") * col("listeners")).over(
        Window.partitionBy("user_id")
    )
    return (
        _join_ranked_songs(threshold_ranks, rankings, "left")
        .withColumn("floor", coalesce(lower_bound, lit(0)))
        .where(col("weight") * col("top_listeners") >= col("floor"))
        .select("user_id", "genre", "chart_size", "weight")
    )


def _join_ranked_songs(
    rows: DataFrame, rankings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `rows` to the song rankings on `genre` and `rank`.

    The rankings grow with the catalog, but few ranks are referenced, so they are semi-joined first
    and only the referenced rows are replicated to the executors.
    """
    join_keys = ["genre", "rank"]
    referenced_songs = materialize(
        lookup(rankings, rows.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    return salted_lookup(rows, referenced_songs, join_keys, how)
