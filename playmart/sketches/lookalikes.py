"""Find listeners with similar song sets using MinHash LSH, followed by exact verification.

Each band hashes the songs into a few bins and takes a listener's minimum hash in each bin (one
permutation hashing, Li, Owen and Zhang, 2012). Two listeners collide in a band only if they match
on several distinct songs, so a single popular song does not put everyone in one bucket. Hot buckets
caused by several popular songs are split further by their listeners' rarer songs. Candidate pairs
are pruned with small bitmap signatures, so that few pairs are shuffled and verified.
"""

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.functions.values import is_non_empty
from playmart.operators.joins import lookup
from playmart.operators.pairs import WORD_BITS, pairs_within, tiles_between
from playmart.sources.scratch import materialize

_BINS_PER_BAND = 3
# Probability of missing a pair exactly at the threshold; it is lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.02
# A listener with more songs than this is hashed by several tasks.
_SONGS_PER_TASK = 5_000
# Up to this many listeners, generating all pairs in a bucket is cheaper than splitting it.
HOT_BUCKET_THRESHOLD = 128
_SIGNATURE_WORDS = 3


def find_similar_listeners(
    facts: DataFrame, min_jaccard: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return listener pairs whose song sets have a Jaccard similarity of at least `min_jaccard`.

    Returned values are exact, but a few pairs near the threshold may be missed. Accounts with
    identical song sets, as in a play farm, are searched and verified through one representative.
    """
    heard = materialize(
        facts.where(is_non_empty("user_id") & isnotnull("song_id"))
        .select("user_id", "song_id")
        .distinct()
    )
    listeners = materialize(_group_identical_listeners(heard, min_songs))
    representatives = listeners.where(col("user_id") == col("leader"))
    listener = struct("songs", "user_id", "signature").alias("listener")
    buckets = _assign_lsh_buckets(
        lookup(heard, representatives.select("user_id", "songs"), ["user_id"]),
        min_jaccard,
    )
    buckets = buckets.join(representatives.select("user_id", listener), "user_id").drop(
        "user_id"
    )
    candidates = _candidates(materialize(buckets), heard, min_jaccard)
    similar_pairs = _verify(candidates, heard).where(col("jaccard") >= min_jaccard)
    identical_pairs = representatives.where(col("accounts") > 1).select(
        "leader", "leader", "songs", lit(1.0)
    )

    members = listeners.select("leader", "user_id")
    pairs = lookup(
        similar_pairs.union(identical_pairs), members.toDF("leader", "a"), ["leader"]
    )
    pairs = lookup(pairs, members.toDF("other_leader", "b"), ["other_leader"])
    return pairs.where("leader <> other_leader OR a < b").select(
        least("a", "b").alias("user_id"),
        greatest("a", "b").alias("other_user_id"),
        "shared_songs",
        "jaccard",
    )


def _group_identical_listeners(heard: DataFrame, min_songs: int) -> DataFrame:
    """Group listeners by song set, adding the group's size (`accounts`) and minimum id (`leader`).

    Each song flips one bit of the listener's `signature`, so the Hamming distance between two
    signatures is a lower bound on the size of the symmetric difference of the song sets.
    """
    bit_index = pmod(xxhash64("song_id"), lit(_SIGNATURE_WORDS * WORD_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % WORD_BITS)
    word_conditions = (
        floor(bit_index / WORD_BITS) == word for word in range(_SIGNATURE_WORDS)
    )
    signature = array(
        *(bit_xor(when(in_word, bit_mask).otherwise(0)) for in_word in word_conditions)
    )
    song_set_hash = array(*(bit_xor(xxhash64(lit(seed), "song_id")) for seed in (0, 1)))
    listeners = (
        heard.groupBy("user_id")
        .agg(
            count("*").alias("songs"),
            song_set_hash.alias("song_set"),
            signature.alias("signature"),
        )
        .where(col("songs") >= min_songs)
    )
    groups = listeners.groupBy("songs", "song_set").agg(
        F.min("user_id").alias("leader"), count("*").alias("accounts")
    )
    return lookup(listeners, groups, ["songs", "song_set"]).drop("song_set")


def _assign_lsh_buckets(heard: DataFrame, min_jaccard: float) -> DataFrame:
    """Assign one `bucket` per listener and band, with enough bands for `_FALSE_NEGATIVE_RATE`."""
    # Small sets match on several distinct songs slightly less often than independence implies.
    collision_probability = 0.8 * min_jaccard**_BINS_PER_BAND
    num_bands = ceil(log(_FALSE_NEGATIVE_RATE) / log(1 - collision_probability))
    song_hash = col("place")
    min_hashes = (
        F.min(when(pmod(song_hash, lit(_BINS_PER_BAND)) == b, song_hash))
        for b in range(_BINS_PER_BAND)
    )
    return (
        heard.select("user_id", "songs", xxhash64("song_id").alias("song"))
        # Co-locate a listener's songs so the exploded band rows are aggregated before the shuffle.
        .repartition("user_id", pmod("song", F.ceil(col("songs") / _SONGS_PER_TASK)))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("place", xxhash64("song", "band"))
        .groupBy("user_id", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
        .select("bucket", "user_id")
    )


def _candidates(buckets: DataFrame, heard: DataFrame, min_jaccard: float) -> DataFrame:
    """Return candidate listener pairs that share a bucket; `leader` has the smaller song set."""
    hot_buckets = materialize(
        buckets.groupBy("bucket").count().where(col("count") > HOT_BUCKET_THRESHOLD)
    )
    small_bucket_members = lookup(buckets, hot_buckets, ["bucket"], "left_anti")
    pairs = pairs_within(small_bucket_members, ["bucket"], "listener").select(
        "low", "high"
    )
    if not hot_buckets.isEmpty():
        hot_bucket_members = lookup(
            buckets, hot_buckets, ["bucket"], "left_semi"
        ).select("*", "listener.user_id")
        pairs = pairs.union(
            _find_hot_bucket_candidates(hot_bucket_members, heard, min_jaccard)
        )
    size_sum = col("low.songs") + col("high.songs")
    hamming_distance = sum(
        bit_count(col("low.signature")[word].bitwiseXOR(col("high.signature")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    max_overlap = least("low.songs", (size_sum - hamming_distance) / 2)
    return (
        pairs.where(max_overlap / (size_sum - max_overlap) >= min_jaccard)
        .select("low.user_id", "high.user_id", size_sum)
        .toDF("leader", "other_leader", "both_sizes")
        .distinct()
    )


def _find_hot_bucket_candidates(
    hot_bucket_members: DataFrame, heard: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return listener pairs within a hot bucket that also share one of their rarer songs.

    This is the PPJoin prefix filter (Xiao, Wang, Lin and Yu, 2008), which has no false negatives.
    At similarity t, the intersection is at least t of the larger set and 2t / (1 + t) of the
    smaller. That fraction (`share`) of each set is thus at least as popular as the rarest shared
    song.
    """
    popularity = heard.groupBy("song_id").agg(
        floor(log2(count("*"))).alias("popularity")
    )
    member_songs = lookup(
        heard, hot_bucket_members.select("user_id").distinct(), ["user_id"]
    )
    member_songs = materialize(lookup(member_songs, popularity, ["song_id"]))

    # Each listener's window partition holds only one row per log2 popularity tier.
    user_window = Window.partitionBy("user_id")
    tier_keys = ["user_id", "popularity"]
    cumulative_share = F.sum("count").over(
        user_window.orderBy(desc("popularity"))
    ) / F.sum("count").over(user_window)
    tier_shares = (
        member_songs.groupBy(*tier_keys)
        .count()
        .select(*tier_keys, cumulative_share.alias("share"))
    )
    prefix_songs = lookup(
        member_songs, tier_shares.where(col("share") >= min_jaccard), tier_keys
    )
    probe_prefixes = materialize(lookup(hot_bucket_members, prefix_songs, ["user_id"]))
    index_prefixes = probe_prefixes.where(
        col("share") >= 2 * min_jaccard / (1 + min_jaccard)
    )

    join_keys = ["bucket", "song_id"]
    tiles = tiles_between(
        index_prefixes.select(*join_keys, col("listener").alias("left")),
        probe_prefixes.select(*join_keys, col("listener").alias("right")),
        join_keys,
    )
    pairs = tiles.withColumn("low", explode("left")).withColumn(
        "high", explode("right")
    )
    return pairs.where("low < high").select("low", "high")


def _verify(candidates: DataFrame, heard: DataFrame) -> DataFrame:
    """Compute exact `shared_songs` and `jaccard` by joining the smaller song set to the larger."""
    probe_songs = lookup(candidates, heard.toDF("leader", "song_id"), ["leader"])
    matched_songs = lookup(
        probe_songs, heard.toDF("other_leader", "song_id"), ["other_leader", "song_id"]
    )
    overlap = count("*")
    jaccard = overlap / (col("both_sizes") - overlap)
    return (
        matched_songs.groupBy("leader", "other_leader", "both_sizes")
        .agg(overlap.alias("shared_songs"), jaccard.alias("jaccard"))
        .drop("both_sizes")
    )
