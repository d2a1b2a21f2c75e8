"""Co-occurrence of songs and artists within sessions. All counts are exact."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    desc,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from playmart.events import SESSION_KEY, in_session
from playmart.functions.values import is_non_empty
from playmart.operators.joins import lookup
from playmart.operators.pairs import (
    BASKET_COLUMNS,
    LARGE_BASKET_THRESHOLD,
    WORD_BITS,
    BasketIndex,
    index_baskets,
    deduplicate_baskets,
    pairs_within,
    tiles_between,
)
from playmart.operators.ranking import top_k_per_group
from playmart.sources.scratch import materialize

MIN_SHARED_SESSIONS = 2
# Number of bitmasks per side of a tile in the tiled matrix multiplication.
_TILE_MASKS = 1_000


def get_session_items(facts: DataFrame, item: str, *attributes: str) -> DataFrame:
    """Materialize and return the distinct non-null values of the `item` column per session.

    `attributes` are additional columns to keep, and must be functionally dependent on the item.
    """
    session_items = facts.where(in_session() & isnotnull(item)).select(
        *SESSION_KEY, item, *attributes
    )
    return materialize(session_items.distinct())


def similar_songs(
    facts: DataFrame, k: int = 10, giant_items: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return each song's `k` nearest neighbors by cosine similarity of their session sets.

    Songs must share at least two sessions. `giant_items`, the size threshold for large sessions,
    affects only performance.
    """
    session_songs = get_session_items(facts, "song_id")
    baskets = index_baskets(
        session_songs,
        SESSION_KEY,
        "song_id",
        MIN_SHARED_SESSIONS,
        giant_items=giant_items,
    )
    pairs = pairs_within(baskets.members, BASKET_COLUMNS, "code").select(
        "low", "high", "weight"
    )
    if baskets.giants >= MIN_SHARED_SESSIONS:
        pairs = pairs.union(
            _find_large_session_candidates(baskets, k).withColumn("weight", lit(0))
        )

    symmetric_pairs = array(
        struct(col("low_item").alias("song"), col("high_item").alias("other")),
        struct(col("high_item").alias("song"), col("low_item").alias("other")),
    )
    shared_sessions = col("shared").cast("double")
    other_sessions = col("other.baskets").cast("double")
    scored_pairs = (
        baskets.complete(pairs, ["low", "high"])
        .select("shared", inline(symmetric_pairs))
        .select(
            col("song.item").alias("song_id"),
            col("other.item").alias("other_song_id"),
            "shared",
            (shared_sessions / sqrt(col("song.baskets") * other_sessions)).alias(
                "cosine"
            ),
            # Ranks a song's neighbors in cosine order, but omits the sqrt so that ties stay exact.
            (shared_sessions * shared_sessions / other_sessions).alias("closeness"),
        )
    )
    neighbors = top_k_per_group(
        scored_pairs, ["song_id"], [desc("closeness"), "other_song_id"], k
    )
    return neighbors.select("song_id", "position", "other_song_id", "shared", "cosine")


def _find_large_session_candidates(baskets: BasketIndex, k: int) -> DataFrame:
    """Find pairs that could rank in the top `k` despite co-occurring only in large sessions.

    Songs with the same bitmask share the same large sessions with any other song, so the least
    frequent of them score highest, and they all get the same neighbor list. Only the `k + 1` least
    frequent songs per mask are candidates; the extra one allows for dropping a self-match. Within
    each large session, the distinct masks are compared with the candidates in tiles. Each tile
    counts shared large sessions by matrix multiplication and emits only its top matches.
    """
    items = baskets.items.where(baskets.in_giants("mask") >= MIN_SHARED_SESSIONS)
    candidates = materialize(top_k_per_group(items, ["mask"], ["code"], k + 1))
    mask_representatives = candidates.where(col("position") == 1)
    session_indices = F.filter(
        sequence(lit(0), lit(baskets.giants - 1)),
        lambda i: getbit(col("mask")[floor(i / WORD_BITS)], i % WORD_BITS) == 1,
    )
    # Skip each song's first large session: a pair that shares two or more still co-occurs in one
    # that is not the first for either song.
    session_index = explode(F.slice(session_indices, 2, baskets.giants)).alias("giant")
    tiles = tiles_between(
        mask_representatives.select(
            session_index, struct("code", "mask").alias("left")
        ),
        candidates.select(
            session_index, struct("code", "mask", "item", "baskets").alias("right")
        ),
        ["giant"],
        _TILE_MASKS,
    )

    def unpack_masks(songs: pa.StructArray) -> np.ndarray:
        words = songs.field("mask").flatten().to_numpy().reshape(len(songs), -1)
        return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)

    def find_top_matches_per_tile(batches):
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            left = tile["left"].values
            right = tile["right"].values
            right = right.take(pc.sort_indices(right.field("item")))
            overlap = (unpack_masks(left) @ unpack_masks(right).T).astype(float)
            scores = (
                (overlap >= MIN_SHARED_SESSIONS)
                * overlap**2
                / right.field("baskets").to_numpy()
            )
            # argmax returns the first maximum in each row, so ties resolve to the smallest id.
            for _ in range(k + 1):
                best_indices = scores.argmax(axis=1)
                row_indices = np.flatnonzero(
                    scores[np.arange(len(best_indices)), best_indices]
                )
                best_matches = right.take(best_indices[row_indices])
                yield pa.record_batch(
                    {
                        "code": left.field("code").take(row_indices),
                        "other": best_matches.field("code"),
                        "item": best_matches.field("item"),
                        "closeness": scores[row_indices, best_indices[row_indices]],
                    }
                )
                scores[row_indices, best_indices[row_indices]] = 0

    matches = tiles.mapInArrow(
        find_top_matches_per_tile,
        "code long, other long, item string, closeness double",
    )
    neighbors = top_k_per_group(
        matches.distinct(), ["code"], [desc("closeness"), "item"], k + 1
    )
    neighbors_by_mask = neighbors.join(mask_representatives, "code").select(
        "mask", "other"
    )
    return (
        lookup(items, neighbors_by_mask, ["mask"])
        .where(col("code") != col("other"))
        .select(
            least("code", "other").alias("low"), greatest("code", "other").alias("high")
        )
    )


def frequent_artist_sets(
    facts: DataFrame,
    min_sessions: int = 5,
    support_divisor: int = 2_000,
    giant_items: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find frequent itemsets of two or three artists played in the same session.

    An itemset must occur in at least `min_sessions` sessions and at least `1 / support_divisor` of
    all sessions. `lift` is its support divided by the support expected for independent artists.
    Candidate triples are generated from two frequent pairs that share the least frequent artist,
    and are pruned unless the third pair is also frequent.
    """
    session_artists = get_session_items(
        facts.where(is_non_empty("artist_id")), "artist_id"
    )
    session_count = session_artists.select(*SESSION_KEY).distinct().count()
    threshold = max(min_sessions, ceil(session_count / support_divisor))
    # Cap the number of large sessions below the threshold, so that every frequent itemset also
    # occurs in at least one regular session.
    baskets = index_baskets(
        session_artists, SESSION_KEY, "artist_id", threshold, threshold - 1, giant_items
    )

    def compute_metrics(itemsets: DataFrame, code_columns: list[str]) -> DataFrame:
        support = lift = col("shared") / session_count
        for column in code_columns:
            lift = lift / (col(f"{column}_item.baskets") / session_count)
        return itemsets.select(
            array_sort(
                array(*(f"{column}_item.item" for column in code_columns))
            ).alias("artist_ids"),
            col("shared").alias("sessions"),
            support.alias("support"),
            lift.alias("lift"),
        )

    pair_keys = ["low", "high"]
    triple_keys = ["rarest", "low", "high"]
    pairs = materialize(
        baskets.complete(
            pairs_within(baskets.members, BASKET_COLUMNS, "code"), pair_keys
        )
    )

    def filter_frequent_pairs(occurrences: DataFrame) -> DataFrame:
        return lookup(occurrences, pairs.select(*pair_keys), pair_keys, "left_semi")

    # Every artist in a frequent triple is in at least two frequent pairs. Pruning the other artists
    # lets more baskets be deduplicated.
    degrees = (
        pairs.select(explode(array(*pair_keys)).alias("code")).groupBy("code").count()
    )
    candidate_items = lookup(
        baskets.members, degrees.where(col("count") > 1), ["code"], "left_semi"
    )
    basket_pairs = filter_frequent_pairs(
        pairs_within(
            deduplicate_baskets(candidate_items, BASKET_COLUMNS[:2]),
            BASKET_COLUMNS,
            "code",
        )
    )
    prefixed_items = materialize(
        basket_pairs.withColumnsRenamed({"low": "rarest", "high": "code"})
    )
    candidate_triples = filter_frequent_pairs(
        pairs_within(prefixed_items, [*BASKET_COLUMNS, "rarest"], "code")
    )
    triples = baskets.complete(candidate_triples, triple_keys)
    return compute_metrics(pairs, pair_keys).union(
        compute_metrics(triples, triple_keys)
    )
