"""Tests that generic operators match brute-force results and stay balanced under key skew."""

import math
from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.functions import col, desc, getbit, lit, when

from playmart.functions.epoch import HOUR_MS
from playmart.operators import distinct, graphs, joins, pairs, partitioning, ranking
from playmart.sources.scratch import materialize
from tests.support import to_multiset, run_and_get_plan, make_df, count_rows_per_task

FEW_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
WINDOW_FRAME_PREDICATES = {
    "before": lambda other, current: other < current,
    "through": lambda other, current: other <= current,
    "onward": lambda other, current: other >= current,
    "after": lambda other, current: other > current,
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with sequential IDs, a third of which have the hot key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def fixed_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_fingerprint_deduplication_matches_distinct(spark):
    strings = [None, "", "a", "ab", "b"]
    numbers = [None, 0.0, -0.0, math.nan]
    rows = [(1, a, b, x) for a in strings for b in strings for x in numbers] * 2
    df = make_df(spark, rows, "kept int, a string, b string, x double")
    assert (
        distinct.distinct_then_select(df, "kept").count() == df.distinct().count() == 75
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_builtin_join(spark, no_broadcast, how):
    keys = [None, 0.0, -0.0, math.nan, 1.5, 2.5] + [7.0] * 6
    df = make_df(spark, list(enumerate(keys * 20)), "id long, key double")
    lookup_rows = [(None, 1), (0.0, 2), (math.nan, 3), (7.0, 4), (7.0, 5), (9.0, 6)]
    lookup_df = make_df(spark, lookup_rows, "key double, value int")
    expected = to_multiset(df.join(lookup_df, "key", how).drop("key"))
    assert (
        to_multiset(joins.lookup(df, lookup_df, ["key"], how).drop("key")) == expected
    )
    salted_df = joins.salted_lookup(df, lookup_df, ["key"], how, rows_per_salt=10)
    assert to_multiset(salted_df.drop("key")) == expected


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="both bigint and int"):
        joins.lookup(spark.range(1), make_df(spark, [(0,)], "id int"), ["id"])


def test_salting_distributes_hot_key_across_tasks(
    spark, no_broadcast, fixed_partitions, skewed
):
    lookup_df = spark.range(1_000).toDF("key")
    assert max(count_rows_per_task(skewed.join(lookup_df, "key"))) > 10_000
    salted_df = joins.salted_lookup(skewed, lookup_df, ["key"], rows_per_salt=200)
    assert max(count_rows_per_task(salted_df)) < 5_500


def test_salting_distributes_rows_with_low_cardinality_columns(
    spark, no_broadcast, fixed_partitions, skewed
):
    flags = (getbit("id", lit(bit)).alias(f"flag.{bit}") for bit in range(12))
    df = skewed.select("key", lit(None).cast("long").alias("ts"), *flags)
    salted_df = joins.salted_lookup(
        df, spark.range(1_000).toDF("key"), ["key"], rows_per_salt=200
    )
    assert max(count_rows_per_task(salted_df)) < 5_500


def test_lookup_allows_aqe_skew_join_against_own_aggregate(
    no_broadcast, configure, skewed
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in run_and_get_plan(skewed.join(counts_df, "key"))
    assert "skew=true" in run_and_get_plan(joins.lookup(skewed, counts_df, ["key"]))


def test_fits_broadcast_checks_uncompressed_size(spark, configure, monkeypatch):
    # 1 MB of highly compressible text.
    df = materialize(
        spark.range(1_000, numPartitions=1).select(lit("x" * 1_000).alias("t"))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert joins.fits_broadcast(df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500_000)
    assert not joins.fits_broadcast(df)


def test_prefilter_applies_only_when_keys_are_within_row_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = make_df(spark, [(n,) for n in [None, *range(100)]], "key long")
    keys_df = make_df(spark, [(None,), (5,), (5,), (500,)], "key long")
    assert to_multiset(joins.prefilter(df, keys_df)) == to_multiset([(None,), (5,)])
    monkeypatch.setattr(joins, "MAX_PREFILTER_ROWS", 3)
    assert joins.prefilter(df, keys_df) is df


def test_reused_prefilter_does_not_rescan_key_source(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = make_df(spark, [(n,) for n in [None, *range(100)]], "key long")
    keys_df = materialize(make_df(spark, [(None,), (5,), (5,), (500,)], "key long"))
    filtered_df = joins.prefilter(df, keys_df, reused=True)
    assert to_multiset(filtered_df) == to_multiset([(None,), (5,)])
    assert not set(filtered_df.inputFiles()) & set(keys_df.inputFiles())
    assert joins.prefilter(df, keys_df.limit(0), reused=True).isEmpty()
    monkeypatch.setattr(joins, "MAX_PREFILTER_ROWS", 3)
    assert joins.prefilter(df, keys_df, reused=True) is df


def test_partition_count_scales_with_growth_factor(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_TASK", 8)
    base_df, scaled_df = (
        partitioning.repartition_by_size(spark.range(1_000), growth=n) for n in (1, 4)
    )
    assert scaled_df.rdd.getNumPartitions() == 4 * base_df.rdd.getNumPartitions()


def test_tiled_pair_generation_yields_each_pair_once(spark):
    groups = {"large": range(60), "small": range(3), "single": [1]}
    members_df = make_df(
        spark, [(g, i) for g in groups for i in groups[g]], "g string, i long"
    )
    expected = [(g, *pair) for g in groups for pair in combinations(groups[g], 2)]
    assert to_multiset(
        pairs.pairs_within(members_df, ["g"], "i", tile_items=8)
    ) == to_multiset(expected)


def test_global_row_number_runs_across_multiple_tasks(spark, fixed_partitions):
    rows = [(n * 37 % 101, n) for n in range(1_000)]
    df = make_df(spark, rows, "amount long, id long")
    numbered_df = ranking.with_global_row_number(
        df, [desc("amount"), "id"], total="amount"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    running_totals = accumulate(amount for amount, _ in sorted_rows)
    assert to_multiset(numbered_df) == to_multiset(
        [(*r, n, next(running_totals)) for n, r in enumerate(sorted_rows, start=1)]
    )
    assert max(count_rows_per_task(numbered_df.where("total > 0"))) < 600


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    top_k_df = ranking.top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in run_and_get_plan(top_k_df)
    assert to_multiset(top_k_df.where("key = 0")) == to_multiset(
        [(29_997, 0, 1), (29_994, 0, 2)]
    )


def test_connected_components_handles_long_shuffled_chain(spark):
    chain = list(range(120))
    Random(2).shuffle(chain)
    hub_edges = [(500, n) for n in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (900, 900), (500, 200)]
    components_df = graphs.connected_components(
        make_df(spark, edges, "src long, dst long")
    )
    expected = [(n, 0) for n in range(1, 120)] + [
        (n, 200) for n in [*range(201, 300), 500]
    ]
    assert to_multiset(components_df) == to_multiset(expected)


def test_page_rank_matches_reference_power_iteration(spark):
    rng = Random(3)
    weights = Counter((rng.randrange(20), rng.randrange(30)) for _ in range(120))
    nodes = {node for edge in weights for node in edge}
    out_degree = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = make_df(
        spark, [(*e, w) for e, w in weights.items()], "src long, dst long, weight long"
    )
    assert dict(graphs.page_rank(edges_df, steps=7).collect()) == pytest.approx(scores)


def test_partial_broadcast_lookup_avoids_shuffling_hot_keys(spark, monkeypatch):
    keys = [None, 0.0, -0.0, math.nan, 7.0, 8.5] * 2_000 + [
        float(n) for n in range(10, 500)
    ]
    df = make_df(spark, list(enumerate(keys)), "id long, key double")
    lookup_keys = [None, 0.0, math.nan, 7.0, 7.0, *map(float, range(100, 1_000))]
    lookup_df = make_df(spark, list(enumerate(lookup_keys)), "value int, key double")
    original_lookup = joins.lookup
    shuffled_row_counts = []

    def lookup_spy(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return original_lookup(left_df, *args)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda candidate_df: candidate_df.count() < 100
    )
    joined_df = joins.partial_broadcast_lookup(df, lookup_df, ["key"])
    assert to_multiset(joined_df.drop("key")) == to_multiset(
        df.join(lookup_df, "key").drop("key")
    )
    assert 0 < sum(shuffled_row_counts) <= 490


def test_page_rank_applies_broadcast_threshold_across_all_iterations(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    ring_df = spark.range(1_000).selectExpr(
        "id AS src", "(id + 1) % 1000 AS dst", "1L AS weight"
    )
    scores_df = graphs.page_rank(ring_df, steps=5)
    assert run_and_get_plan(scores_df).count("ShuffledHashJoin") == 5
    assert [score for _, score in scores_df.collect()] == pytest.approx([0.001] * 1_000)
