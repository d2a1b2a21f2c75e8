"""Graph algorithms on edge DataFrames with `src` and `dst` columns.

Each iteration uses joins and aggregations rather than collecting adjacency lists, so there is no
limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from playmart.operators.joins import lookup, size_aware_lookup
from playmart.sources.scratch import IterationCheckpointer, materialize

# Iterations in one query plan reuse the edge shuffle, but longer plans are slow to optimize.
_CHECKPOINT_INTERVAL = 5
_BYTES_PER_SCORE = 32
_VIRTUAL_NODE_ID = -1


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each `node` after exactly `steps` iterations.

    Edges must be distinct and have a `weight`. Dangling nodes (those with no outgoing edges)
    distribute their score evenly across all nodes, so scores sum to 1.
    """
    nodes = materialize(
        edges.select(col("src").alias("node"), "weight")
        .union(edges.select("dst", lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("id", monotonically_increasing_id())
    )
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("outflow") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    # A virtual node tracks the total score of the dangling nodes by receiving a copy of every
    # contribution to them. It has an edge to every node, which also carries the teleport term.
    # Each iteration is then a single join, with no separate query for the dangling total.
    virtual_node = lit(_VIRTUAL_NODE_ID).cast("long")
    initial_scores = nodes.select(
        col("id").alias("src"), lit(1 / num_nodes).alias("score")
    ).union(
        edges.sparkSession.range(1).select(virtual_node, lit(num_dangling / num_nodes))
    )
    src_nodes = nodes.toDF("src", "outflow", "src_id")
    dst_nodes = nodes.toDF("dst", "onward", "dst_id")
    dst_ids = when(col("onward") == 0, array("dst_id", virtual_node)).otherwise(
        array("dst_id")
    )
    normalized_edges = lookup(
        lookup(edges, src_nodes, ["src"]), dst_nodes, ["dst"]
    ).select(
        col("src_id").alias("src"),
        explode(dst_ids).alias("dst"),
        (damping * col("weight") / col("outflow")).alias("rate"),
        lit(0.0).alias("base"),
    )
    virtual_edges = initial_scores.select(
        virtual_node, "src", damping * col("score"), (1 - damping) * col("score")
    )
    # Co-locate edges by destination so that partial aggregation sums them before the shuffle.
    transitions = materialize(
        normalized_edges.union(virtual_edges).hint("rebalance", "dst")
    )

    scores = initial_scores
    checkpointer = IterationCheckpointer()
    updated_score = F.sum(col("base") + col("rate") * col("score")).alias("score")
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores = checkpointer.advance(scores)
        contributions = size_aware_lookup(
            transitions, scores, ["src"], steps * num_nodes * _BYTES_PER_SCORE
        )
        scores = contributions.groupBy(col("dst").alias("src")).agg(updated_score)
    return nodes.join(scores.withColumnRenamed("src", "id"), "id").select(
        "node", "score"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths by
    a constant factor per iteration, until every component is a star centred on its root.
    """

    def drop_self_loops_and_duplicates(links: DataFrame) -> DataFrame:
        return links.where(col("node") != col("root")).distinct()

    def find_min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
        return links.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("lowest")
        )

    def is_star_forest(links: DataFrame) -> bool:
        endpoints = links.select("node", lit(1).alias("leaf")).union(
            links.select("root", lit(0))
        )
        nodes = endpoints.groupBy("node").agg(
            F.max("leaf").alias("leaf"), count("*").alias("degree")
        )
        return nodes.where((col("leaf") == 1) & (col("degree") > 1)).isEmpty()

    checkpointer = IterationCheckpointer()
    oriented_edges = edges.select(greatest("src", "dst"), least("src", "dst")).toDF(
        "node", "root"
    )
    links = checkpointer.advance(drop_self_loops_and_duplicates(oriented_edges))
    while not is_star_forest(links):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        links = lookup(
            links, find_min_neighbours(links, "root"), ["root"], "left"
        ).select("node", coalesce("lowest", "root").alias("root"))
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        node_to_relink = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        links = lookup(links, find_min_neighbours(links, "node"), ["node"]).select(
            node_to_relink.alias("node"), col("lowest").alias("root")
        )
        links = checkpointer.advance(drop_self_loops_and_duplicates(links))
    return links
