"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

Each text is represented by its set of distinct `shingle_words`-word n-grams, with ASCII letters
lowercased. A shorter text becomes a single shingle. Two texts match when their Jaccard similarity
is at least `percent` percent.

Identical sets are deduplicated before the join and represented by their smallest document id.
Prefix filtering assigns sets that share a prefix shingle to a candidate group, or *cell*, keyed by
the first set with that shingle, so every matching pair has a cell in common. Each cell is one
signature tree. Its bounded-size subtrees, or *tiles*, are traversed within tasks, and the upper
levels are traversed with joins, so a cell can be arbitrarily large.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bitmap_or_agg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    shiftright,
    struct,
)

from playmart.llm.arrays import Ragged, to_ragged_bytes
from playmart.llm.batches import arrow_schema, to_arrow_table
from playmart.llm.shingles import build_shingle_sets
from playmart.llm.signature_tree import SignatureJoin, can_meet_threshold
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup, prefilter, salted_lookup
from playmart.operators.ranking import with_global_row_number
from playmart.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

# Limits the number of pairs a task compares when nothing can be pruned.
_TILE_SETS = 128
# Each node above the tiles has up to 2**_FANOUT_BITS children and a bitmap of hashed shingles.
_FANOUT_BITS = 3
_UPPER_BITS = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. `tile_shingles` limits task memory and does not affect results."""

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 400_000


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's smallest id) for each row.

    Texts that are already connected are not compared, so the cost of a cluster is linear in its
    size. Null texts and texts without words match nothing. Rows with a null id also match nothing
    and get a null component. Rows with the same id form one node. Other columns are ignored.
    """
    join = _SimilarityJoin(documents, config)
    # Comparing adjacent tiles is enough to connect nearly all of a large duplicate cluster.
    members = join.tile(join.members.withColumn("component", col("doc_id")))
    tiles = members.select("cell", "tile").distinct()
    left_tile = explode(sequence(greatest(col("tile") - 1, lit(0)), "tile"))
    edges = join.links(members, tiles.select("cell", left_tile, "tile"), spanning=True)
    roots = connected_components(edges)

    # Only cells with three or more tiles that still span multiple components need a second pass.
    large_cells = tiles.where(col("tile") == 2).select("cell")
    members = materialize(
        _with_component(lookup(join.members, large_cells, ["cell"]), roots)
    )
    has_multiple_components = (F.min("component") < F.max("component")).alias(
        "is_divided"
    )
    unresolved_cells = (
        members.groupBy("cell")
        .agg(has_multiple_components)
        .where("is_divided")
        .select("cell")
    )
    if not unresolved_cells.isEmpty():
        members = join.tile(lookup(members, unresolved_cells, ["cell"]))
        edges = join.links(
            members, join.tile_pairs(members, spanning=True), spanning=True
        )
        roots = connected_components(
            edges.select("src", "dst").union(roots.select("node", "root"))
        )

    components = _with_component(join.firsts, roots).select("fingerprint", "component")
    return join.label_rows(materialize(components), "component_id")


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each row's representative.

    The first DataFrame has the representative ids `src` < `dst` and their `overlap`. The second has
    `doc_id`, `n_shingles` and `representative` for each input row. Nulls, empty texts and duplicate
    ids are handled as in `near_duplicate_groups`.
    """
    join = _SimilarityJoin(documents, config)
    members = join.tile(join.members.withColumn("component", lit(0)))
    edges = join.links(
        members, join.tile_pairs(members, spanning=False), spanning=False
    )
    representatives = join.firsts.select("fingerprint", "doc_id")
    return edges.distinct(), join.label_rows(representatives, "representative")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(
        df, roots.select(col("node").alias("doc_id"), "root"), ["doc_id"], "left"
    )
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


class _SimilarityJoin:
    """Materialized shingle sets for a corpus, and the join stages that compare them.

    `firsts` holds one representative row per distinct candidate set. `members` maps those sets to
    their cells.
    """

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        self._similarity = config
        # Delete the intermediate blocks as soon as the shingle sets are materialized.
        folder = create_scratch_folder(documents.sparkSession, "sets")
        with scratch_scope(documents.sparkSession):
            sets = build_shingle_sets(documents, config.shingle_words, config.percent)
            sets = materialize(
                sets.withColumn("set_id", monotonically_increasing_id()), folder
            )
        # Identical sets share all their shingles, so each of them has a prefix.
        is_candidate = col("doc_id").isNotNull() & (col("n_shared") > 0)
        candidates = sets.where(is_candidate)
        first_row = F.min(
            struct("doc_id", "set_id", "size", col("n_shared").alias("weight"))
        )
        representatives = candidates.groupBy("fingerprint").agg(
            first_row.alias("first")
        )
        representatives = materialize(representatives.select("fingerprint", "first.*"))
        self.firsts = representatives
        self._candidates = candidates
        self._loners = sets.where(~is_candidate)

        prefixes = candidates.join(representatives, "set_id", "left_semi")
        postings = prefixes.select("set_id", explode("prefix").alias("shingle"))
        cells = (
            postings.groupBy("shingle")
            .agg(F.min("set_id").alias("cell"), F.count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        members = (
            lookup(postings, cells, ["shingle"]).select("cell", "set_id").distinct()
        )
        self.members = materialize(
            _merge_cells(members).join(representatives.drop("fingerprint"), "set_id")
        )

    def label_rows(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Label each candidate row from (fingerprint, label), and every other row with its own id.

        This is the only join on a key that exact duplicates share, so it is salted to avoid skew.
        """
        candidates = self._candidates.select("fingerprint", "set_id", "doc_id", "size")
        labelled = salted_lookup(
            candidates, labels.toDF("fingerprint", label_col), ["fingerprint"]
        )
        non_candidates = self._loners.select("doc_id", "size", "doc_id")
        return labelled.select(
            "doc_id", col("size").alias("n_shingles"), label_col
        ).union(non_candidates)

    def tile(self, members: DataFrame) -> DataFrame:
        """Sort each cell by component and size, and split it into tiles numbered from 0."""
        max_shingles = self._similarity.tile_shingles
        weight = least(
            greatest("weight", lit(max_shingles // _TILE_SETS)), lit(max_shingles)
        )
        # Singleton components all get a null group, so they sort together by size.
        group = nullif("component", "doc_id")
        weighted = materialize(members.withColumns({"weight": weight, "group": group}))
        numbered = with_global_row_number(
            weighted, ["cell", "group", "size", "set_id"], filled="weight"
        )
        numbered = numbered.withColumn("before", col("filled") - col("weight"))
        cell_offsets = numbered.groupBy("cell").agg(F.min("before").alias("origin"))
        tile = expr(f"(before - origin) div {max_shingles}").alias("tile")
        return materialize(
            lookup(numbered, cell_offsets, ["cell"]).select(*members.columns, tile)
        )

    def links(
        self, members: DataFrame, tile_pairs: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compare each (cell, left tile, right tile) in a task and return the matches as edges."""
        percent = self._similarity.percent
        schema = "src long, dst long, overlap long"
        output_schema = arrow_schema(schema)

        def compare_tiles(key: tuple, sets: pa.Table) -> pa.Table:
            components = sets["component"].to_pylist() if spanning else None
            join = SignatureJoin(
                _unpack_shingles(sets), sets["size"].to_pylist(), percent, components
            )
            tiles = sets["tile"].to_numpy()
            doc_ids = sets["doc_id"].to_pylist()
            tile_ids = {tile.as_py() for tile in key[1:]}
            trees = [join.tree(np.flatnonzero(tiles == tile)) for tile in tile_ids]
            matches = join.within(*trees) if len(trees) == 1 else join.between(*trees)
            edges = (
                (*sorted((doc_ids[a], doc_ids[b])), overlap)
                for a, b, overlap in matches
            )
            return to_arrow_table(
                zip(*(edge for edge in edges if edge[0] < edge[1])), output_schema
            )

        pair_tile = explode(array_distinct(array("left", "right")))
        exploded_pairs = tile_pairs.toDF("cell", "left", "right").withColumn(
            "tile", pair_tile
        )
        pair_members = self._with_shingles(
            members.join(exploded_pairs, ["cell", "tile"]), members
        )
        return pair_members.groupBy("cell", "left", "right").applyInArrow(
            compare_tiles, schema
        )

    def tile_pairs(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Traverse the upper tree levels top-down and return tile pairs that may contain matches."""
        levels = [self._tile_nodes(members)]
        max_tile = members.agg(F.max("tile")).first()[0] or 0
        while max_tile >> _FANOUT_BITS * len(levels):
            levels.append(materialize(_parents(levels[-1])))

        pairs = members.select(
            "cell", lit(0).alias("left"), lit(0).alias("right")
        ).distinct()
        checkpointer = IterationCheckpointer()
        a = col("a")
        b = col("b")
        max_overlap = least(
            _count_common_bits(a["bitmap"], b["bitmap"])
            + least(a["hidden"], b["hidden"]),
            a["largest"],
            b["largest"],
        )
        is_candidate = can_meet_threshold(
            max_overlap, a["smallest"], b["smallest"], self._similarity.percent
        )
        if spanning:
            is_candidate &= least(a["low"], b["low"]) < greatest(a["high"], b["high"])
        for nodes in reversed(levels):
            for side, alias in (("left", "a"), ("right", "b")):
                children = nodes.select(
                    "cell",
                    shiftright("node", _FANOUT_BITS).alias(side),
                    struct("*").alias(alias),
                )
                pairs = pairs.join(children, ["cell", side])
            candidate_pairs = pairs.where(a["node"] <= b["node"]).where(is_candidate)
            pairs = checkpointer.advance(
                candidate_pairs.select(
                    "cell", a["node"].alias("left"), b["node"].alias("right")
                )
            )
        return pairs

    def _tile_nodes(self, members: DataFrame) -> DataFrame:
        """Build each tile's root node. `hidden` is the most shingles any set loses to bitmap
        collisions, `largest` the most shared shingles in a set, and `low`/`high` the component range.
        """
        schema = (
            "cell long, node long, bitmap binary, hidden long,"
            " smallest long, largest long, low long, high long"
        )
        output_schema = arrow_schema(schema)

        def summarize_tile(key: tuple, sets: pa.Table) -> pa.Table:
            shingles = _unpack_shingles(sets)
            components = sets["component"].to_numpy()
            bit_indices = Ragged(
                shingles.values % np.uint64(_UPPER_BITS), shingles.lengths
            )
            bitmap = np.zeros(_UPPER_BITS, bool)
            bitmap[bit_indices.values] = True
            node = (
                *(part.as_py() for part in key),
                np.packbits(bitmap).tobytes(),
                max(len(row) - len(np.unique(row)) for row in bit_indices.rows()),
                min(sets["size"].to_pylist()),
                shingles.lengths.max(),
                components.min(),
                components.max(),
            )
            return to_arrow_table(zip(node), output_schema)

        sets = self._with_shingles(members, members)
        return materialize(
            sets.groupBy("cell", "tile").applyInArrow(summarize_tile, schema)
        )

    def _with_shingles(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Join in the shingles, prefiltered to `members`. They are large, so join them last."""
        shingles = self._candidates.select("set_id", "shared")
        return df.join(prefilter(shingles, members.select("set_id")), "set_id")


def _merge_cells(members: DataFrame) -> DataFrame:
    """Merge each cell into the lowest-numbered cell that contains its first set.

    Otherwise, near-duplicates that share an edit with a few others would be replicated to an extra
    cell for every edit.
    """
    cell_mapping = members.groupBy("set_id").agg(F.min("cell")).toDF("cell", "onward")
    merged = lookup(members, cell_mapping, ["cell"]).select(
        col("onward").alias("cell"), "set_id"
    )
    return merged.distinct()


def _parents(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("cell", shiftright("node", _FANOUT_BITS).alias("node")).agg(
        bitmap_or_agg("bitmap").alias("bitmap"),
        *(F.max(name).alias(name) for name in ("hidden", "largest", "high")),
        *(F.min(name).alias(name) for name in ("smallest", "low")),
    )


def _count_common_bits(left: Column, right: Column) -> Column:
    @arrow_udf("long")
    def count(left_bitmaps: pa.Array, right_bitmaps: pa.Array) -> pa.Array:
        bit_counts = np.bitwise_count(
            to_ragged_bytes(left_bitmaps).values & to_ragged_bytes(right_bitmaps).values
        )
        return pa.array(
            bit_counts.reshape(-1, _UPPER_BITS // 8).sum(axis=1, dtype=np.int64)
        )

    return count(left, right)


def _unpack_shingles(sets: pa.Table) -> Ragged:
    data, byte_lengths = to_ragged_bytes(sets["shared"].combine_chunks())
    return Ragged(data.view(np.uint64), byte_lengths // 8)
