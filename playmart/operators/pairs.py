"""Item co-occurrence within groups (baskets) of any size.

Four optimizations limit the number of pairs while keeping the counts exact:

* items below the minimum support are pruned first;
* the largest baskets are encoded as one bit per item instead of as pair rows (`BasketIndex`);
* identical baskets are deduplicated and paired once, with a weight;
* other large baskets are split into tiles of bounded size that are processed in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup
from playmart.operators.ranking import top_k_rows
from playmart.sources.scratch import materialize

ITEMS_PER_TILE = 256
LARGE_BASKET_THRESHOLD = 1_000
# Caps each bitmask at 512 bytes, and the broadcast table of large baskets at this many rows.
MAX_LARGE_BASKETS = 4_096
WORD_BITS = 64
# The fingerprint of an itemset, and the number of baskets that contain exactly those items.
BASKET_COLUMNS = ["content_high", "content_low", "weight"]


def pairs_within(
    members: DataFrame,
    group: Sequence[str],
    item: str,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the unordered pairs of distinct items in each group, as `low` and `high`.

    Each group is hash-partitioned into blocks of about `tile_items` items. A tile consists of two
    blocks, and a task holds only one tile in memory at a time.
    """
    large_groups = (
        members.groupBy(*group)
        .agg(ceil(count("*") / tile_items).alias("_blocks"))
        .where(col("_blocks") > 1)
    )
    num_blocks = coalesce("_blocks", lit(1))
    item_block = col("_own")
    other_block = col("_other")
    tile_assignments = (
        lookup(members, large_groups, group, "left")
        .withColumn("_own", pmod(xxhash64(item), num_blocks))
        .withColumn("_other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "_row": least(item_block, other_block),
                "_column": greatest(item_block, other_block),
            }
        )
    )
    tiles = _group_by_tile(tile_assignments, group).agg(
        collect_list(when(item_block <= other_block, col(item))).alias("_row_items"),
        collect_list(when(item_block > other_block, col(item))).alias("_column_items"),
    )
    on_diagonal = col("_row") == col("_column")
    paired_items = when(on_diagonal, col("_row_items")).otherwise(col("_column_items"))
    return (
        tiles.withColumn("_a", explode("_row_items"))
        .withColumn("_b", explode(paired_items))
        .where(~on_diagonal | (col("_a") < col("_b")))
        .select(
            *group, least("_a", "_b").alias("low"), greatest("_a", "_b").alias("high")
        )
    )


def tiles_between(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Equi-join on `group` into unexploded tiles, with each matching pair in exactly one tile.

    Besides `group`, the inputs have one column each, named `left` and `right` respectively. Each
    tile contains both as arrays of about `tile_items` values.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    block_counts = combined.groupBy(*group).agg(
        *(
            ceil(count(side) / tile_items).alias(f"_{side}s")
            for side in ("left", "right")
        )
    )

    def assign_blocks(side: str) -> Column:
        num_blocks = col(f"_{side}s")
        item_block = array(pmod(xxhash64(side), num_blocks))
        return explode(
            when(isnotnull(side), item_block).otherwise(
                sequence(lit(0), num_blocks - 1)
            )
        )

    tile_assignments = (
        lookup(combined, block_counts.where("_lefts > 0 AND _rights > 0"), group)
        .withColumn("_row", assign_blocks("left"))
        .withColumn("_column", assign_blocks("right"))
    )
    aggregations = (collect_list(side).alias(side) for side in ("left", "right"))
    return (
        _group_by_tile(tile_assignments, group)
        .agg(*aggregations)
        .select("left", "right")
    )


def deduplicate_baskets(members: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge baskets with the same codes, matched by a 128-bit fingerprint, and sum their weights.

    Takes distinct (`group`, `weight`, `code`) rows and materializes `BASKET_COLUMNS` and `code`.
    """
    fingerprint = (
        bit_xor(xxhash64(lit(seed), "code")).alias(f"_{seed}") for seed in (0, 1)
    )
    unique_baskets = (
        members.groupBy(*group, "weight")
        .agg(*fingerprint)
        .groupBy(col("_0").alias(BASKET_COLUMNS[0]), col("_1").alias(BASKET_COLUMNS[1]))
        .agg(F.sum("weight").alias("weight"), F.min(struct(*group)).alias("_group"))
    )
    keyed_members = members.select(struct(*group).alias("_group"), "code")
    return materialize(
        lookup(keyed_members, unique_baskets, ["_group"]).select(
            *BASKET_COLUMNS, "code"
        )
    )


@dataclass(frozen=True)
class BasketIndex:
    """An index for counting the itemsets that occur in at least `min_baskets` baskets.

    `items` has `item`, its support count `baskets`, an integer `code` that increases with support,
    and `mask`, a membership bitmask stored as an array of words with one bit per large basket.
    `giants` is the number of large baskets. `members` has `BASKET_COLUMNS` and `code` for the rest.
    """

    items: DataFrame
    members: DataFrame
    giants: int
    min_baskets: int

    def in_giants(self, *mask_cols: str) -> Column:
        """Count the large baskets whose bit is set in every one of the bitmasks."""
        word_indices = range(_count_mask_words(self.giants))
        intersection = (
            reduce(_bitwise_and, (col(mask)[i] for mask in mask_cols))
            for i in word_indices
        )
        return sum(map(bit_count, intersection))

    def complete(self, occurrences: DataFrame, code_cols: Sequence[str]) -> DataFrame:
        """Return frequent itemsets with their support, `shared`: total `weight` plus large baskets.

        For each column in `code_cols`, the item's row is attached as the struct `<column>_item`.
        """
        counts = occurrences.groupBy(*code_cols).agg(F.sum("weight").alias("shared"))
        itemsets = counts.where(col("shared") >= self.min_baskets - self.giants)
        for code_col in code_cols:
            item = struct("item", "baskets", "mask").alias(f"{code_col}_item")
            itemsets = lookup(
                itemsets,
                self.items.select(col("code").alias(code_col), item),
                [code_col],
            )
        large_basket_support = self.in_giants(
            *(f"{code_col}_item.mask" for code_col in code_cols)
        )
        total_counts = itemsets.withColumn(
            "shared", col("shared") + large_basket_support
        )
        return total_counts.where(col("shared") >= self.min_baskets)


def index_baskets(
    members: DataFrame,
    group: Sequence[str],
    item: str,
    min_baskets: int,
    max_large_baskets: int = MAX_LARGE_BASKETS,
    giant_items: int = LARGE_BASKET_THRESHOLD,
) -> BasketIndex:
    """Build a `BasketIndex` from distinct, materialized (group, item) rows.

    The bitmask encodes up to `max_large_baskets` of the largest baskets over `giant_items` items.
    """
    large_baskets = members.groupBy(*group).count().where(col("count") > giant_items)
    top_baskets = materialize(
        top_k_rows(
            large_baskets,
            [desc("count"), *group],
            min(max_large_baskets, MAX_LARGE_BASKETS),
        )
    )
    num_large_baskets = top_baskets.count()
    bit_index = col("position") - 1
    basket_items = members.withColumnRenamed(item, "item")
    flagged = basket_items.join(broadcast(top_baskets), list(group), "left")

    bit = call_function("shiftleft", lit(1).cast("long"), bit_index % WORD_BITS)
    word_conditions = (
        floor(bit_index / WORD_BITS) == i
        for i in range(_count_mask_words(num_large_baskets))
    )
    mask = array(
        *(bit_or(when(in_word, bit).otherwise(0)) for in_word in word_conditions)
    )
    items = materialize(
        flagged.groupBy("item")
        .agg(count("*").alias("baskets"), mask.alias("mask"))
        .where(col("baskets") >= min_baskets)
        .orderBy("baskets", "item")
        .withColumn("code", monotonically_increasing_id())
    )
    regular_members = lookup(
        flagged.where(bit_index.isNull()), items.select("item", "code"), ["item"]
    )
    deduplicated = deduplicate_baskets(
        regular_members.withColumn("weight", lit(1)), group
    )
    return BasketIndex(items, deduplicated, num_large_baskets, min_baskets)


def _group_by_tile(df: DataFrame, group: Sequence[str]) -> GroupedData:
    """Group by tile, preventing AQE coalescing because small tiles explode into many pairs."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *group, "_row", "_column").groupBy(
        *group, "_row", "_column"
    )


def _count_mask_words(num_large_baskets: int) -> int:
    return num_large_baskets // WORD_BITS + 1


def _bitwise_and(one: Column, other: Column) -> Column:
    return one.bitwiseAND(other)
