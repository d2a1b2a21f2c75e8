"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from playmart.llm.arrays import (
    Ragged,
    to_binary_array,
    invert_permutation,
    lengths_to_offsets,
    concat_ranges,
    sum_by_group,
)
from playmart.llm.batches import (
    arrow_schema,
    to_arrow_table,
    map_batches,
    sanitize_text,
)
from playmart.llm.token_counts import WordBpe
from playmart.llm.vocabularies import WORD_BPE_FILE
from playmart.operators.ranking import with_global_row_number
from playmart.sources.scratch import materialize

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 2
# Number of pieces packed together. Larger groups barely improve packing and take longer per piece.
PIECES_PER_GROUP = 10_000
_MAX_REBALANCE_ATTEMPTS = 150


def split_documents(
    documents: DataFrame,
    tokenizer_file: str = WORD_BPE_FILE,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id` and split it into pieces every `capacity` tokens.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian
    unsigned 32-bit integers) and `doc_tokens`. Null or empty text yields a piece containing only
    `eos_token_id`. Duplicate rows and null ids are passed through, and other columns are ignored.
    """
    tokenizer = WordBpe(tokenizer_file)

    def split_batch(batch: pa.RecordBatch):
        encoded = tokenizer.encode(batch["text"])
        token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_token_id).astype(
            "<u4"
        )
        doc_lengths = encoded.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        pieces = to_binary_array(Ragged(token_ids, lengths))
        return (
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            pieces,
            doc_lengths[doc_indices],
        )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(documents.select("doc_id", sanitize_text()), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece from `split_documents` a `sequence_id` and an `offset`, leaving no gaps.

    Pieces are sorted by length and distributed round-robin, so groups are balanced in size and
    length distribution regardless of the ids. Only lengths are shuffled to the groups, and all
    columns are joined back afterwards. Sequence ids are unique but not consecutive, and do not
    depend on the partitioning.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    row_struct = struct(*columns).alias("whole")
    keyed_pieces = materialize(
        pieces.select(monotonically_increasing_id().alias("piece"), row_struct)
    )
    num_groups = keyed_pieces.count() // pieces_per_group + 1
    piece_lengths = keyed_pieces.select(
        "whole.length", "whole.doc_id", "whole.start", "piece"
    )
    grouped_pieces = with_global_row_number(
        piece_lengths, piece_lengths.columns
    ).select(
        (col("position") % num_groups).alias("group"), "position", "piece", "length"
    )
    schema = "piece long, sequence_id long, offset long"
    output_schema = arrow_schema(schema)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        lengths = group["length"].to_numpy()
        window_ids = assign_windows(lengths, capacity)
        order = np.argsort(window_ids, kind="stable")
        window_ids = window_ids[order]
        group_offsets = lengths_to_offsets(lengths[order])[:-1]
        offsets = group_offsets - group_offsets[np.searchsorted(window_ids, window_ids)]
        sequence_ids = key[0].as_py() * pieces_per_group + window_ids
        return to_arrow_table(
            [group["piece"].to_numpy()[order], sequence_ids, offsets], output_schema
        )

    assignments = grouped_pieces.groupBy("group").applyInArrow(pack_group, schema)
    return keyed_pieces.join(assignments, "piece").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_token_id: int = 0
) -> DataFrame:
    """Return `sequence_id`, `n_tokens` and concatenated `ids` for each sequence from `pack_pieces`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * capacity, lit(pad_token_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a context window id for each piece, keeping loads balanced and within `capacity`.

    The window count starts at its lower bound and grows in doubling steps until the pieces fit.
    A binary search over the last step then reduces it.
    """
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit into {capacity}"
        )

    def try_pack(num_windows: int) -> np.ndarray | None:
        return _rebalance(
            lengths,
            _partition_by_differencing(lengths, num_windows),
            num_windows,
            capacity,
        )

    num_windows = max(-(-int(lengths.sum()) // capacity), 1)
    low, step = num_windows - 1, 1
    while (window_ids := try_pack(num_windows)) is None:
        low, num_windows, step = (
            num_windows,
            min(num_windows + step, len(lengths)),
            2 * step,
        )
    while num_windows - low > 1:
        mid = (low + num_windows) // 2
        if (candidate := try_pack(mid)) is None:
            low = mid
        else:
            window_ids, num_windows = candidate, mid
    return window_ids


@dataclass(slots=True)
class _Partition:
    """A partial assignment of pieces, stored as a min-heap of (load, members) per non-empty window."""

    windows: list[tuple[int, list[int]]]
    heaviest: int

    def imbalance(self, num_windows: int) -> int:
        """Return the difference between the maximum and minimum load across `num_windows` windows."""
        return self.heaviest - (
            self.windows[0][0] if len(self.windows) == num_windows else 0
        )

    def absorb(self, other: "_Partition", num_windows: int) -> None:
        """Merge in `other`, pairing its most loaded windows with this partition's least loaded."""
        num_empty = min(num_windows - len(self.windows), len(other.windows))
        targets = [(0, []) for _ in range(num_empty)]
        targets += [
            heapq.heappop(self.windows) for _ in range(len(other.windows) - num_empty)
        ]
        for (load, members), (other_load, other_members) in zip(
            targets, sorted(other.windows, reverse=True)
        ):
            members += other_members
            heapq.heappush(self.windows, (load + other_load, members))
            self.heaviest = max(self.heaviest, load + other_load)


def _partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Start with one partition per piece and repeatedly merge the two most imbalanced partitions."""
    heap = [
        (-size, i, _Partition([(size, [i])], size))
        for i, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    _, tiebreaker, first = heapq.heappop(heap)
    while heap:
        second = heapq.heappop(heap)[2]
        if len(first.windows) < len(second.windows):
            first, second = second, first
        first.absorb(second, num_windows)
        _, tiebreaker, first = heapq.heappushpop(
            heap, (-first.imbalance(num_windows), tiebreaker, first)
        )
    window_ids = np.empty(len(lengths), np.int64)
    for window_id, (_, members) in enumerate(first.windows):
        window_ids[members] = window_id
    return window_ids


def _rebalance(
    lengths: np.ndarray, window_ids: np.ndarray, num_windows: int, capacity: int
) -> np.ndarray | None:
    """Randomly split and re-merge the partition until it fits, or return None if attempts run out.

    Merging the two halves in opposite load order never increases the maximum load.
    """
    rng = np.random.default_rng(num_windows)
    for _ in range(_MAX_REBALANCE_ATTEMPTS):
        if sum_by_group(window_ids, lengths, num_windows).max() <= capacity:
            return window_ids
        move_mask = rng.random(len(lengths)) < 0.5
        fixed_order = np.argsort(
            sum_by_group(window_ids, lengths * ~move_mask, num_windows), kind="stable"
        )
        moved_order = np.argsort(
            -sum_by_group(window_ids, lengths * move_mask, num_windows), kind="stable"
        )
        window_ids = np.where(
            move_mask,
            fixed_order[invert_permutation(moved_order)][window_ids],
            window_ids,
        )
    return None
