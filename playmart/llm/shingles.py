"""Builds the per-document shingle sets used by the similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from playmart.llm.arrays import (
    Ragged,
    to_binary_array,
    concat_ranges,
    run_starts,
    mix64,
)
from playmart.llm.batches import sanitize_text
from playmart.llm.parcels import (
    Inbox,
    MessageBatch,
    gather,
    process_messages,
    relay_messages,
    scatter,
)
from playmart.llm.words import (
    read_block_documents,
    split_lower_case,
    store_blocks,
    unpack_rows,
    unpack_words,
    word_hashes,
)

SHINGLES_PER_BUCKET = 2_000_000
# Shingles are counted by truncated hash code; this is the code space per shingle. Collisions
# overestimate document frequency, which adds a little work but does not affect correctness.
_CODES_PER_SHINGLE = 1024


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Summarize each document's shingle set, representing shingles as 64-bit hashes.

    Each output row has `doc_id`, the set's `size`, its 128-bit `fingerprint`, and:

    - `prefix`: the rarest shingles, enough that any two sets at least `threshold_pct` percent
      similar must share one. Shingles known to be unique to the document are excluded.
    - `shared`: the `n_shared` shingles that may occur in other documents, packed as binary.
      Empty if the prefix is empty.
    """
    blocks = store_blocks(documents.select("doc_id", sanitize_text()), split_lower_case)
    num_buckets = blocks.positions // SHINGLES_PER_BUCKET + 1
    codes_per_bucket = SHINGLES_PER_BUCKET * _CODES_PER_SHINGLE
    hashes_per_code = np.uint64(2**64 // (num_buckets * codes_per_bucket) + 1)

    def partition_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod((hashes // hashes_per_code).astype(np.int64), codes_per_bucket)

    def send_counts(block_id: int, inbox: Inbox) -> Iterator[MessageBatch]:
        hashes, shingle_sets = _block_shingle_sets(inbox, shingle_size)
        bucket_ids, codes = partition_hashes(hashes)
        yield scatter(
            block_id, "counts", bucket_ids, codes, np.bincount(shingle_sets.values)
        )

    def aggregate_counts(bucket_id: int, inbox: Inbox) -> Iterator[MessageBatch]:
        codes, counts = inbox["counts"].open()
        _, indices = np.unique(codes.values, return_inverse=True)
        doc_freqs = np.bincount(indices, counts.values).astype(np.int64)
        yield inbox["counts"].answer(
            bucket_id, "totals", Ragged(indices, codes.lengths), doc_freqs
        )

    def summarize_block(_: int, inbox: Inbox):
        hashes, shingle_sets = _block_shingle_sets(inbox, shingle_size)
        (doc_freqs,) = gather(inbox["totals"], partition_hashes(hashes)[0]) or [hashes]
        shared = shingle_sets.where(doc_freqs[shingle_sets.values] > 1)
        min_overlap = -(-threshold_pct * shingle_sets.lengths // 100)
        prefix_sizes = np.clip(shared.lengths - min_overlap + 1, 0, shared.lengths)
        shared = shared.where(np.repeat(prefix_sizes > 0, shared.lengths))
        # Indices are in hash order, so the stable sort breaks ties consistently across blocks.
        rarest_first = shared.values[
            np.lexsort((doc_freqs[shared.values], shared.owners))
        ]
        prefix = hashes[
            rarest_first[concat_ranges(shared.offsets[:-1], prefix_sizes)]
        ].view(np.int64)
        return (
            read_block_documents(inbox)["doc_id"],
            shingle_sets.lengths,
            [xxhash.xxh3_128_digest(hashes[row]) for row in shingle_sets.rows()],
            pa.LargeListArray.from_arrays(Ragged(prefix, prefix_sizes).offsets, prefix),
            shared.lengths,
            to_binary_array(Ragged(hashes[shared.values], shared.lengths)),
        )

    doc_freqs_df = relay_messages(
        relay_messages(blocks.table, send_counts), aggregate_counts
    )
    schema = (
        "doc_id long, size long, fingerprint binary, prefix array<long>,"
        " n_shared long, shared binary"
    )
    return process_messages(doc_freqs_df, summarize_block, schema, beside=blocks.table)


def _block_shingle_sets(inbox: Inbox, shingle_size: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's sorted distinct shingle hashes and each text's indices into them."""
    texts = unpack_rows(inbox["texts"])
    vocab_hashes = word_hashes(unpack_words(inbox["vocabulary"]))
    # Zero-pad each text so shingles never span texts and a short text still yields one shingle.
    text_starts = texts.offsets[:-1] + shingle_size * np.arange(len(texts.lengths))
    padded = np.zeros(len(texts.values) + shingle_size * len(texts.lengths), np.uint64)
    padded[concat_ranges(text_starts, texts.lengths)] = vocab_hashes[texts.values]
    shingle_counts = np.maximum(texts.lengths - shingle_size + 1, texts.lengths > 0)

    shingle_starts = concat_ranges(text_starts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset, multiplier in enumerate(
        mix64(np.arange(1, shingle_size + 1)) | np.uint64(1)
    ):
        shingles += multiplier * padded[shingle_starts + offset]
    hashes, indices = np.unique(shingles, return_inverse=True)
    packed_keys = np.sort(Ragged(indices, shingle_counts).owners << 32 | indices)
    return hashes, Ragged(packed_keys & 0xFFFFFFFF, shingle_counts).where(
        run_starts(packed_keys)
    )
