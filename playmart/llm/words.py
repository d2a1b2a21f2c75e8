"""Dictionary encoding of texts, and block storage for the encoded corpus."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from playmart.llm.arrays import Ragged, to_binary_array, to_ragged_bytes
from playmart.llm.batches import map_batches
from playmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    ReceivedMessages,
    MessageBatch,
    filter_by_topic,
    sum_amounts_by_topic,
    keep,
    relay_messages,
    group_by_receiver,
    materialize_messages,
    to_columns,
)
from playmart.llm.payloads import pack, pack_each

# Target number of block vocabulary entries per shuffle bucket.
WORDS_PER_BUCKET = 400_000


class IndexedWords(NamedTuple):
    """A vocabulary of distinct words, and each text as a sequence of indices into it."""

    vocabulary: pa.Array
    texts: Ragged


class CorpusBlocks(NamedTuple):
    """A corpus as a materialized message table, keyed by block (a few megabytes of text each)."""

    table: DataFrame
    positions: int
    word_buckets: int


def index_words(words: pa.Array, lengths: np.ndarray) -> IndexedWords:
    """Dictionary-encode the flattened `words`, where `lengths` gives each text's word count."""
    encoded = pc.dictionary_encode(words)
    return IndexedWords(encoded.dictionary, Ragged(encoded.indices.to_numpy(), lengths))


def split_at_spaces(texts: pa.Array) -> IndexedWords:
    """Split on ASCII whitespace (U+0009 to U+000D and U+0020)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    lengths = Ragged(is_word, word_lists.value_lengths().to_numpy()).total(is_word)
    return index_words(words if is_word.all() else words.filter(is_word), lengths)


def split_lower_case(texts: pa.Array) -> IndexedWords:
    """Lowercase ASCII letters, then apply `split_at_spaces`."""
    return split_at_spaces(pc.ascii_lower(texts))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Return each word's hash bucket, so all occurrences of a word are co-located."""
    return (word_hashes(words) % np.uint64(num_buckets)).astype(np.int64)


def store_blocks(
    documents: DataFrame, tokenize: Callable[[pa.Array], IndexedWords]
) -> CorpusBlocks:
    """Tokenize the `text` column once and materialize the result with the remaining columns.

    Materializing fixes each block's contents, so replies still line up after a task retry.
    """
    batch_index = 0

    def encode_block(batch: pa.RecordBatch):
        nonlocal batch_index
        block_id, batch_index = (
            TaskContext.get().partitionId() << 32 | batch_index,
            batch_index + 1,
        )
        vocabulary, texts = tokenize(batch["text"])
        metadata, sink = batch.drop_columns(["text"]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, metadata.schema) as writer:
            writer.write_batch(metadata)
        vocab_bytes = to_ragged_bytes(vocabulary)
        return to_columns(
            keep(block_id, "documents", sink.getvalue().to_pybytes()),
            keep(block_id, "vocabulary", pack(*vocab_bytes), len(vocabulary)),
            keep(block_id, "texts", pack(*texts), len(texts.values)),
        )

    table = materialize_messages(map_batches(documents, encode_block, MESSAGE_SCHEMA))
    sizes = sum_amounts_by_topic(table)
    return CorpusBlocks(
        table, sizes["texts"], sizes["vocabulary"] // WORDS_PER_BUCKET + 1
    )


def read_block_documents(inbox: Inbox) -> pa.RecordBatch:
    """Read a block's document columns other than `text`."""
    return pa.ipc.open_stream(inbox["documents"].payloads[0].as_py()).read_next_batch()


def shuffle_vocabularies(
    blocks: CorpusBlocks,
    handler: Callable[[int, ReceivedMessages, IndexedWords], Iterable[MessageBatch]],
) -> DataFrame:
    """Shuffle the block vocabularies so each distinct word in the corpus is processed once.

    `handler` is called per bucket with the bucket id, the received messages, and the bucket's
    distinct words along with the indices of those sent by each block.
    """
    num_buckets = blocks.word_buckets

    def send_vocabulary(block_id: int, inbox: Inbox) -> Iterator[MessageBatch]:
        vocabulary = unpack_words(inbox["vocabulary"])
        bucket_ids, slots = group_by_receiver(word_buckets(vocabulary, num_buckets))
        yield MessageBatch(
            bucket_ids, block_id, "words", pack_rows(to_ragged_bytes(vocabulary), slots)
        )

    def process_bucket(bucket_id: int, inbox: Inbox) -> Iterable[MessageBatch]:
        word_bytes, word_lengths = inbox["words"].open()
        words = to_binary_array(
            Ragged(word_bytes.values.astype(np.uint8), word_lengths.values)
        )
        return handler(
            bucket_id, inbox["words"], index_words(words, word_lengths.lengths)
        )

    return relay_messages(
        relay_messages(filter_by_topic(blocks.table, "vocabulary"), send_vocabulary),
        process_bucket,
    )


def pack_rows(table: Ragged, slots: Ragged) -> pa.Array:
    """Serialize one payload per row of `slots`, containing the `table` rows at those indices."""
    values, lengths = table.take(slots.values)
    return pack_each(
        Ragged(values, slots.total(lengths)), Ragged(lengths, slots.lengths)
    )


def unpack_rows(messages: ReceivedMessages) -> Ragged:
    """Deserialize the rows of all payloads. The result is empty if there are no messages."""
    return Ragged(*(messages.columns() or [np.zeros(0, np.int64)] * 2))


def unpack_words(messages: ReceivedMessages) -> pa.Array:
    """Deserialize packed byte rows into a binary array."""
    values, lengths = unpack_rows(messages)
    return to_binary_array(Ragged(values.astype(np.uint8), lengths))
