"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
training jobs read.
"""

import base64
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.arrays import Ragged, to_binary_array, to_ragged_bytes
from playmart.llm.batches import limit_batch_bytes, sanitize_text
from playmart.llm.parcels import (
    Inbox,
    ReceivedMessages,
    MessageBatch,
    reply_positions,
    process_messages,
)
from playmart.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary
from playmart.llm.words import (
    IndexedWords,
    read_block_documents,
    index_words,
    shuffle_vocabularies,
    pack_rows,
    store_blocks,
    unpack_rows,
    unpack_words,
    word_buckets,
)

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_ENDS_SPACE = np.zeros(256, bool)
_ENDS_SPACE[[c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]] = True


class RankFile:
    """A tokenizer backed by a `.tiktoken` file. The encoder is built lazily on first use."""

    def __init__(self, path: str):
        self._content = read_vocabulary(path)
        self._encoding = None

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge rank."""
        lines = map(bytes.split, self._content.strip().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word from `split_pre_tokens` as token ids, without special tokens."""
        if self._encoding is None:
            # The first alternative avoids lookahead on long whitespace runs; matches are unchanged.
            pattern = rf"\s+\z|{SPLIT_PATTERN}"
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=pattern,
                mergeable_ranks=self.ranks(),
                special_tokens={},
            )
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = pa.array(
            map(self._encoding.encode_ordinary, strings), pa.large_list(pa.uint32())
        )
        return Ragged(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        vocabulary, word_ids = split_pre_tokens(texts)
        return word_ids.total(self.encode_words(vocabulary).lengths[word_ids.values])


def encode_documents(
    documents_df: DataFrame, ranks_file: str = BYTE_BPE_FILE
) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `n_tokens` and `ids`.

    Texts are exploded into pre-tokens with their positions. Each block of texts shuffles its
    distinct pre-tokens, so that each is encoded once for the whole corpus. The ids are joined back
    to the blocks and reassembled by position. Positions are never shuffled, and a frequent word is
    shuffled only once per block.

    Null text yields no ids. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    tokenizer = RankFile(ranks_file)
    blocks = store_blocks(
        documents_df.select("doc_id", sanitize_text()), split_pre_tokens
    )
    num_buckets = blocks.word_buckets

    def encode_bucket(
        bucket: int, messages: ReceivedMessages, words: IndexedWords
    ) -> Iterator[MessageBatch]:
        ids = tokenizer.encode_words(words.vocabulary)
        yield MessageBatch(messages.senders, bucket, "ids", pack_rows(ids, words.texts))

    def reassemble_documents(_: int, inbox: Inbox):
        bucket_ids = word_buckets(unpack_words(inbox["vocabulary"]), num_buckets)
        values, lengths = unpack_rows(inbox["ids"]).take(reply_positions(bucket_ids))
        ids = unpack_rows(inbox["texts"]).expand(Ragged(values.astype("<u4"), lengths))
        return read_block_documents(inbox)["doc_id"], ids.lengths, to_binary_array(ids)

    encoded_words = shuffle_vocabularies(blocks, encode_bucket)
    schema = "doc_id long, n_tokens long, ids binary"
    return process_messages(
        encoded_words, reassemble_documents, schema, beside=blocks.table
    )


def decode_documents(
    encoded_df: DataFrame, ranks_file: str = BYTE_BPE_FILE
) -> DataFrame:
    """Decode `ids` into the binary column `decoded`. Null decodes to empty bytes.

    The lookup table of token bytes is only as large as the vocabulary, so it is broadcast for a
    map-side join. An id missing from the table raises an error.
    """
    tokens = {rank: token for token, rank in RankFile(ranks_file).ranks().items()}
    # Append an empty sentinel row for all ids above the last token.
    rows = pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )
    token_bytes = encoded_df.sparkSession.sparkContext.broadcast(rows)

    @arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        table, (data, sizes) = to_ragged_bytes(token_bytes.value), to_ragged_bytes(
            packed.fill_null(b"")
        )
        if np.any(sizes % 4):
            raise ValueError("token ids must have four bytes each")
        ids = np.minimum(data.view("<u4"), len(table.lengths) - 1)
        if not table.lengths[ids].all():
            raise ValueError("a token id is not in the vocabulary")
        return to_binary_array(Ragged(ids, sizes // 4).expand(table)).cast(pa.binary())

    limit_batch_bytes(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode("ids"))


def split_pre_tokens(texts: pa.Array) -> IndexedWords:
    """Split each text into pre-tokens matching `SPLIT_PATTERN`.

    No match continues from a non-whitespace character into a space, so texts are first chunked at
    those boundaries and the regex runs only on distinct chunks. Chunks containing code points
    unassigned in Python's Unicode version are left intact, because only the encoder's own Unicode
    tables can determine how they split.
    """
    utf8 = to_ragged_bytes(texts)
    is_start = utf8.values == ord(" ")
    space_offsets = np.flatnonzero(is_start)
    is_start[space_offsets[_ENDS_SPACE[utf8.values[space_offsets - 1]]]] = False
    is_start[utf8.offsets[:-1][utf8.lengths > 0]] = True
    starts = np.flatnonzero(is_start)
    chunks = to_binary_array(Ragged(utf8.values, np.diff(starts, append=len(is_start))))
    distinct_chunks, chunk_ids = index_words(
        chunks, np.diff(np.searchsorted(starts, utf8.offsets))
    )

    strings = distinct_chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    split = regex.compile(SPLIT_PATTERN).findall
    matches = [
        split(c) if c.isprintable() or _all_code_points_assigned(c) else [c]
        for c in strings
    ]
    vocabulary, word_ids = index_words(
        pa.array(list(chain.from_iterable(matches)), pa.large_string()),
        np.fromiter(map(len, matches), np.int64, len(matches)),
    )
    return IndexedWords(vocabulary, chunk_ids.expand(word_ids))


def _all_code_points_assigned(text: str) -> bool:
    return text.isascii() or "Cn" not in map(unicodedata.category, text)
