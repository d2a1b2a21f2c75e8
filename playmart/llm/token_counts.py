"""Token counting with vectorized byte-pair encoding (BPE), which encodes many words at once."""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    Ragged,
    to_binary_array,
    to_ragged_bytes,
    invert_permutation,
    run_starts,
    concat_rows,
)
from playmart.llm.batches import map_batches, sanitize_text
from playmart.llm.vocabularies import WORD_BPE_FILE, read_vocabulary
from playmart.llm.words import index_words, split_at_spaces

# The normalizers and pre-tokenizer pattern that a supported tokenizer must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Fast path: printable ASCII except the apostrophe, plus common Latin and Cyrillic letters. For
# these words, normalization is just lowercasing and a single byte determines the character class.
_PLAIN_WORD_PATTERN = r"^[!-&(-~À-ÖØ-öø-įı-žЀ-џ]+$"
_LETTER, _DIGIT, _OTHER = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _DIGIT if chr(byte).isdigit() else _OTHER
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Sentinel ranks for an adjacent pair with no merge rule, and for the last symbol of a pre-token.
_NO_MERGE, _LAST = 2**31 - 2, 2**31 - 1


def count_tokens(
    documents: DataFrame, tokenizer_file: str = WORD_BPE_FILE, max_tokens: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each row, without a shuffle.

    Counts match the `tokenizers` library, excluding BOS and EOS tokens. A special token that
    appears literally in the text counts as one token. Null text is treated as empty, duplicate rows
    and null ids are passed through, and other columns are ignored.
    """
    tokenizer = WordBpe(tokenizer_file)

    def count_batch(batch: pa.RecordBatch):
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            tokenizer.count(batch["text"]),
        )

    texts = documents.select("doc_id", sanitize_text())
    counts = map_batches(texts, count_batch, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


class WordBpe:
    """A lowercasing BPE tokenizer with an end-of-word suffix, loaded from a `tokenizers` file."""

    def __init__(self, path: str):
        content = read_vocabulary(path).decode()
        config = json.loads(content)
        hf_tokenizer = Tokenizer.from_str(content)
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        # With no special tokens, fall back to a space, which never matches inside a word.
        self._special_pattern = f"({'|'.join(map(re.escape, longest_first)) or ' '})"

        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in _byte_symbols()], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        vocabulary, word_indices = split_at_spaces(texts)
        return word_indices.total(
            self._encode_words(vocabulary).lengths[word_indices.values]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        vocabulary, word_indices = split_at_spaces(texts)
        return word_indices.expand(self._encode_words(vocabulary))

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.match_substring_regex(words, self._special_pattern),
        ).to_numpy(zero_copy_only=False)
        fallback_ids = self._encode_unusual(words.filter(~is_plain).to_pylist())
        plain_ids = self._encode_plain(words.filter(is_plain))
        return concat_rows([fallback_ids, plain_ids]).take(
            invert_permutation(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> Ragged:
        word_bytes = to_ragged_bytes(pc.utf8_lower(words))
        classes = _BYTE_CLASSES[word_bytes.values]
        is_start = run_starts(classes) | (classes == _DIGIT)
        is_start[word_bytes.offsets[:-1]] = True
        pieces = Ragged(
            word_bytes.values, np.diff(np.flatnonzero(is_start), append=len(is_start))
        )
        pre_tokens, indices = index_words(
            to_binary_array(pieces), word_bytes.total(is_start)
        )
        return indices.expand(self._merge(to_ragged_bytes(pre_tokens)))

    def _encode_unusual(self, words: list[str]) -> Ragged:
        """Encode words that need the tokenizer's Unicode tables or contain special tokens."""
        piece_to_index = {(token,): index for index, token in enumerate(self._specials)}
        indices, offsets = [], [0]
        for word in words:
            for part in re.split(self._special_pattern, word):
                pieces = [(part,)] if part in self._specials else self._pre_tokens(part)
                indices += (
                    piece_to_index.setdefault(piece, len(piece_to_index))
                    for piece in pieces
                )
            offsets.append(len(indices))
        special_ids = np.array(list(self._specials.values()), np.int32)
        pre_tokens = pa.array(
            list(piece_to_index)[len(special_ids) :], pa.large_string()
        )
        special_encodings = Ragged(special_ids, np.ones(len(special_ids), np.int64))
        encodings = concat_rows(
            [special_encodings, self._merge(to_ragged_bytes(pre_tokens))]
        )
        return Ragged(np.array(indices, np.int64), np.diff(offsets)).expand(encodings)

    def _pre_tokens(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply BPE, merging all occurrences of each pre-token's lowest-ranked pair per iteration.

        `ranks` holds the merge rank of each symbol paired with the next. Once a pre-token has no
        merges left, its symbols are written to `output_ids` at their starting byte offsets.
        """
        last_indices = pre_tokens.offsets[1:] - 1
        symbols = self._inner_ids[pre_tokens.values]
        symbols[last_indices] = self._final_ids[pre_tokens.values[last_indices]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_indices] = _LAST
        offsets = np.arange(len(symbols), dtype=np.int32)
        output_ids = np.full(len(symbols), -1, np.int32)

        while len(symbols):
            ends = np.flatnonzero(ranks == _LAST) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks < _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[offsets[finished]] = symbols[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self._merged_ids[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts + 1]
            is_active[pair_starts + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pair_starts] = True

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            offsets = offsets[active]
            is_merged = is_merged[active]
            stale = np.flatnonzero(
                (is_merged | np.roll(is_merged, -1)) & (ranks != _LAST)
            )
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
        return Ragged(output_ids, pre_tokens.lengths).where(output_ids >= 0)

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, such as those in `aaaa`."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) & 1 == 0]


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _is_supported(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _PRE_TOKEN_PATTERN}
        and bool(config["model"].get("end_of_word_suffix"))
    )
