"""Synthetic test documents and reference implementations of word splitting and shingling."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases for splitting, normalization and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   Words \n",
    "it's IT'S we'll 'd ''s 2024 ½ ²3 ٣",
    "İstanbul ΟΔΟΣ ǅ ẞ ſ K Straße café café Привет ПРИВЕТ",
    "no break em 　 wide\u0085next\x1cfile​zero   à à",
    "中文没有空格。日本語 한국어 🙂🙂 👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "nul\x00byte \x7f ﻿ �",
    "a" * 5001 + " " + "ab" * 999 + " " + "!" * 77 + " " * 300 + "\n\n\nx",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words lines size shared prefix cell tile component group piece position length start ids"
    " offset sequence_id stratum slack kept good receiver topic held_out score n_tokens secrets"
    " name row root vector pivot part chapter"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random words with Zipf-like frequencies, twelve per line."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = [
        "".join("kamotisure"[int(digit)] for digit in str(7 * rank)) + "n"
        for rank in ranks
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions, numbered from 0 unless `ids` is given."""
    rows = [
        (i, t, "en", None, t and len(t) or 0)
        for i, t in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for every name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the distinct five-word shingles. A text of one to four words is a single shingle."""
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_sample_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Load the texts in a sample folder, keyed by document ID."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
