"""The word-level and byte-level BPE tokenizers match their reference libraries exactly."""

import base64
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from playmart.llm import byte_bpe, queries, words
from playmart.llm.token_counts import WordBpe, count_tokens
from playmart.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, run_and_get_plan, make_df

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "twice", "twice", "no id"]
IDS = [*range(len(TEXTS) - 2), len(TEXTS) - 3, None]
TEXT_LISTS = st.lists(st.text() | st.text(" \n\t'sldaA1!é ́à"), max_size=5)


@pytest.fixture(scope="module")
def word_bpe():
    return WordBpe(WORD_BPE_FILE)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path(WORD_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_ids():
    lines = map(
        bytes.split,
        Path(corpus.tokenizer_path(BYTE_BPE_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokenizer = tiktoken.Encoding(
        "expected",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(tokenizer.encode_ordinary(text or ""), "<u4")


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS)
def test_vectorized_merging_matches_reference(word_bpe, word_ids, texts):
    encoded = word_bpe.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in encoded.rows()] == list(map(word_ids, texts))


def test_encoding_matches_reference_around_fast_path_range(word_bpe, word_ids):
    texts = [f"{c} a{c}{c}B {c}1{c}!" for c in map(chr, range(0x500))]
    encoded = word_bpe.encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == list(map(word_ids, texts))


def test_counts_tokens_in_edge_case_rows(spark, word_ids):
    counts = count_tokens(
        with_conflicting_columns(make_documents_df(spark, TEXTS, IDS))
    )
    sizes = [(len((text or "").encode()), len(word_ids(text))) for text in TEXTS]
    assert to_multiset(counts) == to_multiset(
        [(i, size, n, n > 2048) for i, (size, n) in zip(IDS, sizes)]
    )


def test_over_limit_threshold_is_exclusive(spark):
    counts = count_tokens(make_documents_df(spark, ["a " * 2048, "a " * 2049]))
    assert to_multiset(counts.select("n_tokens", "over_limit")) == to_multiset(
        [(2048, False), (2049, True)]
    )


def test_counts_sample_tokens_without_shuffle(spark, small_dir, word_ids):
    counts = queries.document_token_counts(spark, small_dir)
    expected = {
        i: len(word_ids(text))
        for i, text in corpus.load_sample_texts(spark, small_dir).items()
    }
    assert {row.doc_id: row.n_tokens for row in counts.collect()} == expected
    assert "Exchange" not in run_and_get_plan(counts)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe("byte_bpe_50k.json")


@settings(deadline=None, max_examples=300)
@given(TEXT_LISTS)
def test_splitting_at_spaces_preserves_regex_matches(texts):
    assume("Cn" not in map(unicodedata.category, "".join(texts)))
    vocabulary, indices = byte_bpe.split_pre_tokens(pa.array(texts, pa.string()))
    actual = [vocabulary.take(row).to_pylist() for row in indices.rows()]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts]


def test_unicode_pre_tokenization_matches_reference(byte_ids):
    texts = [f"a{c}'s {c}1{c}  {c}{c} \n{c} x" for c in map(chr, range(0x3100))]
    vocabulary, indices = byte_bpe.split_pre_tokens(pa.array(texts))
    encoded = indices.expand(byte_bpe.RankFile(BYTE_BPE_FILE).encode_words(vocabulary))
    assert [row.tolist() for row in encoded.rows()] == [
        byte_ids(text).tolist() for text in texts
    ]


def test_edge_case_rows_match_reference_and_round_trip(spark, monkeypatch, byte_ids):
    monkeypatch.setattr(words, "WORDS_PER_BUCKET", 500)
    encoded = byte_bpe.encode_documents(
        with_conflicting_columns(make_documents_df(spark, TEXTS, IDS))
    )
    expected = [
        (i, len(byte_ids(text)), byte_ids(text).tobytes(), (text or "").encode())
        for i, text in zip(IDS, TEXTS)
    ]
    assert to_multiset(byte_bpe.decode_documents(encoded)) == to_multiset(expected)


def test_round_trip_digests_match_on_sample_data(spark, small_dir, byte_ids):
    expected = [
        (
            i,
            len(ids := byte_ids(text)),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for i, text in corpus.load_sample_texts(spark, small_dir).items()
    ]
    assert to_multiset(queries.byte_bpe_round_trip(spark, small_dir)) == to_multiset(
        expected
    )


def test_decoding_raises_on_unknown_token_ids(spark):
    assert (
        byte_bpe.decode_documents(make_df(spark, [(None,)], "ids binary"))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        byte_bpe.decode_documents(
            make_df(spark, [(b"\xff" * 4,)], "ids binary")
        ).collect()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    documents = make_documents_df(spark, texts)
    assert to_multiset(count_tokens(documents)) == to_multiset(
        [(i, 0, 0, False) for i in range(len(texts))]
    )
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents))
    assert to_multiset(decoded) == to_multiset(
        [(i, 0, b"", b"") for i in range(len(texts))]
    )
