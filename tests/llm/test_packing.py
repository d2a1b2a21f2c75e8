"""Sequence packing preserves all tokens, respects capacity and keeps padding low."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import packing, queries
from playmart.llm.vocabularies import WORD_BPE_FILE
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path(WORD_BPE_FILE))
    return lambda text: np.array([*tokenizer.encode(text or "").ids, 2], "<u4")


def count_tokens_per_sequence(pieces: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_windows_do_not_exceed_capacity(lengths):
    windows = packing.assign_windows(np.array(lengths), 100)
    assert np.bincount(windows, lengths).max() <= 100 and windows.max() < len(lengths)


def test_partition_by_differencing_matches_known_result():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(
        np.bincount(packing._partition_by_differencing(lengths, 2), lengths)
    ) == [14, 16]
    assert sorted(
        np.bincount(packing._partition_by_differencing(lengths, 3), lengths)
    ) == [8, 11, 11]


def test_window_count_increases_only_as_needed():
    assert len(set(packing.assign_windows(np.array([8, 7, 6, 5, 4]), 15))) == 2
    assert len(set(packing.assign_windows(np.full(40, 51), 100))) == 40
    assert len(set(packing.assign_windows(np.full(40, 34), 100))) == 20
    with pytest.raises(ValueError, match="does not fit"):
        packing.assign_windows(np.array([101]), 100)


def test_packs_sample_data_losslessly_with_low_padding(spark, medium_dir, ids_of):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    ids_by_doc = {
        i: ids_of(text)
        for i, text in corpus.load_sample_texts(spark, medium_dir).items()
    }
    covered = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        covered[piece.doc_id] += piece.length
    assert covered == {i: len(token_ids) for i, token_ids in ids_by_doc.items()}
    token_counts = count_tokens_per_sequence(pieces).values()
    assert max(token_counts) <= 4096 and sum(token_counts) > 0.99 * 4096 * len(
        token_counts
    )


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000), *["the same row"] * 50, "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), *[99] * 50, None]
    documents = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    pieces_df = packing.split_documents(documents, capacity=48)
    packed_df = packing.pack_pieces(pieces_df, capacity=48, pieces_per_group=40)
    sequences = {
        s.sequence_id: s for s in packing.assemble_sequences(packed_df, 48, 7).collect()
    }

    pieces = packed_df.collect()
    actual = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id].ids
        actual[piece.doc_id] += ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert actual == {
        i: ids_of(text).tobytes() * doc_ids.count(i) for i, text in zip(doc_ids, texts)
    }
    for sequence_id, n_tokens in count_tokens_per_sequence(pieces).items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[n_tokens:].tolist()
        assert n_tokens <= 48 and padding == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )


def test_packing_is_independent_of_partitioning(spark):
    documents = make_documents_df(
        spark, [generate_text(i, 5 + i % 30) for i in range(80)]
    )
    pieces = packing.split_documents(documents, capacity=64)
    first, second = (
        to_multiset(packing.pack_pieces(pieces.repartition(n), 64, 30)) for n in (1, 5)
    )
    assert first == second


def test_empty_table_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.split_documents(make_documents_df(spark, []))
        ).collect()
        == []
    )
