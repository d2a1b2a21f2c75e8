"""Tests for serializing arrays and exchanging them through a shuffle."""

import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from playmart.llm import parcels, payloads, words
from playmart.llm.arrays import Ragged
from playmart.llm.language_model import SamplerConfig, _SamplerSteps
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import run_and_get_plan

INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1))


@given(
    st.lists(st.tuples(INT64_LISTS, INT64_LISTS.map(sorted), st.booleans()), min_size=1)
)
def test_mixed_compressed_and_uncompressed_payloads_round_trip(rows):
    *columns, compressed = zip(*rows)
    ragged = [
        Ragged(np.array(sum(c, []), np.int64), np.array(list(map(len, c))))
        for c in columns
    ]
    mixed = [
        (
            payloads.pack(*(column.rows()[row] for column in ragged))
            if compressed[row]
            else uncompressed
        )
        for row, uncompressed in enumerate(payloads.pack_each(*ragged).to_pylist())
    ]
    unpacked = payloads.unpack_each(pa.array(mixed))
    assert [
        tuple(row.tolist() for row in column.rows()) for column in unpacked
    ] == columns


@given(st.lists(st.integers(0, 300), min_size=1))
def test_gather_returns_responses_in_request_order(receivers):
    receivers, entries = np.array(receivers), np.arange(len(receivers))
    messages = parcels.scatter(0, "echo", receivers, entries)
    (responses,) = parcels.gather(
        parcels.ReceivedMessages(messages.receivers, messages.payloads), receivers
    )
    assert responses.tolist() == entries.tolist()


def test_ragged_rows_expand_via_lookup_table():
    lookup = Ragged(np.array([7, 8, 9]), np.array([2, 0, 1]))
    expanded = Ragged(np.array([2, 0, 1]), np.array([0, 2, 1])).expand(lookup)
    assert [row.tolist() for row in expanded.rows()] == [[], [9, 7, 8], []]


def test_stored_blocks_are_not_shuffled_and_leave_no_catalog_table(spark):
    documents = make_documents_df(
        spark, [generate_text(i, 20) for i in range(9)]
    ).select("doc_id", "text")
    blocks = words.store_blocks(documents, words.split_at_spaces)
    messages = words.shuffle_vocabularies(blocks, lambda *_: [])
    joined = parcels.process_messages(
        messages, lambda block, _: [[block]], "block long", beside=blocks.table
    )
    assert run_and_get_plan(joined).count("Exchange") == 2
    assert blocks.positions == 180
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        _SamplerSteps(SamplerConfig(), 1, 1).score, pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; sys.modules['playmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
