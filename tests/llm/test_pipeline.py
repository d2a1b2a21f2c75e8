"""Tests for the corpus pipeline. The credential and the corrupted texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import make_df

FAKE_SECRET_KEY = "3f9a1c7e5b2d8046af31c9e7b5d20864"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels = [(i, int(i % 5 > 0)) for i in range(100, 400)]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    texts = {
        i: generate_text(i, 80).replace(" ", " " if i % 5 else "$$$ ")
        for i in range(100, 400)
    }
    texts |= {
        1: generate_text(1, 49),
        2: generate_text(1, 52),
        3: generate_text(1, 53),
        4: generate_text(1, 52),
        5: None,
    }
    texts |= {
        6: f"{generate_text(6, 400)} token={FAKE_SECRET_KEY}",
        None: generate_text(7, 60),
    }
    docs = make_documents_df(spark, [*texts.values(), texts[6]], [*texts, 6])
    docs = with_conflicting_columns(docs)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        rows = result.collect()
        docs = spark.createDataFrame(rows, result.schema)
        ids_by_stage.append(sorted(row.doc_id or 0 for row in rows))

    clean_ids = [i for i in range(100, 400) if i % 5]
    assert ids_by_stage == [
        [0, 2, 3, 4, 6, 6, *clean_ids],
        [0, 2, 6, *clean_ids],
        [0, 2, 6, *clean_ids],
    ]
    for row in rows:
        assert row.text == texts[row.doc_id].replace(FAKE_SECRET_KEY, "[REDACTED]")
        assert row.n_chars == len(row.text)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert sorted(piece.doc_id or 0 for piece in pieces) == ids_by_stage[-1]


def test_filters_and_packs_sample_data(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert total / 2 < len({piece.doc_id for piece in pieces}) < total
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_empty_corpus_returns_no_pieces(spark, corpus_dir):
    make_documents_df(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
