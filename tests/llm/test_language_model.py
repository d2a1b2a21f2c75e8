"""Check the sampler against the Chinese restaurant process and the model against unigram counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from playmart.llm import queries, seating, words
from playmart.llm.language_model import SamplerConfig, score_documents
from playmart.llm.seating import PitmanYor
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SHORT_CHAIN_SETTINGS = SamplerConfig(sweeps=2, samples=2)


def expected_unigram_rows(rows: list[tuple[int, str, bool]]) -> list[tuple]:
    tokenized_docs = [[*split_words(text, lower=True), None] for _, text, _ in rows]
    counts = Counter(
        t
        for tokens, (*_, held_out) in zip(tokenized_docs, rows)
        if not held_out
        for t in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (i, held_out, len(tokens), sum(t in counts for t in tokens), counts.total())
        + (
            pytest.approx(
                sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens)
            ),
        )
        for tokens, (i, _, held_out) in zip(tokenized_docs, rows)
    ]


def sample_table_counts(
    prior: PitmanYor, customers: int, weight: float, num_samples: int = 40_000
) -> np.ndarray:
    return prior.draw_tables(
        np.full(num_samples, customers),
        np.full(num_samples, weight),
        np.arange(num_samples),
    )


def test_gibbs_sampler_converges_to_table_count_posterior():
    prior = PitmanYor(0.6, 1.5)
    dishes = [0, 0, 1, 0, 1, 0]
    base_probs = np.array([0.3, 0.1])
    posterior = Counter()
    for new_table_flags in product([False, True], repeat=len(dishes)):
        mass, customers, tables = 1.0, [0, 0], [0, 0]
        for dish, is_new_table in zip(dishes, new_table_flags):
            new_table_weight = (
                prior.strength + prior.discount * sum(tables)
            ) * base_probs[dish]
            mass *= (
                new_table_weight
                if is_new_table
                else customers[dish] - prior.discount * tables[dish]
            )
            customers[dish] += 1
            tables[dish] += is_new_table
        posterior[tuple(tables)] += mass

    num_chains = 30_000
    state = np.ones((num_chains, 2), np.int64)
    for sweep in range(15):
        auxiliary_weights = prior.draw_appeal(
            state.sum(axis=1), seating.derive_keys(np.arange(num_chains), 2 * sweep)
        )
        weights = np.outer(auxiliary_weights, base_probs)
        keys = seating.derive_keys(np.arange(2 * num_chains), 2 * sweep + 1)
        state = prior.draw_tables(
            np.tile([4, 2], num_chains), weights.ravel(), keys
        ).reshape(-1, 2)
    observed = Counter(map(tuple, state.tolist()))
    for tables, mass in posterior.items():
        assert observed[tables] / num_chains == pytest.approx(
            mass / posterior.total(), abs=0.01
        )


@pytest.mark.parametrize("weight", [2.0, 10.0, 60.0, 1000.0])
def test_large_count_approximation_is_close_to_exact_sampling(monkeypatch, weight):
    prior = PitmanYor(0.7, 1.0)
    approximate = sample_table_counts(prior, 250, weight, 5000)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 250)
    exact = sample_table_counts(prior, 250, weight, 5000)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.06)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.25)


def test_edge_case_base_scores_match_unigram_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    documents = with_conflicting_columns(make_documents_df(spark, texts, ids))
    scores = score_documents(documents, col("doc_id") % 5 == 1, SHORT_CHAIN_SETTINGS)
    actual = scores.orderBy(asc_nulls_last("doc_id")).collect()
    expected = expected_unigram_rows(
        [(i, text, i is not None and i % 5 == 1) for i, text in zip(ids, texts)]
    )
    assert [row[:6] for row in actual] == expected
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)


def test_scores_match_closed_form_when_table_counts_are_deterministic(spark):
    # Every bigram and unigram occurs once, so each has exactly one table.
    settings = SamplerConfig(
        PitmanYor(0.5, 1.0), PitmanYor(0.25, 2.0), sweeps=1, samples=1
    )
    scores = score_documents(
        make_documents_df(spark, ["a b", "b x"]), col("doc_id") == 1, settings
    )
    oov_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    known_prob = 0.75 / (2 + 3) + oov_prob
    expected = [
        (0.25 + 0.75 * known_prob) ** 3,
        0.75 * known_prob * 0.75 * oov_prob * known_prob,
    ]
    assert [
        10**row.score for row in scores.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_model_learns_word_order_regardless_of_partitioning(spark, monkeypatch):
    rng, texts = random.Random(0), []
    for _ in range(100):
        walk = [rng.randrange(40)]
        for _ in range(60):
            walk.append((3 * walk[-1] + rng.randrange(2)) % 40)
        texts.append([f"w{word}" for word in walk])
    texts.append(rng.sample(texts[-1], len(texts[-1])))
    documents = make_documents_df(spark, list(map(" ".join, texts)))
    held_out = col("doc_id") >= 99

    single_partition_scores = score_documents(
        documents.coalesce(1), held_out, SHORT_CHAIN_SETTINGS
    ).orderBy("doc_id")
    *_, ordered, shuffled = single_partition_scores = single_partition_scores.collect()
    assert (
        2 < ordered.perplexity < 3
        and shuffled.score < shuffled.base_score < ordered.score
    )

    monkeypatch.setattr(words, "WORDS_PER_BUCKET", 30)
    sharded_scores = score_documents(
        documents, held_out, replace(SHORT_CHAIN_SETTINGS, tokens_per_shard=150)
    )
    assert sharded_scores.orderBy("doc_id").collect() == single_partition_scores


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_rows(spark, texts):
    scores = score_documents(
        make_documents_df(spark, texts), lit(True), SamplerConfig(sweeps=1, samples=1)
    )
    actual = [
        (row.n_known, row.train_tokens, row.base_score, row.score)
        for row in scores.collect()
    ]
    assert actual == [(0, 0, 0.0, 0.0)] * len(texts)


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, medium_dir):
    actual = (
        queries.language_model_scores(spark, medium_dir).orderBy("doc_id").collect()
    )
    texts = sorted(corpus.load_sample_texts(spark, medium_dir).items())
    expected = expected_unigram_rows(
        [(i, text, zlib.crc32(b"%d" % i) % 5 == 1) for i, text in texts]
    )
    assert [row[:6] for row in actual] == expected
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
