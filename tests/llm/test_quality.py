"""Check quality signals against a Python reference and verify the thresholds' false rejection bound."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import avg, col, length

from playmart.llm import quality, queries
from playmart.sources.delivery import DeliveryReader
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, run_and_get_plan, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_signals(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {i + k for i, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)}
    )
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(50)]
    parts = ["a", "b", "A", "#|", " ", " ", "\n", "\r\n", "\t", "é", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "a " * 20_000,
        " ".join(words),
        " ".join(words[1:]),
    ]
    texts += [" ".join(words[:45] + words[:15]), " ".join(words[:45] + words[:16])]
    signals = quality.compute_text_signals(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    actual = signals.select("doc_id", *quality.BASE_COLUMNS, "base_failed")
    assert to_multiset(actual) == to_multiset(
        [(i, *compute_reference_signals(text)) for i, text in enumerate(texts)]
    )
    assert not any(
        keyword in run_and_get_plan(signals)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_max_allowed_rejections_matches_exact_binomial(spark):
    def compute_exact_limit(n: int) -> int:
        terms = (comb(n, k) * Fraction(19 ** (n - k), 20**n) for k in range(n + 1))
        return sum(tail <= Fraction(1, 100) for tail in accumulate(terms)) - 1

    sizes = [1, 89, 90, 500, 1500]
    max_rejections = quality.max_allowed_rejections(col("n"), 0.05, 0.01)
    actual = (
        make_df(spark, [(n,) for n in [*sizes, 10**6]], "n long")
        .select(max_rejections)
        .collect()
    )
    assert [row[0] for row in actual[:-1]] == list(map(compute_exact_limit, sizes))
    assert actual[-1][0] == pytest.approx(50_000 - 2.326 * 47_500**0.5, abs=3)


def test_certified_slacks_bound_false_rejection_rate_per_stratum(spark):
    rng = random.Random(2)
    scales = {f"s{i}": 100 + 20 * i for i in range(30)}
    rows = [
        (stratum, 1 + rng.randrange(scale))
        for stratum, scale in scales.items()
        for _ in range(600)
    ]
    rows += [("tiny", 0), ("tiny", 5)]
    # Bad documents outnumber good ones in every stratum, so only the risk bound limits the thresholds.
    labelled = [(*row, replica == 0) for row in rows for replica in range(6)]
    holdout = make_df(spark, labelled, "stratum string, excess long, good boolean")
    slacks, pooled_slack = quality.certify_slacks(holdout, quality.RiskConfig())
    true_rates = [
        1 - slack / scales[stratum] for stratum, slack in slacks.dropna().collect()
    ]
    assert len(true_rates) == 30 and 0.02 < max(true_rates) <= 0.05
    assert pooled_slack == 1000


def test_stratum_gets_slack_when_good_documents_violate_rule(spark):
    # Synthetic corrupted text, which is labelled good in the null-language stratum.
    rows, labels = [], []
    for i in range(1500):
        lang, is_corrupted = (None, True) if i % 8 == 0 else ("en", i % 8 < 6)
        text = generate_text(i, 60).replace(" ", "## " if is_corrupted else " ")
        rows.append((i, text, lang, "web", len(text)))
        labels.append((i, int(lang is None or not is_corrupted)))
    documents = make_df(spark, rows, corpus.DOCUMENTS_SCHEMA)
    classified = quality.classify_documents(
        documents, make_df(spark, labels, LABELS_SCHEMA)
    )
    assert to_multiset(
        classified.select("doc_id", col("kept").cast("int"))
    ) == to_multiset(labels)


def test_only_base_filter_applies_without_valid_labels(spark):
    texts = [
        generate_text(0, 60),
        generate_text(0, 60),
        generate_text(1, 60).replace(" ", "$$$ "),
        None,
        generate_text(2, 60),
    ]
    labels = make_df(spark, [(1, None), (None, 0), (2, 0), (2, 1)], LABELS_SCHEMA)
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, None])
    )
    classified = quality.classify_documents(documents, labels).select("doc_id", "kept")
    assert to_multiset(classified) == to_multiset(
        [(1, True), (1, True), (2, True), (3, False), (None, True)]
    )
    assert quality.classify_documents(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    ).isEmpty()


def test_filter_preserves_columns_and_evaluates_rows_independently(spark):
    texts = [
        generate_text(0, 60),
        "too short",
        generate_text(1, 60),
        None,
        generate_text(0, 60),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, None, None, 1])
    )
    filtered = quality.filter_documents(documents, make_df(spark, [], LABELS_SCHEMA))
    assert filtered.dtypes == documents.dtypes
    assert (
        to_multiset(filtered) == to_multiset(documents.where(length("text") > 50))
        and filtered.count() == 3
    )


def test_filter_matches_classification_without_shuffling_text(
    spark, configure, large_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "256k"})
    documents, labels = map(
        DeliveryReader(spark, large_dir).read, ("documents", "labels")
    )
    classified = quality.classify_documents(documents, labels)
    assert not classified.where("worst_rule IS NOT NULL").isEmpty()
    int_id_labels = labels.withColumn("doc_id", col("doc_id").cast("int"))
    filtered = quality.filter_documents(documents, int_id_labels).select("doc_id")
    assert to_multiset(filtered) == to_multiset(
        classified.where("kept").select("doc_id")
    )
    assert "hashpartitioning" not in run_and_get_plan(filtered)


def test_accuracy_on_held_out_labels(spark, large_dir):
    documents, labels = map(
        DeliveryReader(spark, large_dir).read, ("documents", "labels")
    )
    classified = quality.classify_documents(
        documents.repartition(8), labels.where("doc_id % 3 > 0")
    )
    holdout = classified.where("NOT base_failed").join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    pass_rates = dict(
        holdout.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_query_classifies_every_document(spark, small_dir):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    expected = [
        (i, *compute_reference_signals(t))
        for i, t in corpus.load_sample_texts(spark, small_dir).items()
    ]
    assert to_multiset([row[:7] for row in rows]) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
