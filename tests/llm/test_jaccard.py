"""Check the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from playmart.llm import jaccard, queries, shingles
from playmart.llm.arrays import Ragged
from playmart.llm.jaccard import (
    SimilarityConfig,
    near_duplicate_groups,
    find_similar_pairs,
)
from playmart.llm.signature_tree import SignatureJoin
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    extract_shingles,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_pairs(sets: dict[int, set]) -> list[tuple[int, int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * len(sets[a] | sets[b])
    ]


def brute_force_groups(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    sets = {i: extract_shingles(text) for i, text in texts.items()}
    labels = {i: i for i in texts}
    edges = brute_force_pairs(sets)
    while unmerged_edges := [(a, b) for a, b, _ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(i, len(sets[i]), labels[i]) for i in texts]


def generate_near_duplicates() -> list[str]:
    """Generate copies with up to five edits (so many pairs are near the threshold), a chain of
    overlapping texts, texts that only share a passage, and duplicated edge cases."""
    rng, texts = random.Random(3), []
    for seed, num_copies in enumerate([60, 12, 5, 2, 2, 1]):
        for _ in range(num_copies):
            words = generate_text(seed, 120).split()
            for _ in range(rng.randrange(6)):
                words[rng.randrange(120)] = f"edit{rng.randrange(4)}"
            texts.append(" ".join(words))
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(60, 70)} {generate_text(100 + i, 4 + i)}" for i in range(25)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\nwords", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [400_000, 250])
def test_groups_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 3000)
    texts = generate_near_duplicates()
    documents = with_conflicting_columns(make_documents_df(spark, texts))
    actual = near_duplicate_groups(
        documents, SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_groups(dict(enumerate(texts)))
    )


def test_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates()
    first_id_by_set = {}
    edges, membership = find_similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(tile_shingles=400)
    )
    sets = [frozenset(extract_shingles(text)) for text in texts]
    expected = [
        (i, len(s), first_id_by_set.setdefault(s, i) if s else i)
        for i, s in enumerate(sets)
    ]
    assert to_multiset(membership) == to_multiset(expected)
    assert to_multiset(edges) == to_multiset(
        brute_force_pairs({i: s for s, i in first_id_by_set.items()})
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(208)]
    long_text = generate_text(1, 40_000)
    texts = [
        " ".join(part)
        for part in (words[:104], words[:84], words[104:], words[104:187])
    ]
    texts += [long_text, f"{long_text} more", f"{long_text} {generate_text(2, 15_000)}"]
    groups = near_duplicate_groups(make_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_near_duplicates_with_shared_edits_have_low_replication(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(w for w in words if rng.random() > 0.01) for _ in range(200)]
    assert jaccard._SimilarityJoin(
        make_documents_df(spark, texts), SimilarityConfig()
    ).members.count() < 3 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    documents = make_documents_df(spark, ["a b"] * 4 + ["c"], [5, 5, -2, None, None])
    expected = [(5, 1, -2), (5, 1, -2), (-2, 1, -2), (None, 1, None), (None, 1, None)]
    assert to_multiset(near_duplicate_groups(documents)) == to_multiset(expected)


@pytest.mark.parametrize("texts", [[], [None, " ", ""]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    actual = near_duplicate_groups(make_documents_df(spark, texts))
    assert to_multiset(actual) == to_multiset([(i, 0, i) for i in range(len(texts))])


def test_sample_groups_match_brute_force(spark, small_dir):
    expected = brute_force_groups(corpus.load_sample_texts(spark, small_dir))
    assert to_multiset(queries.near_duplicate_groups(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("own_tokens", [1, 30])
def test_traversal_prunes_most_pairs_when_all_or_none_match(monkeypatch, own_tokens):
    num_sets = 512
    calls = []
    original_between = SignatureJoin.between
    monkeypatch.setattr(
        SignatureJoin,
        "between",
        lambda *args: calls.append(1) or original_between(*args),
    )
    tokens = Ragged(np.tile(np.arange(100), num_sets), np.full(num_sets, 100))
    join = SignatureJoin(
        tokens, [100 + own_tokens] * num_sets, 80, list(range(num_sets))
    )
    edges = list(join.within(join.tree(range(num_sets))))
    assert (
        len(edges) == (num_sets - 1 if own_tokens == 1 else 0)
        and len(calls) < 10 * num_sets
    )
