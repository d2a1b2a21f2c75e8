"""Compare pivot index search with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from playmart.llm import queries, search
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, run_and_get_plan, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_scores(rows: list, query_stride: int) -> list[tuple]:
    non_null_rows = [(i, v) for i, v in rows if None not in (i, v) and None not in v]
    vectors = {
        i: [math.floor(256 * x) for x in v]
        for i, v in non_null_rows
        if np.isfinite(v).all()
    }
    results = []
    for query_id in (i for i in vectors if i % query_stride == 0):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(
            (i for i in vectors if i != query_id), key=lambda i: (-scores[i], i)
        )[:5]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def run_search(spark, rows: list, query_stride: int, **index_options):
    vectors = search.quantize(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    query_vectors = vectors.where(f"vec_id % {query_stride} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return to_multiset(
        search.build_index(vectors, **index_options).search(query_vectors)
    )


def test_handles_clusters_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 6)) * rng.uniform(0.1, 3, size=(12, 1))
    points = centres[rng.integers(12, size=2400)] + 0.2 * rng.normal(size=(2400, 6))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -50))
    assert run_search(spark, rows, 23, pivots=5, part_rows=600) == to_multiset(
        brute_force_scores(rows, 23)
    )


def test_handles_edge_case_vectors(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
        [-0.001],
    ]
    vectors += [
        [0.0, 0.0],
        [1.0, 2.0, 3.0],
        [3e6 + 0.01, 1.0],
        [3e6 + 0.02, -1.0],
        [-5.0, -5.0],
    ]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [9.0, 9.0])]
    assert run_search(spark, rows, 1) == to_multiset(brute_force_scores(rows, 1))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_k(spark, count):
    rows = [(i, [float(i), 1.0]) for i in range(count)]
    assert run_search(spark, rows, 1) == to_multiset(brute_force_scores(rows, 1))


def test_upper_bounds_hold_and_prune_distant_annulus():
    rng = np.random.default_rng(1)
    pivot = np.array([[500.0, 0.0]])
    query_vectors = rng.integers(-600, 600, size=(200, 2))
    vectors = pivot + rng.integers(-40, 40, size=(300, 2))
    radii, norms = (np.linalg.norm(v, axis=1) for v in (vectors - pivot, vectors))
    bounds = search._score_upper_bounds(
        query_vectors, pivot, search._Annuli(min(radii), max(radii), max(norms))
    )
    assert (query_vectors @ vectors.T <= bounds).all() and (bounds < 0).any()


def test_sample_search_matches_brute_force_without_cross_join(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")[
        "vec_id", "embedding"
    ].collect()
    result = queries.nearest_vectors(spark, small_dir)
    assert to_multiset(result) == to_multiset(brute_force_scores(rows, 50))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert not any(
        name in run_and_get_plan(result) for name in ("Cartesian", "NestedLoop")
    )
