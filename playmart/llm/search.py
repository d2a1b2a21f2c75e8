"""Exact top-k inner product search over a pivot-distance index.

Each vector x is keyed by its nearest pivot p and its distance to it. By the triangle inequality,
x is at least |d(q, p) - d(x, p)| away from a query q, and q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2, so
each annulus around a pivot has a score upper bound. Annuli are scanned in descending order of that
bound until none can reach a query's k-th best score. Pruning efficiency depends on how clustered
the vectors are, but the result is always exact.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from playmart.llm.batches import arrow_schema, to_arrow_table, map_batches
from playmart.llm.payloads import pack, unpack
from playmart.operators.ranking import top_k_per_group
from playmart.sources.scratch import materialize

_ANNULUS_ROWS = 256
_BLOCK_QUERIES = 4096
_NULL_SENTINEL = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id or vector is null, if a component is null or non-finite, or if the
    norm is large enough for scores to overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: scale * x.cast("double"))
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return valid_embeddings.groupBy("vec_id").agg(
        F.min(transform(scaled, lambda x: floor(x))).alias("vector")
    )


class _Annuli(NamedTuple):
    """Inner radius, outer radius and maximum vector norm of each annulus around a pivot."""

    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index of `pivots`, their cell bounds and a materialized table of all vectors.

    Each row of `parts` holds a bounded partition of a cell, sorted by distance from the pivot.
    Cells are hash-partitioned by id, so even duplicate vectors do not cause skew.
    """

    pivots: np.ndarray
    cells: _Annuli
    part_counts: np.ndarray
    parts: DataFrame

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

        `queries` has `query_id` and `vector`. Ties are broken by ascending id, and the vector with
        the query's own id is excluded. The first pass probes one partition of the nearest cell to
        get a score threshold per query; the second probes all cells whose upper bound reaches it.
        """
        queries = queries.select("query_id", "vector")
        first_pass = self._visit(
            queries.withColumn("floor", lit(_NULL_SENTINEL)), k, nearest_only=True
        )
        thresholds = first_pass.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        queries_with_thresholds = queries.join(
            thresholds, "query_id", "left"
        ).withColumn("floor", coalesce("floor", lit(_NULL_SENTINEL)))
        candidates = self._visit(queries_with_thresholds, k, nearest_only=False)
        top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _visit(self, queries: DataFrame, k: int, nearest_only: bool) -> DataFrame:
        pivots = self.pivots
        cells = self.cells
        part_counts = self.part_counts

        def route_queries(batch: pa.RecordBatch):
            ids = batch["query_id"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            vectors, blocks = _to_matrix(batch["vector"]), []
            if nearest_only:
                distances = np.where(
                    part_counts > 0, _distances(vectors, pivots), np.inf
                )
                probe_mask = distances.argmin(axis=1)[:, None] == np.arange(len(pivots))
            else:
                probe_mask = (
                    _score_upper_bounds(vectors, pivots, cells) >= thresholds[:, None]
                )
            for pivot in np.flatnonzero(part_counts):
                query_rows = np.flatnonzero(probe_mask[:, pivot])
                for start in range(0, len(query_rows), _BLOCK_QUERIES):
                    rows = query_rows[start : start + _BLOCK_QUERIES]
                    block = pack(ids[rows], thresholds[rows], vectors[rows].ravel())
                    blocks.append((pivot, part_counts[pivot], block))
            return zip(*blocks)

        def scan_batch(batch: pa.RecordBatch):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            matches = [
                _scan_part(pivots[[pivot]], part, block, k)
                for pivot, part, block in rows
            ]
            return map(np.concatenate, zip(*matches))

        routed = map_batches(
            queries, route_queries, "pivot long, parts long, queries binary"
        )
        hashed_part = pmod(xxhash64("queries"), "parts")
        all_parts = explode(sequence(lit(0), col("parts") - 1))
        probes = routed.withColumn("part", hashed_part if nearest_only else all_parts)
        # The data is small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        joined = probes.repartition(num_partitions, "pivot", "part").join(
            self.parts, ["pivot", "part"]
        )
        schema = "query_id long, vec_id long, score long"
        return map_batches(
            joined.select("pivot", "vectors", "queries"), scan_batch, schema
        )


def build_index(
    vectors: DataFrame, pivots: int = 64, sample_rows: int = 8192, part_rows: int = 8192
) -> PivotIndex:
    """Build an index over the output of `quantize`. Shorter vectors are treated as zero-padded.

    Up to `pivots` pivots are fitted by k-means on at most `sample_rows` rows; the choice of pivots
    affects only performance. Each task holds about `part_rows` vectors at a time.
    """
    vectors = vectors.select(col("vec_id").cast("long"), "vector")
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    centroids = _fit_pivots(_to_matrix(sample["vector"].combine_chunks()), pivots)

    def assign_pivot(batch: pa.RecordBatch):
        return *batch.columns, _distances(
            _to_matrix(batch["vector"]), centroids
        ).argmin(axis=1)

    keyed = map_batches(
        vectors, assign_pivot, "vec_id long, vector array<long>, pivot long"
    )
    keyed = materialize(keyed)
    part_counts = np.zeros(len(centroids), np.int64)
    for pivot, num_rows in keyed.groupBy("pivot").count().collect():
        part_counts[pivot] = -(-num_rows // part_rows)

    schema = "pivot long, part long, inner double, outer double, longest double, vectors binary"
    output_schema = arrow_schema(schema)

    def build_part(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, part = (value.as_py() for value in key)
        matrix = _to_matrix(rows["vector"].combine_chunks())
        radii = _distances(matrix, centroids[[pivot]])[:, 0]
        order = np.argsort(radii)
        packed = pack(rows["vec_id"].to_numpy()[order], matrix[order].ravel())
        bounds = radii.min(), radii.max(), _norms(matrix).max()
        return to_arrow_table(zip((pivot, part, *bounds, packed)), output_schema)

    part = pmod(xxhash64("vec_id"), lit(part_counts.tolist())[col("pivot")])
    groups = keyed.withColumn("part", part).groupBy("pivot", "part")
    parts = materialize(groups.applyInArrow(build_part, schema))
    cell_bounds = np.zeros((len(centroids), 3))
    aggregations = F.min("inner"), F.max("outer"), F.max("longest")
    for pivot, *bounds in parts.groupBy("pivot").agg(*aggregations).collect():
        cell_bounds[pivot] = bounds
    return PivotIndex(centroids, _Annuli(*cell_bounds.T), part_counts, parts)


def _scan_part(
    pivot: np.ndarray, part: bytes, query_block: bytes, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top `k` matches in a partition that score at or above its threshold."""
    (ids, vectors), (query_ids, thresholds, queries) = unpack(part), unpack(query_block)
    vectors, queries = _pad_to_same_width(
        vectors.reshape(len(ids), -1), queries.reshape(len(query_ids), -1)
    )
    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    radii = _distances(vectors, pivot)[:, 0]
    annuli = _Annuli(
        np.minimum.reduceat(radii, starts),
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(_norms(vectors), starts),
    )
    bounds = _score_upper_bounds(queries, pivot, annuli)
    # Matrix multiplication is much faster on doubles than on integers, and is exact below 2**53.
    if annuli.longest.max() * _norms(queries).max() < 2.0**52:
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    best_scores, best_ids = np.full((2, len(query_ids), k), _NULL_SENTINEL)
    while (probe_mask := bounds >= thresholds[:, None]).any():
        annulus = np.where(probe_mask, bounds, -np.inf).max(axis=0).argmax()
        query_rows = np.flatnonzero(probe_mask[:, annulus])
        bounds[:, annulus] = -np.inf
        start = starts[annulus]
        rows = start + np.argsort(ids[start : start + _ANNULUS_ROWS])
        scores = (queries[query_rows] @ vectors[rows].T).astype(np.int64)
        is_match = (scores >= thresholds[query_rows, None]) & (
            query_ids[query_rows, None] != ids[rows]
        )
        has_match = is_match.any(axis=1)
        query_rows = query_rows[has_match]
        scores = np.where(is_match[has_match], scores[has_match], _NULL_SENTINEL)

        # Bitwise NOT reverses the sort order of integers without overflow.
        top = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [best_scores[query_rows], np.take_along_axis(scores, top, axis=1)]
        )
        candidate_ids = np.hstack([best_ids[query_rows], ids[rows][top]])
        top = np.lexsort((candidate_ids, ~scores))[:, :k]
        best_scores[query_rows] = np.take_along_axis(scores, top, axis=1)
        best_ids[query_rows] = np.take_along_axis(candidate_ids, top, axis=1)
        thresholds = np.maximum(thresholds, best_scores[:, -1])
    is_valid = best_scores > _NULL_SENTINEL
    return (
        np.repeat(query_ids, is_valid.sum(axis=1)),
        best_ids[is_valid],
        best_scores[is_valid],
    )


def _score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: _Annuli
) -> np.ndarray:
    """Compute a score upper bound per query and annulus, with a margin for rounding error."""
    distances = _distances(queries, pivots)
    norms = _norms(queries)[:, None]
    gaps = np.maximum(np.maximum(annuli.inner - distances, distances - annuli.outer), 0)
    bounds = np.minimum(
        (norms**2 + annuli.longest**2 - gaps**2) / 2, norms * annuli.longest
    )
    return bounds + 1e-6 * (norms + annuli.longest + distances) ** 2


def _fit_pivots(
    sample: np.ndarray, num_pivots: int, num_iterations: int = 8
) -> np.ndarray:
    pivots = sample[:num_pivots].astype(float) if len(sample) else np.zeros((1, 1))
    for _ in range(num_iterations):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = _pad_to_same_width(vectors.astype(float), pivots)
    sq_distances = (
        _norms(vectors)[:, None] ** 2 + _norms(pivots) ** 2 - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
