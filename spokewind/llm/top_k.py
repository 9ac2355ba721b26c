"""Exact top-k maximum inner product search (based on Li, Chan, Yiu and Mamoulis, 2017).

Each (query block, candidate block) pair is searched in one task. Candidates are scanned by
descending norm, and a query stops early once the product of the norms is below its k-th score.
Vectors are rotated onto the candidates' singular vectors, which concentrates most of an inner
product in the leading components. That partial sum, plus the product of the residual norms, is an
upper bound on the score (Cauchy-Schwarz). Exact scores are computed from the unrotated vectors,
and only for pairs whose bound reaches the k-th score.

Queries are first scored against the globally largest-norm candidates, so each block starts with a
pruning threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spokewind.llm.rows import materialise
from spokewind.llm.words import expand_runs
from spokewind.operators.ranking import top_n_per_key

BLOCK_COMPONENTS = 1 << 21
LONGEST_FIRST = 1024

# Partial sums use the leading components that hold this fraction of the candidates' squared norms.
HEAD_ENERGY = 0.8

# Bounds are relaxed by this fraction of the norm product, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 2048
_CANDIDATES_AT_ONCE = 256


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Scores are exact integers
    if both hold integers. Ties go to the smaller id, and a query never matches its own id. Rows with
    a null id, a null vector, or a null or non-finite component are dropped. Short vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    number = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, number), _prepare_vectors(
        candidates, number
    )
    n_queries, query_dim, max_query_norm = _vector_stats(queries)
    n_candidates, candidate_dim, max_candidate_norm = _vector_stats(candidates)
    if number == "bigint" and max_query_norm * max_candidate_norm >= 2.0**63:
        raise ValueError(
            "inner products could exceed 64 bits; pass the vectors as doubles"
        )
    dim = max(query_dim, candidate_dim, 1)
    search = _BlockSearch(*_svd_rotation(candidates, dim), k)

    seed_candidates = (
        candidates.orderBy(F.desc("length"), "vec_id").limit(LONGEST_FIRST).toArrow()
    )

    @F.arrow_udf("double")
    def compute_initial_thresholds(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        batch = pa.table(
            {"vec_id": ids, "vector": vectors, "bar": np.full(len(ids), -np.inf)}
        )
        return pa.array(search.run(batch, seed_candidates)[1])

    rows_per_block = max(block_components // dim, 1)
    n_query_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_candidates / rows_per_block),
        math.ceil(parallelism / n_query_blocks),
    )
    seeded_queries = queries.withColumn(
        "bar", compute_initial_thresholds("vec_id", "vector")
    )
    query_groups = _group_by_block_pair(
        seeded_queries, _hash_block(n_query_blocks), _explode_blocks(n_blocks)
    )
    candidate_groups = _group_by_block_pair(
        candidates, _explode_blocks(n_query_blocks), _hash_block(n_blocks)
    )
    scored_pairs = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda query_table, candidate_table: search.run(query_table, candidate_table)[
            0
        ],
        f"query_id bigint, vec_id bigint, score {number}",
    )
    ranked = top_n_per_key(
        scored_pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantise(vector: str | Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is not finite."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one query block against one candidate block."""

    rotation: np.ndarray
    head: int
    k: int

    def run(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the top pairs that meet each query's threshold (``bar``) and the new thresholds."""
        query_block = self._prepared(queries)
        candidate_block = self._prepared(candidates.sort_by([("length", "descending")]))
        thresholds = queries["bar"].to_numpy().copy()
        split_points = range(_QUERY_BATCH_SIZE, len(thresholds), _QUERY_BATCH_SIZE)
        batches = np.split(np.arange(len(thresholds)), split_points)
        results = [
            self._scan(batch, query_block, candidate_block, thresholds)
            for batch in batches
        ]
        query_idx, vec_id, score = map(np.concatenate, zip(*results))
        return (
            pa.table(
                {
                    "query_id": query_block.ids[query_idx],
                    "vec_id": vec_id,
                    "score": score,
                }
            ),
            thresholds,
        )

    def _scan(
        self,
        active: np.ndarray,
        queries: "_Block",
        candidates: "_Block",
        thresholds: np.ndarray,
    ):
        top_pairs = active[:0], candidates.ids[:0], np.zeros(0, candidates.exact.dtype)
        for start in range(0, len(candidates.ids), _CANDIDATES_AT_ONCE):
            norm_bound = queries.lengths[active] * candidates.lengths[start]
            min_score = thresholds[active] - _TOLERANCE * norm_bound
            active = active[norm_bound >= min_score]
            min_score = min_score[norm_bound >= min_score]
            if not len(active):
                break
            bounds = (
                queries.bounding[active]
                @ candidates.bounding[start:][:_CANDIDATES_AT_ONCE].T
            )
            row, column = np.nonzero(bounds >= min_score[:, None])
            query_idx = active[row]
            candidate_idx = start + column
            score = _batched_inner_products(
                queries.exact, query_idx, candidates.exact, candidate_idx
            )
            mask = (score >= min_score[row]) & (
                queries.ids[query_idx] != candidates.ids[candidate_idx]
            )
            new_pairs = (
                query_idx[mask],
                candidates.ids[candidate_idx[mask]],
                score[mask],
            )
            top_pairs = self._ranked(
                *map(np.concatenate, zip(top_pairs, new_pairs)), thresholds
            )
        return top_pairs

    def _ranked(
        self,
        query_idx: np.ndarray,
        vec_id: np.ndarray,
        score: np.ndarray,
        thresholds: np.ndarray,
    ):
        """Return each query's top ``k`` pairs and raise its threshold to the k-th score in place."""
        order = np.lexsort((vec_id, -score, query_idx))
        rank = expand_runs(np.unique(query_idx, return_counts=True)[1])[1]
        kth = order[rank == self.k - 1]
        top_k = order[rank < self.k]
        thresholds[query_idx[kth]] = np.maximum(thresholds[query_idx[kth]], score[kth])
        return query_idx[top_k], vec_id[top_k], score[top_k]

    def _prepared(self, rows: pa.Table) -> "_Block":
        vectors = _to_matrix(rows["vector"].combine_chunks(), len(self.rotation))
        rotated = vectors @ self.rotation
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        bounding = np.column_stack([rotated[:, : self.head], residual_norms])
        return _Block(
            rows["vec_id"].to_numpy(),
            vectors,
            np.linalg.norm(bounding, axis=1),
            bounding,
        )


@dataclass(frozen=True)
class _Block:
    """A block of vectors prepared for search.

    Each ``bounding`` row holds the leading rotated components and the residual norm, so the inner
    product of two such rows is an upper bound on the exact score.
    """

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray


def _prepare_vectors(rows: DataFrame, number: str) -> DataFrame:
    is_valid = F.forall("vector", lambda x: x.isNotNull() & _is_finite(x))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialise(
        rows.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.col("vector").cast(f"array<{number}>")).alias("vector"))
        .withColumn("length", F.sqrt(squared_norm))
    )


def _vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    stats = rows.agg(F.count("*"), F.max(F.size("vector")), F.max("length")).first()
    return tuple(value or 0 for value in stats)


def _svd_rotation(candidates: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number of leading components to use."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(float)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = candidates.select("vector").mapInArrow(
        compute_gram_matrix, "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    rotation, energy, _ = np.linalg.svd(gram.reshape(dim, dim))
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1,
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _batched_inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    """Compute the inner product of each pair, in batches of bounded size."""
    batch_size = max(BLOCK_COMPONENTS // 8 // left.shape[1], 1)
    split_points = range(batch_size, len(rows), batch_size)
    batches = zip(np.split(rows, split_points), np.split(columns, split_points))
    return np.concatenate(
        [np.einsum("ij,ij->i", left[i], right[j]) for i, j in batches]
    )


def _group_by_block_pair(
    rows: DataFrame, query_block: Column, block: Column
) -> GroupedData:
    keyed_rows = rows.select(
        "*", query_block.alias("query_block"), block.alias("block")
    )
    return keyed_rows.groupBy("query_block", "block")


def _hash_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf
