"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and deviation. From
these few numbers follows a lower bound on the distance of two vectors, and so an upper bound
on their inner product. Bounds are tried from coarse to fine, and only pairs that could still
reach a query's k best scores are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldflow.session import materialize

# Queries held against all vectors in one pass; their numbers are broadcast.
BLOCK_QUERIES = 8192
# Vectors compared with a block of queries at once: few at first, as all of them are candidates until
# each query has its first matches, then twice as many each time.
FIRST_VECTORS = 64
BLOCK_VECTORS = 1024
# Fetching the vectors of one pair takes as long as so many pairs of a matrix product.
PAIRS_WORTH = 16
# Sums of products of whole numbers are exact as floats while the norms' product is below this.
EXACT_FLOATS = 2.0 ** 52


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of equal segments, side by side.

    The inner product of two such rows is at least that of the vectors: by segment, the product
    splits into that of the means and that of the deviations from them, and the latter is at
    most the product of their norms.
    """
    rows, width = vectors.shape
    size = -(-width // segments)
    padded = np.zeros((rows, size * segments))
    padded[:, :width] = vectors
    parts = padded.reshape(rows, segments, size)
    means = parts.mean(axis=2)
    deviations = np.sqrt(np.maximum((parts ** 2).sum(axis=2) - size * means ** 2, 0))
    return np.concatenate([means * np.sqrt(size), deviations], axis=1)


def _levels(width: int) -> list[int]:
    """Numbers of segments from coarse to fine; the finest have about four components."""
    levels = [1]
    while levels[-1] * 8 <= width:
        levels.append(levels[-1] * 2)
    return levels[1::2] or levels


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix; shorter rows are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max()) if len(sizes) else 0
    matrix = np.zeros((len(sizes), width), dtype=np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
               ids: np.ndarray, k: int, least: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs ``(query row, id, score)`` that hold each query's ``k`` best among ``vectors``.

    ``least`` is a score per query that its final k best all reach; it is raised as better
    ones are found. A vector is no answer to the query with its own id.
    """
    queries, vectors = _same_width(queries, vectors)
    levels = _levels(queries.shape[1]) if queries.shape[1] else []
    coarse = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in levels]
    # Bounds are sums of rounded numbers; a little slack keeps them above the exact scores.
    greatest = np.linalg.norm(queries.astype(float), axis=1).max(initial=0) \
        * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
    slack = 1 + 1e-9 * greatest
    if levels:
        q, v = np.nonzero(coarse[0][0] @ coarse[0][1].T + slack >= least[:, None])
        for of_queries, of_vectors in coarse[1:]:
            stays = _products(of_queries, of_vectors, q, v) + slack >= least[q]
            q, v = q[stays], v[stays]
    else:
        q, v = np.nonzero(np.ones((len(queries), len(vectors)), dtype=bool))
    other = query_ids[q] != ids[v]
    q, v = q[other], v[other]
    if greatest < EXACT_FLOATS:
        queries, vectors = queries.astype(float), vectors.astype(float)
    score = _products(queries, vectors, q, v).astype(np.int64)
    reaches = score >= least[q]
    q, v, score = q[reaches], v[reaches], score[reaches]
    return keep_best(q, ids[v], score, k, least)


def _products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``a[rows]`` and ``b[others]``.

    Where the pairs are a good part of all, one matrix product is far cheaper than fetching both
    vectors of every pair.
    """
    if len(rows) * PAIRS_WORTH > len(a) * len(b):
        return (a @ b.T)[rows, others]
    return np.concatenate([np.zeros(0, a.dtype), *(
        np.einsum("ij,ij->i", a[rows[at:at + 65536]], b[others[at:at + 65536]])
        for at in range(0, len(rows), 65536))])


def keep_best(q: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int, least: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best pairs of each query, sorted; raises ``least`` where there are ``k``."""
    order = np.lexsort([ids, -score, q])
    q, ids, score = q[order], ids[order], score[order]
    firsts = np.searchsorted(q, np.arange(len(least)))
    full = np.flatnonzero(np.bincount(q, minlength=len(least)) >= k)
    least[full] = np.maximum(least[full], score[firsts[full] + k - 1])
    top = np.arange(len(q)) - firsts[q] < k
    return q[top], ids[top], score[top]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
               vector: str = "vector") -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, exactly.

    Both tables hold a unique integer ``key`` and a ``vector`` of whole numbers (products must
    fit 64 bits); rows with a null vector take no part, and shorter vectors count as filled up
    with zeros. Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; ties go to the
    smaller key. Queries go over all vectors in blocks of bounded size.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.where(F.col(vector).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    vectors, queries = clean(vectors), clean(queries)
    blocks = queries.count() // BLOCK_QUERIES + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    if blocks > 1:
        queries = materialize(queries)
    found = None
    for block in range(blocks):
        part = _one_block(vectors, queries.where(F.col("block") == block).toArrow(), k)
        part = materialize(part) if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")


def _one_block(vectors: DataFrame, block: pa.Table, k: int) -> DataFrame:
    query_ids, matrix = block["id"].to_numpy(), _matrix(block["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, matrix))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        least = np.full(len(queries), np.iinfo(np.int64).min // 2)
        best = (np.zeros(0, np.int64),) * 3
        size = FIRST_VECTORS
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                rows = batch.slice(at, size)
                at, size = at + size, min(2 * size, BLOCK_VECTORS)
                new = best_pairs(queries, query_ids, _matrix(rows.column(1)),
                                 rows.column(0).to_numpy(), k, least)
                best = keep_best(*(np.concatenate(x) for x in zip(best, new, strict=True)), k, least)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
            ["query_id", "id", "score"])

    return vectors.mapInArrow(search, "query_id bigint, id bigint, score bigint")
