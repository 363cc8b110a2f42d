"""Exact search for the vectors with the largest inner products.

A vector is cut into segments.  From the means and deviations of two vectors'
segments follows a least distance between them, and so a largest inner
product.  These bounds are taken over few long segments first, then over more
and shorter ones, and only pairs that may still enter a query's best get their
exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoposts.plans.storage import work_path

# Numbers of segments, coarse to fine.
SEGMENTS = (4, 16, 32)
# Numbers held by the queries of one pass, which go to every task.
QUERY_NUMBERS = 1_000_000
_PAIRS = 1 << 19
_CHUNK = 1024


def scaled_rows(ids: pa.Array, vectors: pa.Array, scale: float = 256.0) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and ``floor(scale * x)`` of all vectors, by their length.

    Vectors that are null or hold null, infinite or undefined components are
    left out.
    """
    lengths = np.array([-1 if v is None else v for v in pc.list_value_length(vectors).to_pylist()], np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
    keys = ids.to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(lengths[lengths >= 0]):
        rows = np.flatnonzero(lengths == size)
        held = np.floor(values[starts[rows][:, None] + np.arange(size)] * scale)
        whole = np.isfinite(held).all(axis=1)
        found[int(size)] = keys[rows][whole], held[whole]
    return found


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that an inner product bounds that of the rows."""
    bounds = np.linspace(0, rows.shape[1], min(segments, rows.shape[1]) + 1).astype(int)
    sizes = np.diff(bounds)
    means = np.add.reduceat(rows, bounds[:-1], axis=1) / sizes
    away = np.add.reduceat((rows - np.repeat(means, sizes, axis=1)) ** 2, bounds[:-1], axis=1) / sizes
    return np.concatenate([means, np.sqrt(away)], axis=1) * np.sqrt(np.tile(sizes, 2))


class Best:
    """The highest products so far of queries that have vectors of one length."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self._ids, self._rows, self._k = ids, rows, k
        self._levels = [segment_statistics(rows, n) for n in SEGMENTS if n < rows.shape[1]]
        self._query = np.zeros(0, np.int64)
        self._found = np.zeros(0, ids.dtype)
        self._scores = np.zeros(0, np.int64)
        # The score that a candidate must reach.
        self._least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        for at in range(0, len(ids), _CHUNK):
            self._add(ids[at : at + _CHUNK], rows[at : at + _CHUNK])

    def _add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        query = candidate = None
        for held in self._levels:
            others = segment_statistics(rows, held.shape[1] // 2)
            if query is None:
                most = held @ others.T
                query, candidate = np.nonzero(most + 1e-9 * np.abs(most) + 1e-6 >= self._least[:, None])
            else:
                most = self._products(held, others, query, candidate)
                may = most + 1e-9 * np.abs(most) + 1e-6 >= self._least[query]
                query, candidate = query[may], candidate[may]
        if query is None:
            query, candidate = (x.reshape(-1) for x in np.indices((len(self._ids), len(ids))))
        apart = self._ids[query] != ids[candidate]
        query, candidate = query[apart], candidate[apart]
        # Sums of products of whole numbers are exact in floating point up to 2 ** 53.
        largest = np.abs(rows).max(initial=0) * np.abs(self._rows).max(initial=0) * rows.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        scores = self._products(self._rows.astype(kind), rows.astype(kind), query, candidate)
        may = scores >= self._least[query]
        self._merge(query[may], ids[candidate[may]], scores[may].astype(np.int64))

    @staticmethod
    def _products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        parts = [
            np.einsum("ij,ij->i", left[i[at : at + _PAIRS]], right[j[at : at + _PAIRS]])
            for at in range(0, len(i), _PAIRS)
        ]
        return np.concatenate(parts) if parts else np.zeros(0, left.dtype)

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query = np.concatenate([self._query, query])
        ids, scores = np.concatenate([self._found, ids]), np.concatenate([self._scores, scores])
        order = np.lexsort([ids, -scores, query])
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, full = order[place < self._k], query[place < self._k], place[place < self._k] == self._k - 1
        self._query, self._found, self._scores = query, ids[order], scores[order]
        self._least[query[full]] = self._scores[full]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"query_id": self._ids[self._query], "vec_id": self._found, "score": self._scores})


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Components are first turned into ``floor(256 * x)``, so scores are whole
    numbers.  Every row of ``vectors`` but the query's own is a candidate;
    ties go to the smaller id.  Vectors with a null or non-finite component
    take no part, vectors of different length are never compared.

    Queries are taken in passes of ``QUERY_NUMBERS`` numbers.  A pass sends
    its queries to every task, which reads its candidates once and returns at
    most ``k`` rows a query.  Its result is written before the next pass begins,
    so memory does not grow with the number of queries.  Empty tables give no
    rows.
    """
    held = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    total = held.agg(F.sum(F.size("vector").cast("bigint"))).first()[0] or 0
    passes = max(1, -(-total // QUERY_NUMBERS))
    candidates = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    folder = work_path(vectors.sparkSession, "vector_search")
    for number in range(passes):
        block = held.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        rows = _compare(candidates, scaled_rows(block["id"].combine_chunks(), block["vector"].combine_chunks()), k)
        best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _compare(candidates: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: Best(*held, k) for size, held in queries.items()}
        for batch in batches:
            for size, held in scaled_rows(batch.column("id"), batch.column("vector")).items():
                if size in best:
                    best[size].add(*held)
        for held in best.values():
            yield held.result()

    return candidates.mapInArrow(scan, "query_id bigint, vec_id bigint, score bigint")
