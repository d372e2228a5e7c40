"""Exact nearest neighbours of many query vectors by tiles of a block matrix join.

Vectors are rounded to 8-bit integers with a scale of their own. A matrix product of a block of
queries and a block of candidates then gives every distance up to a known rounding error. Only
candidates that could still be among the nearest are measured again on the original vectors, and
heaps keep each query's best across tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.scratch import ensure_importable

QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
TILE = (256, 4_096)


class _Rounded:
    """Vectors, their 8-bit roundings, and the length of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.maximum(np.abs(vectors).max(1), np.finfo(np.float64).tiny) / 127
        whole = np.rint(vectors / self.scale[:, None])
        self.lost = np.sqrt(((vectors - whole * self.scale[:, None]) ** 2).sum(1))
        self.square = (whole ** 2).sum(1) * self.scale ** 2
        # float32 products of 8-bit integers are exact while their sum stays below 2**24.
        self.whole = whole.astype(np.float32 if vectors.shape[1] * 127 * 127 < 2 ** 24 else np.float64)

    def part(self, rows: slice) -> _Rounded:
        out = object.__new__(_Rounded)
        out.__dict__ = {name: value[rows] for name, value in self.__dict__.items()}
        return out


def _bounds(queries: _Rounded, rows: _Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible distance of every query and candidate."""
    product = (queries.whole @ rows.whole.T).astype(np.float64) * queries.scale[:, None] * rows.scale
    sizes = queries.square[:, None] + rows.square
    # The last term covers the rounding of the sums themselves.
    slack = queries.lost[:, None] + rows.lost + 1e-7 * np.sqrt(sizes)
    middle = np.sqrt(np.maximum(sizes - 2 * product, 0))
    return middle - slack, middle + slack


def nearest_in_block(query_ids, queries: np.ndarray, ids, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` nearest (distance, id) of the block, nearest first, ties by id."""
    asked, held = _Rounded(queries), _Rounded(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for top in range(0, len(query_ids), TILE[0]):
        some = asked.part(slice(top, top + TILE[0]))
        for left in range(0, len(ids), TILE[1]):
            rows = held.part(slice(left, left + TILE[1]))
            names = ids[left:left + TILE[1]]
            least, greatest = _bounds(some, rows)
            own = query_ids[top:top + TILE[0], None] == names
            least[own] = greatest[own] = np.inf
            enough = min(k, len(names)) - 1
            limit = np.partition(greatest, enough, 1)[:, enough] if len(names) >= k else np.full(len(least), np.inf)
            for i in range(len(least)):
                heap = heaps[top + i]
                worst = -heap[0][0] if len(heap) == k else np.inf
                near = np.flatnonzero((least[i] <= min(limit[i], worst)) & ~own[i])
                exact = np.sqrt(((rows.vectors[near] - some.vectors[i]) ** 2).sum(1))
                # Among many equal distances only the k smallest ids can matter.
                for j in np.lexsort((names[near], exact))[:k]:
                    entry = (-float(exact[j]), -int(names[near[j]]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
    return [sorted((-d, -i) for d, i in heap) for heap in heaps]


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("vector").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def nearest(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every vector for which ``asked`` is true.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers). Returns
    (query_id, rank, vec_id, score) with the Euclidean distance as score, in double precision; ties
    go to the smaller id, and a query with fewer candidates gets all of them. Vectors that are null,
    zero or hold a null or non-finite number take no part, nor do rows without an id. Vectors are
    compared with those of their own length. Rows that repeat the query's id count as the query
    itself, and repeated rows as one.
    """
    valid = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = vectors.where(valid).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), asked.alias("asked")).distinct()
    rows = rows.withColumn("length", F.size("vector"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    high, wide = size["asked"] // QUERY_BLOCK + 1, size["all"] // CANDIDATE_BLOCK + 1

    def block(count):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    # Every query block meets every candidate block once; both keep a bounded size.
    queries = rows.where("asked").select("length", block(high).alias("down"), F.explode(
        F.sequence(F.lit(0), F.lit(wide - 1))).alias("across"), "vec_id", "vector")
    others = rows.select("length", F.explode(F.sequence(F.lit(0), F.lit(high - 1))).alias("down"),
                         block(wide).alias("across"), "vec_id", "vector")

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = left.column("vec_id").to_numpy()
            lists = nearest_in_block(ids, _matrix(left), right.column("vec_id").to_numpy(), _matrix(right), k)
            found = [(int(q), i, d) for q, best in zip(ids, lists) for d, i in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    ensure_importable(vectors.sparkSession)
    key = ["length", "down", "across"]
    best = queries.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(tile, "query_id long, vec_id long, score double")
    merged = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
