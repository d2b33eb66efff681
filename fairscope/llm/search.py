"""Exact top-k inner-product search without random access to vectors.

Each block of vectors keeps, per dimension, its entries sorted by value.  A query reads these lists from
its best end on, all to the same depth.  A vector's score lies between bounds: what was read of it, plus
the least or the most that its unread dimensions can still add.  Reading stops when few vectors are left
that can still reach the k best lower bounds; their scores are then resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024
TOP = 10
#: Vectors and queries in a block; every query block meets every vector block.
BLOCK = 8192
QUERY_BLOCK = 2048
#: Queries whose bounds are computed at once.
CHUNK = 128
#: Depths, as shares of the lists, at which bounds are checked.
DEPTHS = (0.5, 0.75, 0.875, 0.95)


class SortedLists:
    """The vectors of a block as one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, 0)  # ascending lists
        self.place = np.empty(vectors.shape, np.int32)  # where each vector stands in each list
        np.put_along_axis(self.place, order, np.arange(len(ids), dtype=np.int32)[:, None], 0)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """What is known of each vector when all lists are read to ``depth``: least and greatest components.

        The left half of the columns holds lists read from their upper end, for positive components of a
        query, the right half lists read from their lower end, for negative ones.  An entry not yet read
        lies between the list's far end and the last entry read.
        """
        n, v = len(self.ids), self.vectors
        upper, lower = self.place >= n - depth, self.place < depth
        far = np.hstack([np.where(upper, v, self.values[0]), np.where(lower, v, self.values[-1])])
        near = np.hstack([np.where(upper, v, self.values[n - depth]), np.where(lower, v, self.values[depth - 1])])
        return far.astype(float), near.astype(float)

    def candidates(self, queries: np.ndarray, owns: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per query, its number and the places of all vectors that can be among its k best, its own left out."""
        n, wanted = len(self.ids), k + 1  # one more, as a query's own vector may be among the best
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float)
        # Sums are exact up to 2**53; beyond that, bounds give way by more than their rounding.
        size = float(np.abs(self.vectors).max(initial=0)) * np.abs(signed).sum(1)
        slack = np.where(size < 2.0**53, 0, size * signed.shape[1] * 2.0**-50)
        depths = [d for share in DEPTHS if (d := int(n * share))] if n > 4 * wanted else []
        open_ = np.arange(len(queries))
        for depth in depths:
            far, near = self.read(depth)
            still = []
            for start in range(0, len(open_), CHUNK):
                part = open_[start:start + CHUNK]
                low, high = signed[part] @ far.T, signed[part] @ near.T
                reach = high >= (np.partition(low, n - wanted, 1)[:, n - wanted] - slack[part])[:, None]
                for query, row in zip(part.tolist(), reach, strict=True):
                    left = np.flatnonzero(row)
                    if len(left) <= 4 * wanted or depth == depths[-1]:
                        yield query, left[self.ids[left] != owns[query]]
                    else:
                        still.append(query)
            open_ = np.array(still, int)
        if not depths:
            for query in open_.tolist():
                yield query, np.flatnonzero(self.ids != owns[query])

    def top(self, queries: np.ndarray, owns: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query, its id and the ids and scores of the k best vectors but its own, ties to the smaller id."""
        for query, left in self.candidates(queries, owns, k):
            score = self.vectors[left] @ queries[query]
            order = np.lexsort((self.ids[left], -score))[:k]
            yield owns[query], self.ids[left][order], score[order]


def usable(vector: str | Column) -> Column:
    """Neither null nor holding null, NaN or infinite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector) if isinstance(vector, str) else vector
    return vector.isNotNull() & F.forall(vector, finite)


def search(vectors: DataFrame, queries: DataFrame, k: int = TOP, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best other vectors of each query, exactly.

    Both tables have ``vec_id`` and ``vector`` (integers; a shorter vector counts as padded with zeros).
    Null ids take no part; of rows that share an id one counts, the one with the smallest vector.
    """
    once = lambda df: df.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, query_blocks = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // QUERY_BLOCK))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = once(vectors).select(number(blocks).alias("block"), every(query_blocks).alias("query_block"), "vec_id", "vector")
    right = once(queries).select(every(blocks).alias("block"), number(query_blocks).alias("query_block"), "vec_id", "vector")

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        lists = table.column("vector").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
        out = np.zeros((len(lists), width), np.int64)
        row = np.repeat(np.arange(len(lists)), sizes)
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
        return out

    def meet(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            width = max(int(pc.max(pc.list_value_length(t.column("vector"))).as_py()) for t in (vectors, queries))
            lists = SortedLists(vectors.column("vec_id").to_numpy(), matrix(vectors, width))
            for own, ids, scores in lists.top(matrix(queries, width), queries.column("vec_id").to_numpy(), k):
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns), strict=True)))

    key = ["block", "query_block"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, on components in steps of 1/1024."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    scaled = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))
    return search(scaled, scaled.where(F.col("vec_id") % 100 == 0))
