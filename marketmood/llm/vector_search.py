"""Exact top-k search by inner product with one KD-tree per shard of the vectors.

Vectors are dealt to shards of bounded size, queries to blocks, and each pair of shard and block is
one task's work. A tree splits its vectors at the median of their widest dimension and keeps a
tight box around every node; a query visits the nodes best first, by the highest product that any
point of the box could give, and stops when no box can reach its k-th score. Each query first
searches one shard; the k-th score found there is passed on to all others, which
then open only boxes that can still improve the result.
"""

from __future__ import annotations

import heapq
import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.session import run_dir

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
LEAF_ROWS = 256
FOUND = "query_row long, query_id long, row long, vec_id long, score long"


class Tree:
    """Nodes in arrays: boxes ``low`` and ``high``, children ``left`` (-1 for a leaf; the right one
    follows it), and the range ``start:end`` of the reordered points."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(points))
        low, high, left, span = [], [], [], []
        todo = [(0, 0, len(points))]
        size = 1
        while todo:
            node, start, end = todo.pop(0)  # in order of their numbers
            own = points[self.order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            span.append((start, end))
            width = high[-1] - low[-1]
            if end - start <= leaf_rows or not width.any():
                left.append(-1)
                continue
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, width.argmax()], middle)]
            left.append(size)
            todo += [(size, start, start + middle), (size + 1, start + middle, end)]
            size += 2
        self.low, self.high, self.left, self.span = np.array(low), np.array(high), left, span
        self.points = points[self.order]

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray):
        """For each query the positions and scores of its k best points, ties to the smaller id.
        ``own``: position of the point that is the query itself, or -1. ``floors``: scores that
        k points elsewhere are known to reach; lower ones are left out."""
        ids = ids[self.order]
        own_at = np.full(len(self.order) + 1, -1)
        own_at[self.order] = np.arange(len(self.order))
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, bound, mine, floor in zip(queries, bounds, own_at[own], floors):
            heap, scores, at = [(-bound[0], 0)], np.zeros(0), np.zeros(0, np.int64)
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                child = self.left[node]
                if child >= 0:
                    for c in (child, child + 1):
                        if bound[c] >= floor:
                            heapq.heappush(heap, (-bound[c], c))
                    continue
                start, end = self.span[node]
                new = self.points[start:end] @ q
                take = np.flatnonzero((new >= floor) & (np.arange(start, end) != mine))
                scores, at = np.r_[scores, new[take]], np.r_[at, take + start]
                if len(scores) >= k:
                    best = np.lexsort((ids[at], -scores))[:k]
                    scores, at = scores[best], at[best]
                    floor = max(floor, scores[-1])
            best = np.lexsort((ids[at], -scores))[:k]
            yield self.order[at[best]], scores[best]


def _search(k: int, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    out = [pd.DataFrame({c.split()[0]: pd.Series(dtype=np.int64) for c in FOUND.split(", ")})]
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("row")
        rows, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
        at = np.minimum(np.searchsorted(rows, queries["query_row"]), len(rows) - 1)
        own = np.where(rows[at] == queries["query_row"], at, -1)
        tree = Tree(np.stack(vectors["vector"]).astype(float))
        found = tree.search(np.stack(queries["vector"]).astype(float), ids, own, k, queries["floor"].to_numpy(float))
        for row, query, (best, scores) in zip(queries["query_row"], queries["query_id"], found):
            out.append(pd.DataFrame({
                "query_row": row, "query_id": query, "row": rows[best], "vec_id": ids[best], "score": scores.astype(np.int64)}))
    return pd.concat(out[1:] or out, ignore_index=True)


def top_k(
    vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", query_every: int = 50,
    scale: int = 256, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with all
    other rows, ties to the smaller id.

    Components become ``floor(scale * x)``; scores are exact below 2**53. Queries are the rows whose
    id is divisible by ``query_every``. Vectors that are null or empty or hold null or non-finite
    components take no part, nor do null ids; vectors are compared with those of equal length only.
    Rows that repeat an id are rows of their own. With fewer than ``k`` others, all are returned.
    """
    spark, base = vectors.sparkSession, run_dir(vectors.sparkSession, "top-k")
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias(vector_col)).where(
        F.col("vec_id").isNotNull() & (F.size(vector_col) > 0) & finite
    ).select(
        "vec_id", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.monotonically_increasing_id().alias("row"), F.size(vector_col).alias("length"),
    ).write.parquet(f"{base}/vectors")
    stored = spark.read.parquet(f"{base}/vectors")
    # Read apart from the vectors, as a cogroup can't take two branches of one table.
    asked = spark.read.parquet(f"{base}/vectors").where(F.col("vec_id") % query_every == 0)
    shards = max(1, math.ceil(stored.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / block_queries))
    deal = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    stored = stored.withColumn("shard", deal(shards, 1))
    asked = asked.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), "vector", "length", deal(blocks, 2).alias("block"))
    key = ["length", "shard", "block"]
    found_in = lambda v, q: v.groupBy(*key).cogroup(q.groupBy(*key)).applyInPandas(partial(_search, k), FOUND)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    # Each block searches one shard first; all blocks together touch as many shards as there are.
    home = (F.col("block") % shards).cast("int")
    nearby = stored.select("*", every(blocks, "block")).where(F.col("shard") == home)
    first = found_in(nearby, asked.withColumns({"shard": home, "floor": F.lit(float("-inf"))}))
    first.write.parquet(f"{base}/first")
    first = spark.read.parquet(f"{base}/first")
    floors = first.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = asked.join(floors, "query_row", "left").withColumn("floor", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))))
    rest = found_in(
        stored.select("*", every(blocks, "block")).where(F.col("shard") != home),
        asked.select("*", every(shards, "shard")).where(F.col("shard") != home))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
