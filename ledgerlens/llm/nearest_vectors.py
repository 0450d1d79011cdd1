"""Exact top-k search by inner product with vector approximations.

Vectors and queries are dealt into blocks, and each pair of blocks is one task's work. Inside a task
every vector is also held as one small cell number per component. Scanning the cells gives an upper
bound of each score (a lower bound of distance). Exact vectors are then read in the order of their
bounds, until the kth best score so far lies above every bound that is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_table

CELLS = 64
READ_FIRST = 64
FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)`` with components ``floor(scale * x)``; unusable vectors take no part.

    Unusable are null or empty vectors, null ids, and components that are null or not finite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(math.inf)))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def top_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query the ``k`` best ``(vec_id, score)``, ties to the smaller id, its own id left out."""
    low = vectors.min(0)
    step = np.maximum(-(-(vectors.max(0) - low + 1) // CELLS), 1)
    cells = ((vectors - low) // step).astype(np.uint8)
    floor = low + cells * step
    bounds = np.maximum(queries, 0).astype(float) @ (floor + step - 1).T.astype(float)
    bounds += np.minimum(queries, 0).astype(float) @ floor.T.astype(float)
    bounds += np.abs(bounds) * 1e-12  # rounding of very large sums
    for query, query_id, bound in zip(queries, query_ids, bounds):
        unread = ids != query_id
        size = min(READ_FIRST, len(ids))
        read = np.argpartition(-bound, size - 1)[:size]
        read = read[unread[read]]
        unread[read] = False
        scores = vectors[read] @ query
        while True:
            best = np.lexsort((ids[read], -scores))[:k]
            read, scores = read[best], scores[best]
            certain = scores[-1] if len(read) == k else -np.inf
            left = np.flatnonzero(unread & (bound >= certain))
            if not len(left):
                break
            more = left[np.argsort(-bound[left])[: 8 * READ_FIRST]]
            unread[more] = False
            read, scores = np.append(read, more), np.append(scores, vectors[more] @ query)
        yield query_id, ids[read], scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have ``(vec_id, v)`` as ``integer_vectors`` gives them. A query's own id is no
    candidate, nor are vectors of another length. Ties go to the smaller id; a query with fewer
    candidates gets them all. Repeated
    candidate rows count as candidates of their own, a repeated query id is asked once.
    """
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("q"))
    vector_blocks = max(1, -(-vectors.count() // block))
    query_blocks = max(1, -(-queries.count() // block))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("qb", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    left = left.withColumn("vb", every(vector_blocks))
    right = vectors.withColumn("vb", F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).cast("int"))
    right = right.withColumn("qb", every(query_blocks))
    left, right = left.withColumn("length", F.size("q")), right.withColumn("length", F.size("v"))
    tile = ["qb", "vb", "length"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            ids = held["vec_id"].to_numpy()
            for query_id, near, scores in top_scores(
                matrix(asked["q"]), asked["query_id"].to_numpy(), matrix(held["v"]), ids, k
            ):
                found += [(query_id, vec_id, score) for vec_id, score in zip(near, scores)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    tiles = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest embeddings of every vector whose id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, source_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
