"""Exact nearest vectors by integer inner product, pruned by score bounds (MaxScore).

Components are the terms of a query.  In a shard of vectors each term has a
highest and a lowest possible contribution to the score.  A query first reads
its essential terms, those with the widest range, for all vectors; vectors
whose best possible score stays below the k-th best known one drop out, and
the other terms are probed only for those still competing.  The best of every
shard are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.store import stored
from skein.plans.common import table

#: Vectors of a shard and queries of a block, which bound what one task holds.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 4_000
#: Terms read at a time.
TERMS = 16


def quantised(embedding: Column) -> Column:
    """``floor(256 * x)`` of every component, as double."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def best_of_shard(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of ``vectors``; ``ids`` ascend, so ties keep smaller ids."""
    high, low = vectors.max(0) * query, vectors.min(0) * query
    high, low = np.maximum(high, low), np.minimum(high, low)
    terms = np.argsort(low - high, kind="stable")
    rest = np.append(np.cumsum(high[terms][::-1])[::-1], 0)
    alive = np.flatnonzero(ids != query_id)
    score = np.zeros(len(alive), vectors.dtype)
    for at in range(0, len(terms), TERMS):
        own = terms[at : at + TERMS]
        score = score + vectors[np.ix_(alive, own)] @ query[own]
        if len(alive) > k:
            leaders = alive[np.argpartition(score, len(score) - k)[-k:]] if vectors.dtype != object else alive[:k]
            bound = min(vectors[leaders] @ query)
            keep = score + rest[min(at + TERMS, len(terms))] >= bound
            alive, score = alive[keep], score[keep]
    best = np.argsort(-score, kind="stable")[:k]
    return ids[alive[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of ``vectors(vec_id, embedding)`` for every row of ``queries``.

    Scores are inner products of :func:`quantised` vectors, ties go to the
    smaller vec_id, and rows with the query's own vec_id are no candidates.
    Rows take no part when the vec_id or vector is NULL or empty, or a
    component is NULL, NaN or infinite.  A shorter vector counts as filled up
    with zeros.  Repeated rows count once.  Fewer than ``k`` candidates are all
    returned; empty tables give no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
            "vec_id", quantised(F.col("embedding")).alias("v")
        ).dropDuplicates(["vec_id"])

    all_vectors, asked = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    shards = max(1, math.ceil(all_vectors.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = all_vectors.withColumn("shard", part(shards)).withColumn("block", numbers(blocks))
    right = asked.withColumn("block", part(blocks)).withColumn("shard", numbers(shards))

    def search(candidates: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(block):
            candidates = candidates.sort_values("vec_id")
            width = max(candidates.v.map(len).max(), block.v.map(len).max())

            def matrix(rows: pd.Series) -> np.ndarray:
                return np.array([np.pad(v, (0, width - len(v))) for v in rows])

            x, q, ids = matrix(candidates.v), matrix(block.v), candidates.vec_id.to_numpy()
            if np.abs(x).max() * np.abs(q).max() * width >= 2**53:  # beyond exact doubles: whole numbers of any size
                x, q = (np.vectorize(int, otypes=[object])(m) for m in (x, q))
            for query_id, query in zip(block.vec_id, q):
                found, scores = best_of_shard(ids, x, query_id, query, k)
                out += [(query_id, i, int(s)) for i, s in zip(found, scores)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
