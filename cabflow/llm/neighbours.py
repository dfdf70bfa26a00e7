"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. A shard of the
index posts its vectors in one inverted file per pivot, with the pivot's place
in their order. A query reads the files of its own nearest pivots, ranks the
vectors by footrule distance between the orders, and computes the exact inner
product for the best of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.store import read

PIVOTS = 512
ORDER = 64
RERANKED = 0.2
SHARD_ROWS = 16_384
SHARDS = 16
QUERY_ROWS = 2_048


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def places(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivots of each vector, and their weights: highest for the nearest, 1 for the last one kept."""
    near = x @ pivots.T
    kept = min(ORDER, len(pivots))
    order = np.argsort(-near, 1, kind="stable")[:, :kept]
    return order, np.broadcast_to(np.arange(kept, 0, -1, dtype=np.uint16), order.shape)


def search_shard(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, pivots: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for each query: query, vector and inner product."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    # of equal vectors only the first k + 1 can be among the results: the query itself is left out, ties go by id
    _, same = np.unique(x, axis=0, return_inverse=True)
    by_vector = np.argsort(same.ravel(), kind="stable")
    runs = same.ravel()[by_vector]
    copy = np.empty(len(ids), np.int64)
    copy[by_vector] = np.arange(len(ids)) - np.searchsorted(runs, runs)
    ids, x = ids[copy <= k], x[copy <= k]

    post, weight = places(x, pivots)
    asked, asked_weight = places(q, pivots)
    by_pivot, by_asked = np.argsort(post.ravel(), kind="stable"), np.argsort(asked.ravel(), kind="stable")
    ends = np.searchsorted(post.ravel()[by_pivot], np.arange(len(pivots) + 1))
    asked_ends = np.searchsorted(asked.ravel()[by_asked], np.arange(len(pivots) + 1))
    # footrule distance = constant of the two orders - 2 * the smaller weights of the pivots that they share
    shared = np.zeros((len(q), len(x)), np.uint16)
    for p in range(len(pivots)):
        rows, columns = by_asked[asked_ends[p]:asked_ends[p + 1]], by_pivot[ends[p]:ends[p + 1]]
        if len(rows) and len(columns):
            shared[np.ix_(rows // asked.shape[1], columns // post.shape[1])] += np.minimum(
                asked_weight.ravel()[rows][:, None], weight.ravel()[columns])
    kept = min(len(x), max(4 * k, int(RERANKED * len(x))))
    out = []
    for i in range(len(q)):
        best = np.argpartition(-shared[i].astype(np.int32), kept - 1)[:kept] if kept < len(x) else np.arange(len(x))
        best = best[ids[best] != query_ids[i]]
        score = (x[best] * q[i]).sum(1)
        top = np.lexsort((ids[best], -score))[:k]
        out.append((np.full(len(top), query_ids[i]), ids[best][top], score[top]))
    return tuple(np.concatenate(c) for c in zip(*out))


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another length than most. A row with the query's own
    id is no result. Ties go to the smaller id. Pivots are up to 512 different
    vectors out of 2,048 chosen by a hash of their ids. Queries meet the index
    in blocks: 2,048 queries and one shard of about 16,000 vectors at a time.
    Ids must be unique; an empty index or query set gives an empty result.
    """
    take = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).where(usable("v"))
    rows, asked = take(index), take(queries)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size("v") == length["n"]), asked.where(F.size("v") == length["n"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).collect()
    pivots = np.array(list(dict.fromkeys(tuple(r["v"]) for r in sample))[:PIVOTS], np.float64)

    shards = max(SHARDS, -(-length["count"] // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    number = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.withColumns({"shard": number(shards, 1), "block": every(blocks)})
    right = asked.withColumns({"block": number(blocks, 2), "shard": every(shards)})

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not own.num_rows or not asking.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        found = search_shard(own["id"].to_numpy(), _matrix(own["v"]), asking["id"].to_numpy(), _matrix(asking["v"]),
                             pivots, k)
        return pa.table([pa.array(c) for c in found], names=names)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, among all embeddings."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
