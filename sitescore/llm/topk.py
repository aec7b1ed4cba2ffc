"""Exact nearest vectors by inner product, block by block.

Vectors are cut into ranges, and those into blocks. A block keeps its vectors (the forward
index) and the largest and smallest value of every dimension. A query can score no higher in a
block than the sum, over the dimensions, of the better of the two times its own value. It visits
a range's blocks in order of that bound and stops when the next bound is below the k-th best score so far.

Ranges and groups of queries meet as tiles of bounded size, so neither side is ever whole in
one task. Every range gives a query's k best, and the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.stored import stored

#: Vectors in a block, vectors in a range, and queries in a group.
BLOCK, RANGE, GROUP = 128, 16_384, 4096


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) for each component; null if the vector is null or holds a null, NaN or infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _ordered(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that point the same way side by side, so that blocks have narrow bounds."""
    split = [np.arange(len(ids))]
    while len(split[0]) > BLOCK:
        halved = []
        for part in split:
            spread = vectors[part].var(axis=0)
            order = part[np.argsort(vectors[part, spread.argmax()], kind="stable")]
            halved += [order[: len(order) // 2], order[len(order) // 2 :]]
        split = halved
    order = np.concatenate(split)
    return ids[order], vectors[order]


def search_range(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, score) of each query's k best in one range, itself left out; ties go to the smaller id."""
    ids, vectors = _ordered(ids, vectors)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    # one of the two products is the larger one, by the sign of the query's value
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            at = slice(starts[b], starts[b] + BLOCK)
            other = ids[at] != query_id
            best_ids = np.concatenate([best_ids, ids[at][other]])
            best = np.concatenate([best, (vectors[at] @ query)[other]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        found += [(query_id, v, s) for v, s in zip(best_ids, best)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that is_query picks, the k rows with the highest inner product: query_id, rank (from 1), vec_id, score.

    vector holds integers as :func:`whole_steps` gives them; rows in which it or the id is null take no
    part. Vectors of different lengths aren't compared. Rows with the query's own id are left out;
    a repeated row counts once, as do rows that share an id and a vector. Scores are exact while they are below 2**53.
    """
    rows = stored(vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("is_query")).filter("id IS NOT NULL AND v IS NOT NULL").dropDuplicates(["id", "v"]), "vectors")
    total, asked = rows.count(), rows.filter("is_query").count()
    ranges, groups = max(1, -(-total // RANGE)), max(1, -(-asked // GROUP))
    by_hash = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = rows.select("id", "v", F.size("v").alias("d"), by_hash(ranges).alias("r"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))
    queries = rows.filter("is_query").select("id", "v", F.size("v").alias("d"), by_hash(groups).alias("g"), F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("r"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        return table.column("id").to_numpy(), flat.reshape(len(table), -1).astype(np.float64)

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search_range(*matrix(left), *matrix(right), k) if len(left) and len(right) and left.column("d")[0].as_py() else []
        return pa.table([pa.array([int(f[i]) for f in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    keys = ("r", "g", "d")
    near = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
