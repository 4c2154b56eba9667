"""Exact top-k search by inner product with a pivot table.

Every vector stores its distances to a few dozen pivot vectors.  For a query q
and a candidate x, each pivot p gives ``|q-x| >= |d(q,p) - d(x,p)|``; the
largest of these lower bounds turns into an upper bound of the inner product:
``q.x = (|q|^2 + |x|^2 - |q-x|^2) / 2``.  Candidates are scored in the order of
their bounds until the next bound is below the k-th best score, so the result
is exact.  Queries and candidates meet in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v`` = floor(scale * x) of every component, as longs.

    Rows with a null id or vector, an empty vector, or a null or non-finite
    component take no part.  Rows that repeat an id count once, with the
    greatest of their vectors.
    """
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x"))
            .where(F.col("id").isNotNull() & (F.size(vector_col) > 0) & sound)
            .select("id", F.transform("x", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
            .groupBy("id").agg(F.max("v").alias("v")))


def choose_pivots(vectors: DataFrame, pivots: int, sample: int) -> dict[int, np.ndarray]:
    """Per vector length, ``pivots`` rows far from each other.

    They come from a sample of at most ``sample`` rows, taken in hash order of
    their ids.  Pivots only steer the order of the work, never the result.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow().to_pandas()
    chosen = {}
    for dim, group in rows.groupby(rows.v.map(len)):
        m = np.array(group.v.tolist(), dtype=float)
        picked, nearest = [0], ((m - m[0]) ** 2).sum(1)
        while len(picked) < min(pivots, len(m)) and nearest.max() > 0:
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, ((m - m[picked[-1]]) ** 2).sum(1))
        chosen[int(dim)] = m[picked]
    return chosen


def search_tile(q_ids, q, q_dist, c_ids, c, c_dist, k: int) -> list[tuple[int, int, int]]:
    """Best ``k`` candidates of each query within one tile, as (query, id, score)."""
    bound = np.zeros((len(q), len(c)))
    for p in range(q_dist.shape[1]):
        np.maximum(bound, np.abs(q_dist[:, p, None] - c_dist[None, :, p]), out=bound)
    slack = 1e-9 * (1 + max(q_dist.max(initial=0), c_dist.max(initial=0)))
    bound = np.maximum(bound - slack, 0)
    squares = (q * q).sum(1)[:, None].astype(float) + (c * c).sum(1)[None, :]
    upper = np.floor((squares - bound * bound) / 2 * (1 + 1e-12) + 1e-6)
    found = []
    for i, query in enumerate(q_ids):
        order = np.argsort(-upper[i], kind="stable")
        best_s, best_id, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 64
        while at < len(order):
            if len(best_s) == k and upper[i, order[at]] < best_s[-1]:
                break
            take = order[at:at + step]
            at, step = at + step, step * 2
            take = take[c_ids[take] != query]
            s, ids = np.concatenate([best_s, c[take] @ q[i]]), np.concatenate([best_id, c_ids[take]])
            keep = np.lexsort((ids, -s))[:k]
            best_s, best_id = s[keep], ids[keep]
        found += [(query, b, s) for b, s in zip(best_id, best_s)]
    return found


def top_k(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5, scale: int = 256,
          pivots: int = 32, sample: int = 2048) -> DataFrame:
    """The ``k`` highest integer inner products of every query against all other rows.

    ``is_query`` is a condition on the column ``id``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors of different lengths never meet.  See ``whole_vectors`` for rows
    that take no part.
    """
    vectors = whole_vectors(df, id_col, vector_col, scale)
    table = choose_pivots(vectors, pivots, sample)

    @F.pandas_udf("array<double>")
    def pivot_distances(v: pd.Series) -> pd.Series:
        return v.map(lambda x: np.sqrt(((table.get(len(x), np.empty((0, len(x)))) - x) ** 2).sum(1)))

    rows = vectors.withColumn("d", pivot_distances("v")).withColumn("dim", F.size("v"))
    n, m = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    q_blocks, c_blocks = -(-m // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1
    queries = rows.where(is_query).select(
        "*", F.pmod(F.xxhash64("id"), F.lit(q_blocks)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("cb"))
    others = rows.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(c_blocks)).cast("int").alias("cb"))

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            whole = lambda s, kind: np.array(s.tolist(), dtype=kind).reshape(len(s), -1)
            found = search_tile(left.id.to_numpy(), whole(left.v, np.int64), whole(left.d, float),
                                right.id.to_numpy(), whole(right.v, np.int64), whole(right.d, float), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["dim", "qb", "cb"]
    part = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(
        tile, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
