"""Exact top-k search by inner product, with a KD-tree in each shard.

Vectors are dealt into shards. A shard's tree halves its points at the median
of their widest dimension and keeps a tight box around each leaf. The best
score that any point of a box can reach with a query follows from its corners,
so a query visits leaves from the most promising on and stops when none can
beat its k-th best score. That score comes from the query's own shard first and
goes with it to all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.session import materialize

MATCHES = 20
SCALE = 64.0
LEAF_POINTS = 256
SHARD_POINTS = 16_384
BLOCK_QUERIES = 2_048

DIGIT_BITS = 21
DIGIT_COLUMNS = 1_024
NO_BOUND = -2**63
FOUND = "query_row long, query_id long, row long, vec_id long, score long"


def leaves(points: np.ndarray, leaf_points: int = LEAF_POINTS) -> list[np.ndarray]:
    """The row numbers of each leaf after median splits of the widest dimension."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_points or not points.shape[1]:
            done.append(rows)
            continue
        inside = points[rows]
        widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        middle = len(rows) // 2
        order = np.argpartition(inside[:, widest], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return done


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of each row of ``a`` with each of ``b``, for whole numbers whose result fits 64 bits.

    Numbers too large for exact floating point are multiplied digit by digit;
    what passes 64 bits on the way cancels out in the sum.
    """
    reach = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if reach < 2.0**53:
        kind = np.float32 if reach < 2.0**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    total = np.zeros((len(a), len(b)), np.int64)
    for at in range(0, a.shape[1], DIGIT_COLUMNS):
        low = (1 << DIGIT_BITS) - 1
        x, y = ([(part & low).astype(float), (part >> DIGIT_BITS & low).astype(float), (part >> 2 * DIGIT_BITS).astype(float)]
                for part in (a[:, at:at + DIGIT_COLUMNS], b[:, at:at + DIGIT_COLUMNS]))
        for i, j in [(0, 0), (0, 1), (1, 0), (0, 2), (1, 1), (2, 0), (1, 2), (2, 1)]:
            total += (x[i] @ y[j].T).astype(np.int64) << DIGIT_BITS * (i + j)
    return total


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Which ``k`` scores of each row, of more than ``k``, are its highest; of equal ones the first."""
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    return above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))


def best_matches(points: np.ndarray, vec_ids: np.ndarray, queries: np.ndarray, own: np.ndarray, bounds: np.ndarray,
                 k: int = MATCHES, leaf_points: int = LEAF_POINTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to ``k`` best points of each query: query numbers, point numbers and scores.

    All numbers are 64-bit integers, and scores are exact if they fit too.
    ``own`` is the point that a query must not match, or -1. Points that score
    below the query's bound are left out. Ties go to the smaller ``vec_id``.
    """
    by_id = np.argsort(vec_ids, kind="stable")
    place = np.empty(len(points) + 1, np.int64)
    place[by_id], place[-1] = np.arange(len(points)), -1
    points, own = points[by_id], place[own]

    cells = [np.sort(rows) for rows in leaves(points, leaf_points)]
    low, high = (np.array([f(points[rows], axis=0) for rows in cells]).astype(float) for f in (np.min, np.max))
    q = queries.astype(float)
    reach = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    reach += np.abs(q) @ np.maximum(np.abs(low), np.abs(high)).T * (q.shape[1] + 4) * 2.0**-52  # for rounding
    order = np.argsort(-reach, axis=1)

    best = (np.zeros(0, np.int64),) * 3
    weakest = bounds.copy()
    for step in range(len(cells)):
        leaf = order[:, step]
        active = np.flatnonzero(reach[np.arange(len(q)), leaf] >= weakest)
        if not len(active):
            break
        found = [best]
        for cell in np.unique(leaf[active]):
            asked, rows = active[leaf[active] == cell], cells[cell]
            scores = inner_products(queries[asked], points[rows])
            taken = scores >= weakest[asked, None]
            many = np.flatnonzero(taken.sum(axis=1) > k + 1)
            taken[many] &= highest(scores[many], k + 1)
            number, column = np.nonzero(taken & (own[asked, None] != rows))
            found.append((asked[number], rows[column], scores[number, column]))
        number, row, score = (np.concatenate(parts) for parts in zip(*found))
        ranked = np.lexsort((row, ~score, number))  # ~ reverses the order of all 64-bit numbers
        number, row, score = number[ranked], row[ranked], score[ranked]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        weakest[number[rank == k - 1]] = score[rank == k - 1]
        best = tuple(part[rank < k] for part in (number, row, score))
    return best[0], by_id[best[1]], best[2]


def _search(k: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = [c.split()[0] for c in FOUND.split(", ")]
        if points.empty or queries.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        x, q = (np.array(side["vector"].tolist(), np.int64) for side in (points, queries))
        number = {row: i for i, row in enumerate(points["row"])}
        own = np.array([number.get(row, -1) for row in queries["row"]])
        vec_ids = points["vec_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        asked, found, scores = best_matches(x, vec_ids, q, own, queries["bound"].to_numpy(np.int64), k)
        query, point = queries.iloc[asked], points.iloc[found]
        parts = (query["row"], query["vec_id"], point["row"], point["vec_id"], scores)
        return pd.DataFrame({c: np.asarray(part) for c, part in zip(columns, parts)})

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = MATCHES, shard_points: int = SHARD_POINTS,
                block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself excepted.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    without a vector must be left out before. Only vectors of one length are
    compared, and scores must fit 64 bits. Repeated rows are rows of their own: each is searched and can be
    found. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Every task searches one shard for one block of queries, both of bounded
    size, and returns only matches that can still be among the best.
    """
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "vector",
        F.size("vector").alias("dims"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(counts[0] / shard_points)), max(1, math.ceil(counts[1] / block_queries))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    points = dealt.select("row", "vec_id", "vector", "dims", "shard")
    queries = dealt.where("asks").drop("asks").withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int"))

    home = queries.withColumn("bound", F.lit(NO_BOUND).cast("long"))
    near = materialize(
        points.groupBy("dims", "shard").cogroup(home.groupBy("dims", "shard")).applyInPandas(_search(k), FOUND))
    found = near
    if shards > 1:
        reached = near.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
        bounded = queries.join(reached, queries["row"] == reached["query_row"], "left").drop("query_row")
        bounded = bounded.withColumn("bound", F.coalesce("bound", F.lit(NO_BOUND).cast("long")))
        others = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        away = bounded.withColumnRenamed("shard", "home").withColumn("shard", others).where("shard <> home").drop("home")
        away = away.select(*[F.col(c).alias(c) for c in away.columns])  # new columns, apart from those of the points
        copies = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        key = ["dims", "shard", "block"]
        found = near.unionByName(copies.groupBy(*key).cogroup(away.groupBy(*key)).applyInPandas(_search(k), FOUND))
    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last(), "row")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_vectors(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """``vec_id`` and the components as whole numbers, without vectors that are null or hold a null or non-finite one."""
    component = lambda x: F.floor(x.cast("double") * scale)
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", sound)).select(
        "vec_id", F.transform("embedding", component).alias("vector"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth id."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
