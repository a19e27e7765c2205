"""Approximate nearest neighbours with a permutation index.

A bounded sample of the vectors serves as pivots. Every vector is represented by the order of
its pivots, nearest first, and posted in the inverted files of its nearest ones. A query visits
the files of its own nearest pivots, ranks the vectors there by footrule distance, the sum of the
differences between the pivots' ranks, and compares the best share exactly. Files are cut into
segments of bounded size, so one popular pivot never lands in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

PIVOTS = 64
#: Vectors that pivots are drawn from.
PIVOT_SAMPLE = 4096
SEGMENT_ROWS = 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector is not null, zero, empty or partly null or non-finite."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select(F.col("vec_id").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(finite & F.exists(x, lambda v: v != 0)))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """At most PIVOTS distinct vectors out of a sample picked by a hash of the ids."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    distinct = list(dict.fromkeys(tuple(r.vector) for r in sample))
    width = max(map(len, distinct), key=[*map(len, distinct)].count, default=0)
    return np.array([v for v in distinct if len(v) == width][:PIVOTS]).reshape(-1, max(1, width))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Positions of the pivots, nearest first, for each vector."""
    return np.argsort((pivots ** 2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable").astype(np.int16)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, files: int = 8, share: float = 0.5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    Both tables hold ``vec_id`` and ``embedding``; ``score`` is the Euclidean distance in double
    precision, ranks count from 1 and ties go to the smaller vec_id. A query never finds its own
    id. Vectors are posted in, and queries visit, ``files`` inverted files; of what a query meets
    in a segment, the best ``share`` by footrule distance is compared exactly, ``k`` at least.
    Vectors that are null, zero or partly null or non-finite take no part, nor do those of
    another length than most.
    """
    base = usable(vectors)
    pivots = choose_pivots(base)
    width = pivots.shape[1]
    base, asked = (t.where(F.size("vector") == width) for t in (base, usable(queries)))
    files = min(files, max(1, len(pivots)))

    @F.pandas_udf("array<smallint>")
    def order(x: pd.Series) -> pd.Series:
        return pd.Series([*pivot_order(np.stack(x.to_numpy()), pivots)]) if len(x) else x

    def posted(table: DataFrame) -> DataFrame:
        return (table.withColumn("order", order("vector"))
                .withColumn("pivot", F.explode(F.slice("order", 1, files))))

    postings, visits = posted(base), posted(asked)
    segments = postings.groupBy("pivot").agg(F.ceil(F.count("*") / SEGMENT_ROWS).alias("segments"))
    cut = segments.select(F.col("pivot").alias("_pivot"), "segments")
    postings = (postings.join(cut, F.col("pivot") == F.col("_pivot"))
                .withColumn("segment", F.pmod(F.xxhash64("vec_id"), "segments")).drop("_pivot", "segments"))
    visits = (visits.join(cut, F.col("pivot") == F.col("_pivot"))
              .withColumn("segment", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("segments") - 1))).drop("_pivot", "segments"))

    def search(key: tuple, listed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(listed) and len(asked):
            listed = listed.sort_values("vec_id")
            ids, data = listed["vec_id"].to_numpy(), np.stack(listed["vector"].to_numpy())
            ranks, near = _ranks(listed["order"], files)
            asked_ranks, asked_near = _ranks(asked["order"], files)
            bit = np.uint64(1) << np.uint64(key[0])
            for q, vector, rank, mask in zip(asked["vec_id"], asked["vector"], asked_ranks, asked_near):
                both = near & mask
                met = np.flatnonzero((both & (~both + np.uint64(1)) == bit) & (ids != q))  # a pair meets in one file only
                far = np.abs(ranks[met] - rank).sum(axis=1, dtype=np.int32)
                best = met[np.argsort(far, kind="stable")[:max(k, int(np.ceil(share * len(met))))]]
                score = np.sqrt(((data[best] - vector) ** 2).sum(axis=1))
                top = np.lexsort((ids[best], score))[:k]
                out.append(pd.DataFrame({"query_id": q, "vec_id": ids[best[top]], "score": score[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = "pivot", "segment"
    found = postings.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ranks(orders: pd.Series, files: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pivot's rank, and the set of the first ``files`` pivots as bits."""
    orders = np.stack(orders.to_numpy()).astype(np.int64)
    ranks = np.empty(orders.shape, np.int16)
    np.put_along_axis(ranks, orders, np.arange(orders.shape[1], dtype=np.int16)[None], axis=1)
    return ranks, np.bitwise_or.reduce(np.uint64(1) << orders[:, :files].astype(np.uint64), axis=1)
