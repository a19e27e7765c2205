"""Permutation index: recall and exact scores against brute force, odd vectors, ties."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorlens.llm import permutation_index
from vendorlens.llm.permutation_index import nearest


def brute(vectors, q, k=10):
    scores = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)
    return scores[:k]


def test_recall(spark, data_root, monkeypatch):
    monkeypatch.setattr(permutation_index, "SEGMENT_ROWS", 200)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    got = nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, rows in got.groupby("query_id"):
        rows, want = rows.sort_values("rank"), brute(vectors, q)
        assert rows["rank"].tolist() == [*range(1, 11)]
        assert rows.score.tolist() == pytest.approx([np.linalg.norm(vectors[v] - vectors[q]) for v in rows.vec_id], abs=1e-12)
        hits += len({i for _, i in want} & {*rows.vec_id})
    assert got.query_id.nunique() == 100 and hits >= 0.9 * 1000


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40, 20, -1)] + [(1, [0.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]),
            (5, [None, 1.0]), (6, [float("inf"), 0.0]), (7, []), (8, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = nearest(table, table.where("vec_id in (30, 1, 2, 3, 4, 5, 6, 7, 8)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 21, 2 ** 0.5), (1, 2, 22, 2 ** 0.5), (1, 3, 23, 2 ** 0.5), (30, 1, 21, 0.0), (30, 2, 22, 0.0), (30, 3, 23, 0.0)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 2.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
