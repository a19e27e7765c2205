"""Quality filter: held-out accuracy on labelled documents, site shrinkage, odd rows.

Half of the labels train the models; the other half only judges them.
"""

import os

import pytest
from pyspark.sql import functions as F

from vendorlens.llm.quality import keep_good, marks, score_documents


def test_held_out_accuracy(spark, data_root):
    read = lambda t: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet"))
    docs, labels = read("documents"), read("labels")
    half = labels.where(F.xxhash64("doc_id") % 2 == 0)
    rest = labels.join(half, "doc_id", "left_anti").withColumn("junk", (F.col("quality") == 0) | (F.col("toxic") == 1))
    judged = score_documents(docs, half).join(rest, "doc_id").select("junk", "toxic", (F.col("bad") > 0.5).alias("out")).toPandas()
    print(judged.groupby(["junk", "toxic"])["out"].agg(["mean", "size"]))
    assert judged[~judged.junk].out.mean() < 0.01
    assert judged[judged.toxic == 1].out.mean() > 0.97
    assert judged[judged.junk].out.mean() > 0.95


def test_sites_shift_the_odds_and_sparse_ones_hardly(spark):
    good, bad = "the plain words of a page", "BUY BUY BUY NOW NOW $$$ NOW"
    rows = [(i, bad if i % 2 else good, "even", None) for i in range(400)]
    rows += [(1000 + i, bad if i else good, "spam", "x") for i in range(300)] + [(2000, good, "new", "x"), (2001, None, None, None), (2002, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("bad", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 2 == 0), None) for i in range(400)] + [(7, None, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert len(got) == len(rows)
    total = (200 + 299) / 703
    assert got[1000].site_rate > 0.9 and abs(got[2000].site_rate - total) < 0.03
    assert got[1000].evidence == got[2000].evidence and got[1000].bad > got[2000].bad
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and 2000 in {r.doc_id for r in kept.collect()}


def test_rows_are_judged_by_themselves(spark):
    good, bad = "the plain words of a page", "BUY BUY BUY NOW NOW $$$ NOW"
    rows = [(i, bad if i % 2 else good, "even", None) for i in range(400)]
    odd = [(None, good, "even", None), (None, bad, "even", None), (900, good, "even", None), (900, bad, "even", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), None) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels).where("doc_id is null or doc_id = 900").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, good), (900, good)]


@pytest.mark.parametrize("rows", [[], [(1, "text", "a", "b")]])
def test_without_labels_everything_stays(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert keep_good(docs, labels).count() == len(rows)


def test_marks():
    assert marks("Well WELL well, ### x") == {"well": 3, "x": 1, "#shout": 1, "#again": 2, "#symbols": 1, "#words": 4}
    assert marks(None) == {}
