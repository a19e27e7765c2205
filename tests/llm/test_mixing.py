"""Mixing: permutations, targets by direct filling, and the mix's totals."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vendorlens.llm.mixing import mixed_blocks, permuted, source_targets, words_taken


def filled(sizes, most=3):
    """Targets by repeated filling of the sources that overflow."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full = {}
    while True:
        rest = [s for s in names if s not in full]
        level = (sum(sizes.values()) - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if level * weight[s] >= most * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in rest}
        full |= over


def documents(spark, seed=2):
    rng = random.Random(seed)
    rows = [(i, " ".join(f"d{i}_{k}" for k in range(rng.choice((1, 3, 40, 700)))), rng.choice(["a", "b", "b", "b", "é", None]))
            for i in range(300)]
    rows += [(1000, None, "a"), (1001, " \t", "b"), (1002, "tiny source", "zz"), (1003, "", "zzz")]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation(spark, size):
    got = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(9)).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(size))


def test_targets(spark):
    rng = random.Random(4)
    for _ in range(4):
        sizes = {s: rng.choice((0, 1, 10, 5000, 90000)) for s in ["", "a", "B", "é", "z", "zz", None]}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r.source: r.target for r in got.collect()} == pytest.approx(filled(sizes))


def test_taken_words(spark):
    rows, docs = documents(spark)
    got = {r.doc_id: r for r in words_taken(docs, block_words=8).collect()}
    assert len(got) == len(rows)
    size, taken = defaultdict(int), Counter()
    for d, t, s in rows:
        n = len((t or "").split())
        size[s] += n
        taken[s] += got[d].taken
        assert got[d].size == n and got[d].taken <= 3 * n
    for r in got.values():
        assert r.source_size == size[r.source]
        assert r.target == pytest.approx(filled(size)[r.source])
        assert abs(taken[r.source] - r.target) <= 24
    again = {r.doc_id: r for r in words_taken(docs.repartition(7), block_words=8).collect()}
    assert again == got


def test_blocks_hold_the_words_taken(spark):
    rows, docs = documents(spark)
    blocks = mixed_blocks(docs, block_words=8, shard_slots=50).collect()
    assert sorted(b.slot for b in blocks) == list(range(len(blocks)))
    assert all(b.shard == b.slot // 50 for b in blocks)
    found = Counter(w for b in blocks for w in b.text.split())
    words = {d: (t or "").split() for d, t, _ in rows}
    for r in words_taken(docs, block_words=8).collect():
        if r.doc_id < 1000:
            assert sum(found[w] for w in words[r.doc_id]) == r.taken
    assert len({b.source for b in blocks if b.shard == 0}) > 1


def test_slots_are_never_held_whole(spark):
    """Slots grow with the corpus, so they meet their blocks in parts."""
    blocks = mixed_blocks(documents(spark)[1], block_words=8)
    blocks.collect()
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"


def test_long_text_is_cut_in_one_pass(spark):
    docs = spark.createDataFrame([(0, "a b", "s"), (1, " w\t\n" * 300_000, "s")], "doc_id long, text string, source string")
    blocks = mixed_blocks(docs)
    assert blocks.count() == -(-300_002 // 64)
    assert blocks.agg(F.sum(F.length("text") + 1)).first()[0] == 2 * 300_002
    assert {r.text[:5] for r in blocks.where("size(doc_ids) = 2").collect()} <= {"a b w", "w a b", "w w a", "w w w"}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert words_taken(none).count() == 0 and mixed_blocks(none).count() == 0
