"""Sharding: near-equal bytes, copies together, every row dealt once."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vendorlens.llm import sharding

SCHEMA = "doc_id long, text string, source string, lang string, place string, size string"


def _documents(rng):
    """Invented texts: a third of all rows hold one text, some texts are long, some stand twice."""
    rows = [(i, "the same words over and over", rng.choice("abc"), "en", None, "x") for i in range(1000)]
    for i in range(1000, 3000):
        text = f"{i} " + "word " * int(rng.paretovariate(1.2) % 400)
        rows.append((i, text, rng.choice("aaaabcd"), rng.choice(["en", "de", None]), None, None))
        if i % 10 == 0:
            rows.append((i + 10000, text, "z", "fr", None, None))
    return rows + [(None, None, None, None, None, None)] * 3 + [(7777, "", "a", "en", None, None)] * 2


def test_equal_bytes_and_copies_together(spark):
    rows = _documents(random.Random(5))
    found = sharding.shard(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=7).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        texts[r.text_crc32].add(r.shard)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in texts.values()) <= 2  # the one that outweighs a shard, and a rare neighbour


def test_few_rows_and_none(spark):
    one = spark.createDataFrame([(1, "a", "s", "en", None, None)], SCHEMA)
    assert [(r["size"], r.slot) for r in sharding.shard(one, 40).collect()] == [(17, 0)]
    assert sharding.shard(one.limit(0), 3).count() == 0
    assert {r.shard for r in sharding.shard(spark.range(9).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")),
                                            3, ["size"]).collect()} == {0, 1, 2}
