"""Benchmark passages against a full edit-distance search."""

import random

import numpy as np
from pyspark import Broadcast, SparkContext

from vendorlens.llm import decontamination
from vendorlens.llm.decontamination import align, drop_contaminated, find_benchmark_passages, normal


def fewest_edits(item, text):
    """Edits between item and the closest part of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def edited(rng, text, times):
    for _ in range(times):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "z", text[i] + "q"]) + text[i + 1:]
    return text


def test_alignment_against_the_full_table():
    rng = random.Random(6)
    for _ in range(150):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 15)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 20)))
        assert align(normal(item), normal(text), -len(item), len(text), len(item)) == fewest_edits(item, text)


def test_passages_within_the_budget_are_found(spark, monkeypatch):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["the", "of", "shore", "Éab", "tion", "lively", "an"]) + rng.choice("abcdefg") for _ in range(n))
    items = [prose(rng.choice((8, 15, 25))) for _ in range(9)]
    texts = []
    for n in range(45):
        item = rng.choice(items)
        texts.append(prose(rng.randrange(15)) + " " + edited(rng, item, rng.choice((0, 1, len(item) // 20, len(item) // 8))) + " " + prose(rng.randrange(15)))
    texts += [None, "", items[0], items[1].upper().replace(" ", "\n "), items[2][: len(items[2]) // 2]]
    want = set()
    for d, t in enumerate(texts):
        for i, item in enumerate(items):
            edits = fewest_edits(item.lower(), " ".join((t or "").lower().split()))
            if edits <= min(len(item) // 10, (len(item) - 8) // 8):
                want.add((d, i, edits))
    docs = spark.createDataFrame([(d, t, 0) for d, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (50, None), (51, "tiny"), (52, "")], "item_id int, text string")
    for part_chars in (1 << 20, 300):
        monkeypatch.setattr(decontamination, "PART_CHARS", part_chars)
        got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, bench).collect()}
        assert got == {w[:2] for w in want} and len(got) > 20
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in got}


def test_rows_are_searched_by_themselves(spark):
    item, clean = "a question that only the benchmark asks", "a text about something else altogether"
    docs = spark.createDataFrame([(None, item), (None, clean), (3, f"so: {item}"), (3, clean), (None, None)], "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, clean), (3, clean)]


def test_one_part_of_the_benchmark_is_held_at_a_time(spark, monkeypatch):
    held, most = set(), []
    send, destroy = SparkContext.broadcast, Broadcast.destroy

    def counted(context, value):
        sent = send(context, value)
        held.add(id(sent))
        most.append(len(held))
        return sent

    def gone(sent, *args):
        held.discard(id(sent))
        destroy(sent, *args)

    monkeypatch.setattr(SparkContext, "broadcast", counted)
    monkeypatch.setattr(Broadcast, "destroy", gone)
    monkeypatch.setattr(decontamination, "PART_CHARS", 100)
    items = [(i, f"question {i * 7919} about thing {i * 104729}") for i in range(20)]
    found = find_benchmark_passages(spark.createDataFrame(items, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string"), edit_share=0.0)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}
    assert len(most) > 3 and max(most) == 1 and not held


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text of some length")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, none).count() == 1
    assert drop_contaminated(docs.limit(0), none).count() == 0
    assert np.array_equal(normal(None), np.zeros(0))
