"""Repeated strings across documents, against a search for every window."""

import random

import pytest

from vendorlens.llm import repeats


def plain(rows, length=50):
    first = {}
    for d, t in rows:
        for i in range(len(t) - length + 1):
            first[t[i:i + length]] = min(d, first.get(t[i:i + length], d))
    out = []
    for d, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if first[t[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        spans = bytes(gone).replace(b"\0", b" ").split()
        out.append((d, len(t), sum(gone), len(spans), bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("frequent, batch", [(1000, 8 << 20), (3, 3000)])
def test_against_every_window(spark, monkeypatch, frequent, batch):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch)
    rng = random.Random(frequent)
    words = ["the", "an", "é", "of", "shore", "blé", "tion", "x"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.choice((9, 12, 15, 40))) for _ in range(8)]
    texts = [prose(rng.randrange(80)) + rng.choice(passages) + prose(rng.randrange(60)) + rng.choice(passages) for _ in range(90)]
    texts += texts[3:9] + [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 400, texts[5] + "!", "b" * 99, "b" * 99]
    rng.shuffle(texts)
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, batch string")
    got = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(
        [(d, (t or "").encode()) for d, t in rows])


def test_repeated_and_missing_ids(spark):
    text = "one passage that stands in several rows, longer than fifty bytes"
    docs = spark.createDataFrame([(5, text), (5, text), (5, text + "."), (None, "x" + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(5, 0), (5, 0), (5, 0), (99, len(text))]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
