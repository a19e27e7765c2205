"""Chunk deduplication: boundaries by the rolling definition, repeats found, clean text left."""

import random

import numpy as np

from vendorlens.llm import repeats
from vendorlens.llm.chunks import GEAR, chunk_ends, remove_repeated_chunks


def test_boundaries_follow_the_rolling_hash():
    data = np.frombuffer(random.Random(3).randbytes(5000), np.uint8)
    rolled, ends = 0, []
    for i, b in enumerate(data):
        rolled = (rolled * 2 + int(GEAR[b])) % (1 << 32)
        if rolled >> 27 == 0:
            ends.append(i + 1)
    assert chunk_ends(data, 32).tolist() == ends
    moved = chunk_ends(np.r_[data[:100], np.uint8(7), data[100:]], 32)
    assert set(e + 1 for e in ends if e > 140) <= set(moved)


def test_repeated_passages_go_and_clean_text_stays(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 20_000)
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randrange(2, 9))) for _ in range(n))
    passage = prose(60)
    texts = [f"{prose(50)} {passage} {prose(70)}" for _ in range(30)] + [prose(120) for _ in range(30)]
    texts += [texts[40], None, "", "short", "short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert len(got) == len(texts)
    assert all(len(passage) * 0.8 < got[i].n_removed <= len(passage) + 2 for i in range(1, 30))
    assert all(got[i].n_removed == 0 for i in [0, *range(30, 60), 61, 62, 63])
    assert all(got[i].kept == b"" and got[i].n_spans == 1 for i in (60, 64))
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in got.values())
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_documents_go_only_as_a_whole(spark):
    texts = ["All rights reserved.", "All rights reserved.", "All rights reserved. Not here.", "Read more"] + ["Read more"] * 50
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeated_chunks(docs).collect()}
    assert got == {i: len(t) if i == 1 or i > 3 else 0 for i, t in enumerate(texts)}
