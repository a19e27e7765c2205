"""Token alignment against whole texts tokenized in one piece and cut by their bytes alone."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest

from vendorlens.llm import alignment

# Invented texts with characters of several bytes, runs of blanks and what looks like special tokens.
TEXTS = [
    "Hello world, hello tokens.", "", None, "a", " ", "  two  spaces ", "\n\tab\r\nx", "Größe çà et là, naïve café", "😀 smile😀😀 é",
    "日本語のテキスト と空白", "<|endoftext|> </s> <s> <unk> <0x41>", "under▁score", "x y  z", "é combining",
    "don't we'll I'm 12345 3.14", "word " * 50, "a" * 3000, "\x00\x1c \x1d", "Hello world, hello tokens.", "� ﻿bom",
]


@pytest.fixture(scope="module")
def both():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def plain(text, both):
    """Groups of a whole text, with token ends summed up from the tokens' bytes."""
    if not text:
        return None
    data = (" " + text).encode()
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    of_a, of_b = [both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]
    if b"".join(of_a) != data or b"".join(of_b) != data:
        return None
    groups, i, j, at_a, at_b = [], 0, 0, 0, 0
    while i < len(a):
        group = [a[i]], [b[j]]
        at_a, at_b, i, j = at_a + len(of_a[i]), at_b + len(of_b[j]), i + 1, j + 1
        while at_a != at_b:
            if at_a < at_b:
                group[0].append(a[i])
                at_a, i = at_a + len(of_a[i]), i + 1
            else:
                group[1].append(b[j])
                at_b, j = at_b + len(of_b[j]), j + 1
        groups.append(group)
    return groups


def test_equals_whole_texts(spark, both, monkeypatch):
    rng = random.Random(7)
    letters = "ab é😀\n .,'ß▁日" + " " * 4
    texts = TEXTS + ["".join(rng.choices(letters, weights=[3] * 11 + [0.05, 1] + [3] * 4, k=rng.randrange(60))) for _ in range(150)]
    groups = [plain(t, both) for t in texts]
    counts = Counter(p for found in groups if found for p in {(x, y) for a, b in found for x in a for y in b})
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    for held in (alignment.MOST_PAIRS, 100):
        monkeypatch.setattr(alignment, "MOST_PAIRS", held)
        for r in alignment.align_tokens(docs).collect():
            found = groups[r.doc_id]
            links = [(x, y) for a, b in found or [] for x in a for y in b]
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found or [])
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
                sum(len(a) for a, _ in found or []), sum(len(b) for _, b in found or []), len(found or []), len(links)), texts[r.doc_id]
            assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")
            assert r.count_sum == sum(counts[p] for p in links)
            assert r.n_best == sum(counts[p] == most[p[0]] for p in links)


def test_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_remembered_words_are_small(both):
    both.learn({" first"})  # what tokenizers set up at first use is not a word's
    rng = random.Random(3)
    words = {" " + "".join(rng.choices("abdeilnorst", k=8)) for _ in range(20_000)}  # made up for the test
    tracemalloc.start()
    both.learn(words)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held / len(words) < 250
