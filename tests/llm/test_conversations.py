"""Conversation repair against trying every cheap edit sequence. All turns are invented for the tests."""

import itertools
import random
import re

from pyspark.sql import functions as F

from vendorlens.llm import conversations

GRAMMAR = re.compile(r"(s?(ua)+)?\Z")


def brute_force(signature):
    """Cheapest edits by breadth: all edit sequences with up to two inserted turns anywhere."""
    best = None
    gaps = len(signature) + 1
    for inserted in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(gaps), n) for n in range(4)):
        for edits in itertools.product(*("D" if x == "X" else "DKR" for x in signature)):
            cost = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and x.isupper()) for e, x in zip(edits, signature)) + 2 * len(inserted)
            if best and cost > best[0]:
                continue
            audit, roles = "", [""]
            for i in range(gaps):
                n = inserted.count(i)
                audit += "I" * n
                for _ in range(n):
                    roles = [r + x for r in roles for x in "ua"]
                if i < len(signature):
                    audit += edits[i]
                    choices = {"D": [""], "K": [signature[i].lower()], "R": ["u", "a"]}[edits[i]]
                    roles = [r + x for r in roles for x in choices]
            if any(GRAMMAR.match(r) for r in roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_every_short_signature():
    letters = "suaoSUAX"
    signatures = ["".join(s) for n in range(4) for s in itertools.product(letters, repeat=n)]
    random.Random(3).shuffle(signatures)
    for ordered in (signatures, sorted(signatures, key=lambda s: s[::-1])):
        got = {s: (cost, audit) for s, cost, audit in conversations.cheapest_edits(ordered)}
        assert all(got[s] == brute_force(s) for s in ordered[:200])
        assert len(got) == len(signatures)


def test_faults_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "Why"), (2, 3, "user", "Why"), (2, 7, "assistant", " \t"), (2, None, "assistant", "So."),
        (3, 0, None, None), (3, 1, "tool", "Done! "), (None, 5, "user", "Alone."), (4, None, "user", ""),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("key", F.lit("x")).repartition(3)
    found = conversations.diagnose(df)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        # the turn without a number comes first
        2: (3, 1, 1, 1, 1, 11, "IKDDD"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 1, 0, 0, 0, 3, "D"),
    }
    turns = {}
    for r in conversations.repair(df, found).orderBy("key", "turn").collect():
        turns.setdefault(r.key, []).append((r.role, r.text))
    assert turns["1"] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert turns[""] == [("user", "Alone."), ("assistant", "")] and "4" not in turns
