"""SimHash: fingerprints by definition, links and components against brute force."""

import random

import xxhash

from vendorlens.llm.simhash import fingerprint_links, keep_one_of_each, near_duplicates, simhash


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = words.translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest node reachable, by comparing every pair."""
    label = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_follow_the_definition():
    for t in (None, "", " \t\n", "One", "two Words", "Ä É\x0bß a b c", "the cat " * 50, "a b c\x1cd e"):
        assert simhash(t, 3) & (1 << 64) - 1 == plain_simhash(t), t


def test_every_close_pair_is_linked(spark):
    rng = random.Random(5)
    prints = {}
    for n in range(60):
        base = rng.getrandbits(64)
        prints[n * 10] = base
        for k in range(1, 4):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 3, 4))))
            prints[n * 10 + k] = base
    signed = [(p - (1 << 64) if p >> 63 else p, n) for n, p in prints.items()]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"), 3).collect()
    got = {n: n for n in prints}
    for _ in range(20):
        for r in links:
            got[r.a] = got[r.b] = min(got[r.a], got[r.b])
    assert got == components(prints, 3)


def test_documents_against_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for n in range(25):
        text = rng.choices(words, k=200)
        rows.append((n, " ".join(text)))
        text[rng.randrange(200)] = "changed"
        rows.append((100 + n, " ".join(text)))
    rows += [(200, None), (201, ""), (3, rows[6][1]), (202, "x " * 5000), (None, "alone without id")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, fingerprint int")
    got = near_duplicates(docs).collect()
    want = components({d: plain_simhash(t) for d, t in rows if d is not None}, 3)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        d for d, _ in rows if d is not None and want[d] == d)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
