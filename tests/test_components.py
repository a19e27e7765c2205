"""Connected components: long chains, hubs and random graphs against union-find."""

import random

from vendorlens.operators.graph import bipartite_components, connected_components


def union_find(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root if find(x) != x}


def test_a_chain_of_300_suppliers_is_one_group(spark):
    rows = [(f"S{i:04d}", f"I{j:04d}") for i in range(300) for j in (i, i + 1)]
    random.Random(3).shuffle(rows)
    got = bipartite_components(spark.createDataFrame(rows, "s string, i string"), "s", "i").collect()
    assert len(got) == 300 and {r.group_id for r in got} == {"S0000"}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(0, n) for n in range(500, 560)]
    rows = [*pairs, (None, 3), (4, 4)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in got.collect()} == union_find(p for p in pairs if p[0] != p[1])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
