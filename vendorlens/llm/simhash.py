"""SimHash near-duplicate detection by tiled exact comparison.

Every document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints are dealt
into tiles by their population counts: the number of set bits in each 16-bit word. Two
fingerprints that differ in at most ``radius`` bits have population counts that differ by at
most ``radius`` in total, so all other tile pairs are skipped; within the remaining ones numpy
compares everything with exclusive-or and bit counts. Nothing is approximated: every link
between two fingerprints is found.

Equal fingerprints are one node from the start, and each tile pair returns a spanning forest of
its links rather than all of them, so large groups of copies stay linear in size.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from vendorlens.operators.graph import connected_components
from vendorlens.sources.sinks import ensure_checkpoint_dir

SHINGLES_PER_STEP = 1 << 16
TILE_ROWS = 4096
WORD_BITS = 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingles' XXH64 have it set.

    Only A-Z are lower-cased; words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words (or null) has the fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, windows), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_PER_STEP):
        octets = hashes[i:i + SHINGLES_PER_STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """Column of :func:`simhash` fingerprints of a text column."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")
    return of(text)


def forest(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the components of nodes i and j, pairwise; ``labels`` holds each node's smallest node."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between unsigned fingerprints of two tiles: a spanning forest over positions in a + b."""
    labels = np.arange(len(a) + len(b))
    for start in range(0, len(a), 256):
        i, j = np.nonzero(np.bitwise_count(a[start:start + 256, None] ^ b) <= radius)
        forest(labels, i + start, j + len(a))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def _tiles(prints: DataFrame) -> DataFrame:
    """Tiles ``(counts, part, fingerprints, nodes)`` of at most about TILE_ROWS distinct fingerprints."""
    mask = (1 << WORD_BITS) - 1
    counts = F.array(*(F.bit_count(F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit(mask)))
                       for s in range(0, 64, WORD_BITS)))
    prints = prints.withColumn("counts", counts)
    parts = prints.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (prints.join(parts, "counts")
            .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("fingerprint", "node")).alias("rows"))
            .select("counts", "part", F.col("rows.fingerprint").alias("fingerprints"),
                    F.col("rows.node").alias("nodes")))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose distinct fingerprints are within ``radius`` bits.

    ``prints`` holds ``(fingerprint, node)``, both bigint, each fingerprint once. Each tile is
    sent to the tiles whose population counts are near its own; the tiles that arrive at one
    place are compared with it together, as many at a time as there are nearby counts.
    """
    words = 64 // WORD_BITS
    steps = [s for s in product(range(-radius, radius + 1), repeat=words)
             if sum(map(abs, s)) <= radius and s >= (0,) * words]
    tiles = _tiles(prints).checkpoint()
    near = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps))).alias("step")
    visitors = (tiles.select("*", near)
                .groupBy(F.zip_with("counts", "step", lambda x, y: x + y).alias("counts"), "part")
                .agg(F.flatten(F.collect_list("fingerprints")).alias("prints_b"),
                     F.flatten(F.collect_list("nodes")).alias("nodes_b"))
                .drop("part"))

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(a: pd.Series, nodes_a: pd.Series, b: pd.Series, nodes_b: pd.Series) -> pd.Series:
        out = []
        for x, m, y, n in zip(a, nodes_a, b, nodes_b):
            i, j = tile_links(*(np.asarray(p, np.int64).view(np.uint64) for p in (x, y)), radius)
            nodes = np.concatenate([m, n]) if len(i) else ()
            out.append([{"a": int(nodes[p]), "b": int(nodes[q])} for p, q in zip(i, j)])
        return pd.Series(out)

    found = tiles.join(visitors, "counts").select(
        F.explode(links("fingerprints", "nodes", "prints_b", "nodes_b")).alias("link"))
    return found.select("link.*").where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs(doc_id, text)``.

    ``fingerprint`` is bigint. Documents link when their fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest doc_id reachable over links. Null and
    empty texts share the fingerprint zero and link like any other. Repeated rows stay, with
    equal results; rows without a doc_id stay and never name a component unless alone in it.
    Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    known = distinct.where("node is not null")
    parts = connected_components(fingerprint_links(known, radius), "a", "b")
    names = (distinct.join(parts, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents of ``docs`` without near copies: the smallest doc_id of each component stays.

    Columns stay as they are. Rows that share a doc_id are one document and stay together.
    """
    dropped = (near_duplicates(docs, shingle_words, radius)
               .where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
