"""Finding benchmark passages in documents, edits included, by q-gram filtering.

Within k edits, a passage of n characters keeps at least n - q + 1 - k * q of its q-grams, at
nearly one distance from where they stand in the benchmark item. So the q-grams that a document
shares with the benchmark are counted in overlapping diagonal bands; only bands that reach the
bound of their item are verified, by an alignment within the band. No passage within the edit
budget is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from vendorlens.llm.rows import row_key
from vendorlens.sources.sinks import ensure_checkpoint_dir

#: Characters of the benchmark that are sent to all tasks at once; a larger one is searched in parts.
PART_CHARS = 4 << 20
FILTER_BITS = 22
STEP_CHARS = 1 << 20


def normal(text: str | None) -> np.ndarray:
    """Code points in lower case, with white space as single spaces."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "replace"), np.uint32)


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` characters that start at each place."""
    rolled, reach, base = codes.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while reach < q:
        more = min(reach, q - reach)
        rolled = rolled[:-more] * np.uint64(pow(base, more, 1 << 64)) + rolled[more:] if len(rolled) > more else rolled[:0]
        reach += more
    rolled = (rolled ^ rolled >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return rolled ^ rolled >> np.uint64(32)


@dataclass
class Index:
    """The q-grams of some benchmark items, sorted, with the items' edit budgets and bounds."""

    ids: list
    items: list[np.ndarray]
    q: int
    edit_share: float

    def __post_init__(self):
        size = np.array([len(i) for i in self.items], np.int64)
        self.edits = np.maximum(0, np.minimum(self.edit_share * size, (size - self.q) // self.q).astype(np.int64))
        self.least = size - self.q + 1 - self.edits * self.q
        hashes = [grams(i, self.q) for i in self.items]
        item = np.repeat(np.arange(len(size)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and distance of every q-gram that ``codes`` share with an item."""
        found = []
        for low in range(0, len(codes) - self.q + 1, STEP_CHARS):
            hashes = grams(codes[low:low + STEP_CHARS + self.q - 1], self.q)
            at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
            count = last - first
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((self.item[entry], np.repeat(at + low, count) - self.place[entry]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2

    def matches(self, text: str | None) -> list[tuple]:
        """``(id, edits)`` of every item that stands in ``text`` within its edit budget."""
        codes = normal(text)
        item, distance = self.shared(codes)
        if not len(item):
            return []
        # bands are two budgets wide and overlap by half, so each passage is whole in one of them
        width = self.edits[item] + 1
        band = distance // width
        keys = (np.r_[item, item] << 40) + np.r_[band, band - 1] + (1 << 39)
        keys, count = np.unique(keys, return_counts=True)
        item = keys >> 40
        passed = count >= self.least[item]
        best: dict[int, int] = {}
        for i, band in zip(item[passed].tolist(), ((keys & (1 << 40) - 1) - (1 << 39))[passed].tolist()):
            if best.get(i) != 0:
                k = int(self.edits[i])
                edits = align(self.items[i], codes, band * (k + 1) - k, (band + 2) * (k + 1) + k, k)
                if edits <= k:
                    best[i] = min(edits, best.get(i, k))
        return [(self.ids[i], edits) for i, edits in best.items()]


def align(item: np.ndarray, codes: np.ndarray, low: int, high: int, most: int) -> int:
    """Fewest edits between ``item`` and any part of ``codes``, on diagonals ``low`` to ``high``.

    Stops once they exceed ``most``; the result is then just some number above it.
    """
    part = codes[max(0, low):max(0, high + len(item))]
    if part.tobytes().find(item.tobytes()) % part.itemsize == 0:
        return 0
    steps = np.arange(high - low + 1)
    outside = np.full(len(steps) + len(item), 1 << 31, np.uint32)
    padded = np.concatenate([outside[:max(0, -low)], part, outside])
    row = np.zeros(len(steps), np.int64)
    for i, c in enumerate(item.tolist()):
        # along a diagonal a character is kept or replaced; from the next one, it is missing
        missing = row[1:] + 1
        row += padded[i:i + len(steps)] != c
        np.minimum(row[:-1], missing, out=row[:-1])
        row = np.minimum.accumulate(row - steps) + steps
        if i % 8 == 0 and row.min() > most:
            break
    return int(row.min())


def search(index: Broadcast, text: Column) -> Column:
    """Column of the benchmark items that stand in a text."""
    @F.pandas_udf("array<struct<item_id:bigint,edits:int>>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"item_id": i, "edits": e} for i, e in index.value.matches(t)])
    return of(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, q: int = 8, edit_share: float = 0.1) -> DataFrame:
    """``(doc_id, item_id, edits)`` for every benchmark item that stands in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Case and the kind of white space don't matter. An item matches within
    ``edit_share`` edits per character, or as many as its q-grams can prove, if fewer; items of
    fewer than ``q`` characters are too short to tell a source and never match. Repeated rows of
    either table give one result each pair of ids. Null texts match nothing.

    The driver holds one part of the benchmark at a time: a part's hits are written to the shared
    folder before the next part is read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1)
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        rows = [(r.item_id, codes) for r in rows if len(codes := normal(r.text)) >= q]
        if not rows:
            continue
        index = docs.sparkSession.sparkContext.broadcast(Index([i for i, _ in rows], [c for _, c in rows], q, edit_share))
        hits = docs.select("doc_id", F.explode(search(index, F.coalesce("text", F.lit("")))).alias("hit")).select("doc_id", "hit.*").checkpoint()
        index.destroy()
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits")).schema)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; columns stay.

    Each row is searched by itself, also without a doc_id or with one that others share.
    """
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    found = find_benchmark_passages(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark, **settings)
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")
