"""Removing long strings that repeat across documents, with suffix arrays.

A string of ``length`` bytes goes from every document but the one with the smallest doc_id that
holds it. No task sees the whole corpus. Instead

1. every window of ``length`` bytes names an anchor: the 24-byte string inside it with the
   smallest hash. Equal windows name equal anchors, and about one position in fourteen is one;
2. anchors that occur only once in the corpus are dropped, and with them most of the text;
3. the text around each remaining anchor goes to the shard of that anchor, where a suffix array
   brings equal windows together. Anchors that occur very often are split: each of their windows
   goes to the shard of its own content;
4. matches return to their documents, which are cut and digested.

Documents are worked on in batches of bounded size. Exact copies of a document with a smaller
doc_id are settled by a digest of the text before all this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vendorlens.llm.suffix_array import octets, offsets, shares_prefix, suffix_array

BATCH_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
ANCHOR_BYTES = 24
#: Window starts looked at in one step.
STEP = 1 << 20
#: Anchors whose surroundings could fill a shard have their windows dealt out singly.
FREQUENT = SHARD_BYTES // 64
#: Bytes that tell the anchors of one part apart; parts hold about a batch's worth of anchors.
CODE_BYTES = 5
LAST_ID = np.iinfo(np.int64).max

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _hash(words: np.ndarray, starts: np.ndarray | slice, steps: list[int]) -> np.ndarray:
    """Hash of the bytes that the eight-byte words at ``starts`` plus ``steps`` cover."""
    out = np.uint64(len(steps))
    for k in steps:
        part = words[k:][starts] if isinstance(starts, slice) else words[starts + k]
        out = (out ^ part) * np.uint64(_MIX[k % 3])
        out = out ^ (out >> np.uint64(29))
    return out * np.uint64(_MIX[3])


def anchor_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: ``(anchor, first, last)`` window starts.

    ``data`` holds texts that begin at ``starts``; no window reaches from one into the next.
    """
    span = length - ANCHOR_BYTES + 1
    found = []
    edges = np.zeros(len(data) + 1, bool)
    edges[starts] = True
    ends = np.r_[starts[1:], len(data)]
    edges[np.maximum(starts, ends - length + 1)] = True
    for low in range(0, len(data) - length + 1, STEP):
        part = data[low:low + STEP + length - 1]
        n = len(part) - ANCHOR_BYTES + 1
        grams = _hash(octets(part), slice(0, n), offsets(ANCHOR_BYTES))
        least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
        reach = 1
        while reach < span:
            more = min(reach, span - reach)
            least = np.minimum(least[:-more], least[more:])
            reach += more
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]] | edges[low:low + len(at)])
        found.append((grams[at[first]].view(np.int64), first + low, np.r_[first[1:], len(at)] - 1 + low))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    anchor, first, last = map(np.concatenate, zip(*found))
    text = np.searchsorted(starts, first, "right") - 1
    inside = last + length <= ends[text]
    return anchor[inside], first[inside], last[inside]


class Batch:
    """The texts of one batch in a fixed order, laid end to end, without known copies."""

    def __init__(self, rows: pd.DataFrame, copies: pd.DataFrame | None = None):
        rows = rows.sort_values(["doc_id", "text"], na_position="last", ignore_index=True)
        self.doc_id = rows["doc_id"]
        self.order = rows["doc_id"].astype("Int64").fillna(LAST_ID).to_numpy(np.int64)
        self.texts = rows["text"].tolist()
        known: dict[int, set] = {}
        for d, digest in () if copies is None else zip(copies["doc_id"], copies["digest"]):
            known.setdefault(int(d), set()).add(bytes(digest))
        self.copy = [int(d) in known and hashlib.md5(t).digest() in known[int(d)] for d, t in zip(self.order, self.texts)]
        kept = [b"" if c else t for c, t in zip(self.copy, self.texts)]
        self.data = np.frombuffer(b"".join(kept), np.uint8)
        sizes = np.array([len(t) for t in kept], np.int64)
        self.row = np.flatnonzero(sizes)
        self.starts = (np.cumsum(sizes) - sizes)[self.row]

    def row_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def without(self, spans: pd.DataFrame) -> pd.DataFrame:
        """What stays of each text without ``spans(row, start, end)``; copies go whole."""
        cuts: dict[int, list] = {i: [(0, len(t))] for i, t in enumerate(self.texts) if self.copy[i]}
        for i, a, b in spans.itertuples(index=False):
            cuts.setdefault(i, []).append((a, b))
        out = []
        for i, t in enumerate(self.texts):
            edges = [0, *(e for span in cuts.get(i, ()) for e in span), len(t)]
            kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(t), len(t) - len(kept), len(cuts.get(i, ())), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=self.doc_id)


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans with overlapping and touching ones of a row joined."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    base = row * (np.int64(1) << 40)
    reach = np.maximum.accumulate(end + base) if len(end) else end
    new = np.r_[True, start[1:] + base[1:] > reach[:-1]] if len(end) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(row)] - 1 if len(first) else first
    return pd.DataFrame({"row": row[first], "start": start[first], "end": reach[last] - base[last]})


def coded(anchor: np.ndarray, parts: int) -> np.ndarray:
    """A part number for each anchor and, in the low bits, what tells it from others of that part.

    Two anchors rarely have one code; then their surroundings are compared for nothing.
    """
    mixed = anchor.view(np.uint64) * np.uint64(_MIX[0])
    low = np.uint64((1 << 8 * CODE_BYTES) - 1)
    return ((mixed >> np.uint64(8 * CODE_BYTES)) % np.uint64(parts) << np.uint64(8 * CODE_BYTES) | mixed & low).view(np.int64)


def pack(codes: np.ndarray) -> bytes:
    """The low bits of the codes of one part."""
    return codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def unpack(parts: pd.Series, anchors: pd.Series) -> np.ndarray:
    """The codes of packed anchors, row after row."""
    low = np.frombuffer(b"".join(anchors), np.uint8).reshape(-1, CODE_BYTES)
    codes = np.zeros((len(low), 8), np.uint8)
    codes[:, :CODE_BYTES] = low
    high = np.repeat(parts.to_numpy(np.int64), anchors.map(len).to_numpy(np.int64) // CODE_BYTES)
    return codes.view(np.int64).ravel() | high << 8 * CODE_BYTES


def _shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the anchors of one part, counted by batch, those that occur more than once."""
    codes = unpack(rows["part"], rows["anchors"])
    _, place = np.unique(codes, return_inverse=True)
    total = np.bincount(place, np.frombuffer(b"".join(rows["times"]), np.uint32))[place]
    ends = np.cumsum(rows["anchors"].map(len).to_numpy(np.int64) // CODE_BYTES)
    found = []
    for batch, part, low, high in zip(rows["batch"], rows["part"], np.r_[0, ends[:-1]], ends):
        shared = np.flatnonzero(total[low:high] > 1) + low
        if len(shared):
            found.append((batch, part, pack(codes[shared]), (total[shared] > FREQUENT).tobytes()))
    return pd.DataFrame(found, columns=["batch", "part", "anchors", "often"])


def _matches(parts: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Spans of a partition's texts whose windows also stand in a text of a smaller doc_id."""
    rows = [*parts]
    if not rows:
        return
    rows = pd.concat(rows, ignore_index=True).sort_values(["key", "order"], ignore_index=True)
    settled = rows["around"].isna()
    spans = ["batch", "row", "start", "end"]
    yield rows.loc[settled, spans]
    # equal surroundings are settled at once: all but those of the first document go whole
    rows = rows[~settled]
    rows = rows.assign(same=rows["around"].map(hash))
    least = rows.groupby(["key", "same"])["order"].transform("min")
    yield rows.loc[rows["order"] > least, spans]
    rows = rows[rows["order"] == least]
    # where others are left, their windows are compared
    rows = rows[rows.groupby("key")["same"].transform("nunique") > 1]
    key, size = rows["key"].to_numpy(), rows["around"].map(len).to_numpy(np.int64)
    last_of_key = np.r_[key[1:] != key[:-1], True] if len(key) else np.zeros(0, bool)
    low, total = 0, np.cumsum(size)
    for cut in np.flatnonzero(last_of_key) + 1:
        if cut < len(key) and total[cut - 1] - (total[low - 1] if low else 0) < SHARD_BYTES:
            continue
        shard, sizes = rows.iloc[low:cut], size[low:cut]
        low = cut
        data = np.frombuffer(b"".join(shard["around"]), np.uint8)
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.arange(len(data)) <= np.repeat(starts + sizes - length, sizes)
        order = np.where(whole, shard["order"].to_numpy()[owner], LAST_ID)
        array = suffix_array(data, length)
        group = np.flatnonzero(~shares_prefix(data, array, length)[array])
        least = np.repeat(np.minimum.reduceat(order[array], group), np.diff(np.r_[group, len(array)]))
        hit = np.sort(array[(least < order[array]) & whole[array]])
        text = owner[hit]
        start = shard["start"].to_numpy()[text] + hit - starts[text]
        found = merged(text, start, start + length)
        yield pd.DataFrame({"batch": shard["batch"].to_numpy()[found["row"]], "row": shard["row"].to_numpy()[found["row"]],
                            "start": found["start"], "end": found["end"]})


def in_batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """``(doc_id, text, batch)`` with texts as bytes, and the number of batches."""
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = int(size // BATCH_BYTES + 1)
    return rows.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), batches


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut strings that a document with a smaller doc_id also holds, and report what is left.

    ``docs`` has ``doc_id`` and ``text``, compared as UTF-8 bytes (null: empty); other columns
    are ignored. Every byte goes that is covered by a string of ``length`` bytes (24 at least)
    which also starts in a row with a smaller doc_id; matches never cross documents and are
    judged on the input. Returns one row per row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes. Rows with equal doc_ids don't cut each
    other; a row without a doc_id counts as the last.
    """
    rows, batches = in_batches(docs)

    digests = rows.where(F.octet_length("text") >= length).select("doc_id", "batch", F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    copies = digests.join(first, "digest").where("doc_id > first").select("batch", "doc_id", "digest")
    # notes on a batch have a digest if they name a copy; unused numbers are 0, as nulls would make
    # pandas turn whole numbers into floats
    zero, no_bytes = F.lit(0).cast("long"), F.lit(None).cast("binary")

    def anchors(rows: pd.DataFrame, copies: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows, copies)
        codes, times = np.unique(coded(anchor_runs(batch.data, batch.starts, length)[0], batches), return_counts=True)
        part, times = codes >> 8 * CODE_BYTES, times.astype(np.uint32)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        ranges = [*zip(first, np.r_[first[1:], len(codes)])]
        return pd.DataFrame({"part": part[first], "batch": rows["batch"].iloc[0] if len(rows) else 0,
                             "anchors": [pack(codes[a:b]) for a, b in ranges], "times": [times[a:b].tobytes() for a, b in ranges]})

    def surroundings(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        is_copy = notes["digest"].notna()
        batch, shared = Batch(rows, notes[is_copy]), notes[~is_copy].sort_values("part")
        anchor, begin, end = anchor_runs(batch.data, batch.starts, length)
        known, codes = unpack(shared["part"], shared["anchors"]), coded(anchor, batches)
        place = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
        hit = known[place] == codes if len(known) else np.zeros(len(anchor), bool)
        anchor, begin, end, place = anchor[hit], begin[hit], end[hit], place[hit]
        # windows of frequent anchors go alone, to the shard of their own content
        often = np.frombuffer(b"".join(shared["often"]), bool)[place]
        count = (end - begin + 1)[often]
        single = np.repeat(begin[often], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        words = octets(batch.data)
        key = np.r_[anchor[~often], _hash(words, single, offsets(length)).view(np.int64)]
        begin, end = np.r_[begin[~often], single], np.r_[end[~often], single]
        # of equal surroundings in this batch, only those of the first document ask further
        row = batch.row_at(begin)
        order = batch.order[batch.row[row]]
        same = _hash(words, begin, offsets(length)) ^ _hash(words, end, offsets(length)) * np.uint64(3) ^ (end - begin).view(np.uint64)
        by = np.lexsort((order, same))
        new = np.flatnonzero(np.r_[True, same[by][1:] != same[by][:-1]]) if len(by) else by
        least = np.empty_like(order)
        least[by] = np.repeat(order[by[new]], np.diff(np.r_[new, len(by)]))
        asks = least == order
        done = merged(row[~asks], begin[~asks], end[~asks] + length)
        text, done_row = batch.data.tobytes(), done["row"].to_numpy(np.int64)
        base, done_base = batch.starts[row[asks]], batch.starts[done_row]
        return pd.concat([
            pd.DataFrame({"key": key[asks], "order": order[asks], "row": batch.row[row[asks]], "start": begin[asks] - base,
                          "end": end[asks] + length - base,
                          "around": [text[a:b + length] for a, b in zip(begin[asks], end[asks])]}),
            pd.DataFrame({"key": done["start"], "order": 0, "row": batch.row[done_row], "start": done["start"] - done_base,
                          "end": done["end"] - done_base, "around": None}),
        ]).assign(batch=rows["batch"].iloc[0] if len(rows) else 0)

    def cut(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        is_copy = notes["digest"].notna()
        batch, spans = Batch(rows, notes[is_copy]), notes[~is_copy]
        spans = merged(*(spans[c].to_numpy(np.int64) for c in ("row", "start", "end")))
        return batch.without(spans)

    def with_notes(notes: DataFrame):
        notes = notes.select(*(F.col(c).alias(c) for c in notes.columns))  # columns apart from those of rows
        return rows.groupBy("batch").cogroup(notes.groupBy("batch"))

    parts = batches * 2
    counted = with_notes(copies).applyInPandas(anchors, "part long, batch long, anchors binary, times binary")
    shared = counted.groupBy("part").applyInPandas(_shared_anchors, "batch long, part long, anchors binary, often binary")
    notes = shared.withColumns({"doc_id": zero, "digest": no_bytes}).unionByName(
        copies.withColumns({"part": zero, "anchors": no_bytes, "often": no_bytes}))
    asked = with_notes(notes).applyInPandas(
        surroundings, "key long, order long, batch long, row long, start long, end long, around binary")
    spans = asked.repartition(parts, "key").mapInPandas(
        lambda p: _matches(p, length), "batch long, row long, start long, end long")
    notes = spans.withColumns({"doc_id": zero, "digest": no_bytes}).unionByName(
        copies.withColumns(dict.fromkeys(("row", "start", "end"), zero)))
    return with_notes(notes).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
