"""Removing repeated passages by content-defined chunking.

A gear hash rolls over each text; where its low bits are all zero, a boundary stands. Boundaries
depend on the last 32 bytes alone, so an insertion moves only those around it. A chunk reaches
over two stretches between boundaries and overlaps the next one: short stretches leave little of
a repeated passage's ends, and the overlap tells a passage from common words in a new order.
Chunks are compared by digest over the whole corpus. A chunk that a document with a smaller
doc_id also holds is a repeat. Documents of nothing but repeats go whole; in others, runs of
repeats go if they are long enough to be no accident.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from vendorlens.llm.repeats import Batch, in_batches, merged

#: A random number for each byte value.
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)
GEAR_BYTES = 32


def chunk_ends(data: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Boundaries in ``data``, ``mean_bytes`` (a power of two) apart on average.

    The hash of a position is the sum of its last 32 bytes' gear numbers, each shifted by its age.
    """
    rolled = GEAR[data]
    age = 1
    while age < GEAR_BYTES:
        rolled[age:] += rolled[:-age] << np.uint32(age)
        age *= 2
    # the oldest bytes only reach the highest bits, so the boundary is told from those
    return np.flatnonzero(rolled >> np.uint32(32 - (mean_bytes - 1).bit_length()) == 0) + 1


def chunks(batch: Batch, mean_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, end, digest)`` of every chunk of a batch; starts and ends are in the batch's bytes.

    A chunk reaches over two stretches between boundaries, and the next one begins at its middle.
    A text without inner boundaries is one chunk.
    """
    stops = np.r_[batch.starts[1:], len(batch.data)] if len(batch.starts) else batch.starts
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(batch.starts, stops):
        inner = chunk_ends(batch.data[a:b], mean_bytes) + a
        edges = np.r_[a, inner[inner < b], b]
        starts.append(edges[:max(1, len(edges) - 2)])
        ends.append(edges[min(2, len(edges) - 1):])
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    data = batch.data.tobytes()
    digest = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    return batch.row_at(starts), starts, ends, digest.view(np.int64)


def _first_holders(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For digests that several batches hold: every batch learns the smallest doc_id."""
    rows = [*parts]
    if rows:
        rows = pd.concat(rows, ignore_index=True).sort_values("digest", ignore_index=True)
        digest, order = rows["digest"].to_numpy(), rows["order"].to_numpy()
        first = np.flatnonzero(np.r_[True, digest[1:] != digest[:-1]][:len(digest)])
        if len(first):
            least = np.repeat(np.minimum.reduceat(order, first), np.diff(np.r_[first, len(digest)]))
            yield rows.assign(order=least)[least < order]


def remove_repeated_chunks(docs: DataFrame, mean_bytes: int = 16, least_bytes: int = 64) -> DataFrame:
    """Cut passages whose chunks a document with a smaller doc_id also holds.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored. Runs of
    repeated chunks under ``least_bytes`` stay, unless they are the whole text. Returns one row per row: ``doc_id, n_bytes,
    n_removed, n_spans`` (removed runs) and ``kept``, the remaining bytes. Rows with equal doc_ids
    don't cut each other; a row without a doc_id counts as the last.
    """
    rows, batches = in_batches(docs)

    def held(rows: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows)
        text, _, _, digest = chunks(batch, mean_bytes)
        found = pd.DataFrame({"digest": digest, "order": batch.order[batch.row[text]]})
        return found.groupby("digest", as_index=False)["order"].min().assign(batch=rows["batch"].iloc[0])

    def cut(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(rows)
        text, start, end, digest = chunks(batch, mean_bytes)
        order = batch.order[batch.row[text]]
        known = pd.concat([notes[["digest", "order"]], pd.DataFrame({"digest": digest, "order": order})])
        least = known.groupby("digest")["order"].min()
        repeat = least.reindex(digest).to_numpy() < order
        text, start, end = text[repeat], start[repeat], end[repeat]
        spans = merged(batch.row[text], start - batch.starts[text], end - batch.starts[text])
        size = spans["end"] - spans["start"]
        whole = size == np.array([len(batch.texts[i]) for i in spans["row"]], np.int64)
        return batch.without(spans[whole | (size >= least_bytes)])

    firsts = (rows.groupBy("batch").applyInPandas(held, "digest long, order long, batch long")
              .repartition(batches * 2, "digest").mapInPandas(_first_holders, "digest long, order long, batch long"))
    firsts = firsts.select(*(F.col(c).alias(c) for c in firsts.columns))
    return rows.groupBy("batch").cogroup(firsts.groupBy("batch")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
