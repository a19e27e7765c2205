"""Deals documents to shards of nearly equal bytes with a k-d tree over their metadata.

A node of the tree is cut where its bytes divide in the proportion of the shards on either side, along
the metadata dimension in which its rows spread widest, until every leaf is one shard. So a shard holds
documents that are alike: few sources, languages and lengths. Copies of a text count with the metadata
of one of them.

The cut is a distributed weighted median: quantile sketches of all nodes of a level give up to ``EDGES``
places to cut at, and the bytes between them are then summed exactly. Copies of a text stand next to
each other in every dimension and stay together, unless that would leave the shards unequal.

Texts are read once and never shuffled. What reaches Spark's driver is the tree: at most ``EDGES`` places
a node and dimension, fewer where a level has many nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from vendorlens.sources.sinks import ensure_checkpoint_dir

EDGES, MOST_EDGES = 1000, 1_000_000
# Share of a shard's bytes that a cut may be off to keep the copies of a text together.
ROOM = 0.01
# A row's place in a dimension is one number of 52 bits: its coordinate, then its text, then the row.
VALUE_BITS, TEXT_BITS, ROW_BITS = 14, 22, 16
OVERHEAD = 16
NUMBERING_BUCKETS, COPY_PARTS = 64, 64


class Tree:
    """A k-d tree in arrays; each node has its number of shards and, once cut, a dimension and a place."""

    def __init__(self, shards: int):
        self.shards, self.first = [shards], [0]
        self.dimension, self.place, self.left = [0], [0], [0]  # left 0: not cut, else right is left + 1

    def open_nodes(self) -> list[int]:
        return [n for n, left in enumerate(self.left) if not left and self.shards[n] > 1]

    def cut(self, node: int, dimension: int, place: int) -> None:
        """Rows below ``place`` go left, to the first half of the node's shards."""
        half = self.shards[node] // 2
        self.dimension[node], self.place[node], self.left[node] = dimension, place, len(self.left)
        for shards, first in ((half, self.first[node]), (self.shards[node] - half, self.first[node] + half)):
            for values, value in ((self.shards, shards), (self.first, first), (self.dimension, 0), (self.place, 0), (self.left, 0)):
                values.append(value)

    def find(self, places: np.ndarray) -> np.ndarray:
        """The node that each row (one column a dimension) has come down to."""
        dimension, place, left = map(np.array, (self.dimension, self.place, self.left))
        node, rows = np.zeros(len(places), dtype=np.int64), np.arange(len(places))
        while len(rows):
            rows = rows[left[node[rows]] > 0]
            at = node[rows]
            node[rows] = left[at] + (places[rows, dimension[at]] >= place[at])
        return node


def _hash(bits: int, *columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A number below ``2 ** VALUE_BITS``: magnitude for numeric columns, a digest for all others. Null: 0."""
    if docs.schema[name].dataType.typeName() in ("long", "integer", "short", "byte", "double", "float"):
        size = F.log2(F.abs(F.col(name).cast("double")) + 1) / 64 * 2 ** VALUE_BITS
        return F.coalesce(F.least(size, F.lit(2.0 ** VALUE_BITS - 1)).cast("long"), F.lit(0))
    return F.when(F.col(name).isNull(), 0).otherwise(_hash(VALUE_BITS, name))


def _nodes(frame: pd.DataFrame, tree: Tree, width: int) -> np.ndarray:
    return tree.find(frame[[f"place{i}" for i in range(width)]].to_numpy())


def _with_nodes(rows: DataFrame, tree: Tree, width: int) -> DataFrame:
    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(node=_nodes(batch, tree, width))
    return rows.mapInPandas(located, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields) + ", node long")


def _weighed(rows: DataFrame, tree: Tree, cuts: dict[int, tuple[int, np.ndarray]], width: int) -> DataFrame:
    """Bytes between the places of each node's widest dimension, summed in every task first."""
    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, part in batch.groupby(_nodes(batch, tree, width)):
                if node in cuts:
                    dimension, edges = cuts[node]
                    between = np.searchsorted(edges, part[f"place{dimension}"].to_numpy(), side="right")
                    sums = part["size"].groupby(between).sum()
                    yield pd.DataFrame({"node": node, "between": sums.index, "bytes": sums.to_numpy()})
    return rows.mapInPandas(weighed, "node long, between long, bytes long").groupBy("node", "between").agg(F.sum("bytes").alias("bytes"))


def _edges(quantiles: Sequence[int]) -> np.ndarray:
    """Places to cut at: every quantile, and the start of its text."""
    found = np.array(quantiles)
    return np.unique(np.concatenate([found >> ROW_BITS << ROW_BITS, found]))


def _best(edges: np.ndarray, below: np.ndarray, wanted: float, room: float) -> int:
    """The place that leaves closest to ``wanted`` bytes below it; between two texts, if within ``room``."""
    off = np.abs(below[:-1] - wanted)
    between = np.where(edges % 2 ** ROW_BITS == 0, off, np.inf)
    return int(edges[(between if between.min() <= max(room, off.min()) else off).argmin()])


def plant(rows: DataFrame, shards: int, width: int) -> Tree:
    """Cut nodes level by level until each leaf is one shard."""
    tree, value = Tree(shards), lambda place: F.shiftright(place, TEXT_BITS + ROW_BITS)
    while nodes := tree.open_nodes():
        count = max(3, min(EDGES, MOST_EDGES // (len(nodes) * width)))
        shares = [(i + 1) / (count + 1) for i in range(count)]
        places = [F.col(f"place{i}") for i in range(width)]
        facts = _with_nodes(rows, tree, width).where(F.col("node").isin(nodes)).groupBy("node").agg(
            *[(value(F.max(p)) - value(F.min(p))).alias(f"spread{i}") for i, p in enumerate(places)],
            *[F.percentile_approx(p, shares, 10 * count).alias(f"edges{i}") for i, p in enumerate(places)]).collect()
        cuts = {}
        for fact in facts:
            widest = max(range(width), key=lambda i: (fact[f"spread{i}"], -i))
            cuts[fact["node"]] = widest, _edges(fact[f"edges{widest}"])
        sums = {node: np.zeros(len(edges) + 1) for node, (_, edges) in cuts.items()}
        for node, between, size in _weighed(rows, tree, cuts, width).collect():
            sums[node][between] = size
        for node in nodes:
            if node not in cuts:  # no rows came here
                tree.cut(node, 0, 0)
                continue
            dimension, edges = cuts[node]
            below = np.cumsum(sums[node])
            leaf = below[-1] / tree.shards[node]
            tree.cut(node, dimension, _best(edges, below, leaf * (tree.shards[node] // 2), ROOM * leaf))
    return tree


def shard(docs: DataFrame, shards: int, dimensions: Sequence[str] = ("source", "lang", "size")) -> DataFrame:
    """The shard of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's bytes in UTF-8 and ``OVERHEAD`` for its record; a null text has no bytes.
    ``dimensions`` are columns of ``docs`` or ``size``. Slots number each shard's rows from 0 without gaps.
    Shards stay empty if there are fewer rows. Rows without a ``doc_id`` and repeated rows are dealt, too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    data = F.encode("text", "UTF-8")
    sized = docs.drop("size").withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long"))
    # rows that are equal in all columns still differ by their place in the input
    tail = F.shiftleft(_hash(TEXT_BITS, "text"), ROW_BITS) + _hash(ROW_BITS, "doc_id", "nth")
    values = [f"value{i}" for i in range(len(dimensions))]
    rows = sized.withColumn("nth", F.monotonically_increasing_id()).select(
        "doc_id", "size", F.coalesce(F.crc32(data), F.lit(0)).alias("text_crc32"), "nth", F.xxhash64("text").alias("same"),
        tail.alias("tail"), F.struct(*[_coordinate(sized, d).alias(v) for d, v in zip(dimensions, values)]).alias("values")).checkpoint()
    # Copies whose metadata differ take those of one. A text with very many copies meets them in parts.
    shared = (rows.groupBy("same").agg(F.min("values").alias("shared"), F.max("values").alias("other")).where("shared <> other")
              .select("same", "shared", F.explode(F.array(*map(F.lit, range(COPY_PARTS)))).alias("copies")))
    rows = rows.withColumn("copies", F.pmod(F.xxhash64("nth"), F.lit(COPY_PARTS)).cast("int")).join(shared, ["same", "copies"], "left")
    rows = rows.withColumn("values", F.coalesce("shared", "values")).select("doc_id", "size", "text_crc32", "nth", *[
        (F.shiftleft(F.col(f"values.{v}"), TEXT_BITS + ROW_BITS) + F.col("tail")).alias(f"place{i}")
        for i, v in enumerate(values)]).checkpoint()
    tree = plant(rows, shards, len(dimensions))
    first = tree.first
    name = F.pandas_udf(lambda node: node.map(first.__getitem__).astype("int32"), "int")
    dealt = _with_nodes(rows, tree, len(dimensions)).select("doc_id", "size", "text_crc32", "nth", name("node").alias("shard"))
    return _numbered(dealt).select("doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(dealt: DataFrame) -> DataFrame:
    """Number each shard's rows: buckets of a shard are counted, then numbered side by side."""
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "nth"), F.lit(NUMBERING_BUCKETS)))
    counts = dealt.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "nth"))
    return dealt.withColumn("place", place).join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place") - 1)
