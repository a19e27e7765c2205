"""Aligns the tokens of a byte-level BPE tokenizer with those of a SentencePiece tokenizer.

Where tokens of both end at the same byte of a text, the text is cut; the tokens between two cuts form a
group and are linked. How many documents link two ids tells which ids stand for each other, as needed to
carry embeddings or logits from one vocabulary to the other.

A token ends where its bytes do, also inside a character. So the ends are sums of the lengths of both
vocabularies' entries, once these are known to give back the text.

Neither tokenizer joins anything across a lone space between words. So texts are taken apart there, every
different word is tokenized and aligned once a batch, and a document adds up its words. The corpus is
tokenized once; its links are kept in the shared folder and scored in a second pass.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendorlens.sources.sinks import ensure_checkpoint_dir

WORD_BREAK = re.compile(r"(?<=\S)(?= \S)")
# Words that a task remembers, and id pairs whose counts it holds at a time.
MOST_WORDS, MOST_PAIRS = 600_000, 2_000_000
# Documents are added up together until they have so many characters.
CHARACTERS_A_STEP = 1_000_000
SPACE = "▁"


def _byte_letters() -> dict[str, int]:
    """The letter for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _words(text: str) -> list[str]:
    """The words of a text behind the space that tokenizers put before it."""
    return WORD_BREAK.split(" " + text)


class Aligner:
    """Both tokenizers, and the words that they have aligned.

    ``known`` gives a word's number, or -1 if the tokens don't give it back. By that number, ``counts`` has its
    tokens of A and B, groups and links, ``groups`` its groups as text, and ``links`` from ``link_start`` on its
    links: A's id above the lowest ``bits``, B's in them. Plain arrays keep a remembered word small.
    """

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        spelled = {i: bytes(map(letters.get, t)) for t, i in self.a.get_vocab().items() if all(c in letters for c in t)}
        self.bytes_a = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.length_a, self.length_b = (np.array([len(x) for x in of]) for of in (self.bytes_a, self.bytes_b))
        self.bits = len(self.bytes_b).bit_length()
        # every id as text within a group, and at the end of its tokenizer's part
        self.shown = [b"%d%c" % (i, c) for of, marks in ((self.bytes_a, b",|"), (self.bytes_b, b",;")) for i in range(len(of)) for c in marks]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts, self.links, self.link_start = np.zeros((0, 4), np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Align the words not yet known."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        fresh = list(words.difference(self.known))
        found = [(self.counts, self.links)]
        # blanks at the end of a text would join those of a following word
        self._align([w for w in fresh if not w[-1].isspace()], found)
        for word in fresh:
            if word[-1].isspace():
                self._align([word], found)
        self.counts, self.links = map(np.concatenate, zip(*found))
        self.link_start = np.cumsum(self.counts[:, 3], dtype=np.int64) - self.counts[:, 3]

    def _align(self, words: list[str], found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Align words as one text. If the tokens don't give it back, halve it to find the words at fault."""
        if not words:
            return
        text = "".join(words)
        data = text.encode()
        ids_a, ids_b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if b"".join([self.bytes_a[i] for i in ids_a]) != data or b"".join([self.bytes_b[i] for i in ids_b]) != data:
            if len(words) == 1:
                self.known[text] = -1
            else:
                self._align(words[:len(words) // 2], found)
                self._align(words[len(words) // 2:], found)
            return
        found.append(self._remember(words, np.array(ids_a), np.array(ids_b)))

    def _remember(self, words: list[str], ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number the words and keep their groups as text; returns their counts and links."""
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        first_b = end_b - size_b
        # each token of A meets all of B's in its group
        meets = size_b[group_a]
        link_end = np.cumsum(meets)
        partner = np.arange(link_end[-1]) - np.repeat(link_end - meets - first_b[group_a], meets)
        links = np.repeat(ids_a << self.bits, meets) | ids_b[partner]
        # a group's text has its tokens of A, then those of B
        number_a, number_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        texts = np.empty(len(ids_a) + len(ids_b), np.int64)
        texts[number_a + first_b[group_a]] = 2 * ids_a + (number_a + 1 == end_a[group_a])
        texts[number_b + end_a[group_b]] = 2 * (len(self.bytes_a) + ids_b) + (number_b + 1 == end_b[group_b])
        shown = list(map(self.shown.__getitem__, texts.tolist()))
        ends = np.cumsum([len(w.encode()) for w in words])
        last_a, last_b, last_group = (np.searchsorted(x, ends, side="right") for x in (ends_a, ends_b, cuts))
        last_text = [0, *(last_a + last_b).tolist()]
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [b"".join(shown[i:j]) for i, j in zip(last_text, last_text[1:])]
        lasts = np.stack([last_a, last_b, last_group, link_end[last_a - 1]], axis=1)
        return np.diff(lasts, axis=0, prepend=0).astype(np.int32), links


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_bpe, pieces)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _documents(split: list[list[str]], both: Aligner) -> pd.DataFrame:
    """The columns of ``ALIGNED`` for each text, given its words, all of them known."""
    numbers = [list(map(both.known.__getitem__, words)) for words in split]
    numbers = [[] if -1 in words else words for words in numbers]
    doc = np.repeat(np.arange(len(split)), [len(words) for words in numbers])
    word = np.fromiter(chain.from_iterable(numbers), np.int64, len(doc))
    counts = both.counts[word]
    totals = {c: np.bincount(doc, counts[:, i], len(split)).astype(np.int64) for i, c in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
    groups = [hashlib.sha256(b"".join([both.groups[w] for w in words])[:-1]).hexdigest() if words else "" for words in numbers]
    # the places of all links of these words: each word's first, and on from there
    lengths = counts[:, 3].astype(np.int64)
    place = np.arange(lengths.sum()) + np.repeat(both.link_start[word] - (np.cumsum(lengths) - lengths), lengths)
    above = both.bits + len(both.bytes_a).bit_length()
    found, times = np.unique(np.repeat(doc << above, lengths) | both.links[place], return_counts=True)
    ends = np.searchsorted(found >> above, np.arange(1, len(split)))
    link = found & (1 << above) - 1
    pairs = link >> both.bits << 32 | link & (1 << both.bits) - 1
    return pd.DataFrame(totals | {"groups_sha256": groups, "pairs": np.split(pairs, ends), "times": np.split(times.astype(np.int32), ends)})


def align(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Every document's token groups, by ``doc_id``: counts, a digest, and its linked id pairs.

    A pair's code holds the first tokenizer's id in its upper half and the second's in its lower;
    ``times`` tells how often the document links it. Null and empty texts have no tokens, nor have texts
    that a tokenizer doesn't give back byte for byte.
    """
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(byte_bpe, pieces)
        for batch in batches:
            step = batch["text"].str.len().fillna(0).cumsum() // CHARACTERS_A_STEP
            for _, part in batch.groupby(step.to_numpy()):
                split = [_words(text) if text else [] for text in part["text"]]
                both.learn(set(chain.from_iterable(split)))
                found = _documents(split, both)
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(aligned, f"doc_id {id_type}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count().withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document with ``n_best``, its links to an id's most frequent partner, and ``count_sum`` over all links.

    The counts are held in parts of about ``MOST_PAIRS``, one after the other, however many there are.
    """
    parts = counts.count() // MOST_PAIRS + 1
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema.fields)
    for number in range(parts):
        part = counts.where(F.pmod("a", F.lit(parts)) == number).select("pair", "count", "best").toPandas().sort_values("pair")
        held = scored.sparkSession.sparkContext.broadcast(tuple(part[c].to_numpy() for c in part.columns))

        def add(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            pair, count, best = held.value
            for batch in batches:
                lengths = batch["pairs"].map(len).to_numpy()
                if len(pair) and lengths.sum():
                    pairs, times = (np.concatenate(batch[c].tolist()) for c in ("pairs", "times"))
                    at = np.minimum(np.searchsorted(pair, pairs), len(pair) - 1)
                    times = np.where(pair[at] == pairs, times, 0)
                    row = np.repeat(np.arange(len(batch)), lengths)
                    for column, weight in (("n_best", best[at]), ("count_sum", count[at])):
                        sums = np.zeros(len(batch), np.int64)
                        np.add.at(sums, row, times * weight)
                        batch[column] += sums
                yield batch
        scored = scored.mapInPandas(add, schema)
        if parts > 1:
            scored = scored.checkpoint()
            held.destroy()
    return scored


def align_tokens(docs: DataFrame, folder: str | None = None, byte_bpe: str = "byte_bpe_50k.json",
                 pieces: str = "piece_bpe_32k.model") -> DataFrame:
    """Align and score all documents with two vocabularies of ``folder`` (default: ``TOKENIZER_DIR``)."""
    ensure_checkpoint_dir(docs.sparkSession)
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = align(docs, os.path.join(folder, byte_bpe), os.path.join(folder, pieces)).checkpoint()
    return score(aligned, pair_counts(aligned).checkpoint())
