r"""Repairs conversations that have lost, doubled or mislabelled turns, with the cheapest edits.

A repaired conversation is empty, or user and assistant take turns after an optional system turn.
Each turn is kept (free), given to the user or the assistant (``REROLE``) or deleted (``DELETE``), and
empty turns can be inserted anywhere (``INSERT``). Blank and repeated turns must go; one that breaks
off and stays costs ``UNFINISHED``. Of equally cheap repairs, the one whose edits' initials come first
in the alphabet is taken.

What a repair costs depends only on each turn's role and first fault, so a conversation is a short
signature of one letter a turn. Signatures are read from their end as an automaton: suffixes that leave
the same choices share a node, which is solved once for each state of the grammar. Signatures sorted
by their ends are dealt to the tasks, so each walks its part of the automaton with one stack.

Turns stream through the tasks sorted by conversation; memory holds one letter for each turn of the
longest conversation, never its texts. Rows of one conversation with equal ``turn`` are taken by role
and text digest; null turns come first. Null roles and texts count as one space, and conversations with
a null id as one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from vendorlens.sources.sinks import ensure_checkpoint_dir

DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
# Grammar: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
TURN = {0: "u", 1: "u", 2: "a", 3: "u"}
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
NEVER = 1 << 60


@lru_cache(maxsize=None)
def solve(letter: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """One node: the cheapest edit in each grammar state when ``letter`` comes before the rest.

    ``after`` holds what the rest costs in each state, above the cheapest of them; so do the returned
    costs, whose common part comes first. They differ by a few edits at most, so there are few nodes,
    however many conversations. ``letter`` is a role's initial, in capitals if the turn breaks off,
    ``X`` for a turn that must go, or empty at the end.
    """
    role, extra = letter.lower(), UNFINISHED * letter.isupper()
    options = []
    for state in range(4):
        found = {}
        if not letter:
            found["."] = 0 if state in COMPLETE else NEVER
        else:
            found["D"] = DELETE + after[state]
            if letter != "X":
                found["R"] = REROLE + extra + after[NEXT[state, TURN[state]]]
                if (state, role) in NEXT:
                    found["K"] = extra + after[NEXT[state, role]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):  # inserted turns lead from any state to any other in three steps
        for state, found in enumerate(options):
            found["I"] = INSERT + costs[NEXT[state, TURN[state]]]
            costs[state] = min(costs[state], found["I"])
    edits = "".join(min(e for e, cost in found.items() if cost == costs[s]) for s, found in enumerate(options))
    least = min(costs)
    return least, tuple(c - least for c in costs), edits


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature with its repair's cost and edits; neighbours that end alike share their nodes."""
    end = solve("", ())
    stack, last = [(end[0], end[1], end[2])], ""
    for signature in signatures:
        shared = 0
        while shared < min(len(last), len(signature)) and last[-1 - shared] == signature[-1 - shared]:
            shared += 1
        del stack[shared + 1:]
        for letter in reversed(signature[:len(signature) - shared]):
            total, after, _ = stack[-1]
            least, costs, edits = solve(letter, after)
            stack.append((total + least, costs, edits))
        last = signature
        state, place, audit = 0, 0, []
        while True:
            edit = stack[len(signature) - place][2][state]
            if edit == ".":
                break
            audit.append(edit)
            if edit != "D":
                role = signature[place].lower() if edit == "K" else TURN[state]
                state = NEXT[state, role]
            place += edit != "I"
        yield signature, stack[-1][0] + stack[-1][1][0], "".join(audit)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].tolist() for c in batch.columns))


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per conversation, in order of its turns: illegal neighbours and one letter a turn."""
    def found():
        for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
            letters, illegal, before = [], 0, None
            for _, initial, letter in turns:
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                letters.append(letter)
            yield conversation, illegal, "".join(letters)
    return _frames(found(), ["key", "illegal", "signature"])


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _frames(cheapest_edits(row[0] for row in _rows(batches)), ["signature", "cost", "audit"])


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with a conversation key that is never null, and their digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id", F.col("turn").cast("long").alias("turn"),
        role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def diagnose(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that repair it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. One row
    per conversation: ``gaps`` in its turn numbers, how many turns are ``blank``, ``duplicate`` (role and
    text stood earlier) or ``truncated`` (no full stop, question or exclamation mark at the end), each
    turn counted by the first of these, neighbours with ``illegal`` roles, and ``cost`` and ``audit``: what
    the repair costs, and its edits' initials in order.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    said = F.rtrim("text", F.lit(BLANKS))
    turns = _turns(conversations).select(
        "key", "conv_id", "turn", "role", "digest", (said == "").alias("blank"), F.right(said, F.lit(1)).isin(*".!?").alias("ended"))
    same = Window.partitionBy("key", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    turns = turns.withColumn("again", F.row_number().over(same) > 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(~F.col("ended"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("o")
    turns = turns.withColumns({"fault": fault, "initial": initial}).withColumn(
        "letter", F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.col("fault").isNotNull(), "X").otherwise(F.col("initial")))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    facts = turns.groupBy("key").agg(F.first("conv_id").alias("conv_id"), F.coalesce(span, F.lit(0)).alias("gaps"),
                                     count("blank"), count("duplicate"), count("truncated"))
    ordered = (turns.repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "digest", "again")
               .select("key", "initial", "letter"))
    signed = ordered.mapInPandas(_signatures, "key string, illegal long, signature string").checkpoint()
    solved = (signed.select("signature").distinct().repartitionByRange(F.reverse("signature"))
              .sortWithinPartitions(F.reverse("signature")).mapInPandas(_solved, "signature string, cost long, audit string"))
    return facts.join(signed.join(solved, "signature"), "key").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found():
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            audit, state, place = next(rows)[2], 0, 0
            for edit in audit:
                role, text = next(rows)[1:] if edit != "I" else ("", "")
                if edit == "D":
                    continue
                if edit != "K":
                    role = NAMES[TURN[state]]
                state = NEXT[state, role[0]]
                yield conversation, place, role, text
                place += 1
    return _frames(found(), ["key", "turn", "role", "text"])


def repair(conversations: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The repaired turns (``key``, ``turn`` from 0, ``role``, ``text``), given what ``diagnose`` found.

    ``key`` is ``conv_id`` as text, empty for null. Each partition holds its conversations whole, one after
    the other and in order.
    """
    heads = diagnosed.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), F.lit(0).alias("part"),
                             F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                             F.lit(None).cast("binary").alias("digest"))
    rows = _turns(conversations).select("key", F.lit(1).alias("part"), "turn", "role", "text", "digest").unionByName(heads)
    return (rows.repartition("key").sortWithinPartitions("key", "part", F.col("turn").asc_nulls_first(), "role", "digest")
            .select("key", "role", "text").mapInPandas(_repaired, "key string, turn long, role string, text string"))


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found():
        for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, turn, role, text in turns:
                digest.update(f"{chr(10) * (turn > 0)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()
    return _frames(found(), ["key", "sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repair``, as lines ``role:text``; one without turns has no row."""
    return repaired.mapInPandas(_hashed, "key string, sha256 string")
