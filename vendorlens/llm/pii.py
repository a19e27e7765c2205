"""Personal data: fixed patterns, and identifiers found through the words around known ones.

The fixed patterns find emails, IP addresses, card and phone numbers. What they find seeds a
bootstrapped extraction: the words before each entity are lexical patterns, and Spark scores the
graph of patterns and instances over a few rounds. A pattern is as good as the instances it
introduces, and an instance is as good as the other patterns that introduce it. Identifier-like
tokens that the fixed patterns miss count as personal data when a high-confidence pattern
introduces them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vendorlens.llm.rows import row_key
from vendorlens.sources.sinks import ensure_checkpoint_dir

AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
#: Digit runs are taken whole (possessive) and only from their first digit, so long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens with a digit or an at sign; which of them could be an identifier is told from the whole token.
TOKEN = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+")
#: Neighbouring groups of digits, as numbers are written; the last may have a sentence's mark behind it.
GROUP = r"\(?[0-9](?:[0-9()/.-]*[0-9)])?(?=[.,;:!?)\"']*+(?!\S))"
GROUPS = re.compile(rf"(?<!\S){GROUP}(?:(?<=[0-9)])[ \u00a0]{GROUP})++")
MOST_DIGITS = 19
LEAD = re.compile(r"(\S+)\s+$")
LEAD_CHARS = 80


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in AT_DOMAIN.finditer(text):
        start = m.start()
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything the fixed patterns find, by kind, then start.

    Matches are the leftmost, without overlaps within a kind; one that fails its check (parts of
    an address over 255, number of digits, check digit) is dropped and not tried again.
    """
    found = [("email", *s) for s in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A token without the marks around it; a bracket that closes inside stays."""
    while end > start and text[end - 1] in ".,;:!?)\"'":
        end -= 1
    marks = "\"'" if text.find(")", start, end) >= 0 else "(\"'"
    while start < end and text[start] in marks:
        start += 1
    return start, end


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of identifier-like tokens outside the known spans: six digits or more, or an inner at sign.

    Neighbouring groups of digits are one token, unless they have too many digits for a number or
    touch a known span.
    """
    taken = sorted((a, b) for _, a, b in known)

    def free(spans: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        k = 0
        for start, end in spans:
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                yield start, end

    joined = [(a, b) for a, b in free(_trimmed(text, *m.span()) for m in GROUPS.finditer(text))
              if 6 <= sum(map(str.isdigit, text[a:b])) <= MOST_DIGITS]
    single = []
    for a, b in (_trimmed(text, *m.span()) for m in TOKEN.finditer(text)):
        if sum(map(str.isdigit, text[a:b])) >= 6 or "@" in text[a + 1:b - 1]:
            single.append((a, b))
    taken = sorted(taken + joined)
    yield from sorted(joined + [*free(iter(single))])


def shape(token: str) -> str:
    """Coarse form of an identifier: the kind it would be if a pattern introduces it."""
    if "@" in token:
        return "email"
    digits = sum(c.isdigit() for c in token)
    if token.count(".") == 3:
        return "ip"
    return "card" if digits >= 16 else "phone"


def _lead(text: str, start: int) -> str | None:
    """The word before a place, in lower case without digits, or None at the start of a text."""
    m = LEAD.search(text[max(0, start - LEAD_CHARS):start])
    return re.sub(r"[0-9]+", "0", m[1].lower()) if m else None


def score_patterns(mentions: DataFrame, rounds: int, least_seeds: int) -> DataFrame:
    """Confidence of every pattern: ``(kind, lead, score)``.

    ``mentions`` holds ``(kind, lead, instance, seed)``. A pattern scores the mean of what its
    distinct instances lend it, if at least ``least_seeds`` of them are seeds. A seed lends 1;
    any other instance lends the score of its best pattern to its other patterns, so that no
    pattern can confirm itself. Each round is a few grouped aggregations and joins.
    """
    edges = mentions.groupBy("kind", "lead", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    lent = edges.withColumn("lent", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = (lent.groupBy("kind", "lead").agg(F.avg("lent").alias("score"), F.sum("seed").alias("seeds"))
                    .where(F.col("seeds") >= least_seeds).select("kind", "lead", "score").checkpoint())
        if turn < rounds - 1:
            best = (edges.where("seed = 0").join(patterns, ["kind", "lead"]).groupBy("kind", "instance")
                    .agg(F.max(F.struct("score", "lead")).alias("best")))
            lent = (edges.join(best, ["kind", "instance"], "left")
                    .withColumn("lent", F.when(F.col("seed") == 1, 1.0)
                                .when(F.col("best.lead") != F.col("lead"), F.col("best.score")).otherwise(0.0)))
    return patterns


def find_personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 5, confidence: float = 0.5) -> DataFrame:
    """``(doc_id, base, found)`` for every row of ``docs(doc_id, text)``.

    ``base`` and ``found`` are arrays of ``(kind, start, end)``, in code points with the end
    exclusive: what the fixed patterns find, and what a pattern of at least ``confidence`` adds.
    Spans in ``found`` never overlap base ones. Null texts count as empty; repeated rows each get
    their result; other columns are ignored.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    mention = "array<struct<kind:string,start:int,end:int,lead:string,instance:string,seed:int>>"

    @F.pandas_udf(f"struct<base:{span},mentions:{mention}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        base, mentions = [], []
        for text in texts:
            known = base_spans(text or "")
            base.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
            more = [(shape(text[a:b]), a, b) for a, b in candidates(text or "", known)]
            mentions.append([{"kind": k, "start": a, "end": b, "lead": lead, "instance": text[a:b], "seed": int(n < len(known))}
                             for n, (k, a, b) in enumerate(known + more) if (lead := _lead(text, a)) is not None])
        return pd.DataFrame({"base": base, "mentions": mentions})

    ensure_checkpoint_dir(docs.sparkSession)
    scanned = (docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.base", "s.mentions")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    good = score_patterns(mentions, rounds, least_seeds).where(F.col("score") >= confidence)
    found = (mentions.where("seed = 0").join(good, ["kind", "lead"])
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("found")))
    return (scanned.drop("mentions").join(found, "row", "left")
            .select("doc_id", "base", F.coalesce(F.col("found").cast(span), F.array().cast(span)).alias("found")))


def mask_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Columns and rows stay. Each row is masked by itself, also without a doc_id or with one that
    others share.
    """
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    spans = (find_personal_data(keyed.select(F.col("_row").alias("doc_id"), "text"), **settings)
             .select(F.col("doc_id").alias("_row"), F.concat("base", "found").alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_row"]))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else mask(t, [(p["kind"], p["start"], p["end"]) for p in s])
                          for t, s in zip(texts, spans)], dtype=object)

    return keyed.join(spans, "_row", "left").withColumn("text", masked("text", "_spans")).drop("_row", "_spans")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by the first one's kind."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
