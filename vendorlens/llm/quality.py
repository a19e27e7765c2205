"""Quality filter: document evidence combined with what is known of the document's site.

Two naive Bayes models, for low quality and for toxic language, are trained on labelled
documents. They count word stems and marks of form (shouting, symbols, repeated words) that
differ clearly between the classes; all other words are pooled. Their evidence gives every
document a probability of being bad.

Sites come in levels, host and path. A host's rate of bad documents is shrunk toward the global
rate, and a path's toward its host's, as if each had ``site_weight`` further documents of the
level above; sparse sites thus say little. A document's final odds are its own, shifted by the
odds of its site against the global ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from vendorlens.llm.rows import row_key
from vendorlens.sources.sinks import ensure_checkpoint_dir

WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]{2,}|(?<!\S)[^\w\s](?!\S)")
STEM_CHARS = 5
TARGETS = ("low_quality", "toxic")
#: Parts that each site's documents are dealt to when they are joined with its rate.
SITE_SLICES = 64


def marks(text: str | None) -> Counter:
    """Counts of what the models see: word stems, and marks of form, which start with a #."""
    words = WORD.findall(text or "")
    lower = [w.lower() for w in words]
    found = Counter(w[:STEM_CHARS] for w in lower)
    found["#shout"] = sum(len(w) > 1 and w.isupper() for w in words)
    found["#again"] = sum(map(str.__eq__, lower, lower[1:]))
    found["#symbols"] = sum(1 for _ in SYMBOLS.finditer(text or ""))
    found["#words"] = len(words)
    return +found


def train(docs: DataFrame, labels: DataFrame, most_labels: int, most_marks: int, least_z: float = 5.0,
          least_ratio: float = 4.0) -> dict:
    """Weights of both models: ``{target: (prior, weight of any word, {mark: weight})}``.

    At most ``most_labels`` labelled documents are used, picked by a hash of their id. A mark
    counts if more bad documents have it, by ``least_z`` standard errors, and if its rate per
    word is ``least_ratio`` times as high there; the ``most_marks`` clearest are kept. Marks of
    good documents don't count: they belong to some language, topic or much copied text, and a
    good document without them would look bad. Marks of form need the higher rate only, as nearly
    every long text has one. Every other word weighs slightly against bad.
    """
    known = (labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))

    @F.pandas_udf("map<string,int>")
    def seen(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: dict(marks(t)))

    counted = (docs.select("doc_id", "text").join(known, "doc_id").select(*TARGETS, F.explode(seen(F.coalesce("text", F.lit("")))).alias("mark", "n"))
               .groupBy("mark", *TARGETS).agg(F.count("*").alias("docs"), F.sum("n").alias("n")).checkpoint())
    model = {}
    for target in TARGETS:
        bad = F.col(target) == 1
        sums = counted.where(F.col(target).isNotNull()).groupBy("mark").agg(
            *(F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(c + k) for c in ("docs", "n") for k, when in (("1", bad), ("0", ~bad))))
        total = sums.where("mark = '#words'").first()
        if total is None or not total.docs1 or not total.docs0:
            model[target] = (-math.inf, 0.0, {})
            continue
        docs1, docs0, words1, words0 = total.docs1, total.docs0, total.n1, total.n0
        share = (F.col("docs1") + F.col("docs0") + 1) / (docs1 + docs0 + 2)
        z = (F.col("docs1") / docs1 - F.col("docs0") / docs0) / F.sqrt(share * (1 - share) * (1 / docs1 + 1 / docs0))
        ratio = F.log((F.col("n1") + 0.5) / words1) - F.log((F.col("n0") + 0.5) / words0)
        clear = (sums.where("mark <> '#words'").where("docs1 + docs0 >= 3").withColumn("z", z)
                 .where((F.col("z") >= least_z) | F.col("mark").startswith("#")).where(ratio >= math.log(least_ratio))
                 .orderBy(F.desc("z"), "mark").limit(most_marks).collect())
        weight = {r.mark: math.log((r.n1 + 0.5) / words1) - math.log((r.n0 + 0.5) / words0) for r in clear}
        stems = [r for r in clear if not r.mark.startswith("#")]
        rest = [(n - sum(getattr(r, k) for r in stems) + 1) / n for n, k in ((words1, "n1"), (words0, "n0"))]
        plain = math.log(max(rest[0], 1e-9)) - math.log(max(rest[1], 1e-9))
        # a stem's word is no longer one of the pooled rest; rarer marks of form weigh against, too
        form = sum((r.n0 / words0 - r.n1 / words1) for r in clear if r.mark.startswith("#"))
        model[target] = (math.log(docs1 / docs0), plain + form, {m: w - (0 if m.startswith("#") else plain) for m, w in weight.items()})
    return model


def evidence(text: str | None, model: dict) -> float:
    """Log odds that a document is bad: of low quality, toxic or both."""
    found, fine = marks(text), 0.0
    for prior, word, weights in model.values():
        odds = prior + word * found["#words"] + sum(n * weights[m] for m, n in found.items() if m in weights)
        fine -= np.logaddexp(0.0, odds)
    return float(np.clip(np.log(-np.expm1(min(fine, -1e-12))) - fine, -25, 25))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_documents(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"), site_weight: float = 50.0,
                    most_labels: int = 20_000, most_marks: int = 2_000, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``(doc_id, evidence, site_rate, bad)`` for every row of ``docs``, or other columns ``carried`` for ``doc_id``.

    ``evidence`` are the document's own log odds, ``site_rate`` the shrunk rate of its site, and
    ``bad`` the probability from both. ``docs`` has ``doc_id``, ``text`` and the columns
    ``levels``, from host to path; ``labels`` has ``doc_id``, ``quality`` and ``toxic``, 0, 1 or
    null. Null texts are empty, null site names are a site of their own, and without labels of
    both kinds a model stays silent.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model = train(docs, labels, most_labels, most_marks)

    @F.pandas_udf("double")
    def own(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: evidence(t, model)).astype(float)

    names = [f"site{i}" for i in range(len(levels))]
    scored = docs.select(*carried, *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(n)
                                     for c, n in zip(levels, names)),
                         own(F.coalesce("text", F.lit(""))).alias("evidence")).checkpoint()
    bad = 1 / (1 + F.exp(-F.col("evidence")))
    sites = scored.groupBy(*names).agg(F.count("*").alias("n"), F.sum(bad).alias("bad"))
    total = sites.agg((F.sum("bad") + 0.5) / (F.sum("n") + 1)).first()[0] or 0.5
    rates = sites.select(*names).withColumn("site_rate", F.lit(total))
    for k in range(1, len(names) + 1):
        level = sites.groupBy(*names[:k]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        rates = (rates.join(level, names[:k])
                 .withColumn("site_rate", (F.col("bad") + site_weight * F.col("site_rate")) / (F.col("n") + site_weight)).drop("n", "bad"))
    shifted = F.col("evidence") + log_odds(F.col("site_rate")) - log_odds(F.lit(total))
    # a site's documents meet its rate in several tasks, so that a hot site doesn't fill one
    scored = scored.withColumn("slice", F.pmod(F.xxhash64(*carried, "evidence"), F.lit(SITE_SLICES)).cast("int"))
    rates = rates.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SITE_SLICES - 1))))
    return scored.join(rates, [*names, "slice"]).select(*carried, "evidence", "site_rate", (1 / (1 + F.exp(-shifted))).alias("bad"))


def keep_good(docs: DataFrame, labels: DataFrame, most_bad: float = 0.5, levels: tuple[str, ...] = ("source", "lang"),
              **settings) -> DataFrame:
    """The rows of ``docs`` whose probability of being bad is at most ``most_bad``; columns stay.

    Each row is judged by itself, also without a doc_id or with one that others share.
    """
    keyed = docs.withColumn("_row", row_key("doc_id", "text", *levels))
    scored = score_documents(keyed, labels, levels, carried=("_row",), **settings)
    return keyed.join(scored.where(F.col("bad") > most_bad).select("_row").distinct(), "_row", "left_anti").drop("_row")
