"""Mixing sources to target weights, in DataFrame expressions only.

Each source's words are packed, document after document, into blocks of a fixed length. The
output is a row of slots, cut into shards. A pseudorandom permutation of all slots deals them to
the sources, so a shard's source counts are multinomial draws given that the totals over all
shards meet the targets exactly. The n-th slot of a source takes the block at place n of a
pseudorandom permutation of the source's blocks, and a new permutation for every further pass
over them; slots and blocks are then joined by block number. The same input and seed always
give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source are packed in this many independent segments, so that no task has to
#: order a whole source. It bounds nothing: segments grow with the input.
SEGMENTS = 4096
#: Slots of one source made by one task.
SLOT_RUN = 8192
SHUFFLE_ROUNDS = 24


def permuted(place: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1, applied to ``place``.

    Swap-or-not rounds: each pairs every place with the mirror of a random centre and swaps the
    pair or not by a hash of its larger member, which is a permutation for any size.
    """
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, turn) % size - x, size)
        return F.when(F.xxhash64(seed, turn, F.greatest(x, other)) % 2 == 0, x).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), place.cast("bigint"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target``, in words, to ``sizes(source, source_size)``, which has one row per source.

    Sources by code point, null last, weigh ``weights``, repeating, and share the total size. No
    target exceeds ``most`` times the source's size: sorted by the size per weight, sources fill
    up one after the other, and what they can't take goes to the rest by weight. The table of
    sources is small, one row per name, and is ordered in one task.
    """
    cyc = F.array(*map(F.lit, weights))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    return (sizes.withColumn("weight", F.element_at(cyc, (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("level", (total - full) / F.sum("weight").over(after))
            .withColumn("open", F.col("source_size") * most > F.col("level") * F.col("weight"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level")))
                        .over(everything)["level"])
            .withColumn("target", F.when(F.col("open"), F.col("level") * F.col("weight"))
                        .otherwise((F.col("source_size") * most).cast("double")))
            .drop("weight", "level", "open"))


def packed(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Documents with their size in words and the place of their first word in their source.

    Adds ``size``, ``first`` and ``source_size`` to the columns ``keep`` of ``docs``.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(*keep, size.alias("size"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SEGMENTS)).alias("segment"))
    within = Window.partitionBy("source", "segment").orderBy("doc_id", "size", *(c for c in keep if c not in ("doc_id", "source")))
    sums = sized.groupBy("source", "segment").agg(F.sum("size").alias("words"))
    over = Window.partitionBy("source").orderBy("segment")
    sums = (sums.withColumn("start", F.sum("words").over(over) - F.col("words"))
            .withColumn("source_size", F.sum("words").over(Window.partitionBy("source"))))
    placed = sized.withColumn("first", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    s = sums.select(F.col("source").alias("_source"), F.col("segment").alias("_segment"), "start", "source_size")
    return (placed.join(s, F.col("source").eqNullSafe(F.col("_source")) & (F.col("segment") == F.col("_segment")))
            .withColumn("first", F.col("first") + F.col("start")).drop("_source", "_segment", "segment", "start"))


def slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix's slots ``(source, block, shard, slot)``; ``targets`` comes from source_targets.

    A source gets as many slots as blocks of its mean length fill its target.
    """
    names = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = names.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = F.ceil(F.col("source_size") / block_words)
    drawn = (targets.where("source_size > 0").withColumn("blocks", blocks)
             .withColumn("draws", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("bigint"))
             .withColumn("end", F.sum("draws").over(names)).withColumn("total", F.sum("draws").over(everything))
             .where("draws > 0"))
    runs = drawn.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"(draws - 1) div {SLOT_RUN}"))).alias("run"))
    n = F.explode(F.sequence(F.col("run") * SLOT_RUN, F.least(F.col("draws"), (F.col("run") + 1) * SLOT_RUN) - 1))
    # Runs are tiny rows that grow when exploded: a set number of partitions keeps adaptive execution from merging them.
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = runs.repartition(tasks, "source", "run").select("source", "blocks", "draws", "end", "total", n.alias("n"))
    source_seed = F.xxhash64(F.lit(seed), "source", F.expr("n div blocks"))
    slot = permuted(F.col("end") - F.col("draws") + F.col("n"), F.col("total"), F.lit(seed))
    return each.select("source", permuted(F.col("n") % F.col("blocks"), F.col("blocks"), source_seed).alias("block"),
                       F.floor(slot / shard_slots).alias("shard"), slot.alias("slot"))


def pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block it reaches into: adds ``block``, ``skip`` and ``words``.

    ``skip`` counts the document's words before the piece.
    """
    last = F.col("first") + F.col("size")
    at = F.explode(F.sequence(F.expr(f"first div {block_words}"), F.expr(f"(first + size - 1) div {block_words}")))
    start = F.greatest("first", F.col("block") * block_words)
    return (placed.where("size > 0").select("*", at.alias("block"))
            .withColumn("skip", start - F.col("first"))
            .withColumn("words", F.least(last, (F.col("block") + 1) * block_words) - start))


def _mix(docs: DataFrame, keep: list[str], block_words: int, shard_slots: int, seed: int):
    placed = packed(docs, keep)
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    return placed, targets, slots(targets, block_words, shard_slots, seed)


def words_taken(docs: DataFrame, block_words: int = 64, shard_slots: int = 4096, seed: int = 1) -> DataFrame:
    """What the mix takes: ``(doc_id, source, size, source_size, target, taken)`` per row of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored. ``taken`` counts the
    words of the document in the mix, repeats included, at most three times its size. Null and
    empty texts have size 0 and are never taken; a null source is a source of its own. Rows that
    share a doc_id are separate texts when their sources differ, and each gets its own row.
    """
    placed, targets, drawn = _mix(docs, ["doc_id", "source"], block_words, shard_slots, seed)
    times = drawn.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(F.count("*").alias("times"))
    times = times.hint("merge")  # packed small when shuffled, large once read: not to be broadcast
    used = (pieces(placed, block_words)
            .join(times, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .groupBy("source", "first").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
            .select(F.col("source").alias("_source"), F.col("first").alias("_first"), "taken"))
    goal = targets.select(F.col("source").alias("_name"), "target")
    return (placed.join(used, F.col("source").eqNullSafe(F.col("_source")) & (F.col("first") == F.col("_first"))
                        & (F.col("size") > 0), "left")
            .join(goal, F.col("source").eqNullSafe(F.col("_name")))
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_blocks(docs: DataFrame, block_words: int = 64, shard_slots: int = 4096, seed: int = 1) -> DataFrame:
    """The mix itself: ``(shard, slot, source, doc_ids, text)``, one block of words per slot.

    ``doc_ids`` names the documents that the block is cut from, in order. Words are joined by one
    space. See :func:`words_taken` for the input.
    """
    placed, _, drawn = _mix(docs, ["doc_id", "source", "text"], block_words, shard_slots, seed)
    # A text's first piece fills up a block that earlier documents began. Stand-ins for their words go before the text, so
    # that one expression cuts the whole text into blocks in a single pass.
    lead = (F.col("first") % block_words).cast("int")
    whole = F.regexp_extract_all(F.concat(F.repeat(F.lit(". "), lead), "text"),
                                 F.lit(f"(?:[^\\x20\\x09-\\x0D]++{SPACE}*+){{1,{block_words}}}"), F.lit(0))
    cut = (placed.where("size > 0").select("doc_id", "source", "first", lead.alias("lead"), F.posexplode(whole).alias("k", "piece"))
           .withColumn("piece", F.when(F.col("k") == 0, F.substr("piece", 2 * F.col("lead") + 1)).otherwise(F.col("piece")))
           .select("doc_id", "source", "first", F.expr(f"first div {block_words} + k").alias("block"),
                   F.trim(F.regexp_replace("piece", f"{SPACE}+", " ")).alias("piece")))
    # Blocks stay where they are grouped: the join asks for the same three keys. The slots come to them in parts; they are
    # packed small when shuffled, large once read, and not to be broadcast.
    named, unnamed = F.coalesce("source", F.lit("")), F.col("source").isNull()
    blocks = (cut.groupBy(named.alias("_named"), unnamed.alias("_unnamed"), F.col("block").alias("_block"))
              .agg(F.sort_array(F.collect_list(F.struct("first", "doc_id", "piece"))).alias("parts")))
    same = (named == F.col("_named")) & (unnamed == F.col("_unnamed")) & (F.col("block") == F.col("_block"))
    return (drawn.hint("merge").join(blocks, same)
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"),
                    F.array_join("parts.piece", " ").alias("text")))
