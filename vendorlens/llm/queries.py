"""Ready-to-run corpus jobs over a folder of tables: each takes ``(spark, source)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from vendorlens.llm import (
    alignment, chunks, decontamination, html_text, mixing, permutation_index, pii, quality, repeats, sharding,
    simhash, warc,
)
from vendorlens.sources.sinks import shared_dir


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, source, "documents"), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    found = mixing.words_taken(table(spark, source, "documents"), block_words=64, shard_slots=4096)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What stays of every document once strings of 50 bytes held by earlier documents are cut."""
    found = repeats.remove_repeats(table(spark, source, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(table(spark, source, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, source: str) -> DataFrame:
    """The documents that the quality filter keeps, with their own evidence and their site's rate."""
    found = quality.score_documents(table(spark, source, "documents"), table(spark, source, "labels"))
    return found.where("bad <= 0.5")


def documents_without_repeated_chunks(spark: SparkSession, source: str) -> DataFrame:
    """What stays of every document once passages held by earlier documents are cut, by chunks."""
    found = chunks.remove_repeated_chunks(table(spark, source, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest vectors for every hundredth embedding."""
    vectors = table(spark, source, "embeddings")
    return permutation_index.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands.

    Counts and ``base_sha256`` cover what the fixed patterns find; ``spans`` lists everything.
    """
    kinds = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(table(spark, source, "documents"))

    def listed(spans):
        by_kind = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place"), s["start"].alias("start"),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"))))
        return F.array_join(F.transform(by_kind, lambda s: s["text"]), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.concat("base", "found")).alias("spans"))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all web pages to archives in the shared folder and list the records read back."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    found = warc.archive(table(spark, source, "pages"), folder if ":" in folder else f"file://{folder}")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or slightly edited."""
    return decontamination.find_benchmark_passages(table(spark, source, "documents"), table(spark, source, "benchmark"))


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """The shard and slot of every document, in 40 shards of nearly equal bytes."""
    found = sharding.shard(table(spark, source, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token groups that two tokenizers have in common in every document, and how usual their links are."""
    return alignment.align_tokens(table(spark, source, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
