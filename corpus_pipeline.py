"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask, mix.

Every stage takes ``(spark, docs, source)`` and returns a DataFrame. :func:`run` writes each
stage's result to the shared folder and reads it back as the next one's documents, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vendorlens.llm import decontamination, mixing, pii, quality, simhash
from vendorlens.llm.queries import table
from vendorlens.sources.sinks import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents of low quality or with toxic language."""
    return quality.keep_good(docs, table(spark, source, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, source, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deal blocks of the sources' words to shards by target weight."""
    return mixing.mixed_blocks(docs, block_words=64, shard_slots=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``; returns the last stage's result."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
