"""Exactly-once processing of a log stream that delivers entries more than once.

Each micro-batch is handled in ``foreachBatch``:

1. the batch's rows of interest are deduplicated on ``log_id``;
2. rows whose log id an earlier batch already applied are dropped with an anti join against
   the ledger, pruned to the batch's business dates (copies share every column, so they share
   ``tran_date``);
3. the new rows are written to the ledger, partitioned by ``tran_date`` and ``batch_id``;
4. each derived table receives the batch's delta, written as partition ``batch_id``.

All writes replace exactly the partitions of their batch (dynamic partition overwrite), and a
restarted query replays an uncommitted batch with the same files, so a replay rewrites the
same rows: nothing is lost or counted twice, and no late copy is ever dropped. Results are
read by summing the deltas, which are small aggregates. Unlike streaming ``dropDuplicates``
without a watermark, no state grows in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vendorlens.sources import schemas
from vendorlens.sources.files import exists, listing

Deltas = dict[str, Callable[[DataFrame], DataFrame]]


def movement_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The stock log as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.MOVEMENT).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id")
     .parquet(path))


def apply_batch(batch: DataFrame, batch_id: int, work_dir: str,
                select_rows: Callable[[DataFrame], DataFrame], deltas: Deltas,
                by_month: bool = False) -> None:
    """Apply one micro-batch: deduplicate, record in the ledger, write derived deltas.

    The ledger is partitioned by business date, or by its month with ``by_month`` (fewer
    folders per batch; copies share the month just as they share the date).
    """
    spark = batch.sparkSession
    ledger = f"{work_dir}/ledger"
    part = "tran_month" if by_month else "tran_date"
    rows = select_rows(batch).dropDuplicates(["log_id"])
    if by_month:
        rows = rows.withColumn("tran_month", F.trunc("tran_date", "month"))
    stored = spark.read.schema(StructType([*rows.schema, StructField("batch_id", IntegerType())]))
    if exists(spark, ledger):
        # only the ledger's partitions between the batch's first and last date are read
        low, high = rows.agg(F.min(part), F.max(part)).first()
        seen = (stored.parquet(ledger).where(F.col("batch_id") < batch_id)
                .where(F.col(part).isNull() | F.col(part).between(F.lit(low), F.lit(high)))
                .select(F.col("log_id").alias("_id"), F.col(part).alias("_part")))
        rows = rows.join(seen, (F.col("log_id") == F.col("_id"))
                         & F.col(part).eqNullSafe(F.col("_part")), "left_anti")
    _write_batch(rows, ledger, batch_id, [part])
    fresh = (stored.parquet(ledger).where(F.col("batch_id") == batch_id)
             .drop("batch_id", "tran_month"))
    for name, delta in deltas.items():
        _write_batch(delta(fresh), f"{work_dir}/{name}", batch_id, [])


def run_log_stream(stream: DataFrame, work_dir: str,
                   select_rows: Callable[[DataFrame], DataFrame], deltas: Deltas | None = None,
                   continuous: bool = False, by_month: bool = True):
    """Start the job; by default process what has arrived and stop (``availableNow``).

    Progress is kept in ``<work_dir>/checkpoint``, so a restarted job resumes after the last
    committed batch. With ``continuous`` the query keeps running and is returned.
    """
    deltas = deltas or {}
    writer = (stream.writeStream
              .foreachBatch(lambda df, b: apply_batch(df, b, work_dir, select_rows, deltas,
                                                      by_month))
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    if continuous:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def follow(spark: SparkSession, export: str, root: str, run: Callable[[str], object]) -> str:
    """Let ``run`` process what is new in the folder or file ``export``; returns the state's folder.

    A stream reads every file once. The state under ``root`` therefore records the size and time of
    each file. While the export only gains files, the state goes on and reads no others; once a
    file that it has read is replaced or gone, a new state starts from all files. Former states stay
    for whoever still reads them.
    """
    schema = "file string, status string"
    number = 0
    while exists(spark, f"{root}/{number + 1}"):
        number += 1
    known = {}
    if exists(spark, f"{root}/{number}/files"):
        known = dict(spark.read.schema(schema).parquet(f"{root}/{number}/files").collect())
    before = listing(spark, export)
    if any(before.get(file) != status for file, status in known.items()):
        number, known = number + 1, {}
    work = f"{root}/{number}"

    def record(files: dict[str, str]) -> None:
        fresh = [(f, s) for f, s in files.items() if f not in known]
        if fresh:
            spark.createDataFrame(fresh, schema).coalesce(1).write.mode("append").parquet(f"{work}/files")
            known.update(fresh)

    record(before)
    run(work)
    record(listing(spark, export))  # files that arrived while it ran
    return work


def read_ledger(spark: SparkSession, work_dir: str, empty: DataFrame) -> DataFrame:
    """Every applied row of the job (``empty`` gives the schema), without bookkeeping columns."""
    return read_deltas(spark, work_dir, "ledger", empty)


def read_deltas(spark: SparkSession, work_dir: str, name: str, empty: DataFrame) -> DataFrame:
    """All batches' deltas of one derived table (``empty`` gives the schema when none exist)."""
    path = f"{work_dir}/{name}"
    if not exists(spark, path):
        return empty.limit(0)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
