"""Writing result tables that any reader can open.

A table is a plain folder of Parquet files. A rerun replaces it as a whole, so partitions that the
new result no longer has are gone from it as well. Tables go to the cluster's shared folder, named
by ``spark.checkpoint.dir``, unless the caller passes a path.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vendorlens.sources.files import file_system, has_data


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; where that is unset, a folder in the session's warehouse,
    which every executor can reach, too.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/vendorlens-shared").rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None,
               base: str | None = None) -> str:
    """Location of table ``name`` under ``base`` or the shared folder.

    Tables derived from a source folder live under a digest of its path, so results and state
    built from different exports never mix.
    """
    root = (base or shared_dir(spark) + "/vendorlens").rstrip("/")
    if source is not None:
        root += "/src-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def _beside(table: str, kind: str) -> str:
    """A new folder beside ``table``; readers skip names with a leading underscore."""
    parent, name = table.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{kind}/{name}/{uuid.uuid4().hex}"


def keep(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` once to a new folder beside ``table`` that never changes, and read it back.

    What is read back stays readable whatever happens to the table later, and the plan behind
    ``df`` runs only once, however many tables are then filled from it.
    """
    folder = _beside(table, "versions")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace(df: DataFrame, table: str, part: str = "", partition_by: Sequence[str] = ()) -> None:
    """Make the folder ``table``, or only its partition ``part`` (``as_of=2026-06-30``), hold exactly ``df``.

    The new files are written elsewhere and take their place by renaming when all are complete, so
    a job stopped on the way leaves the former rows. What they replace moves to ``_replaced`` beside
    the table; nothing is deleted, so let the storage expire that folder and ``_versions``.

    A partitioned table without rows keeps its columns in one empty file. A part without rows is absent.
    """
    spark = df.sparkSession
    staged, path = _beside(table, "staged"), f"{table.rstrip('/')}/{part}".rstrip("/")
    df.write.partitionBy(*partition_by).parquet(staged)
    fill = has_data(spark, staged)
    if not fill and not part:
        staged, fill = _beside(table, "staged"), True
        df.write.parquet(staged)
    fs, new = file_system(spark, staged)
    old, aside = (file_system(spark, p)[1] for p in (path, _beside(table, "replaced")))
    there = fs.exists(old)
    if there:
        fs.mkdirs(aside.getParent())
        _rename(fs, old, aside)
    if fill:
        fs.mkdirs(old.getParent())
        try:
            _rename(fs, new, old)
        except OSError:
            if there:
                _rename(fs, aside, old)
            raise


def _rename(fs, old, new) -> None:
    if not fs.rename(old, new):
        raise OSError(f"cannot rename {old} to {new}")


def write_report(df: DataFrame, table: str, part: str = "", partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``table``, or its partition ``part``, with ``df``; returns the rows written.

    The returned DataFrame reads a copy of its own and stays readable after later reruns.
    """
    rows = keep(df, table)
    replace(rows, table, part, partition_by)
    return rows
