"""Scans of the source exports with declared schemas.

Each reader checks the stored schema against the declaration before any data is read, so a
missing or mistyped column fails the job at planning time instead of producing nulls. Readers
return the rows as stored; every query removes export copies itself, after its own filters, so
that the filters reach the Parquet scan and only the surviving rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from vendorlens.sources import schemas
from vendorlens.sources.files import export_version


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with an incompatible type."""


_WIDENS_TO: dict[type, tuple[type, ...]] = {
    IntegerType: (ByteType, ShortType, IntegerType),
    LongType: (ByteType, ShortType, IntegerType, LongType),
}


def _compatible(declared: DataType, stored: DataType) -> bool:
    if declared == stored:
        return True
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        # Lossless when the stored value fits: same scale, no more integer digits.
        return (stored.scale == declared.scale) and stored.precision <= declared.precision
    return isinstance(stored, _WIDENS_TO.get(type(declared), ()))


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order and types, failing on any mismatch."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, stored[field.name]):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([
        F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


_STORED_SCHEMAS: dict[tuple[str, str], StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """Schema stored in the Parquet files at ``path``.

    Inferring it runs a small Spark job that reads a footer; the result is remembered for as
    long as the files at ``path`` keep their names, sizes and modification times.
    """
    key = (path, export_version(spark, path))
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_table(spark: SparkSession, path: str, schema: StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema``."""
    return conform(spark.read.schema(stored_schema(spark, path)).parquet(path), schema, name)


def read_po_headers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PO_HEADER, "po_header")


def read_po_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.PO_LINE, "po_line")


def read_items(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ITEM_MASTER, "item_master")


def read_movements(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MOVEMENT, "movement")


@dataclass(frozen=True)
class SourceTables:
    """The four exports a scorecard reads: order headers and lines, items and the stock log."""

    po_header: DataFrame
    po_line: DataFrame
    item_master: DataFrame
    movement: DataFrame
    # True when ``movement`` is already the deduplicated slice the scoring factors read.
    log_sliced: bool = False
    # The run's qualifying order lines, where they are already deduplicated and joined to their headers.
    order_lines: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source: str) -> "SourceTables":
        """Read ``<source>/<table>.parquet`` for each of the four tables."""
        base = source.rstrip("/")
        return cls(
            po_header=read_po_headers(spark, f"{base}/po_header.parquet"),
            po_line=read_po_lines(spark, f"{base}/po_line.parquet"),
            item_master=read_items(spark, f"{base}/item_master.parquet"),
            movement=read_movements(spark, f"{base}/movement.parquet"),
        )

    @classmethod
    def from_ingested(cls, spark: SparkSession, root: str) -> "SourceTables":
        """Read the clean tables written by the loaders under ``root`` (``<root>/<table>``).

        The clean log is partitioned by business date, so the trailing-window filter of every
        report prunes whole date folders instead of filtering rows.
        """
        base = root.rstrip("/")
        return cls(
            po_header=read_po_headers(spark, f"{base}/po_header"),
            po_line=read_po_lines(spark, f"{base}/po_line"),
            item_master=read_items(spark, f"{base}/item_master"),
            movement=read_movements(spark, f"{base}/movement"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "SourceTables":
        """Read the four tables from a catalog database, conformed to the declared schemas."""
        def table(name):
            return conform(spark.table(f"{database}.{name}"), schemas.TABLES[name][0], name)
        return cls(table("po_header"), table("po_line"), table("item_master"), table("movement"))

    @classmethod
    def from_frames(cls, po_header: DataFrame, po_line: DataFrame, item_master: DataFrame,
                    movement: DataFrame) -> "SourceTables":
        """Wrap DataFrames from any reader (CSV, JDBC, a stream's snapshot) after conforming them."""
        return cls(
            conform(po_header, schemas.PO_HEADER, "po_header"),
            conform(po_line, schemas.PO_LINE, "po_line"),
            conform(item_master, schemas.ITEM_MASTER, "item_master"),
            conform(movement, schemas.MOVEMENT, "movement"),
        )
