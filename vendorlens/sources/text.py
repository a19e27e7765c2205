r"""Text exports: one record a line, values separated by tabs, ``\N`` for null.

Backslashes, tabs and line breaks inside values are written ``\\``, ``\t``, ``\n`` and ``\r``, as
database text exports do. So every line is a whole record, and Spark can split large files anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from vendorlens.functions.dates import compact_date

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _swap(text: Column, pairs: dict[str, str]) -> Column:
    for old, new in pairs.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _written(df: DataFrame, field: StructField) -> Column:
    value = F.date_format(field.name, "yyyyMMdd") if field.dataType == DateType() else df[field.name].cast("string")
    return F.coalesce(_swap(value, {"\\": r"\\"} | ESCAPES), F.lit(NULL))


def _unescaped(text: Column) -> Column:
    # between doubled backslashes, every backslash starts one of the other escapes
    pieces = F.transform(F.split(text, r"\\\\", -1), lambda piece: _swap(piece, {v: k for k, v in ESCAPES.items()}))
    return F.when(text.contains("\\"), F.array_join(pieces, "\\")).otherwise(text)


def write_records(df: DataFrame, path: str) -> None:
    """Write all columns in order as text records; dates are written ``yyyymmdd``."""
    df.select(F.concat_ws("\t", *[_written(df, f) for f in df.schema.fields])).write.text(path)


def _typed(value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return value
    if field.dataType == DateType():
        return compact_date(value)
    return value.try_cast(field.dataType)


def typed_stage(lines: DataFrame, schema: StructType) -> DataFrame:
    """Text records as columns of the declared types, by position.

    Adds ``record``, the line as it was, and ``reason``: null if every value fits its type, else
    the columns whose values don't, or ``number of values``. A null always fits, and decimals are
    rounded to their places, halves away from zero, before they are judged.
    """
    raw = F.split("value", "\t", -1)
    values = [F.when(F.get("raw", F.lit(i)) != NULL, _unescaped(F.get("raw", F.lit(i)))).alias(f"text{i}")
              for i in range(len(schema.fields))]
    read = lines.select("value", raw.alias("raw")).select("value", F.size("raw").alias("values"), *values)
    typed = read.select("*", *[_typed(F.col(f"text{i}"), f).alias(f.name) for i, f in enumerate(schema.fields)])
    unfit = [F.when(F.col(f"text{i}").isNotNull() & F.col(f.name).isNull(), f.name) for i, f in enumerate(schema.fields)]
    reason = F.when(F.col("values") != len(schema.fields), "number of values").otherwise(F.nullif(F.concat_ws(";", *unfit), F.lit("")))
    return typed.select(*schema.fieldNames(), F.col("value").alias("record"), reason.alias("reason"))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``typed_stage`` of the text files at ``path``."""
    return typed_stage(spark.read.option("lineSep", "\n").text(path), schema)
