"""Report exchange files: read CSV inputs with a declared schema, write reports as CSV or parquet.

Analysts hand lists and reference tables over as CSV files with a header,
and take reports back the same way.  Reading always uses a declared schema
(no inference pass over the data, stable types); writing replaces the target
folder, optionally split into one subfolder per band or scheme value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Nulls are written as \N and empty text as a quoted "", so both survive a round trip; raw text keeps
# its leading and trailing blanks (the writer would trim them by default).
NULL_TEXT = "\\N"
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def read_csv(spark: SparkSession, path: str, schema: str, mode: str = "FAILFAST",
             null_value: str = NULL_TEXT, broken: str | None = None, **options: str) -> DataFrame:
    """Read CSV files with a header under ``path`` using the DDL ``schema``.

    ``mode`` FAILFAST stops on a malformed row; PERMISSIVE turns bad fields into nulls.
    Files from other tools that leave nulls as empty fields are read with ``null_value=""``.
    With ``broken``, lines that don't fit the schema keep the fields they have, and that column
    holds their text (null for whole lines).  Further ``options`` are Spark's.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", null_value).option("mode", mode)
    if broken:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", broken)
        schema = f"{schema}, {broken} string"
    return reader.options(**options).schema(schema).csv(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` (replacing it) as ``csv`` with a header or as ``parquet``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("nullValue", NULL_TEXT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
