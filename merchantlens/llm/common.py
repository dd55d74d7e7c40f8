"""Input tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Input table ``<folder>/<name>.parquet`` through Spark's reader, so any file system works."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
