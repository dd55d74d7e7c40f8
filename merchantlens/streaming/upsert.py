"""Merge changed rows into a table kept by month, replacing only the months they touch.

Used by the streaming jobs (``foreachBatch``) and the incremental panel
refresh.  A merge writes the new content of its months to a folder of its own
and then switches those months to it by appending to the table's log.  A run
that stops before the switch leaves the table as it was, and running a merge
again gives the same rows, so a replayed micro-batch never counts twice or
loses any.  Replaced versions stay readable for a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchantlens.session import materialize, retire_versions

LOG_SCHEMA = "version bigint, month date, folder string"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's log, or None if nothing was merged into ``path`` yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_month_table(spark: SparkSession, path: str, schema: str | StructType, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Current rows of the table at ``path``, of all months or only of ``months``."""
    log = _log(spark, path)
    current = log.groupBy("month").agg(F.max_by("folder", "version").alias("folder")).collect() if log else []  # one row a month
    wanted = None if months is None else set(months)
    folders = [f"{path}/{r.folder}/part={r.month}" for r in current if r.folder and (wanted is None or r.month in wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_into_month_table(changes: DataFrame, path: str, keys: Sequence[str], month_col: str = "month",
                           replace_months: Iterable[dt.date] | None = None) -> None:
    """Upsert ``changes`` (full new rows keyed by ``keys``, each with a month) into the table at ``path``.

    With ``replace_months`` the changes are the whole new content of those
    months: rows missing from them are deleted, and a month without any becomes
    empty.  Otherwise rows of the touched months with other keys are kept.
    """
    spark = changes.sparkSession
    changes = materialize(changes, "month-changes")
    filled = {r[0] for r in changes.select(month_col).distinct().collect()}
    merged = changes
    if replace_months is None:
        existing = read_month_table(spark, path, changes.schema, filled)
        merged = existing.join(changes.select(*keys), list(keys), "left_anti").select(*changes.columns).unionByName(changes)
    touched = filled | set(replace_months or ())
    if not touched:
        return
    folder = f"version-{uuid.uuid4().hex[:12]}"
    merged.withColumn("part", F.col(month_col)).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{folder}")
    log = _log(spark, path)
    version = 1 + ((log.agg(F.max("version")).first()[0] or 0) if log else 0)
    switched = [(version, month, folder if month in filled else None) for month in sorted(touched)]
    spark.createDataFrame(switched, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
    used = _log(spark, path).groupBy("month").agg(F.max_by("folder", "version").alias("folder")).collect()
    retire_versions(spark, path, f"{path}/{folder}", {f"{path}/{row.folder}" for row in used})
