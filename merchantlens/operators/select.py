"""Pick one row per key: latest, first, or best by an ordering.

These are ``row_number() = 1`` windows.  Spark plans them with a partial
group limit before the shuffle, so a key with many rows sends only its
leading row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    ``order`` must make rows unique within a key (end it with an id) so the
    result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str | None = None,
                   tie_desc: bool = True) -> DataFrame:
    """Row with the latest ``time_col`` per key; ties go to the largest (or smallest) ``tie_col``."""
    order = [F.col(time_col).desc()]
    if tie_col:
        order.append(F.col(tie_col).desc() if tie_desc else F.col(tie_col).asc())
    return top_per_key(df, keys, order)


def first_per_key(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str | None = None) -> DataFrame:
    """Row with the earliest ``time_col`` per key; ties go to the smallest ``tie_col``."""
    order = [F.col(time_col).asc()]
    if tie_col:
        order.append(F.col(tie_col).asc())
    return top_per_key(df, keys, order)


def last_non_null_per_column(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                             columns: Sequence[str]) -> DataFrame:
    """For each key, the last non-null value of every column separately under ``order``.

    This is the "group last" of a sorted table: one column's last value may
    come from a different row than another's.  Written as ``max_by`` filtered
    to non-null values, so it aggregates partially before the shuffle.
    """
    sort_key = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), sort_key)).alias(c)
            for c in columns]
    return df.groupBy(*keys).agg(*aggs)
