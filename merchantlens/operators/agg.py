"""Aggregation helpers: safe ratios and percentages of rows.

Exact medians live in :mod:`merchantlens.operators.ranking` (distributed,
for groups of any size).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den, null when the divisor is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_of(pred) -> Column:
    """Percent of rows where ``pred`` holds (null predicates count as false)."""
    return F.avg(F.coalesce(_col(pred), F.lit(False)).cast("double")) * F.lit(100.0)
