"""Statistical column functions without a Spark built-in."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs inside Python workers; ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal probability below z (Arrow-batched; used on small aggregates)."""
    return z.map(lambda v: None if v is None or pd.isna(v) else 0.5 * math.erfc(-float(v) / math.sqrt(2.0)))


def two_proportion_z(p1: Column, n1: Column, p2: Column, n2: Column) -> Column:
    """Pooled two-proportion z statistic; null when a side is empty or the pooled share is 0 or 1."""
    pooled = (p1 * n1 + p2 * n2) / (n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    ok = (n1 > 0) & (n2 > 0) & (pooled > 0) & (pooled < 1)
    return F.when(ok, (p1 - p2) / se)
