"""Join helpers: broadcast a dimension only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dictionary above this many rows is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 100_000


def small_dimension(df: DataFrame, n_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``n_rows`` is a known upper bound of the row count (for example the size of the
    table ``df`` was filtered from); without it the rows are counted, one small job
    over the dimension.  Above the limit the join is left to the planner (a shuffle
    join, or a broadcast if adaptive execution measures the side as small).
    """
    if n_rows is None:
        n_rows = df.count()
    return F.broadcast(df) if n_rows <= max_rows else df
