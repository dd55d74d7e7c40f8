"""Exact ranks, quantiles and preceding rows on groups of any size.

A global ``row_number()``, an exact ``percentile`` or a window over a large group
would pull its rows into one task.  Here rows are range-partitioned and sorted
across the cluster.  A small table with one row per (group, range) says how many
rows of the group come before each range; with it, positions inside a range
become exact ranks, and a window over one range is completed by the few rows
that end the range before it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.session import checkpoint_root


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` (at least one column) where null keys match null keys.

    A null group stays a group.  Spark plans ``<=>`` keys as ordinary hash or
    sort-merge join keys.
    """
    on = list(on)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_rk_{c}"]) for c in on])
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in on])


def _sorted_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` sorted across the cluster, with its range ``_pid`` and the position ``_pos`` inside it.

    The sorted rows are checkpointed.  Planned twice, the sort would sample different range
    bounds for a count that reads fewer columns, and its offsets would not fit the positions.
    """
    checkpoint_root(df.sparkSession)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return (df.repartitionByRange(*_cols(order)).sortWithinPartitions(*_cols(order))
            .withColumn("_pid", F.spark_partition_id()).withColumn("_pos", position).checkpoint(eager=True))


def _offsets(ranges: DataFrame, keys: Sequence[str], rows: Column) -> DataFrame:
    """Per (group, range): first position, rows of the group in earlier ranges (``_offset``), and the group's size.

    At most one row per group and one per range boundary.
    """
    counts = ranges.groupBy(*keys, "_pid").agg(F.min("_pos").alias("_first"), rows.alias("_count"))
    group = Window.partitionBy(*keys)
    earlier = F.sum("_count").over(group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*keys, "_pid", "_first", "_count", F.coalesce(earlier, F.lit(0)).alias("_offset"),
                         F.sum("_count").over(group).alias("_group_n"))


def ranked(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (), name: str = "_rank") -> DataFrame:
    """Add the 0-based rank of each row within its ``keys`` group under ascending ``order``.

    ``order`` must be a total order inside a group (end it with a unique id);
    the group size is added as ``_group_n``.
    """
    keys = list(keys)
    ranges = _sorted_ranges(df, [*keys, *order])
    out = join_on_keys(ranges, _offsets(ranges, keys, F.count("*")), [*keys, "_pid"])
    return out.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first")).drop("_pid", "_pos", "_first", "_count", "_offset")


def equal_count_buckets(df: DataFrame, order: Sequence[str], n_buckets: int, name: str = "bucket",
                        keys: Sequence[str] = ()) -> DataFrame:
    """Split each group into ``n_buckets`` groups of equal count in ascending order (like ``ntile``).

    With n rows, the first ``n % n_buckets`` buckets hold one row more.
    """
    r = ranked(df, order, keys)
    n = F.col("_group_n")
    q = F.floor(n / n_buckets)
    big = n - q * n_buckets  # number of buckets with q + 1 rows
    edge = big * (q + 1)
    bucket = (F.when(F.col("_rank") < edge, F.floor(F.col("_rank") / (q + 1)) + 1)
              .otherwise(F.floor((F.col("_rank") - edge) / q) + big + 1))
    return r.withColumn(name, bucket.cast("int")).drop("_rank", "_group_n")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles (linear, R type 7 / PERCENTILE_CONT) of ``value`` per ``keys`` group.

    Returns one row per group and probability: ``keys..., prob, quantile``.  Nulls are skipped.
    Equal values of a group are counted before anything is sorted, so a value that fills a group is one row.
    """
    keys = list(keys)
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count("*").alias("_rows")))
    ranges = _sorted_ranges(counts, [*keys, "_v"])
    upto = F.sum("_rows").over(Window.partitionBy(*keys, "_pid").orderBy("_v"))
    placed = join_on_keys(ranges.withColumn("_upto", upto), _offsets(ranges, keys, F.sum("_rows")), [*keys, "_pid"])
    last = F.col("_offset") + F.col("_upto")

    def quantile(prob: float) -> Column:
        place = (F.col("_group_n") - 1) * F.lit(prob)
        low, high = (F.max(F.when((last > at) & (last - F.col("_rows") <= at), F.col("_v"))) for at in (F.floor(place), F.ceil(place)))
        return F.struct(F.lit(prob).alias("prob"), (low + F.max(place - F.floor(place)) * (high - low)).alias("quantile"))

    quantiles = placed.groupBy(*keys).agg(F.array(*[quantile(float(p)) for p in probs]).alias("_q"))
    return quantiles.select(*keys, F.inline("_q"))


def quantile_values(df: DataFrame, value: str, probs: Sequence[float]) -> list[float]:
    """Global interpolated quantiles as Python floats (a handful of scalars reach the driver)."""
    rows = exact_quantiles(df, value, probs).collect()
    by_prob = {round(r["prob"], 12): r["quantile"] for r in rows}
    return [by_prob.get(round(float(p), 12)) for p in probs]


def grouped_medians(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str | Column]) -> DataFrame:
    """Exact interpolated medians of several columns per ``keys`` group (``PERCENTILE_CONT(0.5)``).

    ``columns`` maps output names to input columns.  Nulls are skipped; a group without any value
    is left out, and a null median stands for a column without values.
    """
    keys, names = list(keys), list(columns)
    values = [F.struct(F.lit(i).alias("_col"), _cols([columns[n]])[0].cast("double").alias("_v")) for i, n in enumerate(names)]
    medians = exact_quantiles(df.select(*keys, F.inline(F.array(*values))), "_v", [0.5], keys=[*keys, "_col"])
    return medians.groupBy(*keys).agg(*[F.max(F.when(F.col("_col") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)])


def grouped_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], medians: Mapping[str, str | Column]) -> DataFrame:
    """``df.groupBy(keys).agg(aggs)`` plus the exact medians of :func:`grouped_medians`.

    The input is checkpointed first, since both parts read it.  Without keys there is one row.
    """
    checkpoint_root(df.sparkSession)
    base, keys = df.checkpoint(eager=True), list(keys)
    stats, middle = base.groupBy(*keys).agg(*aggs), grouped_medians(base, keys, medians)
    if keys:
        return join_on_keys(stats, middle, keys, "left")
    one = F.lit(1).alias("_one")
    return stats.select("*", one).join(middle.select("*", one), "_one", "left").drop("_one")


def preceding_rows_stats(df: DataFrame, keys: Sequence[str], order: Sequence[str], depth: int,
                         stats: Mapping[str, Callable[[], Column]]) -> DataFrame:
    """``df`` plus, for every row, aggregates over the ``depth`` rows before it in its ``keys`` group.

    Rows are ordered by ``order`` (ascending, nulls first), like a window
    frame ``ROWS BETWEEN depth PRECEDING AND 1 PRECEDING``.  ``stats`` maps
    output names to functions returning an aggregate column (for example
    ``lambda: F.avg("credit")``).  Rows with the same ``order`` values must agree on
    the columns it reads (put them in the order), so ties cannot change a result.

    The window runs inside sorted ranges.  Where a group goes on from one range to the
    next, its last ``depth`` rows are handed over, so a hot group is spread over many tasks.
    """
    keys = list(keys)
    ranges = _sorted_ranges(df, [*keys, *order])
    offsets = _offsets(ranges, keys, F.count("*"))
    # a group goes on at most once per range boundary, so both tables are no longer than the list of ranges
    parts = offsets.where("_group_n > _count").drop("_group_n", "_count")
    wanted = parts.where("_offset > 0").select(*keys, F.col("_pid").alias("_to"), F.explode(
        F.sequence(F.greatest(F.col("_offset") - depth, F.lit(0)), F.col("_offset") - 1)).alias("_rank"))
    last = join_on_keys(ranges, F.broadcast(parts), [*keys, "_pid"]).withColumn("_rank", F.col("_offset") + F.col("_pos") - F.col("_first"))
    handed = join_on_keys(last, F.broadcast(wanted), [*keys, "_rank"]).withColumn("_pid", F.col("_to")).select(ranges.columns)
    both = ranges.withColumn("_own", F.lit(True)).unionByName(handed.withColumn("_own", F.lit(False)))
    before = (Window.partitionBy(*keys, "_pid").orderBy(*[F.col(c).asc_nulls_first() for c in order], "_own", "_pos")
              .rowsBetween(-depth, -1))
    return both.select("*", *[stat().over(before).alias(name) for name, stat in stats.items()]).where("_own").drop("_own", "_pid", "_pos")
