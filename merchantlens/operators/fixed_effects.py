"""Least squares with absorbed fixed effects, on distributed rows.

Model: ``y = X b + a[entity] + sum_f g_f[period, attribute_f] + e`` where every
attribute (municipality, sector, size decile, ...) is constant within an
entity and the panel is balanced (every entity has every period).

Under those two conditions the entity projection commutes with each
period-by-attribute projection, so the residual maker factors as

    M = M_entity . M_cells

``M_cells`` only involves rows of one period at a time and only through the
cell sums of each (attribute_1, ..., attribute_F) combination.  So:

1. one aggregation gives per (period, cell) the row count and the sums of y
   and every x;
2. the first attribute, which should be the one with most levels, is
   eliminated on the cluster: every task takes the cells of some of its levels
   and adds its share to the normal equations of the other attributes.  Only
   that summed system, as large as the other attributes have levels, is solved
   in one task per period;
3. the cell fits are joined back and the entity means removed with a window
   partitioned by entity;
4. ``X'X`` and ``X'y`` are k x k sums (k is the number of regressors); the
   driver solves them.  Cluster-robust variance uses per-cluster score sums.

When there is no entity effect (a cross-section), step 3 is skipped and the
same machinery fits the attribute effects of one period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Directions of the normal equations this much weaker than the strongest are undetermined constants.
SINGULAR_BELOW = 1e-11

# The per-period solver runs inside Python workers; ship its code with the
# task so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partial_system(cells: pd.DataFrame, key: str, first: str, others: Sequence[str], values: Sequence[str]) -> pd.DataFrame:
    """Share of some levels of ``first`` in the normal equations of the other levels.

    An effect of ``first`` is what the others leave of the mean of its rows.  Put into the equations of the
    others, it subtracts an outer product of its own counts, so every level of ``first`` can be dealt with apart.
    Returns entries (left, right, amount): ``right`` is a level, not before ``left``, or a value column.
    """
    n = cells["_n"].to_numpy(dtype=float)
    sums = cells[list(values)].to_numpy(dtype=float)
    town = pd.factorize(cells[first])[0]
    codes, levels = pd.factorize(cells[list(others)].to_numpy().ravel(), sort=True)  # the same order in every task
    codes = codes.reshape(len(cells), len(others))
    size, towns = len(levels), int(town.max()) + 1

    weight = np.bincount(town, weights=n)
    of_town = np.column_stack([np.bincount(town, weights=s) for s in sums.T])
    counts, normal, right = np.zeros((towns, size)), np.zeros((size, size)), np.zeros((size, len(values)))
    for one in codes.T:
        np.add.at(counts, (town, one), n)
        np.add.at(right, one, sums)
        for other in codes.T:
            np.add.at(normal, (one, other), n)
    shares = counts / weight[:, None]
    normal = np.triu(normal - shares.T @ counts)
    right -= shares.T @ of_town
    i, j = np.nonzero(normal)
    return pd.DataFrame({
        key: cells[key].iloc[0],
        "left": np.concatenate([levels[i], np.repeat(levels, len(values))]),
        "right": np.concatenate([levels[j], np.tile(np.array(values, dtype=object), size)]),
        "amount": np.concatenate([normal[i, j], right.ravel()])})


def _solve_system(entries: pd.DataFrame, key: str, values: Sequence[str]) -> pd.DataFrame:
    """Effects of the levels from the summed entries of :func:`_partial_system`."""
    names = pd.Index(entries["left"].unique())
    full = np.zeros((len(names), len(names) + len(values)))
    full[names.get_indexer(entries["left"]), names.append(pd.Index(values)).get_indexer(entries["right"])] = entries["amount"]
    normal, right = full[:, :len(names)], full[:, len(names):]
    row, column = np.nonzero(normal)
    normal[column, row] = normal[row, column]
    # levels are only determined up to constants, which the pseudo-inverse leaves out
    inverse = np.linalg.pinv(normal, rcond=SINGULAR_BELOW, hermitian=True)
    effects = inverse @ right
    effects += inverse @ (right - normal @ effects)  # removes the rounding error of the first solution
    return pd.DataFrame({key: entries[key].iloc[0], "level": names, **{v: effects[:, q] for q, v in enumerate(values)}})


def cell_fits(cells: DataFrame, key: str, attributes: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Weighted least-squares fit of additive attribute effects to the cells of each ``key``.

    ``cells`` holds one row per key and combination of attributes with ``_n`` (its rows) and the sum of every
    value column over them.  Returns the key, the attributes and the fitted mean of every value column.
    """
    first, *others = attributes
    labels = [f"_level_{i}" for i in range(len(others))]
    for column in (key, *attributes):
        cells = cells.where(F.col(column).isNotNull())
    rest = {v: F.lit(0.0) for v in values}
    if others:
        cells = cells.withColumns({label: F.concat_ws("=", F.lit(str(i)), F.col(other).cast("string"))
                                   for i, (label, other) in enumerate(zip(labels, others))})
        key_type = cells.schema[key].dataType.simpleString()
        share = F.pmod(F.xxhash64(first), F.lit(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        effects = (cells.select(key, first, *labels, "_n", *values).groupBy(key, share.alias("_share"))
                   .applyInPandas(lambda part: _partial_system(part, key, first, labels, values),
                                  f"`{key}` {key_type}, left string, right string, amount double")
                   .groupBy(key, "left", "right").agg(F.sum("amount").alias("amount"))
                   .groupBy(key).applyInPandas(lambda entries: _solve_system(entries, key, values),
                                               f"`{key}` {key_type}, level string, " + ", ".join(f"`{v}` double" for v in values)))
        for label in labels:
            cells = cells.join(effects.select(key, F.col("level").alias(label), *[F.col(v).alias(f"{label}{v}") for v in values]),
                               [key, label])
        rest = {v: sum((F.col(f"{label}{v}") for label in labels), F.lit(0.0)) for v in values}
    own = Window.partitionBy(key, first)
    return cells.select(key, *attributes, *[
        (rest[v] + F.sum(F.col(v) - F.col("_n") * rest[v]).over(own) / F.sum("_n").over(own)).alias(v) for v in values])


def residualize_cells(rows: DataFrame, values: Sequence[str], attributes: Sequence[str],
                      period: str | None) -> DataFrame:
    """Replace each value column by its residual on additive (period x attribute) effects.

    Effects of different periods never share rows, so each period is an
    independent problem on its cell table.  Rows without a period or one of the
    attributes drop out.
    """
    key = period or "_period"
    if not period:
        rows = rows.withColumn(key, F.lit(0))
    sums = {v: f"_fit{v}" for v in values}
    cells = rows.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(s) for v, s in sums.items()])
    joined = rows.join(cell_fits(cells, key, attributes, list(sums.values())), [key, *attributes])
    left = joined.withColumns({v: F.col(v) - F.col(s) for v, s in sums.items()}).drop(*sums.values())
    return left if period else left.drop(key)


@dataclass
class AbsorbedFit:
    """Coefficients and fitted rows of :func:`fit_absorbed`."""

    terms: list[str]
    estimates: list[float]
    std_errors: list[float | None]
    n_obs: int
    r2_within: float | None
    rows: DataFrame  # input rows plus ``residual`` and ``fitted``

    def coefficient_frame(self, spark) -> DataFrame:
        data = [(t, float(b), None if s is None else float(s), int(self.n_obs),
                 None if self.r2_within is None else float(self.r2_within))
                for t, b, s in zip(self.terms, self.estimates, self.std_errors)]
        return spark.createDataFrame(
            data, "term string, estimate double, std_error double, n_obs bigint, r2_within double")


def fit_absorbed(rows: DataFrame, y: str, xs: Sequence[str], attributes: Sequence[str], *,
                 entity: str | None, period: str | None, cluster: str | None = None,
                 extra_k: int = 0) -> AbsorbedFit:
    """OLS of ``y`` on ``xs`` with absorbed entity and (period x attribute) effects.

    ``rows`` must be a balanced panel with attributes constant within an entity
    when ``entity`` is given.  ``cluster`` names a column for cluster-robust
    standard errors with the small-sample factor G/(G-1) * (n-1)/(n-K), where
    ``K = len(xs) + extra_k``.  The demeaned rows are checkpointed to the
    session's checkpoint folder, since several aggregations read them.
    """
    xs = list(xs)
    values = [y, *xs]
    base = rows.select(*[c for c in rows.columns])
    tilde = base.select("*", *[F.col(v).cast("double").alias(f"_t_{v}") for v in values])
    tilde = residualize_cells(tilde, [f"_t_{v}" for v in values], attributes, period)
    if entity:
        w = Window.partitionBy(entity)
        for v in values:
            tilde = tilde.withColumn(f"_t_{v}", F.col(f"_t_{v}") - F.avg(f"_t_{v}").over(w))
    tilde = tilde.checkpoint(eager=True)

    k = len(xs)
    sums = tilde.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f"_t_{xs[i]}") * F.col(f"_t_{xs[j]}")).alias(f"xx_{i}_{j}") for i in range(k) for j in range(k)],
        *[F.sum(F.col(f"_t_{xs[i]}") * F.col(f"_t_{y}")).alias(f"xy_{i}") for i in range(k)],
        F.sum(F.col(f"_t_{y}") * F.col(f"_t_{y}")).alias("yy")).first()
    n = int(sums["n"])
    xtx = np.array([[sums[f"xx_{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)], dtype=float)
    xty = np.array([sums[f"xy_{i}"] or 0.0 for i in range(k)], dtype=float)
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    yy = float(sums["yy"] or 0.0)

    resid = F.col(f"_t_{y}")
    for i, x in enumerate(xs):
        resid = resid - F.lit(float(beta[i])) * F.col(f"_t_{x}")
    fitted_rows = tilde.withColumn("residual", resid).withColumn("fitted", F.col(y) - F.col("residual"))
    # residual sum of squares from the sums already gathered: no extra pass over the rows
    ssr = max(yy - 2.0 * float(beta @ xty) + float(beta @ xtx @ beta), 0.0)
    r2 = 1.0 - ssr / yy if yy > 0 else None

    std_errors: list[float | None] = [None] * k
    if cluster:
        scores = (fitted_rows.groupBy(cluster)
                  .agg(*[F.sum(F.col(f"_t_{x}") * F.col("residual")).alias(f"s_{i}") for i, x in enumerate(xs)]))
        meat_row = scores.agg(F.count(F.lit(1)).alias("g"),
                              *[F.sum(F.col(f"s_{i}") * F.col(f"s_{j}")).alias(f"m_{i}_{j}")
                                for i in range(k) for j in range(k)]).first()
        g = int(meat_row["g"])
        meat = np.array([[meat_row[f"m_{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)], dtype=float)
        big_k = k + extra_k
        if g > 1 and n > big_k:
            bread = np.linalg.pinv(xtx)
            factor = g / (g - 1) * (n - 1) / (n - big_k)
            cov = factor * bread @ meat @ bread
            std_errors = [float(np.sqrt(max(cov[i, i], 0.0))) for i in range(k)]
    out_rows = fitted_rows.drop(*[f"_t_{v}" for v in values])
    return AbsorbedFit(xs, [float(b) for b in beta], std_errors, n, r2, out_rows)
