"""Exact medians, ranks and preceding rows against pandas and plain windows, with a hot group, a null group and an all-null group."""

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from merchantlens.operators.ranking import exact_quantiles, grouped_medians, grouped_stats, preceding_rows_stats, ranked


def frame(seed=7):
    rng = np.random.default_rng(seed)
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], size=4001)
    x = rng.normal(100, 30, size=4001).round(3)
    x[rng.random(4001) < 0.1] = np.nan
    y = rng.integers(0, 7, size=4001).astype(float)
    pdf = pd.DataFrame({"g": groups, "x": x, "y": y})
    extra = pd.DataFrame({"g": ["empty", "pair", "pair"], "x": [np.nan, 1.0, 4.0], "y": [np.nan, 2.0, 2.0]})
    return pd.concat([pdf, extra], ignore_index=True)


def test_grouped_stats_match_pandas(spark):
    pdf = frame()
    rows = [(g, None if pd.isna(x) else float(x), None if pd.isna(y) else float(y))
            for g, x, y in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(7)
    got = {r.g: r for r in grouped_stats(df, ["g"], [F.count("*").alias("n"), F.avg("x").alias("mean")], {"mx": "x", "my": "y"}).collect()}
    by_group = pdf.assign(g=pdf["g"].where(pdf["g"].notna(), None)).groupby("g", dropna=False)[["x", "y"]]
    sizes = by_group.size()
    assert set(got) == {None if pd.isna(k) else k for k in sizes.index}
    for k, (mx, my) in by_group.median().iterrows():
        row = got[None if pd.isna(k) else k]
        assert row.n == (sizes[k] if not pd.isna(k) else pdf["g"].isna().sum())
        assert (row.mx is None and pd.isna(mx)) or abs(row.mx - mx) < 1e-9
        assert (row.my is None and pd.isna(my)) or abs(row.my - my) < 1e-9
    assert (got["pair"].mx, got["pair"].my) == (2.5, 2.0) and (got["empty"].mx, got["empty"].my) == (None, None)


def test_global_median_is_one_row(spark):
    pdf = frame(11)
    df = spark.createDataFrame([(None if pd.isna(x) else float(x),) for x in pdf["x"]], "x double")
    (row,) = grouped_stats(df, [], [F.count("*").alias("n")], {"mx": "x"}).collect()
    assert row.n == len(pdf) and abs(row.mx - pdf["x"].median()) < 1e-9
    (empty,) = grouped_stats(df.limit(0), [], [F.count("*").alias("n")], {"mx": "x"}).collect()
    assert tuple(empty) == (0, None)


def test_quantiles_match_percentile(spark):
    """A value that fills most of a group, spread over many input partitions, beside values that are all different."""
    df = spark.range(2_000_000, numPartitions=16).select((F.col("id") % 3 == 0).alias("g"), F.when(F.col("id") % 5 > 0, 7.5).otherwise(F.col("id") * 1.0).alias("v"))
    probs = [0.0, 0.1, 0.5, 0.81, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    want = {(r.g, p): q for r in df.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect() for p, q in zip(probs, r.q)}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert grouped_medians(df.where("g is null"), ["g"], {"m": "v"}).count() == 0


def plain_window(df, keys, order, depth, stats):
    before = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(-depth, -1)
    return df.select("*", *[stat().over(before).alias(name) for name, stat in stats.items()])


def test_preceding_rows_equal_a_plain_window(spark):
    rng = np.random.default_rng(5)
    n = 3000
    # made-up loans: a hot key with most rows, repeated order values, null rates
    keys = rng.choice(["hot", "hot", "hot", "a", "b", None], size=n)
    month = rng.integers(1, 13, size=n)
    credit = rng.integers(1, 6, size=n).astype(float) * 1000
    rate = np.where(rng.random(n) < 0.2, np.nan, rng.integers(1, 4, size=n) / 100)
    rows = [(k, int(m), float(c), None if np.isnan(r) else float(r), float(c) * 2) for k, m, c, r in zip(keys, month, credit, rate)]
    df = spark.createDataFrame(rows, "k string, m int, credit double, rate double, debt double")
    stats = {"sd": lambda: F.stddev_samp("debt"), "med": lambda: F.percentile(F.col("credit"), F.lit(0.5)),
             "mean": lambda: F.avg("credit"), "n": lambda: F.count("credit")}
    order = ["m", "credit", "rate", "debt"]
    rounded = ["k", "m", "credit", "rate", "debt", "med", "n", F.round("mean", 6).alias("mean"), F.round("sd", 4).alias("sd")]
    for depth in (3, 700):  # more rows than a range holds
        got, want = (f(df, ["k"], order, depth, stats).select(rounded) for f in (preceding_rows_stats, plain_window))
        assert got.count() == n and got.exceptAll(want).count() == 0
    assert preceding_rows_stats(df.limit(0), ["k"], order, 3, stats).count() == 0


def test_ranks_with_a_column_outside_the_order(spark):
    n = 2_000_000
    df = spark.range(n, numPartitions=8).select(F.xxhash64("id").alias("value"), F.col("id").cast("string").alias("note"))
    got = ranked(df, ["value"]).agg(F.count_distinct("_rank"), F.min("_rank"), F.max("_rank"), F.max("_group_n")).first()
    assert tuple(got) == (n, 0, n - 1, n)


def test_preceding_rows_of_large_groups(spark):
    df = spark.range(200_000, numPartitions=8).select((F.col("id") % 2).alias("k"), F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("note"))
    got, want = (f(df, ["k"], ["v"], 2, {"low": lambda: F.min("v")}) for f in (preceding_rows_stats, plain_window))
    assert got.exceptAll(want).count() == 0 and got.count() == 200_000
