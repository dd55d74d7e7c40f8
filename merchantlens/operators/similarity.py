"""Best-donor matching by counts of equal attributes, without comparing pairs.

A recipient takes values from the donor (same block, e.g. same bank) with the
highest score, where the score counts equal, non-null attributes (some with a
weight), above a threshold.  Ties go to the smallest donor tie-break key.

Every subset of attributes that reaches the threshold is a key.  Donors are
reduced to the first one per key, so each recipient meets at most one donor a
subset, and the heaviest subset that finds a donor decides: a donor that
agreed on more would have been found by a heavier one.  The result equals the
all-pairs answer, while the work grows in line with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TOKEN = "\u0000"


def signature(cols: Sequence[str]) -> Column:
    """Null-safe text key of several columns (null is its own token)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols])


def scoring_subsets(attributes: Sequence[str], weights: dict[str, int], min_score: int) -> list[tuple[int, tuple[str, ...]]]:
    """Every subset of ``attributes`` whose weight (1 each unless given) reaches ``min_score``, with that weight."""
    subsets = chain.from_iterable(combinations(attributes, k) for k in range(1, len(attributes) + 1))
    scored = ((sum(weights.get(a, 1) for a in subset), subset) for subset in subsets)
    return [(score, subset) for score, subset in scored if score >= min_score]


def subset_keys(df: DataFrame, block: Sequence[str], subsets: Sequence[tuple[int, tuple[str, ...]]]) -> DataFrame:
    """One row per (row, subset) whose subset attributes are all non-null: its score and its key of block and values."""
    entries = [F.struct(F.lit(score).alias("_score"), F.lit(i).alias("_subset"),
                        F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in subset]), lambda known: known),
                               signature([*block, *subset])).alias("_key"))
               for i, (score, subset) in enumerate(subsets)]
    return df.select("*", F.inline(F.array(*entries))).where(F.col("_key").isNotNull())


def best_donors(recipients: DataFrame, donors: DataFrame, block: Sequence[str], attributes: Sequence[str],
                weights: dict[str, int], min_score: int, tie_break: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Best donor values per distinct recipient signature.

    ``recipients`` and ``donors`` carry ``block`` and ``attributes`` columns;
    donors also ``tie_break`` and ``take`` columns.  Returns one row per
    matched recipient signature: ``_sig`` plus the ``take`` values of its best
    donor.
    """
    keys = [*block, *attributes]
    subsets = scoring_subsets(attributes, weights, min_score)
    first = F.min(F.struct(*[F.col(c) for c in tie_break], *[F.col(c) for c in take]))
    offers = (subset_keys(donors.groupBy(*keys).agg(first.alias("_best")), block, subsets)
              .groupBy("_subset", "_key").agg(F.min("_best").alias("_best")))
    wanted = subset_keys(recipients.select(*keys).distinct().withColumn("_sig", signature(keys)), block, subsets)
    best = wanted.select("_sig", "_score", "_subset", "_key").join(offers, ["_subset", "_key"]).groupBy("_sig").agg(
        F.min(F.struct((-F.col("_score")).alias("_neg"), F.col("_best"))).alias("_win"))
    return best.select("_sig", *[F.col(f"_win._best.{c}").alias(c) for c in take])


def with_fills(rows: DataFrame, wants: Column, keys: Sequence[str], fills: DataFrame) -> DataFrame:
    """``rows`` with the ``fills`` of their signature where ``wants`` holds; other rows take no part in the join."""
    wants = F.coalesce(wants, F.lit(False))
    filled = rows.where(wants).withColumn("_sig", signature(keys)).join(fills, "_sig", "left").drop("_sig")
    return filled.unionByName(rows.where(~wants), allowMissingColumns=True)
