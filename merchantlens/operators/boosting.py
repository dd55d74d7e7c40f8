"""Boosted trees that fill an unknown column, checked per group against a plain guess.

Rows fall into three parts by a hash of their key, so repeated rows stay
together: hold-out rows take no part in any decision and only grade the result;
checking rows end the training once further trees stop helping and decide, per
group, between the trees and the guess; the rest trains the trees.  The guess
is the group's median or most frequent class.  Training, checking and filling
are Spark jobs; only counts and up to a handful of classes reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most trees of a model; training ends earlier once a tree lowers the checking rows' loss by less than this share.
MOST_TREES, LEAST_GAIN = 400, 0.01
DEPTH = 3
SEED = 17
CHECKING_PERCENT = 20
Scorer = Callable[[DataFrame], DataFrame]


def fit_number(rows: DataFrame, label: str, bins: int) -> Scorer:
    """Trees for the distance of a whole number from the guess, by absolute error; steps are up to one unit a tree.

    Estimates stay within the known values.
    """
    least, most = rows.agg(F.min(label), F.max(label)).first()
    model = GBTRegressor(lossType="absolute", labelCol="_label", predictionCol="_distance", stepSize=1.0, maxDepth=DEPTH, maxBins=bins,
                         maxIter=MOST_TREES, validationTol=LEAST_GAIN, validationIndicatorCol="_checking", seed=SEED).fit(
        rows.withColumn("_label", (F.col(label) - F.col("_guess")).cast("double")))
    near = F.least(F.greatest(F.round(F.col("_guess") + F.col("_distance")), F.lit(least)), F.lit(most))
    return lambda df: model.transform(df).withColumn("_estimate", near).drop("_distance")


def fit_class(rows: DataFrame, label: str, bins: int) -> Scorer:
    """One tree model per class against the rest; the likeliest class wins, the smaller one on ties."""
    classes = sorted(row[0] for row in rows.where(~F.col("_checking")).select(label).distinct().collect())

    def fit(one: int):
        trees = GBTClassifier(labelCol="_label", predictionCol=f"_is_{one}", stepSize=0.3, maxDepth=DEPTH, maxBins=bins, maxIter=MOST_TREES,
                              validationTol=LEAST_GAIN, validationIndicatorCol="_checking", seed=SEED)
        return trees.setRawPredictionCol(f"_raw_{one}").setProbabilityCol(f"_chance_{one}").fit(
            rows.withColumn("_label", (F.col(label) == one).cast("double")))

    with ThreadPoolExecutor(len(classes)) as pool:
        models = list(pool.map(fit, classes))

    def score(df: DataFrame) -> DataFrame:
        for model in models:
            df = model.transform(df)
        chances = F.array(*[vector_to_array(f"_chance_{one}")[1] for one in classes])
        likeliest = F.element_at(F.array(*map(F.lit, classes)), F.array_position(chances, F.array_max(chances)).cast("int"))
        return df.withColumn("_estimate", likeliest).drop(*[f"_{kind}_{one}" for kind in ("is", "raw", "chance") for one in classes])

    return score


@dataclass(frozen=True)
class Kind:
    """How a sort of column is guessed, learned and graded."""

    guess: Callable[[Column], Column]
    fit: Callable[[DataFrame, str, int], Scorer]
    error: Callable[[Column, Column], Column]


NUMBER = Kind(lambda c: F.round(F.median(c)), fit_number, lambda a, b: F.abs(a - b).cast("double"))
CLASS = Kind(lambda c: F.mode(c, True), fit_class, lambda a, b: (a != b).cast("double"))


def with_estimates(rows: DataFrame, label: str, kind: Kind, group: str, key: Sequence[str], categories: Sequence[str],
                   numbers: Sequence[str], holdout_percent: int) -> DataFrame:
    """``rows`` with ``<label>_estimate``, ``<label>_guess`` and ``<label>_holdout``.

    Rows with a null ``label`` are the unknown ones; every row gets an estimate, which is null only
    if its group has no known row.  A group whose known rows would all be held out holds none out.
    Null numbers count as -1 and null categories as one of their own.  ``rows`` is read several
    times, so it should be a written table.
    """
    known = F.col(label).isNotNull()
    place = F.pmod(F.xxhash64(*key, F.lit(SEED)), F.lit(100))
    guesses = rows.where(known).groupBy(group).agg(kind.guess(F.when(place >= holdout_percent, F.col(label))).alias("_rest"),
                                                   kind.guess(F.col(label)).alias("_whole"))
    columns = rows.columns
    rows = (rows.join(guesses, group, "left")
            .withColumn("_guess", F.coalesce("_rest", "_whole"))
            .withColumn("_holdout", known & (place < holdout_percent) & F.col("_rest").isNotNull())
            .withColumn("_checking", place < holdout_percent + CHECKING_PERCENT)
            .withColumns({f"_number_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in numbers}))
    indexer = StringIndexer(inputCols=list(categories), outputCols=[f"_index_{c}" for c in categories], handleInvalid="keep").fit(rows)
    # every category needs a bin of its own, and one more stands for null
    bins = max(32, 1 + max(map(len, indexer.labelsArray)))
    parts = [*[f"_number_{c}" for c in numbers], *[f"_index_{c}" for c in categories]]
    rows = VectorAssembler(inputCols=parts, outputCol="features").transform(indexer.transform(rows))

    learned = rows.where(known & ~F.col("_holdout"))
    sizes = learned.agg(F.count_if("_checking"), F.count_if(~F.col("_checking"))).first()
    value = F.col("_guess")
    if min(sizes):
        score = kind.fit(learned, label, bins)
        gain = kind.error(F.col("_guess"), F.col(label)) - kind.error(F.col("_estimate"), F.col(label))
        # the trees have to win by more than chance would give
        better = score(learned.where("_checking")).groupBy(group).agg(
            (F.avg(gain) > F.stddev_samp(gain) / F.sqrt(F.count(gain))).alias("_better"))
        rows = score(rows).join(better, group, "left")
        value = F.when(F.col("_better") & F.col("_guess").isNotNull(), F.col("_estimate")).otherwise(F.col("_guess"))
    return rows.select(*columns, value.alias(f"{label}_estimate"), F.col("_guess").alias(f"{label}_guess"),
                       F.col("_holdout").alias(f"{label}_holdout"))


def holdout_errors(rows: DataFrame, label: str, kind: Kind, group: str) -> DataFrame:
    """Mean error of the estimates and of the plain guess over the hold-out rows, per group."""
    held = rows.where(f"{label}_holdout")
    return held.groupBy(group).agg(F.lit(label).alias("target"), F.count(F.lit(1)).alias("n_holdout"),
                                   F.avg(kind.error(F.col(f"{label}_estimate"), F.col(label))).alias("error"),
                                   F.avg(kind.error(F.col(f"{label}_guess"), F.col(label))).alias("guess_error"))
