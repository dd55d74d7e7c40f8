"""Most similar donor when some attributes must be equal and others lie at a distance.

The similarity of two rows of a block counts their equal attributes and loses a
share of a point for each step between their numbers.  Pairs are never formed:
for each set of attributes that can reach the threshold, donors become cells
(one per combination of numbers), and a running minimum along each number finds
the nearest cell below and above every value asked for.  Its work grows with the
rows and the distinct values, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlens.operators.similarity import scoring_subsets, subset_keys

_GROUP = ("_subset", "_key")


def _nearest_along(cells: DataFrame, line: Sequence[str], number: str, weight: str, others_only: bool) -> Column:
    """Cheapest donor from any cell of the same ``line``, its cost raised by ``weight`` per step of ``number``."""
    def best(sign: int) -> Column:
        order = F.col(number) if sign > 0 else F.desc(number)
        frame = Window.partitionBy(*line).orderBy(order).rangeBetween(Window.unboundedPreceding, -int(others_only))
        level = sign * F.col(weight) * F.col(number)
        found = F.min(F.when(F.col("_best").isNotNull(), F.struct((F.col("_best.cost") - level).alias("cost"), F.col("_best.donor").alias("donor")))).over(frame)
        return F.when(found.isNotNull(), F.struct((found["cost"] + level).alias("cost"), found["donor"].alias("donor")))

    return F.least(best(1), best(-1))


def nearest_donors(recipients: DataFrame, donors: DataFrame, block: Sequence[str], equal: Sequence[str], distances: Mapping[str, str],
                   unit: str, min_points: int, donor: Sequence[str], own: bool = False) -> DataFrame:
    """Distinct recipients with ``donor``, the most similar donor row of their block; those without one are left out.

    An equal, non-null ``equal`` attribute counts one point, worth ``unit``; each step between two numbers costs
    the column that ``distances`` names for them.  ``unit`` and costs are whole-number columns that are constant within a
    block, so equal similarities are found exactly; they go to the smallest ``donor`` (a tuple of columns).  At least
    ``min_points`` are needed.  Numbers must not be null.  With ``own`` recipients are donors too and never
    choose themselves, though they may choose an equal copy; this works for one distance.
    """
    if own and len(distances) != 1:
        raise ValueError("rows can only be kept from choosing themselves along one distance")
    numbers, weights = list(distances), list(distances.values())
    subsets = scoring_subsets(equal, {}, min_points)
    cell = [*_GROUP, *numbers, *weights]
    identity = [*block, *equal, *numbers, *weights, unit, *([c for c in donor if c not in (*block, *equal, *numbers)] if own else [])]
    asked = subset_keys(recipients.select(*identity).distinct(), block, subsets)
    offers = subset_keys(donors.select(*{*block, *equal, *numbers, *weights}, F.struct(*donor).alias("donor")), block, subsets)
    if own:  # the two smallest donors of each cell, in case one of them is the recipient
        place = F.row_number().over(Window.partitionBy(*cell).orderBy("donor"))
        cells = offers.withColumn("_place", place).where("_place <= 2").groupBy(*cell).agg(
            F.min(F.when(F.col("_place") == 1, F.col("donor"))).alias("donor"), F.min(F.when(F.col("_place") == 2, F.col("donor"))).alias("_second"))
    else:
        cells = offers.groupBy(*cell).agg(F.min("donor").alias("donor"))
    best = cells.select(*cell, F.struct(F.lit(0).cast("long").alias("cost"), "donor").alias("_best"))
    for i, number in enumerate(numbers):
        # numbers before this one have the values asked for, those after it the donors' values
        line = [*_GROUP, *numbers[:i], *numbers[i + 1:]]
        wanted = asked.select(*_GROUP, *numbers[:i + 1]).distinct().join(best.select(*line, *weights).distinct(), [*_GROUP, *numbers[:i]])
        both = best.withColumn("_asked", F.lit(False)).unionByName(wanted.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
        best = both.withColumn("_best", _nearest_along(both, line, number, weights[i], own)).where("_asked").drop("_asked")
    found = asked.join(best.drop(*weights), [*_GROUP, *numbers], "left")
    options = [F.struct((F.col("_best.cost") - F.col("_score") * F.col(unit)).alias("loss"), F.col("_best.donor").alias("donor"))]
    if own:
        found = found.join(cells.drop(*weights), [*_GROUP, *numbers], "left")
        other = F.when(F.col("donor").eqNullSafe(F.struct(*donor)), F.col("_second")).otherwise(F.col("donor"))
        options.append(F.struct((-F.col("_score") * F.col(unit)).alias("loss"), other.alias("donor")))
    choices = found.select(*identity, F.explode(F.array(*options)).alias("_choice")).where(
        F.col("_choice.donor").isNotNull() & (-F.col("_choice.loss") >= min_points * F.col(unit)))
    return choices.groupBy(*identity).agg(F.min("_choice").alias("_choice")).select(*identity, F.col("_choice.donor").alias("donor"))
