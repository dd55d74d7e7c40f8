"""Binning rules used by the credit reports: lanes, term and rate classes, rating and size bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit lanes by amount: automatic up to 500 thousand, specialised up to 50 million.
AUTOMATIC_LANE_MAX = 500_000.0
SPECIALISED_LANE_MAX = 50_000_000.0
LANES = ("automatic", "specialised")

# Rate class cuts (monthly rate): market loans and own offers use slightly different cuts.
MARKET_RATE_CUTS = (0.035, 0.05, 0.065)
OFFER_RATE_CUTS = (0.0349, 0.0499, 0.0649)

# Term class cuts in months: <= 12, <= 24, above.
TERM_CUTS = (12, 24)

# Commercial size bands by first-month volume, upper bounds of bands 1..7 (band 8 above).
COMMERCIAL_BAND_UPPER = (5_000, 20_000, 50_000, 100_000, 250_000, 500_000, 1_000_000)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lane(amount) -> Column:
    """'automatic' for 0 < x <= 500k, 'specialised' for 500k < x <= 50M, else null."""
    x = _col(amount)
    return (F.when((x > 0) & (x <= AUTOMATIC_LANE_MAX), F.lit("automatic"))
            .when((x > AUTOMATIC_LANE_MAX) & (x <= SPECIALISED_LANE_MAX), F.lit("specialised")))


def lanes_frame(spark):
    return spark.createDataFrame([(name,) for name in LANES], "lane string")


def rate_class(rate, cuts: Sequence[float] = MARKET_RATE_CUTS) -> Column:
    """0 below the first cut, 1 below the second, 2 below the third, else 3; null stays null."""
    r = _col(rate)
    expr = F.when(r.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(r < cut, F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def term_class(term, cuts: Sequence[int] = TERM_CUTS) -> Column:
    """0 if term <= 12, 1 if <= 24, else 2; null stays null."""
    t = _col(term)
    expr = F.when(t.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(t <= cut, F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def rating_group_11(rating) -> Column:
    """0 for 0, k for (k-1, k] up to 9, 10 above 9; negative or null gives null."""
    r = _col(rating)
    return (F.when(r.isNull() | (r < 0), F.lit(None).cast("int"))
            .when(r > 9, F.lit(10))
            .otherwise(F.ceil(r).cast("int")))


def rating_band_5(rating) -> Column:
    """0 = no rating, 1 for [0, 2.5], 2 for (2.5, 5], 3 for (5, 7.5], 4 above 7.5."""
    r = _col(rating)
    return (F.when(r.isNull(), F.lit(0))
            .when(r <= 2.5, F.lit(1))
            .when(r <= 5.0, F.lit(2))
            .when(r <= 7.5, F.lit(3))
            .otherwise(F.lit(4)))


def size_class(credit) -> Column:
    """'small' up to 15 thousand, 'medium' below 100 thousand, else 'large'."""
    x = _col(credit)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x <= 15_000, F.lit("small"))
            .when(x < 100_000, F.lit("medium"))
            .otherwise(F.lit("large")))


def commercial_band(value) -> Column:
    x = _col(value)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for i, upper in enumerate(COMMERCIAL_BAND_UPPER):
        expr = expr.when(x <= upper, F.lit(i + 1))
    return expr.otherwise(F.lit(len(COMMERCIAL_BAND_UPPER) + 1))


def fixed_width_bin(value, width: float) -> Column:
    """Start of the fixed-width bin holding ``value``: floor(x / width) * width."""
    return F.floor(_col(value) / F.lit(float(width))).cast("double") * F.lit(float(width))
