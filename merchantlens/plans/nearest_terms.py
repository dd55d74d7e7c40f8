"""Missing terms and rates of market loans, taken from the most similar loan of the same bank.

Attributes that name something must be equal, while a company's start year and
a loan's term count by their distance (:mod:`merchantlens.operators.nearest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.operators.nearest import nearest_donors
from merchantlens.operators.ranking import grouped_stats, join_on_keys
from merchantlens.plans.offers import enriched_gap_table_df
from merchantlens.session import materialize
from merchantlens.sources import Lake

EQUAL = ("month", "multi_partner", "cnae_main", "uf")
LAST_YEAR = 2025
TERM_MIN_POINTS, RATE_MIN_POINTS = 3, 2
# Points lost between the shortest and the longest known term of a bank; start years lose one.
TERM_POINTS = 2
# More than all equal attributes together: such a step rules a donor out.
OUT_OF_REACH = 100


def with_distances(loans: DataFrame) -> DataFrame:
    """``loans`` with what an equal attribute and a step in start year or term are worth in their bank.

    A year loses 1 / (``LAST_YEAR`` - the bank's first start year) points and a month of term 2 / (range of
    the bank's known terms); on their common denominator, ``point``, all three are whole numbers.
    """
    spans = loans.groupBy("bank").agg((F.lit(LAST_YEAR) - F.min("start_year")).alias("years"),
                                      (F.max("term_months") - F.min("term_months")).alias("terms"))
    years, terms = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(1)).cast("long") for c in ("years", "terms"))
    point = years * terms
    spans = spans.select("bank", point.alias("point"), F.when(F.col("years") > 0, terms).otherwise(point * OUT_OF_REACH).alias("year_step"),
                         (years * TERM_POINTS).alias("term_step"))
    return loans.join(spans, "bank")


def fill_from_nearest(loans: DataFrame) -> DataFrame:
    """``loans`` with ``term_estimate``, ``term_filled`` and ``rate_filled``.

    The estimate is the term of the most similar other loan that has one, for known terms too.  A missing
    rate comes from the most similar loan with both values, which may be further away if its term is
    near.  Loans of companies without a start year match none.
    """
    loans = materialize(with_distances(loans), "loans-with-distances")
    dated, known = loans.where("start_year is not null"), F.col("term_months").isNotNull()
    term_donor, rate_donor = ("root", "month", "credit", "term_months"), ("root", "month", "credit", "implicit_rate")
    terms = nearest_donors(dated, dated.where(known), ["bank"], EQUAL, {"start_year": "year_step"}, "point", TERM_MIN_POINTS, term_donor, own=True)
    key = ["bank", *EQUAL, "start_year", "root", "credit", "term_months"]
    loans = join_on_keys(loans, terms.select(*key, F.col("donor.term_months").alias("term_estimate")), key, "left")
    loans = materialize(loans.withColumn("term_filled", F.coalesce("term_months", "term_estimate")), "loans-with-terms")

    wanted = loans.where("implicit_rate is null and term_filled is not null and start_year is not null").withColumn("term", F.col("term_filled"))
    donors = loans.where(known & F.col("implicit_rate").isNotNull() & F.col("start_year").isNotNull()).withColumn("term", F.col("term_months"))
    rates = nearest_donors(wanted, donors, ["bank"], EQUAL, {"start_year": "year_step", "term": "term_step"}, "point", RATE_MIN_POINTS, rate_donor)
    key = ["bank", *EQUAL, "start_year", "term_filled"]
    rates = rates.withColumnRenamed("term", "term_filled").select(*key, F.col("donor.implicit_rate").alias("_rate"))
    return join_on_keys(loans, rates, key, "left").withColumn("rate_filled", F.coalesce("implicit_rate", "_rate")).drop(
        "_rate", "point", "year_step", "term_step")


def nearest_loan_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market loans with term and rate filled from the bank's most similar loan, numbers compared by distance.

    Known terms get an estimate as well.  Their mean and median absolute error, per bank and for ``all``, is
    written as ``nearest_loan_terms_error``.
    """
    lake = Lake(spark, source_dir)
    filled = lake.publish("nearest_loan_terms", fill_from_nearest(enriched_gap_table_df(lake)).select(
        "root", "month", "bank", "credit", "term_months", "term_estimate", "term_filled", "rate_filled"))
    errors = filled.where("term_months is not null and term_estimate is not null").select(
        F.explode(F.array("bank", F.lit("all"))).alias("bank"), F.abs(F.col("term_estimate") - F.col("term_months")).alias("error"))
    lake.publish("nearest_loan_terms_error", grouped_stats(
        errors, ["bank"], [F.count("*").alias("n_loans"), F.avg("error").alias("mean_abs_error")], {"median_abs_error": "error"}))
    return filled
