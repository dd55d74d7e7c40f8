"""Market-loan terms and rates that are missing, learned from the loans that show them.

Boosted trees see the loan's month, amount, sector, state, partners and earlier
loans; a bank for which they don't beat its usual value gets that value
(:mod:`merchantlens.operators.boosting`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.bins import MARKET_RATE_CUTS, rate_class, term_class
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.boosting import CLASS, NUMBER, Kind, holdout_errors, with_estimates
from merchantlens.plans.market import monthly_base_rate
from merchantlens.plans.offers import enriched_gap_table_df
from merchantlens.session import materialize
from merchantlens.sources import Lake

LOAN_KEY = ("root", "month", "credit", "bank")
CATEGORIES = ("sector2", "uf", "bank")
NUMBERS = ("month_index", "credit", "n_partners", "prior_debt_std", "prior_credit_median", "prior_credit_mean")
# Longer terms are rare and mostly other products, so the term model doesn't learn from them.
LONGEST_LEARNED_TERM = 60
TERM_BIN = 10
CLASS_HOLDOUT_PERCENT, TERM_HOLDOUT_PERCENT = 20, 10


def _loans(lake: Lake) -> DataFrame:
    return (enriched_gap_table_df(lake).withColumn("sector2", F.substring("cnae_main", 1, 2))
            .withColumn("month_index", F.year("month") * 12 + F.month("month")))


def _learned(rows: DataFrame, label: str, kind: Kind, numbers: tuple[str, ...], holdout_percent: int) -> DataFrame:
    rows = materialize(rows, f"known-{label}")
    return with_estimates(rows, label, kind, "bank", LOAN_KEY, CATEGORIES, numbers, holdout_percent)


def impute_terms_learned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Term class and rate class of the loans that miss one of them, known classes kept.

    A bank without any known loan gets the most frequent class of all banks.  Also writes
    ``impute_terms_learned_accuracy``: per bank and target the accuracy on hold-out loans, and
    that of always giving the bank's most frequent class.
    """
    lake = Lake(spark, source_dir)
    rows = _loans(lake).withColumn("term_class", term_class("term_months")).withColumn("rate_class", rate_class("implicit_rate"))
    for label in ("term_class", "rate_class"):
        rows = _learned(rows, label, CLASS, NUMBERS, CLASS_HOLDOUT_PERCENT)
    rows = materialize(rows, "learned-classes")
    errors = holdout_errors(rows, "term_class", CLASS, "bank").unionByName(holdout_errors(rows, "rate_class", CLASS, "bank"))
    lake.publish("impute_terms_learned_accuracy", errors.select(
        "bank", "target", "n_holdout", (1 - F.col("error")).alias("accuracy"), (1 - F.col("guess_error")).alias("majority_accuracy")))
    usual = rows.agg(F.mode("term_class", True).alias("term_class"), F.mode("rate_class", True).alias("rate_class")).first()
    return lake.publish("impute_terms_learned", rows.where("term_class IS NULL OR rate_class IS NULL").select(
        "root", "month", "bank", "credit",
        *[F.coalesce(c, f"{c}_estimate", F.lit(usual[c])).cast("int").alias(c) for c in ("term_class", "rate_class")],
        F.col("term_class").isNull().alias("term_predicted"), F.col("rate_class").isNull().alias("rate_predicted")))


def impute_terms_with_base_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loan with its term in months and its rate class, predicted where they are missing.

    Terms are learned first, by absolute error; the rate classes then use the term and the
    month's base rate.  A prediction is null only if the bank shows no value to learn from.
    ``term_estimate`` is the prediction for known terms that were held out.  Also writes
    ``impute_terms_with_base_rate_errors``: per bank the mean error of held-out terms in months and
    the share of held-out rate classes that were wrong, each beside that of the bank's usual value.
    """
    lake = Lake(spark, source_dir)
    rate = F.col("implicit_rate")
    # a rate on a cut belongs to the lower class here
    classes = F.when(rate.isNotNull(), sum((rate > cut).cast("int") for cut in MARKET_RATE_CUTS))
    rows = (_loans(lake).join(monthly_base_rate(lake), "month", "left").withColumn("rate_class", classes)
            .withColumn("learned_term", F.when(F.col("term_months") <= LONGEST_LEARNED_TERM, F.col("term_months"))))
    rows = _learned(rows, "learned_term", NUMBER, NUMBERS, TERM_HOLDOUT_PERCENT)
    rows = rows.withColumn("term", F.coalesce("term_months", "learned_term_estimate").cast("int"))
    rows = materialize(_learned(rows, "rate_class", CLASS, (*NUMBERS, "term", "base_rate"), TERM_HOLDOUT_PERCENT), "learned-rates")
    lake.publish("impute_terms_with_base_rate_errors", holdout_errors(rows, "learned_term", NUMBER, "bank").unionByName(
        holdout_errors(rows, "rate_class", CLASS, "bank")))
    return lake.publish("impute_terms_with_base_rate", rows.select(
        "root", "month", "bank", "credit", F.col("term").alias("term_months"), F.col("term_months").isNull().alias("term_predicted"),
        F.col("learned_term_holdout").alias("holdout"),
        F.when(F.col("learned_term_holdout"), F.col("learned_term_estimate").cast("double")).alias("term_estimate"),
        F.coalesce("rate_class", "rate_class_estimate").cast("int").alias("rate_class"), F.col("rate_class").isNull().alias("rate_predicted")))


def imputed_term_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known against predicted loan terms per bank in 10-month bins, with the error of the terms that were held out.

    The last bin goes up to 60 months.  Longer known terms are left out; predictions count in the nearest bin.
    """
    lake = Lake(spark, source_dir)
    rows = (lake.load("impute_terms_with_base_rate") if lake.has("impute_terms_with_base_rate")
            else impute_terms_with_base_rate(spark, source_dir))
    term, predicted = F.col("term_months"), F.col("term_predicted")
    last = LONGEST_LEARNED_TERM - TERM_BIN
    bins = (F.floor(F.greatest(F.least(term, F.lit(last)), F.lit(0)) / TERM_BIN) * TERM_BIN).cast("int")
    known = ~predicted & term.between(0, LONGEST_LEARNED_TERM)
    counts = rows.where(term.isNotNull() & (known | predicted)).groupBy("bank", bins.alias("bin_start")).agg(
        F.count_if(known).alias("n_known"), F.count_if(predicted).alias("n_predicted"), F.count_if(known & F.col("holdout")).alias("n_holdout"),
        F.avg(F.when(known & F.col("holdout"), F.abs(F.col("term_estimate") - term))).alias("holdout_error"))
    grid = rows.select("bank").distinct().select("bank", F.explode(F.sequence(F.lit(0), F.lit(last), F.lit(TERM_BIN))).alias("bin_start"))
    filled = grid.join(counts, ["bank", "bin_start"], "left").fillna(0, ["n_known", "n_predicted", "n_holdout"])
    share = lambda c: safe_ratio(F.col(c), F.sum(c).over(Window.partitionBy("bank")))
    return filled.select("bank", "bin_start", "n_known", share("n_known").alias("share_known"), "n_predicted",
                         share("n_predicted").alias("share_predicted"), "n_holdout", "holdout_error")
