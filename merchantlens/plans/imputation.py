"""Filling missing market-loan terms and rates, and scoring our offers against the loans.

Each loan of the enriched gap table that misses term and rate takes them from
the most similar loan of the same bank (equal month, partner class, sector
prefix, state, limit tier); then loans still missing the rate take it from the
most similar loan with equal term, without comparing pairs
(:mod:`merchantlens.operators.similarity`).  Learned values are in
:mod:`merchantlens.plans.learned_terms`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.bins import OFFER_RATE_CUTS, lane, rate_class
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.ranking import grouped_stats
from merchantlens.operators.similarity import best_donors, with_fills
from merchantlens.plans.offers import OWN_BANK, enriched_gap_table_df, latest_offer_per_root_month
from merchantlens.sources import Lake

ATTRIBUTES = ("month", "multi_partner", "sector2", "uf", "tier")
STAGE1_MIN_SCORE = 4
STAGE2_TERM_WEIGHT = 2
STAGE2_MIN_SCORE = 5
DONOR_TIE_BREAK = ("root", "month", "credit")
HOLDOUT_PERCENT = 10
SPLIT_SEED = 17
NEAR_LIMIT_RATIO = 0.9


def with_attributes(df: DataFrame) -> DataFrame:
    """Add the matching attributes: sector prefix and limit tier (lane)."""
    return (df.withColumn("sector2", F.substring("cnae_main", 1, 2))
            .withColumn("tier", lane("credit")))


def _donor_frame(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Donor columns renamed so they never clash with recipient columns."""
    return df.select("bank", *ATTRIBUTES, *[F.col(c) for c in DONOR_TIE_BREAK if c not in ATTRIBUTES],
                     *[F.col(c).alias(f"donor_{c}") for c in value_cols])


def impute_two_stage(rows: DataFrame) -> DataFrame:
    """Fill ``term_months`` and ``implicit_rate`` of ``rows`` in two stages; adds *_filled and flags.

    Stage 1: rows missing both take both from the best donor with both known
    (at least 4 of 5 attributes equal).  Stage 2: rows still missing the rate
    with a known or filled term take the rate from the best donor with a known
    rate, scoring 2 for an equal term plus one per equal attribute (at least 5).
    Donors are always original rows.
    """
    rows = with_attributes(rows)
    stage1_keys = ["bank", *ATTRIBUTES]
    donors1 = rows.where(F.col("term_months").isNotNull() & F.col("implicit_rate").isNotNull())
    recips1 = rows.where(F.col("term_months").isNull() & F.col("implicit_rate").isNull())
    fills1 = best_donors(recips1, _donor_frame(donors1, ["term_months", "implicit_rate"]), ["bank"], list(ATTRIBUTES),
                         {}, STAGE1_MIN_SCORE, list(DONOR_TIE_BREAK), ["donor_term_months", "donor_implicit_rate"])
    both_missing = F.col("term_months").isNull() & F.col("implicit_rate").isNull()
    out = (with_fills(rows, both_missing, stage1_keys, fills1)
           .withColumn("filled_term", F.col("term_months").isNull() & F.col("donor_term_months").isNotNull())
           .withColumn("term_filled", F.coalesce("term_months", "donor_term_months").cast("int"))
           .withColumn("rate_filled", F.coalesce("implicit_rate", "donor_implicit_rate"))
           .withColumn("filled_rate", F.col("implicit_rate").isNull() & F.col("donor_implicit_rate").isNotNull())
           .drop("donor_term_months", "donor_implicit_rate"))
    # stage 2 reads stage 1 several times: materialise it once (reliable checkpoint)
    out = out.checkpoint(eager=True)

    attrs2 = [*ATTRIBUTES, "term_key"]
    donors2 = rows.where(F.col("implicit_rate").isNotNull()).withColumn("term_key", F.col("term_months"))
    recips2 = (out.where(F.col("rate_filled").isNull() & F.col("term_filled").isNotNull())
               .withColumn("term_key", F.col("term_filled")))
    donor_frame2 = donors2.select("bank", *attrs2, *[F.col(c) for c in DONOR_TIE_BREAK if c not in attrs2],
                                  F.col("implicit_rate").alias("donor_rate"))
    fills2 = best_donors(recips2, donor_frame2, ["bank"], attrs2, {"term_key": STAGE2_TERM_WEIGHT}, STAGE2_MIN_SCORE,
                         list(DONOR_TIE_BREAK), ["donor_rate"])
    out = (with_fills(out, F.col("rate_filled").isNull() & F.col("term_filled").isNotNull(), ["bank", *ATTRIBUTES, "term_filled"], fills2)
           .withColumn("filled_rate", F.col("filled_rate") | F.col("donor_rate").isNotNull())
           .withColumn("rate_filled", F.coalesce("rate_filled", "donor_rate"))
           .drop("donor_rate", "sector2", "tier"))
    return out


def build_impute_terms(lake: Lake) -> DataFrame:
    filled = impute_two_stage(enriched_gap_table_df(lake))
    return filled.select("root", "month", "bank", "credit", "term_filled", "rate_filled", "filled_term", "filled_rate")


def imputed_table(lake: Lake) -> DataFrame:
    return lake.derived("impute_terms_by_similarity", lambda: build_impute_terms(lake))


def impute_terms_by_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market loans with term and rate filled from the most similar loan of the same bank.

    Written as the table the offer scoring jobs read.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("impute_terms_by_similarity", build_impute_terms(lake))


def impute_holdout_error(spark: SparkSession, source_dir: str, holdout_percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Accuracy of similarity imputation: hide term and rate of a hashed sample, impute, compare.

    One row per bank (and 'all'): hidden loans, how many got a term or rate,
    mean and median absolute errors of the filled term and rate.
    """
    lake = Lake(spark, source_dir)
    rows = enriched_gap_table_df(lake)
    known = F.col("term_months").isNotNull() & F.col("implicit_rate").isNotNull()
    bucket = F.pmod(F.xxhash64("root", "month", "credit", "bank", F.lit(SPLIT_SEED)), F.lit(100))
    rows = (rows.withColumn("holdout", known & (bucket < holdout_percent))
            .withColumn("true_term", F.col("term_months")).withColumn("true_rate", F.col("implicit_rate"))
            .withColumn("term_months", F.when(~F.col("holdout"), F.col("term_months")))
            .withColumn("implicit_rate", F.when(~F.col("holdout"), F.col("implicit_rate"))))
    checked = impute_two_stage(rows).where(F.col("holdout"))
    checked = (checked.withColumn("term_error", F.abs(F.col("term_filled") - F.col("true_term")))
               .withColumn("rate_error", F.abs(F.col("rate_filled") - F.col("true_rate"))))
    checked = checked.select("bank", "term_filled", "rate_filled", "term_error", "rate_error").checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("n_holdout"), F.count("term_filled").alias("n_term_filled"),
            F.count("rate_filled").alias("n_rate_filled"),
            F.avg("term_error").alias("mean_abs_error_term"), F.avg("rate_error").alias("mean_abs_error_rate")]
    medians = {"median_abs_error_term": "term_error", "median_abs_error_rate": "rate_error"}
    columns = ["bank", "n_holdout", "n_term_filled", "n_rate_filled", "mean_abs_error_term", "median_abs_error_term",
               "mean_abs_error_rate", "median_abs_error_rate"]
    per_bank = grouped_stats(checked, ["bank"], aggs, medians).select(*columns)
    overall = grouped_stats(checked, [], aggs, medians).select(F.lit("all").alias("bank"), *columns[1:])
    return per_bank.unionByName(overall)


# ---------------------------------------------------------------------------
# offer scoring

def scored_loans(lake: Lake) -> DataFrame:
    """Automatic-lane imputed loans with our latest offer of the month, points per dimension and score."""
    loans = imputed_table(lake).where(lane("credit") == "automatic")
    offers = latest_offer_per_root_month(lake)
    joined = loans.join(offers, ["root", "month"])
    offer_class = rate_class("interest_rate", OFFER_RATE_CUTS)
    loan_class = rate_class("rate_filled")
    limit_pt = F.coalesce(F.col("credit_limit") >= F.col("credit"), F.lit(False)).cast("int")
    term_pt = F.coalesce(F.col("maximum_term") >= F.col("term_filled"), F.lit(False)).cast("int")
    rate_pt = F.coalesce(offer_class < loan_class, F.lit(False)).cast("int")
    return (joined.withColumn("offer_rate_class", offer_class).withColumn("loan_rate_class", loan_class)
            .withColumn("score", (limit_pt + term_pt + rate_pt).cast("int"))
            .withColumn("filled", F.col("filled_term") | F.col("filled_rate"))
            .withColumn("bank_group", F.when(F.col("bank") == OWN_BANK, F.lit("own")).otherwise(F.lit("other"))))


def offer_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and money per score (0-3 points: our limit, term, rate better), filled or observed, per bank group."""
    lake = Lake(spark, source_dir)
    cells = (scored_loans(lake).groupBy("bank_group", "score", "filled")
             .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("credit").alias("credit_total")))
    w = Window.partitionBy("bank_group")
    return cells.withColumn("share", safe_ratio(F.col("credit_total"), F.sum("credit_total").over(w)))


def near_miss_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-score loans where our limit came within 10 % or our rate class matched, by bank."""
    lake = Lake(spark, source_dir)
    zero = scored_loans(lake).where(F.col("score") == 0)
    near_limit = F.coalesce(F.col("credit_limit") >= NEAR_LIMIT_RATIO * F.col("credit"), F.lit(False))
    same_class = F.coalesce(F.col("offer_rate_class") == F.col("loan_rate_class"), F.lit(False))
    either = near_limit | same_class
    return (zero.groupBy("bank")
            .agg(F.count_if(near_limit).alias("n_near_limit"), F.count_if(same_class).alias("n_same_rate_class"),
                 F.count_if(either).alias("n_either"),
                 F.coalesce(F.sum(F.when(either, F.col("credit"))), F.lit(0.0)).alias("credit_either"))
            .where(F.col("n_either") > 0)
            .orderBy(F.col("n_either").desc(), F.col("bank").asc()))

