"""Own offers against the market: lanes, terms, gaps, ratings, delinquency and refusal reasons.

Every report joins market loans (keyed by 8-digit root and month) or own
offers (keyed by document and month) to the merchant's principal bank.

Scale notes
-----------
* Loans and offers are pre-aggregated to (key, month, lane) before they meet
  the principal-bank table wherever the report only needs sums and counts.
* Latest-run / latest-offer picks are ``row_number() = 1`` windows, planned
  with a partial group limit ahead of the shuffle.
* The as-of rating (latest run at or before a disbursement) is an equi-join
  on document plus a time filter and a top-1 per loan; adaptive execution
  splits a document with very many runs (skew join).
* Medians are exact (counts per value, sorted across the cluster); the approximate report uses
  ``percentile_approx`` with an accuracy far inside its 1 % rank tolerance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.bins import LANES, lane
from merchantlens.functions.ids import canonical_root, is_head_office, root_of
from merchantlens.functions.months import in_months, month_literal, month_of, next_month
from merchantlens.functions.text import is_blank, norm_label, rating_number
from merchantlens.operators.agg import pct_of, safe_ratio
from merchantlens.operators.ranking import grouped_stats, preceding_rows_stats
from merchantlens.operators.select import last_non_null_per_column, top_per_key
from merchantlens.plans.competition import active_principal_banks, principal_bank_table
from merchantlens.sources import Lake

MARKET_FIRST_MONTH = dt.date(2024, 1, 1)
MARKET_LAST_MONTH = dt.date(2025, 11, 1)
DELINQUENCY_LAST_MONTH = dt.date(2025, 8, 1)
REASONS_FIRST_MONTH = dt.date(2025, 1, 1)
MIN_LOANS_PER_REASON = 10
FIRST_LOAN_YEAR = 2025
OWN_BANK = "Conta Propria"
TARGET_BANKS = ("Aurora", "Meridiano", "Horizonte")
TARGET_MONTH = dt.date(2025, 11, 1)
SCORED_TURNOVER_SOURCE = "acquirer"
BACKTEST_CUT = dt.date(2025, 6, 1)
BACKTEST_LAST_MONTH = dt.date(2025, 11, 1)
LIMIT_BIN_WIDTH = 50_000.0
TERM_BIN_WIDTH = 10.0
APPROX_MEDIAN_ACCURACY = 10_000  # rank error about 1/accuracy of n
PRIOR_LOANS = 3  # loans before each market loan that its prior statistics read


# ---------------------------------------------------------------------------
# shared inputs

def principal_by_root(lake: Lake) -> DataFrame:
    """Active principal-bank rows with the document's root, keyed for joins with market loans."""
    return active_principal_banks(lake).withColumn("root", root_of("document"))


def market_loans(lake: Lake, first=MARKET_FIRST_MONTH, last=MARKET_LAST_MONTH) -> DataFrame:
    """Market loans in [first, last] with the root padded to 8 digits and the month key."""
    loans = lake.read("market_loans")
    if first is not None:
        loans = loans.where(F.col("reference_date") >= month_literal(first))
    if last is not None:
        loans = loans.where(F.col("reference_date") < F.lit(next_month(last)))
    return (loans.withColumn("root", canonical_root("root_document_number"))
            .withColumn("month", month_of("reference_date")))


def disbursed_offers(lake: Lake) -> DataFrame:
    """Own offers that were disbursed, exact repeated rows once, with the disbursement month."""
    offers = lake.read("credit_offers").where(F.col("disbursed_at").isNotNull()).distinct()
    return offers.withColumn("month", month_of("disbursed_at"))


def latest_offer_per_root_month(lake: Lake) -> DataFrame:
    """Latest head-office company offer per (root, month of upload); ties go to the largest offer id."""
    offers = lake.read("credit_offers", "offer_id", "customer_document", "customer_document_type",
                       "uploaded_at", "credit_limit", "interest_rate", "maximum_term")
    offers = (offers.where((F.col("customer_document_type") == "CNPJ") & is_head_office("customer_document"))
              .withColumn("root", root_of("customer_document"))
              .withColumn("month", month_of("uploaded_at")))
    latest = top_per_key(offers, ["root", "month"], [F.col("uploaded_at").desc(), F.col("offer_id").desc()])
    return latest.select("root", "month", "offer_id", "credit_limit", "interest_rate", "maximum_term")


def policy_runs(lake: Lake, *columns: str) -> DataFrame:
    return lake.read("policy_runs", *columns) if columns else lake.read("policy_runs")


def rating_per_root_month(lake: Lake) -> DataFrame:
    """Rating number of the latest policy run of any document of a root in a month."""
    runs = policy_runs(lake, "run_id", "document", "processed_at", "credit_rating")
    runs = runs.withColumn("root", root_of("document")).withColumn("month", month_of("processed_at"))
    latest = top_per_key(runs, ["root", "month"], [F.col("processed_at").desc(), F.col("run_id").desc()])
    return latest.select("root", "month", rating_number("credit_rating").alias("rating"))


def loans_with_bank(lake: Lake, first=MARKET_FIRST_MONTH, last=MARKET_LAST_MONTH) -> DataFrame:
    """Market loans in the month range joined to the principal bank of their (root, month), with lane."""
    pb = principal_by_root(lake).select("root", "month", "bank", "acquirer_a_active_30d", "acquirer_b_active_30d")
    loans = market_loans(lake, first, last).withColumn("lane", lane("credit"))
    return loans.join(pb, ["root", "month"])


def bank_lane_grid(lake: Lake) -> DataFrame:
    """Every bank that is some merchant's active principal bank, times both lanes (small)."""
    banks = active_principal_banks(lake).select("bank").distinct()
    return banks.select("bank", F.explode(F.array(*[F.lit(name) for name in LANES])).alias("lane"))


# ---------------------------------------------------------------------------
# lane comparisons

def _own_by_document_month_lane(lake: Lake, first, last) -> DataFrame:
    own = disbursed_offers(lake).where(in_months("month", first, last))
    own = own.withColumn("lane", lane("credit_amount")).where(F.col("lane").isNotNull())
    return (own.groupBy(F.col("customer_document").alias("document"), "month", "lane")
            .agg(F.sum("credit_amount").alias("own_amount"), F.count(F.lit(1)).alias("own_n")))


def _market_by_root_month_lane(lake: Lake, first, last) -> DataFrame:
    loans = market_loans(lake, first, last).withColumn("lane", lane("credit")).where(F.col("lane").isNotNull())
    return (loans.groupBy("root", "month", "lane")
            .agg(F.sum("credit").alias("market_amount"), F.count(F.lit(1)).alias("market_n")))


def _lane_sides(lake: Lake, first, last, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    pb = principal_by_root(lake).select(
        "document", "root", "month", "bank",
        F.coalesce("acquirer_a_active_30d", F.lit(False)).alias("acquirer_a_active_30d"),
        F.coalesce("acquirer_b_active_30d", F.lit(False)).alias("acquirer_b_active_30d"))
    own = (_own_by_document_month_lane(lake, first, last).join(pb, ["document", "month"])
           .groupBy(*keys).agg(F.sum("own_amount").alias("own_amount"), F.sum("own_n").alias("own_n")))
    market = (_market_by_root_month_lane(lake, first, last).join(pb, ["root", "month"])
              .groupBy(*keys).agg(F.sum("market_amount").alias("market_amount"),
                                  F.sum("market_n").alias("market_n")))
    return own, market


def _zero_fill(df: DataFrame) -> DataFrame:
    return (df.withColumn("own_amount", F.coalesce("own_amount", F.lit(0.0)))
            .withColumn("own_n", F.coalesce("own_n", F.lit(0)).cast("bigint"))
            .withColumn("market_amount", F.coalesce("market_amount", F.lit(0.0)))
            .withColumn("market_n", F.coalesce("market_n", F.lit(0)).cast("bigint")))


def lane_compare_by_bank(spark: SparkSession, source_dir: str, first_month=MARKET_FIRST_MONTH,
                         last_month=MARKET_LAST_MONTH) -> DataFrame:
    """Own versus market disbursement per principal bank and lane, on the full bank x lane grid."""
    lake = Lake(spark, source_dir)
    own, market = _lane_sides(lake, first_month, last_month, ["bank", "lane"])
    grid = bank_lane_grid(lake)
    out = grid.join(own, ["bank", "lane"], "left").join(market, ["bank", "lane"], "left")
    return _zero_fill(out).select("bank", "lane", "own_amount", "own_n", "market_amount", "market_n")


def lane_compare_by_activity(spark: SparkSession, source_dir: str, first_month=MARKET_FIRST_MONTH,
                             last_month=MARKET_LAST_MONTH) -> DataFrame:
    """Own versus market disbursement per bank, lane and the two card-brand activity flags."""
    lake = Lake(spark, source_dir)
    keys = ["bank", "lane", "acquirer_a_active_30d", "acquirer_b_active_30d"]
    own, market = _lane_sides(lake, first_month, last_month, keys)
    out = own.join(market, keys, "full_outer")
    return _zero_fill(out).select(*keys, "own_amount", "own_n", "market_amount", "market_n")


# ---------------------------------------------------------------------------
# market and own terms

def _loans_with_rating(lake: Lake) -> DataFrame:
    loans = loans_with_bank(lake).where(F.col("lane").isNotNull())
    return loans.join(rating_per_root_month(lake), ["root", "month"], "left")


def market_terms_by_bank_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market loan terms per principal bank and lane: counts, totals, means, medians, mean rating."""
    lake = Lake(spark, source_dir)
    loans = _loans_with_rating(lake).select("bank", "lane", "credit", "implicit_rate", "term_months", "rating")
    stats = grouped_stats(
        loans, ["bank", "lane"],
        [F.count(F.lit(1)).alias("n_loans"), F.sum("credit").alias("total_credit"),
         F.avg("credit").alias("mean_credit"), F.avg("implicit_rate").alias("mean_rate"),
         F.avg("term_months").alias("mean_term"), F.avg("rating").alias("mean_rating")],
        {"median_credit": "credit", "median_rate": "implicit_rate", "median_term": "term_months"})
    out = bank_lane_grid(lake).join(stats, ["bank", "lane"], "left")
    return out.select("bank", "lane", F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
                      F.coalesce("total_credit", F.lit(0.0)).alias("total_credit"),
                      "mean_credit", "median_credit", "mean_rate", "median_rate", "mean_term", "median_term",
                      "mean_rating")


def rating_by_bank_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median credit rating of market borrowers per principal bank and lane."""
    lake = Lake(spark, source_dir)
    rated = _loans_with_rating(lake).where(F.col("rating").isNotNull())
    return grouped_stats(rated.select("bank", "lane", "rating"), ["bank", "lane"],
                         [F.count(F.lit(1)).alias("n_loans"), F.avg("rating").alias("mean_rating")],
                         {"median_rating": "rating"})


def first_own_loans(lake: Lake) -> DataFrame:
    """Each client's first disbursed own loan (earliest disbursement, ties smallest offer id)."""
    return top_per_key(disbursed_offers(lake), ["customer_document"],
                       [F.col("disbursed_at").asc(), F.col("offer_id").asc()])


def own_first_loan_terms(spark: SparkSession, source_dir: str, year: int = FIRST_LOAN_YEAR) -> DataFrame:
    """Terms of each client's first own loan, for first loans in ``year``, by lane."""
    lake = Lake(spark, source_dir)
    first = first_own_loans(lake).where(F.year("disbursed_at") == year)
    first = first.withColumn("lane", lane("credit_amount")).where(F.col("lane").isNotNull())
    stats = grouped_stats(
        first.select("lane", "credit_amount", "interest_rate", "maximum_term"), ["lane"],
        [F.count(F.lit(1)).alias("n_clients"), F.sum("credit_amount").alias("total_amount"),
         F.avg("credit_amount").alias("mean_amount"), F.avg("interest_rate").alias("mean_rate"),
         F.avg("maximum_term").alias("mean_term")],
        {"median_amount": "credit_amount", "median_rate": "interest_rate", "median_term": "maximum_term"})
    return stats.select("lane", "n_clients", "total_amount", "mean_amount", "median_amount", "mean_rate",
                        "median_rate", "mean_term", "median_term")


def own_first_loan_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share at month three of own first loans and median rating at grant, by lane."""
    lake = Lake(spark, source_dir)
    first = (first_own_loans(lake).where(F.col("over30_mob3").isNotNull())
             .withColumn("lane", lane("credit_amount")).where(F.col("lane").isNotNull())
             .select("offer_id", "customer_document", "disbursed_at", "lane", "over30_mob3"))
    runs = policy_runs(lake, "run_id", "document", "processed_at", "rating_value")
    asof = (first.join(runs, (first.customer_document == runs.document) & (runs.processed_at <= first.disbursed_at))
            .select("offer_id", "processed_at", "run_id", "rating_value"))
    asof = top_per_key(asof, ["offer_id"], [F.col("processed_at").desc(), F.col("run_id").desc()])
    rated = first.join(asof.select("offer_id", "rating_value"), "offer_id", "left")
    return grouped_stats(
        rated.select("lane", "over30_mob3", "rating_value"), ["lane"],
        [F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("over30_mob3")).alias("n_over30"),
         safe_ratio(F.count_if(F.col("over30_mob3")), F.count(F.lit(1))).alias("share_over30")],
        {"median_rating": "rating_value"})


def delinquency_by_bank_lane(spark: SparkSession, source_dir: str, first_month=MARKET_FIRST_MONTH,
                             last_month=DELINQUENCY_LAST_MONTH) -> DataFrame:
    """Share of market loans more than 30 days late at month three, by count and money, per bank and lane."""
    lake = Lake(spark, source_dir)
    loans = loans_with_bank(lake, first_month, last_month).where(
        F.col("eligible_over30_mob3") & F.col("lane").isNotNull())
    return (loans.groupBy("bank", "lane")
            .agg(F.count(F.lit(1)).alias("n_eligible"), F.count_if(F.col("over30_mob3")).alias("n_over30"),
                 F.sum("full_debt_3m").alias("debt_3m"), F.sum("full_problem_3m").alias("problem_3m"))
            .select("bank", "lane", "n_eligible", "n_over30", safe_ratio("n_over30", "n_eligible").alias("share_count"),
                    "debt_3m", "problem_3m", safe_ratio("problem_3m", "debt_3m").alias("share_money")))


# ---------------------------------------------------------------------------
# offer gaps

def build_offer_market_gap(lake: Lake, first=MARKET_FIRST_MONTH, last=MARKET_LAST_MONTH) -> DataFrame:
    loans = market_loans(lake, first, last)
    offers = latest_offer_per_root_month(lake)
    joined = loans.join(offers, ["root", "month"])
    return joined.select(
        "root", "month", "offer_id", "credit", "credit_limit",
        (F.col("credit_limit") - F.col("credit")).alias("gap_limit"),
        (F.col("maximum_term") - F.col("term_months")).cast("int").alias("gap_term"),
        (F.col("interest_rate") - F.col("implicit_rate")).alias("gap_rate"),
        lane("credit").alias("lane"))


def offer_market_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each market loan, the gap between the client's last own offer of that month and the loan."""
    return build_offer_market_gap(Lake(spark, source_dir))


def offer_gap_by_turnover_source(spark: SparkSession, source_dir: str,
                                 turnover_source: str = SCORED_TURNOVER_SOURCE) -> DataFrame:
    """Offer gaps of clients scored on one turnover source: mean, median and count by lane and month."""
    lake = Lake(spark, source_dir)
    scored = (policy_runs(lake, "document", "processed_at", "turnover_source")
              .where(F.col("turnover_source") == turnover_source)
              .select(root_of("document").alias("root"), month_of("processed_at").alias("month")))
    gaps = build_offer_market_gap(lake).where(F.col("lane").isNotNull()).join(scored, ["root", "month"], "left_semi")
    stats = grouped_stats(
        gaps.select("lane", "month", "gap_limit", "gap_rate", "gap_term"), ["lane", "month"],
        [F.count(F.lit(1)).alias("n"), F.avg("gap_limit").alias("mean_gap_limit"),
         F.avg("gap_rate").alias("mean_gap_rate"), F.avg("gap_term").alias("mean_gap_term")],
        {"median_gap_limit": "gap_limit", "median_gap_rate": "gap_rate", "median_gap_term": "gap_term"})
    return stats.select("lane", "month", "n", "mean_gap_limit", "median_gap_limit", "mean_gap_rate",
                        "median_gap_rate", "mean_gap_term", "median_gap_term")


def gaps_with_bank(lake: Lake) -> DataFrame:
    """Offer gaps with a known limit gap, joined to the principal bank of their (root, month)."""
    pb = principal_by_root(lake).select("root", "month", "bank")
    gaps = build_offer_market_gap(lake).where(F.col("gap_limit").isNotNull())
    return gaps.join(pb, ["root", "month"]).withColumn(
        "bank_group", F.when(F.col("bank") == OWN_BANK, F.lit("own")).otherwise(F.lit("other")))


def gap_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and bank group: share of loans where our limit beats the market loan, median limit gap."""
    lake = Lake(spark, source_dir)
    return grouped_stats(
        gaps_with_bank(lake).select("month", "bank_group", "gap_limit"), ["month", "bank_group"],
        [F.count(F.lit(1)).alias("n"), pct_of(F.col("gap_limit") > 0).alias("pct_positive")],
        {"median_gap_limit": "gap_limit"})


def gap_histogram_by_bank(spark: SparkSession, source_dir: str, limit_width: float = LIMIT_BIN_WIDTH,
                          term_width: float = TERM_BIN_WIDTH) -> DataFrame:
    """Fixed-width histograms of limit and term gaps per principal bank, with shares."""
    lake = Lake(spark, source_dir)
    g = gaps_with_bank(lake)
    measures = F.array(
        F.struct(F.lit("limit").alias("measure"), F.col("gap_limit").cast("double").alias("x"),
                 F.lit(float(limit_width)).alias("width")),
        F.struct(F.lit("term").alias("measure"), F.col("gap_term").cast("double").alias("x"),
                 F.lit(float(term_width)).alias("width")))
    long = g.select("bank", F.inline(measures)).where(F.col("x").isNotNull())
    binned = long.select("bank", "measure", (F.floor(F.col("x") / F.col("width")) * F.col("width"))
                         .cast("double").alias("bin_start"))
    counts = binned.groupBy("bank", "measure", "bin_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bank", "measure")
    return counts.withColumn("share", safe_ratio(F.col("n"), F.sum("n").over(w)))


def gap_median_approx_by_bank(spark: SparkSession, source_dir: str,
                              accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median limit gap per principal bank (mergeable sketch, fixed memory per bank)."""
    lake = Lake(spark, source_dir)
    return (gaps_with_bank(lake).groupBy("bank")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("gap_limit", 0.5, accuracy).alias("approx_median_gap_limit")))


def bank_terms_line_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per principal bank mean amount, term and rate; a least-squares line of rate on amount across banks."""
    lake = Lake(spark, source_dir)
    loans = loans_with_bank(lake).where(F.col("lane") == "automatic")
    banks = (loans.groupBy("bank")
             .agg(F.avg("credit").alias("mean_credit"), F.avg("term_months").alias("mean_term"),
                  F.avg("implicit_rate").alias("mean_rate")))
    # One row per bank: the line is fitted over a handful of rows in a single window.
    everything = Window.partitionBy()
    fitted = banks.withColumn("_b", F.regr_slope("mean_rate", "mean_credit").over(everything)) \
                  .withColumn("_a", F.regr_intercept("mean_rate", "mean_credit").over(everything))
    fitted = fitted.withColumn("fitted_rate", F.col("_a") + F.col("_b") * F.col("mean_credit"))
    side = (F.when(F.col("mean_rate").isNull() | F.col("fitted_rate").isNull(), F.lit(None).cast("string"))
            .when(F.col("mean_rate") > F.col("fitted_rate"), F.lit("above"))
            .when(F.col("mean_rate") < F.col("fitted_rate"), F.lit("below"))
            .otherwise(F.lit("on")))
    return fitted.select("bank", "mean_credit", "mean_term", "mean_rate", "fitted_rate", side.alias("side"))


# ---------------------------------------------------------------------------
# enriched gap table (input of term imputation)

def registry_by_root(lake: Lake) -> DataFrame:
    """Head-office registry fields and partner counts per root."""
    est = lake.read("establishments").distinct().withColumn("root", root_of("cpf_cnpj"))
    head = top_per_key(est.where(F.col("is_head_office")), ["root"], [F.col("cpf_cnpj").asc()]).select(
        "root", F.year("activity_start_date").alias("start_year"), "cnae_main", "uf")
    partners = (est.select("root", F.explode("partner_documents").alias("partner"))
                .groupBy("root").agg(F.count_distinct("partner").alias("n_partners")))
    return head.join(partners, "root", "full_outer")


def build_enriched_gap_table(lake: Lake, first=MARKET_FIRST_MONTH) -> DataFrame:
    loans = market_loans(lake, None, None).select("root", "month", "credit", "term_months", "implicit_rate",
                                                  "full_debt_act")
    # statistics of the three loans before each loan of the same root (earlier months first)
    loans = preceding_rows_stats(
        loans, ["root"], ["month", "credit", "implicit_rate", "term_months", "full_debt_act"], PRIOR_LOANS,
        {"prior_debt_std": lambda: F.stddev_samp("full_debt_act"),
         "prior_credit_median": lambda: F.percentile(F.col("credit"), F.lit(0.5)),
         "prior_credit_mean": lambda: F.avg("credit")}).drop("full_debt_act")
    loans = loans.where(F.col("month") >= month_literal(first))
    pb = top_per_key(principal_by_root(lake), ["root", "month"],
                     [F.col("trailing_3m").desc(), F.col("document").asc()]).select("root", "month", "bank")
    offers = latest_offer_per_root_month(lake).select("root", "month", "credit_limit")
    out = (loans.join(pb, ["root", "month"])
           .join(registry_by_root(lake), "root", "left")
           .join(offers, ["root", "month"], "left"))
    return out.select("root", "month", "bank", "credit", "term_months", "implicit_rate", "start_year", "cnae_main",
                      "uf", F.coalesce("n_partners", F.lit(0)).alias("n_partners"), (F.coalesce("n_partners", F.lit(0)) > 1).alias("multi_partner"), "prior_debt_std",
                      "prior_credit_median", "prior_credit_mean",
                      (F.col("credit_limit") - F.col("credit")).alias("gap_limit"))


def enriched_gap_table_df(lake: Lake) -> DataFrame:
    return lake.derived("enriched_gap_table", lambda: build_enriched_gap_table(lake))


def enriched_gap_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market loans of principal-bank clients with registry data, partner counts and prior-loan statistics.

    The input of term imputation; written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("enriched_gap_table", build_enriched_gap_table(lake))


# ---------------------------------------------------------------------------
# campaign list, refusal reasons, policy runs

def campaign_target_list(spark: SparkSession, source_dir: str, banks=TARGET_BANKS,
                         month=TARGET_MONTH) -> DataFrame:
    """Clients whose principal bank is in the target group and whose latest offer is an available automatic one.

    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    pb = (principal_bank_table(lake).where((F.col("month") == month_literal(month)) & F.col("bank").isin(*banks))
          .select("document", "bank"))
    offers = lake.read("credit_offers", "offer_id", "customer_document", "customer_document_type", "status",
                       "uploaded_at", "credit_limit", "interest_rate", "maximum_term")
    latest = top_per_key(offers, ["customer_document"], [F.col("uploaded_at").desc(), F.col("offer_id").desc()])
    keep = latest.where((norm_label("status") == "available") & (F.col("credit_limit") > 0)
                        & (F.col("credit_limit") <= 500_000) & is_head_office("customer_document")
                        & (F.col("customer_document_type") == "CNPJ"))
    out = pb.join(keep.withColumnRenamed("customer_document", "document"), "document").select(
        "document", "bank", "offer_id", "credit_limit", "interest_rate", "maximum_term")
    return lake.publish("campaign_target_list", out)


def latest_run_per_document_month(lake: Lake) -> DataFrame:
    runs = policy_runs(lake).withColumn("month", month_of("processed_at"))
    return top_per_key(runs, ["document", "month"], [F.col("processed_at").desc(), F.col("run_id").desc()])


def latest_policy_per_document_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest policy run of each document in each month, with the parsed rating number."""
    lake = Lake(spark, source_dir)
    latest = latest_run_per_document_month(lake)
    return latest.select("document", "month", "run_id", "processed_at", "eligible", "rating_value",
                         rating_number("credit_rating").alias("rating_number"), "model_version",
                         "reasons_not_eligible", "risk_group")


def no_offer_reasons_by_bank(spark: SparkSession, source_dir: str, first_month=REASONS_FIRST_MONTH,
                             min_loans: int = MIN_LOANS_PER_REASON) -> DataFrame:
    """Refusal reasons of the previous month's policy run of market borrowers, counted per principal bank."""
    lake = Lake(spark, source_dir)
    loans = (loans_with_bank(lake, first_month, None).where(F.col("lane") == "automatic")
             .select("root", "month", "bank"))
    runs = (latest_run_per_document_month(lake).where(is_head_office("document") & ~is_blank("reasons_not_eligible"))
            .select(root_of("document").alias("root"), F.add_months("month", 1).alias("month"),
                    F.col("reasons_not_eligible").alias("reason")))
    return (loans.join(runs, ["root", "month"]).groupBy("bank", "reason")
            .agg(F.count(F.lit(1)).alias("n_loans")).where(F.col("n_loans") > min_loans))


def top_rating_without_refusal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs rated 10 with no refusal reason, by model version and month (shadow models excluded)."""
    lake = Lake(spark, source_dir)
    runs = policy_runs(lake, "document", "processed_at", "credit_rating", "model_version", "reasons_not_eligible")
    top = runs.where((rating_number("credit_rating") == 10) & is_blank("reasons_not_eligible")
                     & ~F.col("model_version").endswith("-shadow"))
    return (top.groupBy("model_version", month_of("processed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_distinct("document").alias("n_documents")))


def eligibility_backtest(spark: SparkSession, source_dir: str, cut=BACKTEST_CUT,
                         last_month=BACKTEST_LAST_MONTH) -> DataFrame:
    """Market borrowing in the six months after a cut of merchants refused for each reason before it."""
    lake = Lake(spark, source_dir)
    runs = policy_runs(lake, "run_id", "document", "processed_at", "reasons_not_eligible").where(
        F.col("processed_at") < F.lit(dt.datetime.combine(cut, dt.time())))
    last = last_non_null_per_column(runs, ["document"], ["processed_at", "run_id"], ["reasons_not_eligible"])
    refused = (last.where(~is_blank("reasons_not_eligible"))
               .select("document", root_of("document").alias("root"),
                       F.trim("reasons_not_eligible").alias("reason")))
    credit = (market_loans(lake, cut, last_month).groupBy("root").agg(F.sum("credit").alias("credit")))
    joined = refused.join(credit, "root", "left")
    return (joined.groupBy("reason")
            .agg(F.count_distinct("document").alias("n_documents"),
                 F.count_distinct(F.when(F.col("credit") > 0, F.col("document"))).alias("n_borrowers"),
                 F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credit_total")))
