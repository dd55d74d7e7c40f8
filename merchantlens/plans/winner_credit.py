"""Credit behaviour of growth winners against other cohort merchants.

Every report starts from the published winners table (one row per cohort
merchant with its ``winner`` flag) and joins monthly borrowing, policy runs
or market loans.  Per-document facts (latest run, latest risk group, last
refusal reason) are reduced to one row per document before they meet the
cohort, so joins stay one-to-one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.bins import rating_band_5, rating_group_11, size_class
from merchantlens.functions.ids import canonical_document, canonical_root, root_of
from merchantlens.functions.months import in_months, month_literal
from merchantlens.functions.stats import normal_cdf, two_proportion_z
from merchantlens.functions.text import is_blank
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.ranking import grouped_stats, ranked
from merchantlens.operators.select import top_per_key
from merchantlens.plans.growth import bands_table, winners_table
from merchantlens.plans.merchant_metrics import loan_taker_flags, merchant_months
from merchantlens.plans.quality import product_flags
from merchantlens.sources import Lake

KPI_FIRST_MONTH = dt.date(2024, 12, 1)
KPI_LAST_MONTH = dt.date(2025, 11, 1)
ACTIVE_MONTH = dt.date(2025, 11, 1)
TOP_REASONS = 15
TRIAL_SEED = 2025
RISK_GROUPS = ("Grupo A", "Grupo B", "Grupo C", "Grupo D")
POPULATIONS = ("all", "winners", "others")


def _population(winner_col: str = "winner"):
    return F.when(F.col(winner_col), F.lit("winners")).otherwise(F.lit("others"))


def latest_run(lake: Lake, *columns: str, where=None) -> DataFrame:
    """Latest policy run per document (processed_at, ties largest run id), optionally among filtered runs."""
    runs = lake.read("policy_runs", "run_id", "document", "processed_at", *columns)
    if where is not None:
        runs = runs.where(where)
    latest = top_per_key(runs, ["document"], [F.col("processed_at").desc(), F.col("run_id").desc()])
    return latest.select("document", *columns)


def latest_risk_group(lake: Lake) -> DataFrame:
    return latest_run(lake, "risk_group", where=F.col("risk_group").isNotNull())


def latest_reason(lake: Lake) -> DataFrame:
    """Refusal reason of each document's latest run that has one."""
    return (latest_run(lake, "reasons_not_eligible", where=~is_blank("reasons_not_eligible"))
            .select("document", F.trim("reasons_not_eligible").alias("reason")))


def total_borrowed(lake: Lake) -> DataFrame:
    mm = merchant_months(lake, "document", "reference_month", "working_capital_taken")
    return mm.groupBy("document").agg(F.coalesce(F.sum("working_capital_taken"), F.lit(0.0)).alias("borrowed"))


# ---------------------------------------------------------------------------

def cohort_credit_kpis(spark: SparkSession, source_dir: str, first=KPI_FIRST_MONTH, last=KPI_LAST_MONTH) -> DataFrame:
    """Per decile band and winner group: borrowing totals and means, takers, late share (12 months and last)."""
    lake = Lake(spark, source_dir)
    bands = bands_table(lake).where(F.col("scheme") == "decile").select("document", "band", "winner")
    mm = merchant_months(lake, "document", "reference_month", "working_capital_taken", "is_over30")
    flagged = loan_taker_flags(mm.join(bands.select("document"), "document", "left_semi"))
    rows = flagged.where(in_months("month", first, last)).join(bands, "document")
    sizes = bands.groupBy("band", "winner").agg(F.count_distinct("document").alias("n_documents"))
    money = (rows.groupBy("band", "winner")
             .agg(F.coalesce(F.sum("working_capital_taken"), F.lit(0.0)).alias("borrowed_12m"),
                  F.count_distinct(F.when(F.col("working_capital_taken") > 0, F.col("document"))).alias("_borrowers"),
                  F.count_distinct(F.when(F.col("taker"), F.col("document"))).alias("n_takers")))
    monthly = (rows.groupBy("band", "winner", "month")
               .agg(safe_ratio(F.count_if(F.col("is_over30") == 1), F.count("is_over30")).alias("_share")))
    late = (monthly.groupBy("band", "winner")
            .agg(F.avg("_share").alias("late_share_12m"),
                 F.max(F.when(F.col("month") == month_literal(last), F.col("_share"))).alias("late_share_last")))
    out = sizes.join(money, ["band", "winner"], "left").join(late, ["band", "winner"], "left")
    return out.select("band", "winner", "n_documents",
                      F.coalesce("borrowed_12m", F.lit(0.0)).alias("borrowed_12m"),
                      safe_ratio("borrowed_12m", "_borrowers").alias("mean_borrowed_per_taker"),
                      F.coalesce("n_takers", F.lit(0)).cast("bigint").alias("n_takers"),
                      "late_share_12m", "late_share_last")


def rating_size_table_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share by rating group and loan size, winners against others, with a one-sided two-proportion test."""
    lake = Lake(spark, source_dir)
    cohort = winners_table(lake).select("document", "winner", root_of("document").alias("root"))
    rating = (latest_run(lake, "rating_value").select("document", rating_group_11("rating_value").alias("rating_group"))
              .where(F.col("rating_group").isNotNull()))
    loans = (lake.read("market_loans", "root_document_number", "credit", "over30_mob3", "eligible_over30_mob3")
             .where(F.col("eligible_over30_mob3"))
             .select(canonical_root("root_document_number").alias("root"), size_class("credit").alias("size_class"),
                     F.coalesce("over30_mob3", F.lit(False)).cast("double").alias("late")))
    rows = cohort.join(rating, "document").join(loans, "root")
    cells = (rows.groupBy("rating_group", "size_class")
             .agg(F.count_if(F.col("winner")).alias("n_winners"),
                  F.avg(F.when(F.col("winner"), F.col("late"))).alias("late_winners"),
                  F.count_if(~F.col("winner")).alias("n_others"),
                  F.avg(F.when(~F.col("winner"), F.col("late"))).alias("late_others")))
    z = two_proportion_z(F.col("late_winners"), F.col("n_winners"), F.col("late_others"), F.col("n_others"))
    return (cells.withColumn("z", z)
            .withColumn("p_value", F.when(F.col("z").isNotNull(), normal_cdf(F.col("z"))))
            .select("rating_group", "size_class", "n_winners", "late_winners", "n_others", "late_others", "z",
                    "p_value"))


def risk_group_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of documents per risk group for all policy clients, winners and other cohort merchants."""
    lake = Lake(spark, source_dir)
    rg = latest_risk_group(lake)
    cohort = winners_table(lake).select("document", "winner")
    tagged = (rg.select("document", "risk_group", F.lit("all").alias("population"))
              .unionByName(rg.join(cohort, "document").select("document", "risk_group",
                                                              _population().alias("population"))))
    counts = tagged.groupBy("risk_group", "population").agg(F.count(F.lit(1)).alias("n"))
    grid = rg.select("risk_group").distinct().select(
        "risk_group", F.explode(F.array(*[F.lit(p) for p in POPULATIONS])).alias("population"))
    out = grid.join(counts, ["risk_group", "population"], "left").withColumn(
        "n_documents", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("population")
    return out.select("risk_group", "population", "n_documents",
                      safe_ratio(F.col("n_documents"), F.sum("n_documents").over(w)).alias("share"))


def borrowed_by_risk_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working capital borrowed, in millions, per risk group for winners and others."""
    lake = Lake(spark, source_dir)
    cohort = winners_table(lake).select("document", "winner")
    rows = (cohort.join(latest_risk_group(lake), "document", "left")
            .join(total_borrowed(lake), "document", "left")
            .withColumn("risk_group", F.coalesce("risk_group", F.lit("none"))))
    return (rows.groupBy("risk_group", "winner")
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 (F.coalesce(F.sum("borrowed"), F.lit(0.0)) / 1_000_000).alias("borrowed_millions")))


def refusal_reason_table(spark: SparkSession, source_dir: str, top: int = TOP_REASONS) -> DataFrame:
    """Top refusal reasons of winners with count, percent and borrowed value; others on the same list."""
    lake = Lake(spark, source_dir)
    reasons = latest_reason(lake)
    cohort = winners_table(lake).select("document", _population().alias("population"))
    rows = cohort.join(reasons, "document").join(total_borrowed(lake), "document", "left")
    per = (rows.groupBy("reason", "population")
           .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("borrowed"), F.lit(0.0)).alias("b")))
    pop_sizes = rows.groupBy("population").agg(F.count(F.lit(1)).alias("_pop"))
    top_list = (per.where(F.col("population") == "winners").orderBy(F.col("n").desc(), F.col("reason").asc())
                .limit(top))
    top_list = top_list.select("reason", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("reason").asc())).cast("int").alias("rank"))
    grid = top_list.select("reason", "rank", F.explode(F.array(F.lit("winners"), F.lit("others"))).alias("population"))
    out = (grid.join(per, ["reason", "population"], "left").join(pop_sizes, "population", "left")
           .withColumn("n_documents", F.coalesce("n", F.lit(0)).cast("bigint")))
    return out.select("reason", "population", "rank", "n_documents",
                      (F.lit(100.0) * safe_ratio("n_documents", "_pop")).alias("pct"),
                      F.coalesce("b", F.lit(0.0)).alias("borrowed"))


def rating_band_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of cohort merchants per rating band (no rating plus four quarter bands), winners and others."""
    lake = Lake(spark, source_dir)
    cohort = winners_table(lake).select("document", "winner")
    rows = cohort.join(latest_run(lake, "rating_value"), "document", "left").withColumn(
        "band", rating_band_5("rating_value"))
    counts = rows.groupBy("band", "winner").agg(F.count(F.lit(1)).alias("n"))
    grid = (cohort.select("winner").distinct()
            .select("winner", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("band")))
    out = grid.join(counts, ["band", "winner"], "left").withColumn("n_documents", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("winner")
    return out.select("band", "winner", "n_documents",
                      (F.lit(100.0) * safe_ratio(F.col("n_documents"), F.sum("n_documents").over(w))).alias("pct"))


def band_median_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median first-month volume per size band for winners and others (exact)."""
    lake = Lake(spark, source_dir)
    bands = bands_table(lake)
    keys = ["scheme", "band", "winner"]
    stats = grouped_stats(bands.select(*keys, "first_tpv"), keys, [F.count(F.lit(1)).alias("n_documents")],
                          {"median_first_tpv": "first_tpv"})
    return stats.select(*keys, "n_documents", "median_first_tpv")


def winner_active_share(spark: SparkSession, source_dir: str, month=ACTIVE_MONTH) -> DataFrame:
    """Percent of winners and of others still active with the card brand in the last panel month."""
    lake = Lake(spark, source_dir)
    cohort = winners_table(lake).select("document", "winner")
    active = (merchant_months(lake, "document", "reference_month", "acquirer_a_active_30d")
              .where((F.col("month") == month_literal(month)) & F.col("acquirer_a_active_30d"))
              .select("document", F.lit(True).alias("active")))
    rows = cohort.join(active, "document", "left")
    return (rows.groupBy("winner")
            .agg(F.count(F.lit(1)).alias("n_documents"), F.count_if(F.col("active")).alias("n_active"))
            .withColumn("pct_active", F.lit(100.0) * safe_ratio("n_active", "n_documents")))



def rating_size_risk_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of documents in each risk group per rating group and merchant size, winners and others side by side.

    Size is the first-month volume.  Documents without a rating are left out; those in another risk
    group or in none count in the divisor only.  Cells with only one of the two sides are left out.
    """
    lake = Lake(spark, source_dir)
    sizes = bands_table(lake).where(F.col("scheme") == "decile").select("document", "winner", size_class("first_tpv").alias("size_class"))
    rating = latest_run(lake, "rating_value").select("document", rating_group_11("rating_value").alias("rating_group"))
    rows = sizes.join(rating.where(F.col("rating_group").isNotNull()), "document").join(latest_risk_group(lake), "document", "left")
    measures = []
    for side, member in (("winners", F.col("winner")), ("others", ~F.col("winner"))):
        measures.append(F.count_if(member).alias(f"n_{side}"))
        measures += [(F.lit(100.0) * safe_ratio(F.count_if(member & (F.col("risk_group") == group)), F.count_if(member)))
                     .alias(f"{side}_{group[-1].lower()}") for group in RISK_GROUPS]
    return (rows.groupBy("rating_group", "size_class").agg(*measures)
            .where((F.col("n_winners") > 0) & (F.col("n_others") > 0)))


def winner_study_table(spark: SparkSession, source_dir: str, first=KPI_FIRST_MONTH, last=KPI_LAST_MONTH) -> DataFrame:
    """Base table of the winners study: one row per cohort merchant with size, products, rating, risk, refusal and credit.

    Borrowing and lateness cover the twelve months up to ``last``.  Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    flags = ["registered_a", "active_a", "registered_b", "active_b"]
    sizes = bands_table(lake).where("scheme = 'decile'").select("document", "first_tpv")
    months = merchant_months(lake, "document", "reference_month", "working_capital_taken", "is_over30").where(in_months("month", first, last))
    credit = months.groupBy("document").agg(F.sum("working_capital_taken").alias("borrowed"), F.count("is_over30").alias("n_observed"),
                                            F.count_if(F.col("is_over30") == 1).alias("n_late"))
    rows = winners_table(lake).select("document", "winner", canonical_document("document").alias("_repaired"))
    rows = rows.join(product_flags(lake).withColumnRenamed("document", "_repaired"), "_repaired", "left")
    for facts in (sizes, latest_run(lake, "rating_value"), latest_risk_group(lake), latest_reason(lake), credit):
        rows = rows.join(facts, "document", "left")
    return lake.publish("winner_study_table", rows.select(
        "document", "winner", "first_tpv", *[F.coalesce(c, F.lit(False)).alias(c) for c in flags], F.col("rating_value").alias("rating"),
        "risk_group", "reason", F.coalesce("borrowed", F.lit(0.0)).alias("borrowed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_observed", "n_late")]))


def winner_trial_arms(spark: SparkSession, source_dir: str, seed: int = TRIAL_SEED) -> DataFrame:
    """Test or control arm of every winner, drawn by chance within its size decile.

    Winners take turns in the order of a keyed hash, so the arms of a decile differ by one at most, and a hash of the
    decile decides which arm begins.  The same seed gives the same arms.  Written as a table for campaign reports.
    """
    lake = Lake(spark, source_dir)
    draw = lambda column: F.sha2(F.concat_ws(":", F.lit(seed), column), 256)
    winners = bands_table(lake).where("scheme = 'decile' and winner").select("document", F.col("band").alias("size_decile"), draw("document").alias("_draw"))
    turn = F.col("_turn") + F.ascii(F.substring(draw("size_decile"), 2, 1))
    arms = ranked(winners, ["_draw", "document"], ["size_decile"], name="_turn").select(
        "document", "size_decile", F.when(turn % 2 == 0, F.lit("test")).otherwise(F.lit("control")).alias("arm"))
    return lake.publish("winner_trial_arms", arms)
