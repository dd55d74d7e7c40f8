"""What followed: lost loans, stays with a bank, ratings against lateness, volume around loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.ids import canonical_root, is_head_office, root_of
from merchantlens.functions.months import month_of
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.select import top_per_key
from merchantlens.plans.campaigns import build_comm_flags
from merchantlens.plans.competition import active_principal_banks
from merchantlens.plans.offers import build_offer_market_gap, principal_by_root
from merchantlens.sources import Lake

LOST_LOANS_FIRST, LOST_LOANS_LAST = dt.date(2025, 1, 1), dt.date(2025, 12, 1)
MONTHS_AROUND_LOAN = 6


def _month_number(month):
    return F.year(month) * 12 + F.month(month)


def lost_loans_by_awareness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Automatic-lane loans that clients with our offer took elsewhere in 2025, per principal bank and awareness.

    A client is aware if any of its documents interacted with a message in the loan's month.  Loans that our limit
    would have covered are counted again beside all of them.
    """
    lake = Lake(spark, source_dir)
    banks = top_per_key(principal_by_root(lake), ["root", "month"], [F.col("trailing_3m").desc(), F.col("document").asc()]).select("root", "month", "bank")
    aware = build_comm_flags(lake).where("any_interacted").select(root_of("document").alias("root"), "month", F.lit(True).alias("_aware")).distinct()
    loans = build_offer_market_gap(lake, LOST_LOANS_FIRST, LOST_LOANS_LAST).where("lane = 'automatic'")
    enough = F.coalesce(F.col("credit_limit") >= F.col("credit"), F.lit(False))
    return (loans.join(banks, ["root", "month"]).join(aware, ["root", "month"], "left")
            .groupBy("bank", F.coalesce("_aware", F.lit(False)).alias("aware"))
            .agg(F.count("*").alias("n_loans"), F.sum("credit").alias("credit_total"), F.count_if(enough).alias("n_limit_enough"),
                 F.sum(F.when(enough, F.col("credit")).otherwise(0.0)).alias("credit_limit_enough")))


def principal_bank_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of merchants still with a new principal bank after each month, per bank (Kaplan-Meier).

    A stay is an unbroken run of months with one bank whose start was seen as a switch from another one.  Stays that
    don't end in a switch count as long as they were observed.
    """
    used = active_principal_banks(Lake(spark, source_dir)).select("document", "bank", _month_number("month").alias("m"))
    by_month = Window.partitionBy("document").orderBy("m")
    follows = F.coalesce(F.lag("m").over(by_month) == F.col("m") - 1, F.lit(False))
    goes_on = F.coalesce(F.lead("m").over(by_month) == F.col("m") + 1, F.lit(False))
    rows = used.select("document", "bank", "m", (follows & (F.lag("bank").over(by_month) != F.col("bank"))).alias("switched_in"),
                       (goes_on & (F.lead("bank").over(by_month) != F.col("bank"))).alias("switched_out"),
                       (follows & (F.lag("bank").over(by_month) == F.col("bank"))).alias("stays"))
    stays = (rows.withColumn("stay", F.sum((~F.col("stays")).cast("int")).over(by_month)).groupBy("document", "stay")
             .agg(F.first("bank").alias("bank"), F.count("*").alias("months"), F.bool_or("switched_in").alias("seen"), F.bool_or("switched_out").alias("left")))
    lengths = stays.where("seen").groupBy("bank", F.col("months").cast("int").alias("months_held")).agg(F.count("*").alias("n"), F.count_if("left").alias("n_left"))
    # one row per bank and month of the calendar
    grid = lengths.groupBy("bank").agg(F.max("months_held").alias("longest")).select("bank", F.explode(F.sequence(F.lit(1), "longest")).alias("months_held"))
    filled = grid.join(lengths, ["bank", "months_held"], "left").fillna(0, ["n", "n_left"])
    held = Window.partitionBy("bank").orderBy("months_held")
    at_risk = filled.withColumn("n_at_risk", F.sum("n").over(held.rowsBetween(0, Window.unboundedFollowing)))
    staying = F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(held.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("bank", "months_held", "n_at_risk", "n_left", staying.alias("share_staying"))


def rating_model_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each rating model separates own loans that go late: area under the curve and Kolmogorov-Smirnov distance.

    A loan has the rating of the version's latest run at or before its disbursement.  Loans are counted per rating
    first, so pairs of loans are never formed.
    """
    lake = Lake(spark, source_dir)
    loans = lake.read("credit_offers", "offer_id", "customer_document", "disbursed_at", "over30_mob3").where(
        "disbursed_at is not null and over30_mob3 is not null").distinct()
    runs = lake.read("policy_runs", "run_id", "document", "processed_at", "model_version", "rating_value")
    rated = loans.join(runs, (F.col("customer_document") == F.col("document")) & (F.col("processed_at") <= F.col("disbursed_at")))
    rated = top_per_key(rated, ["offer_id", "model_version"], [F.col("processed_at").desc(), F.col("run_id").desc()]).where("rating_value is not null")
    counts = rated.groupBy("model_version", "rating_value").agg(F.count_if("over30_mob3").alias("late"), F.count_if(~F.col("over30_mob3")).alias("paid"))
    version = Window.partitionBy("model_version")
    upto = version.orderBy("rating_value")
    sums = counts.select("*", *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("late", "paid") for name, w in (("all", version), ("upto", upto))])
    better = F.col("paid_all") - F.col("paid_upto") + F.col("paid") / 2  # loans on time with a higher rating, equal ones half
    gap = F.abs(F.try_divide("late_upto", "late_all") - F.try_divide("paid_upto", "paid_all"))
    return sums.groupBy("model_version").agg(
        F.sum(F.col("late") + F.col("paid")).alias("n_loans"), F.sum("late").alias("n_over30"),
        F.try_divide(F.sum(F.col("late") * better), F.max("late_all").cast("double") * F.max("paid_all")).alias("auc"), F.max(gap).alias("ks"))


def volume_around_loans(spark: SparkSession, source_dir: str, reach: int = MONTHS_AROUND_LOAN) -> DataFrame:
    """Merchants' card volume in the months around their first market loan and their first own loan.

    Volumes are indexed to the same merchants' volume in the month before the loan.
    """
    lake = Lake(spark, source_dir)
    volume = lake.read("merchant_months", "document", "reference_month", "tpv_own").where(is_head_office("document")).select(
        "document", root_of("document").alias("root"), _month_number("reference_month").alias("m"), "tpv_own")
    market = lake.read("market_loans", "root_document_number", "reference_date").groupBy(canonical_root("root_document_number").alias("root")).agg(
        F.min(_month_number("reference_date")).alias("loan"))
    own = lake.read("credit_offers", "customer_document", "disbursed_at").where("disbursed_at is not null").groupBy(
        F.col("customer_document").alias("document")).agg(F.min(_month_number(month_of("disbursed_at"))).alias("loan"))
    columns = ["document", "tpv_own", (F.col("m") - F.col("loan")).alias("offset")]
    rows = volume.join(market, "root").select(F.lit("market").alias("source"), *columns).unionByName(
        volume.join(own, "document").select(F.lit("own").alias("source"), *columns)).where(F.col("offset").between(-reach, reach))
    before = F.max(F.when(F.col("offset") == -1, F.col("tpv_own"))).over(Window.partitionBy("source", "document"))
    sums = rows.withColumn("before", before).where("before is not null").groupBy("source", "offset").agg(
        F.count("*").alias("n"), F.sum("tpv_own").alias("volume"), F.sum("before").alias("before"))
    grid = spark.range(-reach, reach + 1).select(F.explode(F.array(F.lit("market"), F.lit("own"))).alias("source"), F.col("id").cast("int").alias("offset"))
    return grid.join(sums, ["source", "offset"], "left").select(
        "source", "offset", F.coalesce("n", F.lit(0)).alias("n_documents"), F.coalesce("volume", F.lit(0.0)).alias("volume"),
        safe_ratio("volume", "before").alias("volume_index"))
