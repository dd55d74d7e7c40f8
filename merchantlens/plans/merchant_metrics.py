"""Monthly merchant metrics: panel completeness, credit-card volume, and new-borrowing flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.months import month_of
from merchantlens.operators.agg import safe_ratio
from merchantlens.sources import Lake

TAKER_MIN_RISE = 0.10          # relative rise over the previous row
TAKER_MAX_LEVEL = 50_000_000.0  # borrowed amount cap
TAKER_MAX_JUMP = 5_000_000.0    # absolute jump cap


def merchant_months(lake: Lake, *columns: str) -> DataFrame:
    """Monthly merchant rows with ``month`` as a date (the table holds each document and month once)."""
    mm = lake.read("merchant_months", *columns) if columns else lake.read("merchant_months")
    return mm.withColumn("month", month_of("reference_month"))


def panel_completeness_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: distinct merchants, rows with and without an average ticket, and the percent with one."""
    lake = Lake(spark, source_dir)
    mm = merchant_months(lake, "document", "reference_month", "average_ticket_size")
    wide = (mm.groupBy("month")
            .agg(F.count_distinct("document").cast("double").alias("documents"),
                 F.count_if(F.col("average_ticket_size").isNotNull()).cast("double").alias("with_ticket"),
                 F.count_if(F.col("average_ticket_size").isNull()).cast("double").alias("without_ticket"),
                 F.count(F.lit(1)).alias("_rows")))
    wide = wide.withColumn("pct_with_ticket", F.lit(100.0) * safe_ratio("with_ticket", "_rows")).drop("_rows")
    return wide.unpivot("month", ["documents", "with_ticket", "without_ticket", "pct_with_ticket"],
                        "measure", "value")


def monthly_credit_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total credit-card volume (own volume times credit share) of all merchants per month, ordered."""
    lake = Lake(spark, source_dir)
    mm = merchant_months(lake, "document", "reference_month", "tpv_own", "share_tpv_credit")
    return (mm.groupBy("month")
            .agg(F.sum(F.col("tpv_own") * F.col("share_tpv_credit")).alias("credit_volume"),
                 F.count_distinct("document").alias("n_documents"))
            .orderBy("month"))


def loan_taker_flags(mm: DataFrame) -> DataFrame:
    """Add borrowed, pct_change, taker and taker_uncapped to monthly rows (previous row of the document)."""
    w = Window.partitionBy("document").orderBy("month")
    borrowed = F.coalesce("working_capital_taken", F.lit(0.0))
    out = mm.withColumn("borrowed", borrowed).withColumn("_prev", F.lag("borrowed").over(w))
    out = out.withColumn("pct_change", F.when(F.col("_prev") != 0, F.col("borrowed") / F.col("_prev") - 1))
    rise = F.coalesce(F.col("pct_change") > TAKER_MIN_RISE, F.lit(False))
    capped = (F.col("borrowed") <= TAKER_MAX_LEVEL) & (F.col("borrowed") - F.col("_prev") <= TAKER_MAX_JUMP)
    return (out.withColumn("taker", rise & F.coalesce(capped, F.lit(False)))
            .withColumn("taker_uncapped", rise).drop("_prev"))


def loan_takers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag merchant months with new working-capital borrowing (rise above 10 % within level and jump caps)."""
    lake = Lake(spark, source_dir)
    mm = merchant_months(lake, "document", "reference_month", "working_capital_taken")
    return loan_taker_flags(mm).select("document", "month", "borrowed", "pct_change", "taker", "taker_uncapped")


def late_share_by_loan_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vintage curves: share of borrowers over 30 days late by calendar months since they first borrowed.

    One row per starting month and age at which some borrower was observed; ``ever_late`` counts
    merchants late at that age or before, out of all borrowers of the starting month.
    """
    mm = merchant_months(Lake(spark, source_dir), "document", "reference_month", "working_capital_taken", "is_over30")
    own_months = Window.partitionBy("document")
    late = F.col("is_over30") == 1
    rows = (mm.withColumn("vintage", F.min(F.when(F.col("working_capital_taken") > 0, F.col("month"))).over(own_months))
            .where(F.col("month") >= F.col("vintage"))
            .withColumn("first_late", F.min(F.when(late, F.col("month"))).over(own_months)))
    ages = rows.groupBy("vintage", F.months_between("month", "vintage").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("is_over30").alias("n_observed"), F.count_if(late).alias("n_late"),
        F.count_if(F.col("month") == F.col("first_late")).alias("n_newly_late"))
    vintage = Window.partitionBy("vintage")
    # every borrower has a row at age 0, the month it first borrowed in
    out = (ages.withColumn("n_borrowers", F.max(F.when(F.col("age") == 0, F.col("n_rows"))).over(vintage))
           .withColumn("n_ever_late", F.sum("n_newly_late").over(vintage.orderBy("age"))).where(F.col("n_observed") > 0))
    return out.select("vintage", "age", "n_borrowers", "n_observed", "n_late", safe_ratio("n_late", "n_observed").alias("share_late"),
                      "n_ever_late", safe_ratio("n_ever_late", "n_borrowers").alias("share_ever_late"))
