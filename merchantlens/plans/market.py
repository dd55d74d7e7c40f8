"""Clients against the outside market: other acquirers, client types and the base rate.

Every step is an equi-join or a grouped aggregate keyed by document or month,
so the work spreads over the cluster by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.functions.ids import canonical_document
from merchantlens.functions.months import month_of
from merchantlens.functions.text import is_blank, norm_label
from merchantlens.operators.ranking import grouped_stats
from merchantlens.sources import Lake

MICRO_CLIENT = "micro"
NEW_CLIENT = "new client"


def clients(lake: Lake) -> DataFrame:
    """Distinct documents of the card terminals."""
    return (lake.read("terminals", "document_number").select(canonical_document("document_number").alias("document"))
            .where(F.col("document").isNotNull()).distinct())


def active_months(lake: Lake) -> DataFrame:
    """Months in which a document was active with the first card brand, each once."""
    months = lake.read("merchant_months", "document", "reference_month", "acquirer_a_active_30d")
    return (months.where("acquirer_a_active_30d")
            .select(canonical_document("document").alias("document"), month_of("reference_month").alias("month"))
            .where(F.col("document").isNotNull()).distinct())


def active_client_types(lake: Lake) -> DataFrame:
    """Normalised client types of each document's active months, repeats included."""
    types = lake.read("client_types").where(~is_blank("client_type")).select(
        canonical_document("document").alias("document"), month_of("reference_month").alias("month"),
        norm_label("client_type").alias("client_type"))
    return types.join(active_months(lake), ["document", "month"], "left_semi")


def client_novelty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months as a new client and number of client types per client with an active month."""
    lake = Lake(spark, source_dir)
    active = active_months(lake).select("document").distinct().join(clients(lake), "document", "left_semi")
    new_month = F.when(F.col("client_type") == NEW_CLIENT, F.col("month"))
    types = active_client_types(lake).groupBy("document").agg(
        F.count_distinct(new_month).alias("new_client_months"), F.count_distinct("client_type").alias("n_client_types"))
    return active.join(types, "document", "left").select(
        "document", F.coalesce("new_client_months", F.lit(0)).alias("new_client_months"),
        F.coalesce("n_client_types", F.lit(0)).alias("n_client_types"))


def external_acquirer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each client is in the market table, under how many ids, with how many acquirers, and whether it is micro."""
    lake = Lake(spark, source_dir)
    ids = (lake.read("tam_merchants").select(canonical_document("cpf_cnpj").alias("document"), "tam_id")
           .where(F.col("document").isNotNull()).distinct())
    acquirers = lake.read("tam_acquirers").where(~is_blank("acquirer")).select("tam_id", norm_label("acquirer").alias("acquirer"))
    market = ids.join(acquirers, "tam_id", "left").groupBy("document").agg(
        F.count_distinct("tam_id").alias("n_market_ids"), F.count_distinct("acquirer").alias("n_acquirers"))
    micro = (active_client_types(lake).where(F.col("client_type") == MICRO_CLIENT).select("document").distinct()
             .withColumn("micro", F.lit(True)))
    listed = F.col("n_market_ids").isNotNull()
    return (clients(lake).join(market, "document", "left").join(micro, "document", "left")
            .select("document", listed.alias("in_market"), F.coalesce("n_market_ids", F.lit(0)).alias("n_market_ids"),
                    F.coalesce("n_acquirers", F.lit(0)).alias("n_acquirers"),
                    (listed & F.coalesce("micro", F.lit(False))).alias("is_micro")))


def monthly_base_rate(lake: Lake) -> DataFrame:
    """Monthly equivalent of the annual base rate on each month's last quoted day."""
    last = lake.read("base_rate").groupBy(month_of("rate_date").alias("month")).agg(F.max_by("annual_rate", "rate_date").alias("annual"))
    return last.select("month", (F.pow(1 + F.col("annual") / 100, F.lit(1 / 12)) - 1).alias("base_rate"))


def rate_spread_over_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far market loan rates and own offer rates lie above the base rate, per month."""
    lake = Lake(spark, source_dir)
    market = lake.read("market_loans", "reference_date", "implicit_rate").select(
        month_of("reference_date").alias("month"), F.col("implicit_rate").alias("market"), F.lit(None).cast("double").alias("own"))
    own = lake.read("credit_offers").distinct().select(
        month_of("uploaded_at").alias("month"), F.lit(None).cast("double").alias("market"), F.col("interest_rate").alias("own"))
    rates = market.unionAll(own).where("market IS NOT NULL OR own IS NOT NULL").join(monthly_base_rate(lake), "month")
    spreads = rates.select("month", "base_rate", (F.col("market") - F.col("base_rate")).alias("market"),
                           (F.col("own") - F.col("base_rate")).alias("own"))
    sides = [f(c).alias(f"{n}_{c}") for c in ("market", "own") for n, f in (("n", F.count), ("mean", F.avg))]
    stats = grouped_stats(spreads, ["month"], [F.first("base_rate").alias("base_rate"), *sides],
                          {"median_market_spread": "market", "median_own_spread": "own"})
    return stats.select("month", "base_rate", "n_market", F.col("mean_market").alias("mean_market_spread"), "median_market_spread",
                        "n_own", F.col("mean_own").alias("mean_own_spread"), "median_own_spread")
