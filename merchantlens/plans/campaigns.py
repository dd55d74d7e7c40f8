"""Campaign communications: per-merchant monthly flags and the daily funnel.

Channel rules: push and offer-drawer messages cannot report delivery, so
their delivery flag is unknown (null) rather than false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.months import month_of
from merchantlens.functions.text import norm_label
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.select import top_per_key
from merchantlens.sources import Lake

# Channels that report delivery; the others (push, offer_drawer) cannot.
DELIVERY_CHANNELS = ("email", "sms", "whatsapp", "in_app")
JOURNEY_MARKER = "concorr"
CONTROL_ARM = "control"
UPLIFT_WINDOW_DAYS = 90


def delivered_flag() -> Column:
    """Delivered for channels that report it (missing report = false); null for channels that cannot."""
    return F.when(F.col("channel").isin(*DELIVERY_CHANNELS), F.coalesce("delivered", F.lit(False)))


def interacted_flag() -> Column:
    return (F.coalesce("opened", F.lit(False)) | F.coalesce("clicked", F.lit(False))
            | F.coalesce("primary_button_clicked", F.lit(False)))


def build_comm_flags(lake: Lake) -> DataFrame:
    msgs = lake.read("messages").distinct()
    msgs = msgs.select("document", month_of("partition_date").alias("month"), "channel", "sent",
                       delivered_flag().alias("delivered_f"), interacted_flag().alias("interacted_f"))
    return (msgs.groupBy("document", "month")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.bool_or("sent").alias("any_sent"),
                 F.bool_or("delivered_f").alias("any_delivered"), F.bool_or("interacted_f").alias("any_interacted"),
                 F.count_distinct("channel").alias("n_channels")))


def comm_flags_by_merchant_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant and month: messages, and whether any was sent, delivered, interacted with.

    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("comm_flags_by_merchant_month", build_comm_flags(lake))


def latest_offer_status(lake: Lake) -> DataFrame:
    """Normalised status of each document's latest offer (ties on upload time: largest offer id)."""
    offers = lake.read("credit_offers", "offer_id", "customer_document", "uploaded_at", "status")
    latest = top_per_key(offers, ["customer_document"], [F.col("uploaded_at").desc(), F.col("offer_id").desc()])
    return latest.select(F.col("customer_document").alias("document"), norm_label("status").alias("offer_status"))


def funnel_aggregates() -> list[Column]:
    """Messages, sent, delivered (true) and interacted counts of a funnel cell."""
    return [F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("sent")).alias("n_sent"),
            F.count_if(F.coalesce("delivered", F.lit(False))).alias("n_delivered"),
            F.count_if(interacted_flag()).alias("n_interacted")]


def campaign_funnel_daily(spark: SparkSession, source_dir: str, journey_marker: str = JOURNEY_MARKER) -> DataFrame:
    """Daily funnel of competition-campaign messages per channel, brand, treatment and latest offer status."""
    lake = Lake(spark, source_dir)
    msgs = (lake.read("messages").where(F.lower("journey_name").contains(journey_marker)).distinct()
            .withColumn("brand", norm_label("brand")).withColumn("day", F.col("partition_date")))
    with_status = (msgs.join(latest_offer_status(lake), "document", "left")
                   .withColumn("offer_status", F.coalesce("offer_status", F.lit("no_offer"))))
    return (with_status.groupBy("day", "channel", "brand", "treatment", "offer_status")
            .agg(*funnel_aggregates(), F.count_distinct("document").alias("n_documents")))


def first_treatments(lake: Lake) -> DataFrame:
    """Each document's treatment arm: that of its earliest message with one (ties: smallest message id)."""
    treated = lake.read("messages", "document", "sent_at", "message_id", "treatment").where(F.col("treatment").isNotNull())
    return top_per_key(treated, ["document"], [F.col("sent_at").asc(), F.col("message_id").asc()]).drop("message_id")


def campaign_uplift(spark: SparkSession, source_dir: str, window_days: int = UPLIFT_WINDOW_DAYS) -> DataFrame:
    """Own loans taken within ``window_days`` of the first message, per treatment arm and against the control arm.

    ``uplift`` is the arm's share of borrowers minus the control arm's, ``z`` its pooled two-proportion statistic.
    """
    lake = Lake(spark, source_dir)
    loans = (lake.read("credit_offers").where(F.col("disbursed_at").isNotNull()).distinct()
             .select(F.col("customer_document").alias("document"), "disbursed_at", "credit_amount"))
    arms = first_treatments(lake)
    until = F.col("sent_at") + F.make_dt_interval(F.lit(window_days))
    taken = (loans.join(arms, "document").where((F.col("disbursed_at") > F.col("sent_at")) & (F.col("disbursed_at") <= until))
             .groupBy("treatment").agg(F.count_distinct("document").alias("n_borrowers"), F.sum("credit_amount").alias("credit")))
    per_arm = (arms.groupBy("treatment").agg(F.count(F.lit(1)).alias("n_documents")).join(taken, "treatment", "left")
               .select("treatment", "n_documents", F.coalesce("n_borrowers", F.lit(0)).alias("n_borrowers"),
                       F.coalesce("credit", F.lit(0.0)).alias("credit_total")))
    # one row per arm from here on
    every_arm = Window.partitionBy(F.lit(1))
    is_control = F.col("treatment") == CONTROL_ARM
    n_control, b_control = (F.max(F.when(is_control, F.col(c))).over(every_arm) for c in ("n_documents", "n_borrowers"))
    both = per_arm.withColumn("n_control", n_control).withColumn("b_control", b_control)
    share = safe_ratio("n_borrowers", "n_documents")
    pooled = safe_ratio(F.col("n_borrowers") + F.col("b_control"), F.col("n_documents") + F.col("n_control"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_documents") + 1 / F.col("n_control")))
    uplift = F.when(~is_control, share - safe_ratio("b_control", "n_control"))
    return both.select("treatment", "n_documents", "n_borrowers", share.alias("borrower_share"), "credit_total",
                       uplift.alias("uplift"), safe_ratio(uplift, spread).alias("z"))
