"""Economic groups: companies linked, directly or through others, by shared partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlens.functions.ids import canonical_root, root_of
from merchantlens.functions.text import is_blank
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.components import connected_components
from merchantlens.session import materialize
from merchantlens.sources import Lake


def company_partners(lake: Lake) -> DataFrame:
    """Distinct (root, partner) pairs of the registry; null and blank partner ids are left out."""
    return (lake.read("establishments", "cpf_cnpj", "partner_documents")
            .select(root_of("cpf_cnpj").alias("root"), F.explode("partner_documents").alias("partner"))
            .where(~is_blank("partner")).distinct())


def group_of_companies(partners: DataFrame) -> DataFrame:
    """``root`` and ``group_id`` (smallest linked root) of every company linked to another one.

    Each partner links its companies to the smallest of them, so a partner of very many companies adds
    one link a company, not one a pair.
    """
    first = partners.groupBy("partner").agg(F.min("root").alias("first"))
    groups = connected_components(partners.join(first, "partner"), "root", "first")
    return groups.select(F.col("node").alias("root"), F.col("component").alias("group_id"))


def economic_group_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market borrowing and lateness per economic group; a company that shares no partner is its own group."""
    lake = Lake(spark, source_dir)
    partners = materialize(company_partners(lake), "company-partners")
    loans = (lake.read("market_loans", "root_document_number", "credit", "over30_mob3", "eligible_over30_mob3")
             .groupBy(canonical_root("root_document_number").alias("root"))
             .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("credit").alias("credit"), F.count_if("eligible_over30_mob3").alias("n_eligible"),
                  F.count_if(F.col("eligible_over30_mob3") & F.col("over30_mob3")).alias("n_over30")))
    companies = lake.read("establishments", "cpf_cnpj").select(root_of("cpf_cnpj").alias("root")).union(loans.select("root")).distinct()
    grouped = companies.join(group_of_companies(partners), "root", "left").withColumn("group_id", F.coalesce("group_id", "root"))
    # a partner's companies are all in one group, so it counts at the smallest of them
    first = partners.groupBy("partner").agg(F.min("root").alias("root")).groupBy("root").agg(F.count(F.lit(1)).alias("n_partners"))
    out = (grouped.join(loans, "root", "left").join(first, "root", "left").groupBy("group_id")
           .agg(F.count(F.lit(1)).alias("n_companies"),
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_partners", "n_loans", "n_eligible", "n_over30")],
                F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credit_total")))
    return out.select("group_id", "n_companies", "n_partners", "n_loans", "credit_total", "n_eligible", "n_over30",
                      safe_ratio("n_over30", "n_eligible").alias("share_over30"))
