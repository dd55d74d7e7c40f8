"""Data-quality and id reports: column profiles, id repair, offer intake, list coverage, overlap, reach.

Scale notes
-----------
* The column profile unpivots every cell to (table, column, value-text) and
  every row to a 128-bit fingerprint, and counts each pair with a partial
  aggregation over the union of all tables: one scan per table and one
  shuffle in all, and whole rows are never shuffled to find repeats.
* Approximate distinct merchants use HyperLogLog++ (``approx_count_distinct``)
  after collapsing batches to distinct (terminal, month) pairs, so the hot
  chain terminal adds one row per month, not its batch count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlens.functions.ids import canonical_document, root_of, valid_company_id
from merchantlens.functions.months import month_of
from merchantlens.functions.text import norm_label
from merchantlens.sources import TABLES, Lake

OFFER_STATUSES = ("available", "accepted", "disbursed", "expired", "cancelled")
APPROX_DISTINCT_RSD = 0.01


# ---------------------------------------------------------------------------
# column profile

def _hashable(field: T.StructField) -> Column:
    """The column itself, or its JSON text for nested types, whose hash would pass over nulls inside."""
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
    return F.to_json(field.name) if nested else F.col(field.name)


def _fingerprint(parts: Sequence[Column]) -> tuple[Column, Column]:
    """Two 64-bit hashes from different starts; distinct values share both with probability about 2^-128 per pair."""
    return F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit(1), *parts).alias("_h2")


def profile_pairs(df: DataFrame, table: int) -> DataFrame:
    """(table, column index, kind of value, fingerprint) per cell, plus one with index -1 for the whole row.

    Kinds: 0 null, 1 blank text, 2 any other value.
    """
    fields = df.schema.fields
    cells = []
    for i, field in enumerate(fields):
        c = F.col(field.name)
        blank = F.trim(c) == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
        kind = F.when(c.isNull(), 0).when(blank, 1).otherwise(2)
        cells.append(F.struct(F.lit(i).alias("_i"), kind.alias("_kind"), *_fingerprint([_hashable(field)])))
    # the null flags tell apart rows that differ only in where their nulls sit
    whole = [part for field in fields for part in (F.col(field.name).isNull(), _hashable(field))]
    cells.append(F.struct(F.lit(-1).alias("_i"), F.lit(2).alias("_kind"), *_fingerprint(whole)))
    return df.select(F.lit(table).alias("_t"), F.inline(F.array(*cells)))


def profile_tables(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Nulls, blanks, distinct values per column and exact repeated rows of several tables, in one shuffle.

    Every cell and every row becomes a fingerprint of fixed width; one partially
    aggregated count per fingerprint, over the union of all tables, gives every
    figure.  Exact repeated rows are rows minus distinct fingerprints, so
    neither texts nor whole rows are shuffled.
    """
    pairs = reduce(DataFrame.unionByName, [profile_pairs(df, t) for t, df in enumerate(frames.values())])
    counted = pairs.groupBy("_t", "_i", "_kind", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    per_column = (counted.groupBy("_t", "_i")
                  .agg(F.sum("_n").alias("_rows"),
                       F.sum(F.when(F.col("_kind") == 0, F.col("_n"))).alias("n_null"),
                       F.sum(F.when(F.col("_kind") == 1, F.col("_n"))).alias("n_blank"),
                       F.count_if(F.col("_kind") > 0).alias("n_distinct")))
    order = F.array(*map(F.lit, frames))
    per_column = per_column.withColumn("table", order[F.col("_t")]).drop("_t")
    rows = per_column.where(F.col("_i") == -1).select(
        "table", F.col("_rows").alias("n_rows"), F.col("n_distinct").alias("_distinct_rows"))
    # column names come from the schemas, so every column is listed, also for an empty table
    names = spark.createDataFrame([(t, i, f.name) for t, df in frames.items() for i, f in enumerate(df.schema.fields)],
                                  "table string, _i int, column string")
    return (names.join(per_column.where(F.col("_i") >= 0), ["table", "_i"], "left")
            .drop("_rows").join(rows, "table", "left")
            .select("table", "column", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_null", "n_blank", "n_distinct")],
                    F.coalesce(F.col("n_rows") - F.col("_distinct_rows"), F.lit(0)).cast("bigint")
                    .alias("n_exact_repeats")))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and exact repeated rows per column of every input table."""
    lake = Lake(spark, source_dir)
    return profile_tables(spark, {t: lake.read(t) for t in TABLES})


# ---------------------------------------------------------------------------
# ids

def document_id_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical company ids: padding of ids that lost leading zeros and check-digit validation."""
    lake = Lake(spark, source_dir)
    raw = (lake.read("terminals", "document_number").select(F.col("document_number").alias("raw_id"))
           .unionByName(lake.read("credit_offers", "customer_document", "customer_document_type")
                        .where(F.col("customer_document_type") == "CNPJ")
                        .select(F.col("customer_document").alias("raw_id")))
           .unionByName(lake.read("establishments", "cpf_cnpj").select(F.col("cpf_cnpj").alias("raw_id")))
           .where(F.col("raw_id").isNotNull()).distinct())
    canon = canonical_document("raw_id")
    return raw.select("raw_id", canon.alias("canonical"), root_of(canon).alias("root"),
                      F.substring(canon, 9, 4).alias("branch"), (canon != F.col("raw_id")).alias("was_padded"),
                      valid_company_id(canon).alias("valid"))


def list_coverage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many ids of each source list (and their union) appear in the monthly panel, plus length profile."""
    lake = Lake(spark, source_dir)
    lists = (lake.read("terminals", "document_number").select(F.lit("terminals").alias("list"),
                                                             F.col("document_number").alias("id"))
             .unionByName(lake.read("credit_offers", "customer_document")
                          .select(F.lit("credit_offers").alias("list"), F.col("customer_document").alias("id")))
             .unionByName(lake.read("messages", "document").select(F.lit("messages").alias("list"),
                                                                   F.col("document").alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    lists = lists.unionByName(lists.select(F.lit("union").alias("list"), "id").distinct())
    panel = lake.read("merchant_months", "document").distinct().select(F.col("document").alias("id"),
                                                                       F.lit(True).alias("in_panel"))
    n = F.length("id")
    return (lists.join(panel, "id", "left")
            .groupBy("list")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("in_panel")).alias("n_in_panel"),
                 F.count_if(n == 14).alias("n_len_14"), F.count_if(n == 13).alias("n_len_13"),
                 F.count_if(n == 11).alias("n_len_11"), F.count_if(~n.isin(11, 13, 14)).alias("n_len_other")))


def unregistered_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry head offices and terminal merchants that never appear in the monthly panel.

    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    registry = (lake.read("establishments", "cpf_cnpj", "is_head_office").where(F.col("is_head_office"))
                .select(F.col("cpf_cnpj").alias("document"), F.lit("registry").alias("source")))
    terminals = (lake.read("terminals", "document_number").where(F.col("document_number").isNotNull())
                 .select(canonical_document("document_number").alias("document"), F.lit("terminals").alias("source")))
    candidates = registry.unionByName(terminals).where(F.col("document").isNotNull()).distinct()
    panel = lake.read("merchant_months", "document")
    out = candidates.join(panel, "document", "left_anti")
    return lake.publish("unregistered_documents", out)


def product_flags(lake: Lake) -> DataFrame:
    """Registration and activity in either card brand per repaired document (activity implies registration)."""
    term = (lake.read("terminals", "document_number").where(F.col("document_number").isNotNull())
            .select(canonical_document("document_number").alias("document"), F.lit(True).alias("reg_a"),
                    F.lit(False).alias("act_a"), F.lit(False).alias("reg_b"), F.lit(False).alias("act_b")))
    mm = lake.read("merchant_months", "document", "acquirer_a_active_30d", "acquirer_b_active_30d").select(
        canonical_document("document").alias("document"), F.lit(False).alias("reg_a"),
        F.coalesce("acquirer_a_active_30d", F.lit(False)).alias("act_a"),
        F.col("acquirer_b_active_30d").isNotNull().alias("reg_b"),
        F.coalesce("acquirer_b_active_30d", F.lit(False)).alias("act_b"))
    per_doc = (term.unionByName(mm).groupBy("document")
               .agg(*[F.bool_or(c).alias(c) for c in ("reg_a", "act_a", "reg_b", "act_b")]))
    return per_doc.select("document", (F.col("reg_a") | F.col("act_a")).alias("registered_a"), F.col("act_a").alias("active_a"),
                          (F.col("reg_b") | F.col("act_b")).alias("registered_b"), F.col("act_b").alias("active_b"))


def product_overlap_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants by registration and activity in either card brand (activity implies registration)."""
    return product_flags(Lake(spark, source_dir)).groupBy("registered_a", "active_a", "registered_b", "active_b").agg(
        F.count(F.lit(1)).alias("n_documents"))


def partner_links(lake: Lake) -> DataFrame:
    """Distinct (root, partner id) pairs from the registry."""
    est = lake.read("establishments", "cpf_cnpj", "partner_documents").distinct()
    return est.select(root_of("cpf_cnpj").alias("root"), F.explode("partner_documents").alias("partner")).distinct()


def partner_reach_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company root: distinct partners, and the mean number of companies each of them is in."""
    lake = Lake(spark, source_dir)
    links = partner_links(lake)
    reach = links.groupBy("partner").agg(F.count(F.lit(1)).alias("n_roots"))
    per_root = (links.join(reach, "partner").groupBy("root")
                .agg(F.count(F.lit(1)).alias("n_partners"), F.avg("n_roots").alias("mean_companies_per_partner")))
    roots = lake.read("establishments", "cpf_cnpj").select(root_of("cpf_cnpj").alias("root")).distinct()
    return roots.join(per_root, "root", "left").select(
        "root", F.coalesce("n_partners", F.lit(0)).cast("bigint").alias("n_partners"), "mean_companies_per_partner")


def active_merchants_approx(spark: SparkSession, source_dir: str, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Approximate distinct active merchants per sales month (HyperLogLog++, fixed memory per month)."""
    lake = Lake(spark, source_dir)
    active = (lake.read("terminal_volume", "terminal_code", "reference_date", "amount").where(F.col("amount") > 0)
              .select(F.col("terminal_code").alias("affiliation_code"), month_of("reference_date").alias("month"))
              .distinct())
    docs = (lake.read("terminals", "affiliation_code", "document_number").where(F.col("document_number").isNotNull())
            .select("affiliation_code", canonical_document("document_number").alias("document")))
    return (active.join(docs, "affiliation_code").groupBy("month")
            .agg(F.approx_count_distinct("document", rsd).alias("approx_merchants")))


# ---------------------------------------------------------------------------
# offer intake

def offer_rule_violation():
    """First failed intake rule of an offer row, or null when the row is valid."""
    digits = (F.when(F.col("customer_document_type") == "CNPJ", F.col("customer_document").rlike("^[0-9]{14}$"))
              .when(F.col("customer_document_type") == "CPF", F.col("customer_document").rlike("^[0-9]{11}$"))
              .otherwise(F.lit(False)))
    status = norm_label("status")
    bad_dates = ((F.col("accepted_at") < F.col("uploaded_at")) | (F.col("disbursed_at") < F.col("uploaded_at")))
    disbursed = (status == "disbursed") | F.col("disbursed_at").isNotNull()
    return (F.when(~F.coalesce(digits, F.lit(False)), F.lit("bad_document"))
            .when(~F.coalesce(status.isin(*OFFER_STATUSES), F.lit(False)), F.lit("bad_status"))
            .when(F.col("credit_limit").isNull() | (F.col("credit_limit") <= 0), F.lit("missing_limit"))
            .when(F.coalesce(bad_dates, F.lit(False)), F.lit("bad_dates"))
            .when(disbursed & F.col("credit_amount").isNull(), F.lit("disbursed_without_amount")))


def offer_intake_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw offers: valid rows go to a clean table, the rest to a quarantine table with the reason."""
    lake = Lake(spark, source_dir)
    checked = (lake.read("credit_offers").distinct()
               .withColumn("reason", offer_rule_violation())
               .withColumn("status_normalised", norm_label("status")))
    checked = lake.publish("offer_intake_checked", checked)
    lake.publish("offers_clean", checked.where(F.col("reason").isNull()).drop("reason", "status_normalised")
                 .withColumn("status", norm_label("status")))
    lake.publish("offers_quarantine", checked.where(F.col("reason").isNotNull()).drop("status_normalised"))
    return checked.select("offer_id", F.col("status_normalised").alias("status"),
                          F.col("reason").isNull().alias("valid"), "reason")

