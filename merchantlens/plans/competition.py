"""Competition study: settlement banks, terminal volume, the merchant-bank-month panel and principal bank.

Chain of tables: settlement changes and card batches give a terminal panel;
terminals roll up to merchant x month x bank; card flow, programme loans and
own-name transfers give each head office's principal bank per month.

Scale notes
-----------
* ``terminal_volume`` is the largest input and one chain terminal may hold a
  large share of it.  One shuffle by terminal and month serves both the
  removal of exact repeated batches and the monthly sums; a hot terminal is
  spread over its months.
* The carried-forward bank is kept per terminal as spans from each change month
  to the month before its next change.  They meet the terminal's documents and
  its monthly amounts as one row per terminal, and only then become months, so
  the terminal x calendar grid is shuffled once, by merchant.  The latest change
  per (terminal, month) is picked first, keyed by both and with a partial
  group limit before its shuffle, so even a terminal with a huge number of
  changes reaches the per-terminal window as at most one row per month (one
  shuffle by terminal alone would save an exchange but put all of a hot
  terminal's changes in one task).
* ``bank_codes`` is a fixed dictionary (it does not grow with the data), the
  only input broadcast by hint, and only after its row count is checked.
* Principal bank: all flows are repartitioned once by document; the monthly
  values per bank and the per-document row reuse that partitioning, so the
  job shuffles its large side once.  Trailing sums are taken along the values,
  and only the winning bank of each month becomes a row; a document's row is
  bounded by banks x months, so a hot document cannot blow up a task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.ids import canonical_document, is_head_office
from merchantlens.functions.months import add_months, month_literal, month_of, months_between_list, parse_month_text
from merchantlens.functions.text import norm_label
from merchantlens.operators.agg import safe_ratio
from merchantlens.operators.joins import small_dimension
from merchantlens.operators.ranking import preceding_rows_stats
from merchantlens.operators.select import top_per_key
from merchantlens.sources import Lake

PANEL_FIRST_MONTH = dt.date(2023, 1, 1)
PANEL_LAST_MONTH = dt.date(2025, 11, 1)
QUARTER_END_MONTHS = (3, 6, 9, 12)
CAPTURE_MONTHS = 6
TRAILING_MONTHS = 3


# ---------------------------------------------------------------------------
# dictionaries

def dictionary_rows(lake: Lake) -> int:
    """Rows of the bank dictionary, counted once per application and data folder."""
    return lake.memo("bank_codes_rows", lambda: lake.read("bank_codes").count())


def settlement_names(lake: Lake) -> DataFrame:
    """Raw settlement bank spelling -> normalised bank name (fixed-size dictionary)."""
    codes = lake.read("bank_codes").where(F.col("code_kind") == "settlement_name")
    return small_dimension(codes.select(F.col("code").alias("raw_bank"), F.col("bank_name")), dictionary_rows(lake))


def ispb_names(lake: Lake) -> DataFrame:
    codes = lake.read("bank_codes").where(F.col("code_kind") == "ispb")
    return small_dimension(codes.select(F.col("code").alias("ispb"), F.col("bank_name")), dictionary_rows(lake))


def bank_name_keys(lake: Lake) -> DataFrame:
    """Normalised bank names keyed by their trimmed lower-case text."""
    names = lake.read("bank_codes", "bank_name").distinct()
    keyed = names.select(norm_label("bank_name").alias("name_key"), F.col("bank_name"))
    return small_dimension(keyed, dictionary_rows(lake))


def terminal_documents(lake: Lake) -> DataFrame:
    """Distinct (terminal, canonical document) pairs; null documents dropped."""
    t = lake.read("terminals", "affiliation_code", "document_number")
    return (t.where(F.col("document_number").isNotNull())
            .select("affiliation_code", canonical_document("document_number").alias("document_number"))
            .distinct())


# ---------------------------------------------------------------------------
# settlement bank and terminal volume

def latest_change_per_month(changes: DataFrame) -> DataFrame:
    """Latest change per (terminal, month); ties on the instant go to the smallest raw bank text."""
    return top_per_key(changes, ["affiliation_code", "month"],
                       [F.col("execution_date").desc(), F.col("bank").asc()])


def build_settlement_bank_by_terminal_month(lake: Lake) -> DataFrame:
    changes = lake.read("settlement_changes", "affiliation_code", "bank", "execution_date")
    latest = latest_change_per_month(changes.withColumn("month", month_of("execution_date")))
    return (latest.join(terminal_documents(lake), "affiliation_code")
            .select("affiliation_code", "month", "bank", "document_number"))


def settlement_bank_by_terminal_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest raw settlement bank of each terminal in each month it changed, with its merchant document.

    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("settlement_bank_by_terminal_month", build_settlement_bank_by_terminal_month(lake))


def monthly_terminal_totals(batches: DataFrame) -> DataFrame:
    """Amount, quantity and batch count per terminal and sales month, exact repeated batches once."""
    # dealt out once: repeated batches share terminal and month, so both steps find their rows together
    batches = batches.withColumn("month", month_of("reference_date")).repartition("terminal_code", "month").distinct()
    return (batches.groupBy("terminal_code", "month")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"),
                 F.sum("transaction_qty").cast("bigint").alias("transaction_qty"),
                 F.count(F.lit(1)).alias("n_batches")))


def build_terminal_monthly_volume(lake: Lake, first_month=None) -> DataFrame:
    batches = lake.read("terminal_volume")
    if first_month is not None:
        batches = batches.where(F.col("reference_date") >= month_literal(first_month))
    return monthly_terminal_totals(batches)


def terminal_volume_table(lake: Lake) -> DataFrame:
    return lake.derived("terminal_monthly_volume", lambda: build_terminal_monthly_volume(lake))


def terminal_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly card amount, quantity and batch count per terminal, exact repeated batches once.

    Month is the sales month (reference_date), so late batches count where they belong.
    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("terminal_monthly_volume", build_terminal_monthly_volume(lake))


# ---------------------------------------------------------------------------
# merchant x month x bank panel

def terminal_bank_spans(lake: Lake, first_month=PANEL_FIRST_MONTH, last_month=PANEL_LAST_MONTH,
                        changes: DataFrame | None = None) -> DataFrame:
    """(terminal, raw bank, first month, last month) for the calendar months from a terminal's first change on.

    Changes before the calendar start count for its first month.  Each change
    month's bank holds until the month before the next change month.
    """
    first, last = month_literal(first_month), month_literal(last_month)
    if changes is None:
        changes = lake.read("settlement_changes", "affiliation_code", "bank", "execution_date")
    changes = changes.withColumn("month", F.greatest(month_of("execution_date"), first)).where(F.col("month") <= last)
    latest = latest_change_per_month(changes)
    by_terminal = Window.partitionBy("affiliation_code").orderBy("month")
    return latest.select("affiliation_code", "bank", "month",
                         F.coalesce(F.add_months(F.lead("month").over(by_terminal), -1), last).alias("until"))


def build_panel(lake: Lake, first_month=PANEL_FIRST_MONTH, last_month=PANEL_LAST_MONTH,
                changes: DataFrame | None = None, volume: DataFrame | None = None) -> DataFrame:
    spans = terminal_bank_spans(lake, first_month, last_month, changes)
    mapped = (spans.join(settlement_names(lake), spans.bank == F.col("raw_bank"))
              .select("affiliation_code", "month", "until", F.col("bank_name").alias("bank")))
    if volume is None:
        volume = terminal_volume_table(lake)
    # one row per terminal, with at most one amount per month
    amounts = (volume.where(F.col("month").isNotNull()).groupBy(F.col("terminal_code").alias("affiliation_code"))
               .agg(F.map_from_entries(F.collect_list(F.struct("month", F.col("amount").cast("double")))).alias("amounts")))
    months = (mapped.join(terminal_documents(lake), "affiliation_code").join(amounts, "affiliation_code", "left")
              .select("document_number", "bank", "amounts", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (months.select("document_number", "month", "bank", F.try_element_at("amounts", F.col("month")).alias("amount"))
            .groupBy("document_number", "month", "bank")
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
                 F.count(F.lit(1)).alias("n_terminals")))


def panel_table(lake: Lake) -> DataFrame:
    """The panel for jobs that read all its months, so it isn't dealt into month folders first."""
    return lake.derived("merchant_bank_month_panel", lambda: build_panel(lake))


def merchant_bank_month_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant x month x settlement bank card-volume panel over the 2023-01..2025-11 calendar.

    Each terminal carries its last known raw bank forward (never backwards),
    the raw text is mapped through the bank dictionary, and terminal volume is
    summed per merchant document.  Written as a table partitioned by month,
    replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("merchant_bank_month_panel", build_panel(lake), partition_by=("month",))


PANEL_SCHEMA = "document_number string, month date, bank string, amount double, n_terminals bigint"


def refresh_panel_months(spark: SparkSession, source_dir: str, table_path: str, cutoff,
                         last_month=PANEL_LAST_MONTH) -> DataFrame:
    """Recompute the panel for months from ``cutoff`` on and merge them into the table at ``table_path``.

    Each terminal's bank is carried from its changes before the cut-off; only
    batches sold from the cut-off on are read.  Months before the cut-off are
    left untouched; refreshed months are replaced whole (keys that no longer
    appear disappear).  Running it again gives the same table.
    """
    from merchantlens.streaming.upsert import merge_into_month_table, read_month_table

    lake = Lake(spark, source_dir)
    fresh = build_panel(lake, first_month=cutoff, last_month=last_month,
                        volume=build_terminal_monthly_volume(lake, first_month=cutoff))
    merge_into_month_table(fresh, table_path, ["document_number", "month", "bank"],
                           replace_months=months_between_list(cutoff, last_month))
    return read_month_table(spark, table_path, PANEL_SCHEMA)


# ---------------------------------------------------------------------------
# principal bank

def bank_flows(lake: Lake) -> DataFrame:
    """(document, month, bank, value) from card settlement, programme loans and own-name transfers."""
    card = panel_table(lake).select(F.col("document_number").alias("document"), "month", "bank",
                                    F.col("amount").alias("value"))
    loans = lake.read("program_loans").select(
        F.col("cpf_cnpj").alias("document"), parse_month_text("request_month").alias("month"),
        norm_label("bank_name").alias("name_key"), F.coalesce("disbursed_value", F.lit(0.0)).alias("value"))
    # individual loans are summed per (document, month, bank) here (partially, before their shuffle), so
    # every flow source reaches the per-document step as at most one row per bank and month
    loans = (loans.join(bank_name_keys(lake), "name_key")
             .groupBy("document", "month", F.col("bank_name").alias("bank")).agg(F.sum("value").alias("value")))
    pix = lake.read("pix_transfers").where(F.col("relation_type") == "same_owner")
    pix = (pix.join(ispb_names(lake), pix.target_bank_ispb == F.col("ispb"))
           .groupBy(F.col("source_document").alias("document"), "month", F.col("bank_name").alias("bank"))
           .agg(F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("value")))
    flows = card.unionByName(loans).unionByName(pix)
    return flows.where((F.length("document") == 14) & F.col("month").isNotNull())


def build_principal_bank(lake: Lake) -> DataFrame:
    flows = bank_flows(lake)
    months = flows.agg(F.sort_array(F.collect_set("month"))).first()[0]  # one row: the calendar of the data
    months = months or [PANEL_FIRST_MONTH]
    place = {month: i for i, month in enumerate(months)}

    by_doc = flows.where(is_head_office("document")).repartition("document")
    # one value per month of the calendar and bank (banks come from the fixed dictionary and months from a bounded
    # calendar, so a document's row is bounded however much it trades)
    values = by_doc.groupBy("document", "bank").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("value"))), F.lit(0.0)) for m in months]).alias("values"))
    # the calendar may have gaps, so the months before are looked up here and not by position
    earlier = [[place.get(add_months(m, -k)) for k in range(TRAILING_MONTHS)] for m in months]
    trailing = F.array(*[reduce(add, [F.get("values", F.lit(i)) for i in slots if i is not None]) for slots in earlier])
    per_doc = values.withColumn("trailing", trailing).groupBy("document").agg(F.collect_list(F.struct("bank", "values", "trailing")).alias("pairs"))
    # per month the bank with the smallest (-trailing, bank)
    winners = F.transform(F.sequence(F.lit(0), F.lit(len(months) - 1)), lambda i: F.array_min(F.transform("pairs", lambda p: F.struct(
        (-F.get(p["trailing"], i)).alias("neg"), p["bank"].alias("bank"), F.get(p["values"], i).alias("value_month"), F.get(p["trailing"], i).alias("trailing_3m")))))
    # the activity flags join as one row per document, before its months become rows
    flags = (lake.read("merchant_months", "document", "reference_month", "acquirer_a_active_30d", "acquirer_b_active_30d")
             .groupBy("document").agg(F.collect_list(F.struct(
                 month_of("reference_month").alias("flag_month"), "acquirer_a_active_30d", "acquirer_b_active_30d")).alias("flags")))
    best = per_doc.join(flags, "document", "left").select("document", "flags", F.size("pairs").alias("n_banks"), F.posexplode(winners).alias("place", "best")).select(
        "document", "flags", F.get(F.array(*map(F.lit, months)), F.col("place")).alias("month"), "best.bank", "n_banks", "best.value_month", "best.trailing_3m")
    return best.select("document", "month", "bank", "n_banks", "value_month", "trailing_3m",
                       F.explode_outer(F.filter("flags", lambda f: f["flag_month"] == F.col("month"))).alias("flag")).select(
        "document", "month", "bank", "n_banks", "value_month", "trailing_3m",
        "flag.acquirer_a_active_30d", "flag.acquirer_b_active_30d")


def principal_bank_table(lake: Lake) -> DataFrame:
    return lake.derived("principal_bank", lambda: build_principal_bank(lake))


def principal_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principal bank of each head-office merchant per month.

    The bank with the largest trailing three-month flow (card settlement,
    programme loans, own-name transfers) on the full (document, bank) x month
    grid; ties go to the smallest bank name.  Reuses the panel table and is
    written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("principal_bank", build_principal_bank(lake))


def active_principal_banks(lake: Lake) -> DataFrame:
    """Principal-bank rows with positive trailing flow: the bank a merchant actually used."""
    return principal_bank_table(lake).where(F.col("trailing_3m") > 0)


def bank_share_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of merchants whose principal bank is each bank, at quarter-end months."""
    lake = Lake(spark, source_dir)
    pb = active_principal_banks(lake).where(F.month("month").isin(*QUARTER_END_MONTHS))
    counts = pb.groupBy("month", "bank").agg(F.count_distinct("document").alias("n_documents"))
    totals = pb.groupBy("month").agg(F.count_distinct("document").alias("_total"))
    return (counts.join(totals, "month")
            .select("month", "bank", "n_documents", safe_ratio("n_documents", "_total").alias("share")))


def bank_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants, their flow of the month and their share per principal bank, for every month."""
    per_bank = (active_principal_banks(Lake(spark, source_dir)).groupBy("month", "bank")
                .agg(F.count_distinct("document").alias("n_documents"), F.sum("value_month").alias("value")))
    # a merchant has one principal bank a month, so the banks' counts add up to the month's merchants
    total = F.sum("n_documents").over(Window.partitionBy("month"))
    return per_bank.select("month", "bank", "n_documents", "value", safe_ratio("n_documents", total).alias("share"))


def principal_bank_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Head-office merchants whose principal bank changed since the previous calendar month, per from-to pair.

    Only months where the merchant actually used its principal bank (positive
    trailing flow) count, in both the month and the month before, so a merchant
    without flows never looks like it moved.  Each month is joined to the
    month before it by key (document, month); no window over a merchant's
    history.
    """
    lake = Lake(spark, source_dir)
    pb = active_principal_banks(lake).select("document", "month", "bank")
    before = pb.select("document", F.add_months("month", 1).alias("month"), F.col("bank").alias("from_bank"))
    moved = (pb.join(before, ["document", "month"]).where(F.col("bank") != F.col("from_bank"))
             .select("month", "from_bank", F.col("bank").alias("to_bank")))
    return moved.groupBy("month", "from_bank", "to_bank").agg(F.count(F.lit(1)).alias("n_documents"))


# ---------------------------------------------------------------------------
# dictionary audits and programme loans

def bank_name_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw settlement spellings, transfer bank codes and programme bank names the dictionary does not map."""
    lake = Lake(spark, source_dir)
    settle = (lake.read("settlement_changes", "bank")
              .join(settlement_names(lake), F.col("bank") == F.col("raw_bank"), "left_anti")
              .groupBy(F.col("bank").alias("raw_code"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.lit(None).cast("double").alias("amount"))
              .withColumn("source", F.lit("settlement")))
    pix = (lake.read("pix_transfers", "target_bank_ispb", "total_amount")
           .join(ispb_names(lake), F.col("target_bank_ispb") == F.col("ispb"), "left_anti")
           .groupBy(F.col("target_bank_ispb").alias("raw_code"))
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total_amount").alias("amount"))
           .withColumn("source", F.lit("pix")))
    program = lake.read("program_loans", "bank_name", "disbursed_value")
    program = (program.join(bank_name_keys(lake).select("name_key"), norm_label(program.bank_name) == F.col("name_key"),
                            "left_anti")
               .groupBy(F.col("bank_name").alias("raw_code"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("disbursed_value").alias("amount"))
               .withColumn("source", F.lit("program")))
    return settle.unionByName(pix).unionByName(program).select("source", "raw_code", "n_rows", "amount")


def program_loans_by_bank_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programme loans per normalised bank and month; names the dictionary lacks go to 'unmatched'."""
    lake = Lake(spark, source_dir)
    loans = lake.read("program_loans").withColumn("month", parse_month_text("request_month"))
    loans = loans.where(F.col("month").isNotNull())
    names = bank_name_keys(lake)
    joined = loans.join(names, norm_label(loans.bank_name) == F.col("name_key"), "left")
    return (joined.groupBy(F.coalesce(names.bank_name, F.lit("unmatched")).alias("bank"), "month")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.count_distinct("cpf_cnpj").alias("n_documents"),
                 F.coalesce(F.sum("disbursed_value"), F.lit(0.0)).alias("disbursed_total")))


def settlement_switch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of terminals between normalised settlement banks, per month and from-to pair."""
    lake = Lake(spark, source_dir)
    changes = lake.read("settlement_changes", "affiliation_code", "bank", "execution_date")
    named = (changes.join(settlement_names(lake), F.col("bank") == F.col("raw_bank"), "left")
             .withColumn("to_bank", F.coalesce("bank_name", F.lit("unmatched"))))
    # the previous change's bank of the same terminal, however many changes it has
    named = named.select("affiliation_code", "execution_date", "bank", "to_bank")
    with_previous = preceding_rows_stats(named, ["affiliation_code"], ["execution_date", "bank"], 1,
                                         {"from_bank": lambda: F.max("to_bank")})
    moves = with_previous.where(F.col("from_bank").isNotNull() & (F.col("from_bank") != F.col("to_bank")))
    return (moves.groupBy(month_of("execution_date").alias("month"), "from_bank", "to_bank")
            .agg(F.count(F.lit(1)).alias("n_switches"), F.count_distinct("affiliation_code").alias("n_terminals")))


def program_loan_bank_capture(spark: SparkSession, source_dir: str, months_after: int = CAPTURE_MONTHS) -> DataFrame:
    """Whether a programme loan wins the merchant: clients of other banks whose principal bank is the lender later on.

    A merchant's first loan from each lender counts.  Its principal bank in the month before the loan is
    compared with the one ``months_after`` months after it, when the loan itself no longer weighs.
    """
    lake = Lake(spark, source_dir)
    loans = lake.read("program_loans", "cpf_cnpj", "bank_name", "request_month").select(
        F.col("cpf_cnpj").alias("document"), norm_label("bank_name").alias("name_key"), parse_month_text("request_month").alias("loan_month"))
    first = (loans.where(F.col("loan_month").isNotNull()).join(bank_name_keys(lake), "name_key")
             .groupBy("document", F.col("bank_name").alias("lender")).agg(F.min("loan_month").alias("loan_month")))
    used = active_principal_banks(lake).select("document", "month", "bank")
    before = used.select("document", F.add_months("month", 1).alias("loan_month"), F.col("bank").alias("bank_before"))
    after = used.select("document", F.add_months("month", -months_after).alias("loan_month"), F.col("bank").alias("bank_after"))
    moved = (first.join(before, ["document", "loan_month"]).where(F.col("bank_before") != F.col("lender"))
             .join(after, ["document", "loan_month"]))
    won = moved.groupBy(F.col("lender").alias("bank")).agg(
        F.count(F.lit(1)).alias("n_merchants"), F.count_if(F.col("bank_after") == F.col("lender")).alias("n_won"),
        F.count_if(F.col("bank_after") == F.col("bank_before")).alias("n_stayed"))
    return won.withColumn("share_won", safe_ratio("n_won", "n_merchants"))


REFRESHED_TABLES = {
    "settlement_bank_by_terminal_month": (settlement_bank_by_terminal_month, None),
    "terminal_monthly_volume": (terminal_monthly_volume, "amount"),
    "merchant_bank_month_panel": (merchant_bank_month_panel, "amount"),
    "principal_bank": (principal_bank, "trailing_3m"),
}


def competition_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the study's four base tables in order; returns their rows and totals per month.

    Each table is replaced as a whole.  Jobs that read an older version keep it, later applications find the new one.
    """
    summaries = []
    for name, (publish, value) in REFRESHED_TABLES.items():
        total = F.sum(value).cast("double") if value else F.lit(None).cast("double")
        summaries.append(publish(spark, source_dir).groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), total.alias("total"))
                         .select(F.lit(name).alias("table"), "month", "n_rows", "total"))
    return reduce(DataFrame.unionAll, summaries)
