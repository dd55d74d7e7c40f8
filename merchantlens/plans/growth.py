"""Growth study: merchant panels, the eleven-month cohort, fixed-effects regressions and winner rules.

A merchant "wins" when it grows more than its municipality, sector and
month explain.  The regression absorbs a merchant effect and month-by-
municipality and month-by-sector effects (see
:mod:`merchantlens.operators.fixed_effects`); the winner rules read the
fitted rows.

Scale notes
-----------
* Cohort membership is one aggregation per merchant (11 qualifying months).
* Global cuts (median residual, 75th percentile of effects, deciles, size
  buckets) use the distributed exact ranking of
  :mod:`merchantlens.operators.ranking`, never a single-task window or an
  exact ``percentile`` over all rows.
* The fitted cohort rows are published once per run and reused by every
  winner rule and credit report.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.functions.bins import commercial_band
from merchantlens.functions.ids import root_of
from merchantlens.functions.months import month_literal, month_of, months_between_list, next_month
from merchantlens.operators.fixed_effects import fit_absorbed
from merchantlens.operators.ranking import equal_count_buckets, exact_quantiles, quantile_values
from merchantlens.sources import Lake

PANEL_START = dt.date(2024, 8, 1)
COHORT_FIRST_MONTH = dt.date(2025, 1, 1)
COHORT_LAST_MONTH = dt.date(2025, 11, 1)
CROSS_SECTION_MONTH = dt.date(2025, 11, 1)
WINNER_QUANTILE = 0.75
SIZE_DECILES = 10
Z_SCALE = 2.0          # z = 2 * (residual - decile mean) / decile sd
# Residuals of a decile that spread less than this are rounding errors of an exact fit: nobody in it stands out.
LEAST_SPREAD = 1e-9
Z_CUT = 1.28
MIN_MONTHS_FLAGGED = 6
DENSITY_POINTS = 1000
DENSITY_BINS = 20_000


def cohort_months() -> list[dt.date]:
    return months_between_list(COHORT_FIRST_MONTH, COHORT_LAST_MONTH)


# ---------------------------------------------------------------------------
# registry helpers

def registry(lake: Lake) -> DataFrame:
    """One registry row per company id (repeated rows are copies)."""
    return lake.read("establishments").dropDuplicates(["cpf_cnpj"])


def municipality_sizes(lake: Lake) -> DataFrame:
    est = registry(lake).where(F.col("is_head_office"))
    return est.groupBy("municipality_code").agg(F.count_distinct("cpf_cnpj").alias("municipality_size"))


def competitor_counts(lake: Lake) -> DataFrame:
    est = registry(lake).where(F.col("is_head_office"))
    return (est.groupBy(F.substring("cnae_main", 1, 2).alias("sector"), "municipality_code")
            .agg(F.count_distinct("cpf_cnpj").alias("competitors")))


def partner_reach(lake: Lake) -> DataFrame:
    """Per company id: mean over its distinct partners of the number of distinct roots each is in."""
    est = registry(lake)
    links = est.select("cpf_cnpj", F.explode("partner_documents").alias("partner")).distinct()
    roots = (est.select(root_of("cpf_cnpj").alias("root"), F.explode("partner_documents").alias("partner"))
             .distinct().groupBy("partner").agg(F.count(F.lit(1)).alias("n_roots")))
    return (links.join(roots, "partner").groupBy("cpf_cnpj").agg(F.avg("n_roots").alias("partner_reach")))


# ---------------------------------------------------------------------------
# panels

def build_quantity_panel(lake: Lake, start=PANEL_START) -> DataFrame:
    mm = (lake.read("merchant_months", "document", "reference_month", "tpv_own", "average_ticket_size",
                    "share_tpv_credit")
          .where(F.col("reference_month") >= F.lit(dt.datetime.combine(start, dt.time())))
          .withColumn("month", month_of("reference_month")))
    est = registry(lake).select(F.col("cpf_cnpj").alias("document"), "municipality_code",
                                F.substring("cnae_main", 1, 2).alias("sector"))
    ticket = F.col("average_ticket_size")
    panel = (mm.join(est, "document", "left").join(municipality_sizes(lake), "municipality_code", "left")
             .select("document", "month", "tpv_own",
                     F.when(ticket.isNotNull() & (ticket != 0), F.col("tpv_own") / ticket).alias("quantity"),
                     (F.col("tpv_own") * F.col("share_tpv_credit")).alias("credit_volume"),
                     "municipality_code", "sector", "municipality_size"))
    return panel


def quantity_panel_table(lake: Lake) -> DataFrame:
    return lake.derived("quantity_panel", lambda: build_quantity_panel(lake))


def quantity_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly merchant panel from 2024-08: quantity, credit-card volume, municipality size, sector.

    Written as a table replacing earlier content.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("quantity_panel", build_quantity_panel(lake))


def build_feature_panel(lake: Lake) -> DataFrame:
    qp = quantity_panel_table(lake).where(F.col("tpv_own") > 0)
    qp = qp.withColumn("log_tpv", F.ln("tpv_own")).withColumn(
        "log_quantity", F.when(F.col("quantity") > 0, F.ln("quantity")))
    w = Window.partitionBy("document").orderBy("month")
    prev_month = F.lag("month").over(w)
    qp = qp.withColumn("prev_log_tpv", F.when(F.add_months(prev_month, 1) == F.col("month"), F.lag("log_tpv").over(w)))
    reach = partner_reach(lake).withColumnRenamed("cpf_cnpj", "document")
    return (qp.join(competitor_counts(lake), ["sector", "municipality_code"], "left")
            .join(reach, "document", "left")
            .select("document", "month", "log_tpv", "log_quantity", "prev_log_tpv", "competitors", "partner_reach",
                    "municipality_code", "sector"))


def feature_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth-model features per merchant month: logs, previous month's log volume, competitors, partner reach."""
    lake = Lake(spark, source_dir)
    return build_feature_panel(lake).select("document", "month", "log_tpv", "log_quantity", "prev_log_tpv",
                                            "competitors", "partner_reach")


def build_growth_cohort(lake: Lake, first=COHORT_FIRST_MONTH, last=COHORT_LAST_MONTH) -> DataFrame:
    n_months = len(months_between_list(first, last))
    mm = (lake.read("merchant_months", "document", "reference_month", "tpv_own", "average_ticket_size",
                    "share_tpv_credit")
          .where((F.col("reference_month") >= F.lit(dt.datetime.combine(first, dt.time())))
                 & (F.col("reference_month") < F.lit(dt.datetime.combine(next_month(last), dt.time()))))
          .withColumn("month", month_of("reference_month")))
    ok = mm.where((F.col("tpv_own") >= 1) & (F.col("average_ticket_size") > 0)
                  & F.col("share_tpv_credit").between(0, 1))
    est = (registry(lake).where(F.col("municipality_code").isNotNull() & F.col("cnae_main").isNotNull())
           .select(F.col("cpf_cnpj").alias("document"), "municipality_code",
                   F.substring("cnae_main", 1, 2).alias("sector")))
    w = Window.partitionBy("document")
    full = ok.withColumn("_months", F.count(F.lit(1)).over(w)).where(F.col("_months") == n_months)
    return full.join(est, "document").select(
        "document", "month", F.ln(F.col("tpv_own") / F.col("average_ticket_size")).alias("log_quantity"),
        F.ln("average_ticket_size").alias("log_ticket"), "municipality_code", "sector", "tpv_own")


def cohort_table(lake: Lake) -> DataFrame:
    return lake.derived("growth_cohort", lambda: build_growth_cohort(lake))


def growth_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants with valid volume and ticket in all of 2025-01..2025-11, with log quantity per month."""
    lake = Lake(spark, source_dir)
    return cohort_table(lake).select("document", "month", "log_quantity", "log_ticket", "municipality_code", "sector")


# ---------------------------------------------------------------------------
# regressions

def _month_sector_levels(cohort: DataFrame, extra: list[str] | None = None) -> int:
    """Absorbed effects not nested in municipality clusters: (month, sector) and any extra (month, x) levels."""
    cols = [("month", "sector")] + [("month", e) for e in (extra or [])]
    return sum(cohort.select(*c).distinct().count() for c in cols)


def growth_fit(lake: Lake):
    """The main growth regression, fitted once per run; rows are published for the winner rules."""
    def build():
        cohort = cohort_table(lake)
        fit = fit_absorbed(cohort, "log_quantity", ["log_ticket"], ["municipality_code", "sector"],
                           entity="document", period="month", cluster="municipality_code",
                           extra_k=_month_sector_levels(cohort))
        fit.rows = lake.publish("growth_fit_rows", fit.rows)
        return fit

    return lake.memo("growth_fit", build)


def growth_fe_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slope of log quantity on log ticket with absorbed merchant, month x municipality, month x sector effects."""
    lake = Lake(spark, source_dir)
    return growth_fit(lake).coefficient_frame(spark)


def merchant_effects(lake: Lake) -> DataFrame:
    """Merchant effect: mean over its months of log quantity minus slope times log ticket.

    With the month effects centred over months within each municipality and
    sector, this is the merchant's own effect (up to one common constant).
    """
    fit = growth_fit(lake)
    b = fit.estimates[0]
    return (fit.rows.groupBy("document")
            .agg(F.avg(F.col("log_quantity") - F.lit(b) * F.col("log_ticket")).alias("effect")))


def build_winners_top_quartile(lake: Lake, q: float = WINNER_QUANTILE) -> DataFrame:
    effects = merchant_effects(lake)
    (cut,) = quantile_values(effects, "effect", [q])
    return effects.select("document", "effect", (F.col("effect") >= F.lit(cut)).alias("winner"))


def winners_table(lake: Lake) -> DataFrame:
    return lake.derived("winners_top_quartile", lambda: build_winners_top_quartile(lake))


def winners_top_quartile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort merchants whose own effect is at or above the 75th percentile of all merchant effects.

    Written as the winners table read by the credit reports.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("winners_top_quartile", build_winners_top_quartile(lake))


def _months_above_median(rows: DataFrame, n_months: int) -> DataFrame:
    (med,) = quantile_values(rows, "residual", [0.5])
    return (rows.groupBy("document")
            .agg(F.count_if(F.col("residual") >= F.lit(med)).cast("int").alias("months_above"))
            .withColumn("winner", F.col("months_above") == n_months))


def winners_residual_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants whose residual is at or above the overall median residual in every cohort month."""
    lake = Lake(spark, source_dir)
    return _months_above_median(growth_fit(lake).rows, len(cohort_months()))


def size_deciles(lake: Lake) -> DataFrame:
    """Size decile 1..10 of each cohort merchant by mean own volume (equal counts, ties by document)."""
    sizes = cohort_table(lake).groupBy("document").agg(F.avg("tpv_own").alias("size"))
    return equal_count_buckets(sizes, ["size", "document"], SIZE_DECILES, name="decile")


def winners_size_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median-residual rule with the size decile added as a month-interacted effect."""
    lake = Lake(spark, source_dir)
    deciles = size_deciles(lake).select("document", "decile")
    cohort = cohort_table(lake).join(deciles, "document")
    fit = fit_absorbed(cohort, "log_quantity", ["log_ticket"], ["municipality_code", "sector", "decile"],
                       entity="document", period="month", cluster=None)
    flags = _months_above_median(fit.rows, len(cohort_months()))
    return deciles.join(flags, "document").select("document", "decile", "months_above", "winner")


def winners_decile_z(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slopes by size decile; residuals standardised inside each decile; winners and losers by z in most months."""
    lake = Lake(spark, source_dir)
    deciles = size_deciles(lake).select("document", "decile")
    cohort = cohort_table(lake).join(deciles, "document")
    xs = []
    for d in range(1, SIZE_DECILES + 1):
        name = f"log_ticket_d{d}"
        cohort = cohort.withColumn(name, F.when(F.col("decile") == d, F.col("log_ticket")).otherwise(F.lit(0.0)))
        xs.append(name)
    fit = fit_absorbed(cohort, "log_quantity", xs, ["municipality_code", "sector"],
                       entity="document", period="month", cluster=None)
    # decile means and deviations: a partial aggregate (at most SIZE_DECILES rows, so broadcast) joined back,
    # not a window, which would put a tenth of all rows in one task
    stats = fit.rows.groupBy("decile").agg(F.avg("residual").alias("_mean"), F.stddev_samp("residual").alias("_sd"))
    spread = F.when(F.col("_sd") > LEAST_SPREAD, F.col("_sd"))
    z = F.lit(Z_SCALE) * (F.col("residual") - F.col("_mean")) / spread
    scored = fit.rows.join(F.broadcast(stats), "decile").withColumn("z", z)
    per_doc = (scored.groupBy("document", "decile")
               .agg(F.count_if(F.col("z") >= Z_CUT).cast("int").alias("n_high"),
                    F.count_if(F.col("z") <= -Z_CUT).cast("int").alias("n_low")))
    group = (F.when(F.col("n_high") >= MIN_MONTHS_FLAGGED, F.lit("winner"))
             .when(F.col("n_low") >= MIN_MONTHS_FLAGGED, F.lit("loser")).otherwise(F.lit("other")))
    return per_doc.select("document", "decile", "n_high", "n_low", group.alias("group"))


def winners_quadrant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants whose own effect and trailing three-month mean residual are both non-negative at the last month.

    Effects are centred to mean zero over cohort merchants so that the zero
    cut compares a merchant with the average merchant.
    """
    lake = Lake(spark, source_dir)
    fit = growth_fit(lake)
    effects = merchant_effects(lake)
    # the mean is one scalar from a global aggregate (a window without keys would gather every row in one task)
    (mean_effect,) = effects.agg(F.avg("effect")).first()
    effects = effects.withColumn("effect", F.col("effect") - F.lit(mean_effect if mean_effect is not None else 0.0))
    months = cohort_months()
    last3 = months[-3:]
    trailing = (fit.rows.where(F.col("month").isin(*last3)).groupBy("document")
                .agg(F.avg("residual").alias("trailing_residual"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") == len(last3)).drop("_n"))
    out = effects.join(trailing, "document")
    quadrant = F.concat(F.when(F.col("effect") >= 0, F.lit("high_effect")).otherwise(F.lit("low_effect")),
                        F.lit("/"),
                        F.when(F.col("trailing_residual") >= 0, F.lit("rising")).otherwise(F.lit("falling")))
    return out.select("document", "effect", "trailing_residual", quadrant.alias("quadrant"),
                      ((F.col("effect") >= 0) & (F.col("trailing_residual") >= 0)).alias("winner"))


def entity_fit_trace(spark: SparkSession, source_dir: str, document: str | None = None) -> DataFrame:
    """Observed against fitted log quantity by month for one cohort merchant (default: the smallest id)."""
    lake = Lake(spark, source_dir)
    rows = growth_fit(lake).rows
    if document is None:
        chosen = rows.agg(F.min("document").alias("document"))
        picked = rows.join(chosen, "document")
    else:
        picked = rows.where(F.col("document") == document)
    return picked.select("month", F.col("log_quantity").alias("observed"), "fitted", "residual")


def monthly_cross_section_residuals(spark: SparkSession, source_dir: str, month=CROSS_SECTION_MONTH) -> DataFrame:
    """One-month regression of log volume on last month's log volume with municipality and sector effects."""
    lake = Lake(spark, source_dir)
    rows = (build_feature_panel(lake).where(F.col("month") == month_literal(month))
            .where(F.col("log_tpv").isNotNull() & F.col("prev_log_tpv").isNotNull()
                   & F.col("municipality_code").isNotNull() & F.col("sector").isNotNull())
            .select("document", "log_tpv", "prev_log_tpv", "municipality_code", "sector"))
    fit = fit_absorbed(rows, "log_tpv", ["prev_log_tpv"], ["municipality_code", "sector"], entity=None, period=None)
    return fit.rows.select("document", "fitted", "residual", (F.exp("residual") - 1).alias("residual_pct"))


# ---------------------------------------------------------------------------
# bands and density

def build_winner_bands(lake: Lake) -> DataFrame:
    first = (cohort_table(lake).where(F.col("month") == month_literal(COHORT_FIRST_MONTH))
             .select("document", F.col("tpv_own").alias("first_tpv")))
    base = first.join(winners_table(lake).select("document", "winner"), "document")
    cuts = quantile_values(base, "first_tpv", [k / 10 for k in range(11)])
    band = F.lit(1)
    for k in range(1, 10):
        band = F.when(F.col("first_tpv") > F.lit(cuts[k]), F.lit(k + 1)).otherwise(band)
    decile = base.select("document", F.lit("decile").alias("scheme"), band.cast("int").alias("band"),
                         "first_tpv", "winner")
    commercial = base.select("document", F.lit("commercial").alias("scheme"),
                             commercial_band("first_tpv").alias("band"), "first_tpv", "winner")
    return decile.unionByName(commercial)


def bands_table(lake: Lake) -> DataFrame:
    return lake.derived("winner_bands", lambda: build_winner_bands(lake), partition_by=("scheme", "band"))


def winner_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile and commercial size bands of cohort merchants with the winner flag.

    Written partitioned by scheme and band.
    """
    lake = Lake(spark, source_dir)
    return lake.publish("winner_bands", build_winner_bands(lake), partition_by=("scheme", "band"))


def winner_size_density_overlap(spark: SparkSession, source_dir: str, points: int = DENSITY_POINTS,
                                bins: int = DENSITY_BINS) -> DataFrame:
    """Overlap (sum of min over sum of max) of the Gaussian size densities of winners and others.

    Sizes are binned to a fine grid (one aggregation), and each occupied bin
    adds its kernel mass to every grid point: no pairwise join.
    """
    lake = Lake(spark, source_dir)
    sizes = (cohort_table(lake).groupBy("document").agg(F.ln(F.avg("tpv_own")).alias("size"))
             .join(winners_table(lake).select("document", "winner"), "document"))
    stats = {r["winner"]: r for r in sizes.groupBy("winner").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("size").alias("sd"),
        F.min("size").alias("lo"), F.max("size").alias("hi")).collect()}
    q = {(r["winner"], round(r["prob"], 2)): r["quantile"]
         for r in exact_quantiles(sizes, "size", [0.25, 0.75], keys=["winner"]).collect()}
    n_w = stats[True]["n"] if True in stats else 0
    n_o = stats[False]["n"] if False in stats else 0
    schema = "n_winners bigint, n_others bigint, overlap double"
    if n_w < 2 or n_o < 2:
        return spark.createDataFrame([(n_w, n_o, None)], schema)
    lo = min(s["lo"] for s in stats.values())
    hi = max(s["hi"] for s in stats.values())
    bandwidth = {}
    for g, s in stats.items():
        iqr = q[(g, 0.75)] - q[(g, 0.25)]
        spread = min(s["sd"], iqr / 1.34) if iqr > 0 else s["sd"]
        bandwidth[g] = 0.9 * spread * s["n"] ** -0.2
    if hi <= lo or min(bandwidth.values()) <= 0:
        return spark.createDataFrame([(n_w, n_o, None)], schema)
    step = (hi - lo) / (points - 1)
    width = (hi - lo) / bins
    binned = (sizes.withColumn("bin", F.least(F.floor((F.col("size") - lo) / width), F.lit(bins - 1)))
              .groupBy("winner", "bin").agg(F.count(F.lit(1)).alias("cnt"), F.avg("size").alias("center"))
              .withColumn("h", F.when(F.col("winner"), F.lit(bandwidth[True])).otherwise(F.lit(bandwidth[False])))
              .withColumn("n", F.when(F.col("winner"), F.lit(n_w)).otherwise(F.lit(n_o))))
    contrib = (binned.select("winner", "cnt", "center", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("pt"))
               .withColumn("x", F.lit(lo) + F.col("pt") * step)
               .withColumn("dens", F.col("cnt") * F.exp(-0.5 * F.pow((F.col("x") - F.col("center")) / F.col("h"), 2))
                           / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))))
    dens = (contrib.groupBy("pt").agg(F.sum(F.when(F.col("winner"), F.col("dens")).otherwise(0.0)).alias("dw"),
                                      F.sum(F.when(~F.col("winner"), F.col("dens")).otherwise(0.0)).alias("do")))
    overlap = dens.agg((F.sum(F.least("dw", "do")) / F.sum(F.greatest("dw", "do"))).alias("overlap"))
    return overlap.select(F.lit(n_w).cast("bigint").alias("n_winners"), F.lit(n_o).cast("bigint").alias("n_others"),
                          "overlap")
