"""Mixing sources to target weights by entropy balancing.

Document rates are chosen closest, in relative entropy over tokens, to taking
every document once, while each source's tokens meet its target.  The solution
is an exponential tilt: a document's rate is the exponential of its source's
dual variable.  The dual is solved by Newton steps over aggregated tokens, and
the rates are rounded into whole copies so that each source stays near its
target.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.operators.joins import small_dimension
from merchantlens.session import materialize

# Copies of one document at most; targets stop at this multiple of a source's tokens.
MAX_COPIES = 3
# Weights dealt to the sources in code-point order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
# Relative distance from the targets at which the Newton steps stop.
TOLERANCE = 1e-9
# Share of its source's target from which on a document is rounded before the others.
LARGE = 0.005
# A source of at most so many documents takes the copies that come nearest to its target, found by trying all.
FEW = 5
# Ranges into which documents of equal source and size are split for counting.
SALTS = 4096


def words_in(text):
    """Number of words (runs of characters other than ASCII white space) of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target``: all tokens shared among the sources by weight.

    Sources take the weights in code-point order, null last, repeating.  A target
    stops at ``max_copies`` times the source's tokens; what it can't take is shared
    among the others by weight until none is above.  One row per source is ranked
    in one task: a mix has as many sources as people gave weights for.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.select("source", "source_size", "documents", F.element_at(F.array(*map(F.lit, weights)),
                                                                  (place % len(weights) + 1).cast("int")).alias("weight"),
                            (F.col("source_size") * max_copies).cast("double").alias("most"))
    # In order of the level at which a source is full, a source is full if the level that the rest would reach is above its own.
    full_at = F.col("most") / F.col("weight")
    order = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.select("*", ((F.sum("source_size").over(Window.partitionBy()) - taken) / rest).alias("level"))
    level = F.max(F.when(full_at > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return leveled.select("source", "source_size", "documents", F.coalesce(F.least("most", F.col("weight") * level), "most").alias("target"))


def balanced_rates(targets: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``targets`` with ``rate``, the exponential of each source's dual variable.

    Each Newton step moves the dual variable by the missing tokens over the current
    ones (the gradient over the curvature of the dual).  Only the largest remaining
    error comes back to the program.  Sources without tokens or target have rate 0.
    """
    duals = targets.withColumn("dual", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.lit(0.0)))
    current = F.col("source_size") * F.exp("dual")
    while True:
        duals = materialize(duals, "duals")
        error = duals.agg(F.max(F.abs(current / F.col("target") - 1))).first()[0]
        if error is None or error <= tolerance:
            return duals.select("source", "source_size", "documents", "target", F.coalesce(F.exp("dual"), F.lit(0.0)).alias("rate"))
        duals = duals.withColumn("dual", F.col("dual") + (F.col("target") - current) / current)


def copies_to_take(sizes: DataFrame, rates: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (``key``, ``source``, ``size``, others) with its source's columns and whole ``copies``.

    A rate's whole part is taken by every document.  The fraction is given out evenly
    along the source's documents in order of size.  Documents above ``LARGE`` of their
    source's target come first, and the rate of the others makes up for what their
    rounding missed.  Ranks are put together from counts of small ranges, so no task
    sees a whole source; rows with equal ``key`` get equal copies.  Sources of few documents take the best of all choices.
    """
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group")
    rows = sizes.select("*", group, F.pmod("key", F.lit(SALTS)).alias("salt"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("group", "size", "salt").agg(F.count("*").alias("n"))
    classes = ranges.groupBy("group", "size").agg(F.sum("n").alias("n")).select(
        "group", "size", F.coalesce(F.sum("n").over(before.partitionBy("group").orderBy("size")), F.lit(0)).alias("smaller"))
    starts = ranges.select("group", "size", "salt", F.coalesce(
        F.sum("n").over(before.partitionBy("group", "size").orderBy("salt")), F.lit(0)).alias("earlier")).join(classes, ["group", "size"])
    place = F.rank().over(Window.partitionBy("group", "size", "salt").orderBy("key")) + F.col("earlier") + F.col("smaller")
    known = small_dimension(rates.select(group, "source_size", "documents", "target", "rate"))
    placed = (rows.join(starts, ["group", "size", "salt"]).withColumn("place", place).drop("salt", "earlier", "smaller")
              .join(known, "group").withColumn("large", F.col("size") > LARGE * F.col("target")))
    placed = materialize(placed, "places")
    large = placed.where("large").withColumn("copies", _rounded("rate"))
    taken = large.groupBy("group").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("held"))
    rest = F.col("source_size") - F.coalesce("held", F.lit(0))
    mended = F.when(rest > 0, (F.col("target") - F.coalesce("taken", F.lit(0))) / rest).otherwise(F.col("rate"))
    # never above the next whole number of copies, so that no document passes the most copies a target allows
    mended = F.least(F.greatest(mended, F.lit(0.0)), F.ceil(F.round("rate", 9)).cast("double"))
    small = (placed.where("not large").join(small_dimension(known.join(taken, "group", "left").select("group", mended.alias("mended"))), "group")
             .withColumn("copies", _rounded("mended")).drop("mended"))
    rounded = large.unionByName(small)
    tried = small_dimension(_nearest_copies(placed.where(F.col("documents") <= FEW), max_copies))
    return (rounded.join(tried, ["group", "key"], "left").withColumn("copies", F.coalesce("tried", "copies"))
            .drop("group", "place", "rate", "large", "documents", "tried"))


def _nearest_copies(rows: DataFrame, max_copies: int) -> DataFrame:
    """``tried`` copies per ``group`` and ``key`` of small sources: those whose words come nearest to the target.

    Of equally near choices the one nearest to the rates is taken.  A choice is a number with one digit per document.
    """
    base = max_copies + 1
    docs = (rows.groupBy("group", "target", "rate", "key").agg(F.sum("size").alias("words")).groupBy("group", "target", "rate")
            .agg(F.array_sort(F.collect_list(F.struct("key", "words"))).alias("docs")))
    copies = lambda choice, place: F.pmod(F.floor(choice / F.pow(F.lit(base), place)), F.lit(base))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    rated = F.transform(F.sequence(F.lit(0), F.pow(F.lit(base), F.size("docs")).cast("int") - 1), lambda choice: F.struct(
        F.round(F.abs(F.col("target") - total(F.transform("docs", lambda d, i: (d["words"] * copies(choice, i)).cast("double")))), 6).alias("missed"),
        total(F.transform("docs", lambda d, i: F.abs(copies(choice, i) - F.col("rate")))).alias("moved"), choice.alias("choice")))
    chosen = docs.select("group", "docs", F.array_min(rated)["choice"].alias("choice"))
    return chosen.select("group", F.inline(F.transform("docs", lambda d, i: F.struct(d["key"].alias("key"), copies(F.col("choice"), i).alias("tried")))))


def _rounded(rate: str):
    """Whole copies of the document at ``place`` such that every run of places gets its share."""
    exact = F.round(rate, 9)
    part = exact - F.floor(exact)
    extra = F.floor(part * F.col("place") + 0.5) - F.floor(part * (F.col("place") - 1) + 0.5)
    return (F.floor(exact) + extra).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document: ``key``, ``doc_id``, ``source``, ``size``, its source's size and target, and ``copies``.

    Null and empty texts have size 0 and take part in no target.  Documents without a
    source form a source of their own.  Equal rows are kept and get equal copies.
    """
    sizes = materialize(docs.select(_row_key().alias("key"), "doc_id", "source", words_in(F.col("text")).alias("size")), "sizes")
    rates = balanced_rates(source_targets(sizes, weights, max_copies))
    return copies_to_take(sizes, rates, max_copies)


def _row_key():
    return F.xxhash64("doc_id", "source", "text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document and how many of them the mix takes."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def repeat_by_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows it leaves out go."""
    copies = mix(docs, weights, max_copies).where(F.col("copies") > 0).groupBy("key").agg(F.max("copies").alias("__copies"))
    return (docs.withColumn("__key", _row_key()).join(copies.withColumnRenamed("key", "__key"), "__key")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*docs.columns))
