"""Personal data in texts: validated formats, plus spans chosen by boosted trees.

Formats that can be checked (mail and network addresses, payment cards,
international phone numbers) are found by pattern and validation.  A second,
looser generator proposes overlapping spans of numbers and of written-out
addresses.  Boosted trees rate the proposals by their format and by the text
around them, and a threshold calibrated on proposals the trees haven't seen
selects what else to redact.  They learn from validated data, without the signs
that validation needs, and from numbers that are clearly something else; all other
proposals are only rated.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.session import materialize

# Formats in the order in which spans are listed.  Each pattern starts where the one before ended or outside a run of
# its own first characters, and never gives back what it took, so long runs are read once.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose proposals: numbers with separators, and addresses with the sign written out.
PROPOSALS = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,24}+(?![A-Za-z0-9])",
    "address": r"(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+",
}
# Signs that only validated formats have, and what they are replaced by before the trees read a proposal: so a written-out
# address looks like a mail address, and an international phone number like a national one, with or without brackets.
MASKS = {r"\x20?(?:@|[(\[]at[)\]])\x20?": "@", r"\x20?[(\[]dot[)\]]\x20?": ".", r"^\+[0-9]{1,3}[\x20.-]*": "",
         r"\(": "", r"\)\x20?": " "}
# Dates and spans of years.
CALENDAR = (r"^(?:(?:1[0-9]|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2}(?![0-9])"
            r"|(?:1[0-9]|20)[0-9]{2}[\x20/-]+(?:1[0-9]|20)[0-9]{2}$)")
# Without a word like "phone" or "card" before them: amounts and serial numbers, and what has the form of a card or network
# address but fails its test.
UNNAMED = r"^[0-9]{6,8}$|[0-9]{13}|^[0-9]{4}(?:[\x20-][0-9]{4}){3}$|^[0-9]+(?:\.[0-9]+){3}$"
# Characters before and after a proposal that the trees read.
CONTEXT_CHARS = 24
PIECE = 1024
# Share of the selected proposals that must be right on the calibration part.
PRECISION = 0.98
# Matches that are placed together.
RUN = 128
SPAN = "array<struct<kind:string,start:int,stop:int,value:string>>"
FEATURES = ["digits", "chars", "separators", "groups", "dots", "at", "contact_before", "digit_near", "letters_before"]
_CONTACT = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|mail|contact|ssn|iban|account|@)"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, though functions over arrays in it would compute a plain column for each element."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, kind: str, pattern: str) -> Column:
    """Spans of all matches of a pattern, in code points.

    The text between the matches gives their positions.  Matches are placed in runs of ``RUN``, since each
    step of an aggregate copies the list it adds to.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.greatest(F.size(matches), F.lit(0))),
                       lambda m, g: F.struct(m.alias("value"), F.length(g).alias("gap")))
    runs = lambda all_pairs: F.transform(F.sequence(F.lit(0), F.size(all_pairs) - 1, F.lit(RUN)), lambda i: F.slice(all_pairs, i + 1, F.lit(RUN)))
    place = lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + F.length(x["value"])).alias("at"),
        F.concat(acc["found"], F.array(F.struct(F.lit(kind).alias("kind"), (acc["at"] + x["gap"]).alias("start"),
                                                (acc["at"] + x["gap"] + F.length(x["value"])).alias("stop"), x["value"].alias("value")))).cast(SPAN).alias("found"))
    start = lambda done: F.struct(F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0)).alias("at"), F.array().cast(SPAN).alias("found"))
    placed = lambda all_pairs: F.aggregate(runs(all_pairs), F.array().cast(f"array<struct<at:int,found:{SPAN}>>"),
                                           lambda done, run: F.concat(done, F.array(F.aggregate(run, start(done), place))))
    return bound(pairs, lambda found: F.when(F.size(found) > 0, F.flatten(F.transform(placed(found), lambda run: run["found"])))
                 .otherwise(F.array().cast(SPAN)))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0)),
                        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def valid(span: Column) -> Column:
    """Whether a match of a base pattern passes the test of its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
            .when(span["kind"] == "card", luhn(digits)).when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def found_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``key``, the id, validated ``base`` spans and loose ``proposals`` with the text around them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    none = F.array().cast(SPAN)
    digit, at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    needs = {"email": at, "ip": digit, "card": digit, "phone": digit & F.contains(text, F.lit("+")),
             "number": digit, "address": at | text.rlike(r"[(\[]at[)\]]")}
    spans = lambda patterns: F.concat(*[F.when(needs[k], located(text, k, p)).otherwise(none) for k, p in patterns.items()])
    # the text in pieces, since a substring is found by counting from the start
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def part(pieces: Column, at: Column, length: Column) -> Column:
        first = F.floor(at / PIECE).cast("int") + 1
        return F.substring(F.concat(F.coalesce(F.try_element_at(pieces, first), F.lit("")), F.coalesce(F.try_element_at(pieces, first + 1), F.lit(""))),
                           at % PIECE + 1, length)

    around = lambda pieces: lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "start", "stop", "value")],
        part(pieces, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        part(pieces, s["stop"], F.lit(CONTEXT_CHARS)).alias("after"))
    return rows.select(F.xxhash64("id", "text").alias("key"), "id", F.filter(spans(BASE_PATTERNS), valid).alias("base"),
                       bound(pieces, lambda p: F.transform(spans(PROPOSALS), around(p))).alias("proposals"))


def proposal_features(found: DataFrame) -> DataFrame:
    """One row per proposal with its features.

    ``known`` is 1 if it overlaps a validated span, 0 if it is clearly no personal data, else null.
    """
    marked = lambda spans, base: F.transform(spans, lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "start", "stop", "value")], *[(F.lit("") if base else s[c]).alias(c) for c in ("before", "after")], F.lit(base).alias("base")))
    rows = found.select("key", F.inline(F.concat(marked("base", True), marked("proposals", False))))
    # a validated span that starts no later and ends behind the start, or starts later but before the end
    by_text, base = Window.partitionBy("key"), F.col("base")
    reached = F.max(F.when(base, F.col("stop"))).over(by_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(base, F.col("start"))).over(by_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("stop"), F.lit(False))
    rows = rows.withColumn("overlaps", overlaps).where(~base).dropDuplicates(["key", "kind", "start"])
    value, named = F.col("value"), F.col("before").rlike(_CONTACT)
    clear = F.when(F.col("kind") == "number", value.rlike(CALENDAR) | ~named & value.rlike(UNNAMED)).otherwise(~F.contains(F.col("form"), F.lit(".")))
    form = value
    for sign, plain in MASKS.items():
        form = F.regexp_replace(form, sign, plain)
    rows = rows.withColumn("form", form)
    count = lambda pattern, col="form": F.regexp_count(F.col(col), F.lit(pattern)).cast("double")
    return rows.select(
        "key", "kind", "start", "stop", F.when(F.col("overlaps"), 1.0).when(clear, 0.0).alias("known"),
        count("[0-9]").alias("digits"), F.length("form").cast("double").alias("chars"), count(r"[\x20()./-]").alias("separators"),
        count("[0-9]+").alias("groups"), count(r"\.").alias("dots"), count("@").alias("at"), named.cast("double").alias("contact_before"),
        (count("[0-9]", "before") + count("[0-9]", "after")).alias("digit_near"), count("[A-Za-z]", "before").alias("letters_before"))


def fit_proposal_model(features: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees that tell personal data from other proposals, and their threshold.

    What validation confirms teaches what such data looks like; the validation results
    themselves are no features.  All known proposals are used, those with equal features as one
    row with their number as its weight.  A quarter of them, chosen by hash, serves only for the
    threshold: the lowest score from which on enough selected proposals are right.  None if the
    known proposals are all of one kind.
    """
    rows = (features.where("known is not null").withColumn("calibrates", F.pmod(F.xxhash64("start", "key"), F.lit(4)) == 0)
            .groupBy(*FEATURES, "known", "calibrates").agg(F.count("*").cast("double").alias("weight")))
    rows = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", "known", "calibrates", "weight"), "proposals")
    if rows.where(~F.col("calibrates")).select("known").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="known", weightCol="weight", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where(~F.col("calibrates")))
    level = F.floor(vector_to_array("probability")[1] * 100) / 100
    steps = trees.transform(rows.where("calibrates")).groupBy(level.alias("level")).agg(
        F.sum(F.col("known") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()
    right, n, threshold = 0.0, 0, 1.0
    steps.sort(key=lambda s: -s["level"])  # at most 101 levels
    for step, below in zip(steps, [*(s["level"] for s in steps[1:]), -0.01]):
        right, n = right + step["right"], n + step["n"]
        if right >= PRECISION * n:
            threshold = below + 0.01
    return trees, max(threshold, 0.5)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, the validated ``base`` spans and the ``added`` ones.

    Spans are in code points, end exclusive.  Added spans never overlap base ones.  Null
    and empty texts have none; repeated rows are kept.
    """
    found = materialize(found_spans(docs, id_col, text_col), "personal-data")
    features = materialize(proposal_features(found), "proposal-features")
    fitted = fit_proposal_model(features)
    if fitted is None:
        return found.select(F.col("id").alias(id_col), "base", F.array().cast(SPAN).alias("added"))
    trees, threshold = fitted
    rated = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features.where("known is null")))
    chosen = rated.where(vector_to_array("probability")[1] >= threshold).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "stop", F.lit("").alias("value")))).alias("added"))
    return found.join(chosen, "key", "left").select(F.col("id").alias(id_col), "base", F.coalesce("added", F.array().cast(SPAN)).alias("added"))


def joined(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts per format, a digest of the validated spans, and all spans."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    counts = [count_of("base", kind).alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans go as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    step = lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), acc["out"].alias("out"))).otherwise(
        F.struct(s["stop"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("out")))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
