"""Labelled documents for fitting small models, and the split that keeps some for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One document in this many is held out: never used for fitting.
HELD_OUT_SHARE = 5


def held_out(doc_id):
    """Whether a document is kept for evaluation, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_SHARE == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most about ``max_rows`` labelled documents that aren't held out.

    Rows are chosen by a hash of their id.  The chosen labels are few enough to be sent
    to every task, so the documents aren't shuffled.  Null labels and texts are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    share = -(-usable.count() // max_rows) or 1
    chosen = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
              .select(F.col("doc_id").alias("id"), F.col(label).alias("label")).dropDuplicates(["id"]))
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label"))
