"""Training corpus from raw documents, in five stages.

Poor documents go, one document of each near-duplicate group stays, documents
that hold benchmark text go, sources are repeated or thinned to their target
weights, and the result is stored as token ids.  Every stage works on all rows
its predecessor kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchantlens.llm import decontamination, mixing, quality, simhash, token_store
from merchantlens.llm.common import read_table
from merchantlens.session import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that reach a good grade, by a classifier fitted on the rated ones among them.

    Null and empty texts are graded like any other; without ratings nothing is rejected.
    """
    return quality.keep_good(docs, quality.learned_quality(docs, quality.ratings(read_table(spark, sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no word window with a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source's words meet its target."""
    return mixing.repeat_by_mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the stored token files."""
    return token_store.token_ids(docs)


STAGES = [
    ("reject poor documents", reject_poor),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark text", drop_benchmark_text),
    ("mix sources", mix_sources),
    ("store tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
