"""Quality grades of texts by ordinal regression over hashed text features.

Graded ratings are modelled with cumulative links: one weight vector over
hashed words and word shapes gives a text's position, and ordered thresholds
cut it into grades.  The model gives an expected grade and the probability of
reaching a grade, which selects documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from merchantlens.llm.common import read_table
from merchantlens.llm.samples import held_out, labelled_sample
from merchantlens.session import materialize

# Weights shared by all hashed features; a power of two.
BUCKETS = 1 << 16
# Rated documents from which the model is fitted.
TRAINING_ROWS = 10_000
# A document is kept if it reaches this grade with at least this probability.
MIN_GRADE, MIN_PROBABILITY = 1, 0.5

# Characters as they count for a word's shape: letters, capitals and digits are alike, the rest stands for itself.
_SHAPES = bytes(88 if chr(b).isupper() and b < 128 else 57 if chr(b).isdigit() and b < 128 else 120 if b >= 128 or chr(b).isalpha() else b
                for b in range(256))


def _shrunk(raw: bytes, char: bytes) -> bytes:
    """``raw`` with each run of ``char`` as one."""
    for run in (8, 4, 2, 2, 2):
        raw = raw.replace(char * run, char)
    while char * 2 in raw:
        raw = raw.replace(char * 2, char)
    return raw


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: buckets and values.

    Shares of the word shapes, of repeated neighbours and of distinct words, and the
    words themselves with little weight each.  Null and empty texts have one feature of their own.
    """
    raw = (text or "").encode()
    words = raw.lower().split()
    if not words:
        return np.array([zlib.crc32(b" empty") % BUCKETS]), np.array([1.0])
    shapes = Counter(_shrunk(_shrunk(_shrunk(raw.translate(_SHAPES), b"x"), b"X"), b"9").split())
    distinct = set(words)
    named = [b" " + shape for shape in shapes] + [b" repeated", b" distinct"]
    values = [n / len(words) for n in shapes.values()] + [sum(map(eq, words, words[1:])) / len(words), len(distinct) / len(words)]
    buckets = np.fromiter(map(zlib.crc32, named), np.int64, len(named)), np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    return np.concatenate(buckets) % BUCKETS, np.concatenate([np.array(values) * 4, np.full(len(distinct), 0.3 / np.sqrt(len(distinct)))])


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds: P(grade <= k) is the logistic of threshold k minus the position."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, positions: np.ndarray) -> np.ndarray:
        """Per position the probabilities of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - positions[:, None], -30, 30)))

    def position(self, text: str | None) -> float:
        buckets, values = features(text)
        return float(self.weights[buckets] @ values)


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 200, rate: float = 0.05,
                penalty: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by gradient steps with a step size per weight.

    The thresholds are a first one and positive gaps, so they stay in order.
    """
    top = max(1, int(grades.max()) if len(grades) else 1)
    reached = grades[:, None] > np.arange(top)
    shares = np.clip(1 - reached.mean(axis=0) if len(grades) else np.full(top, 0.5), 1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(top))
    params = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    if not len(grades):
        return OrdinalModel(params[:BUCKETS], start)
    buckets, values = (np.concatenate(part) for part in zip(*rows))
    owner = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        gaps = np.exp(params[BUCKETS + 1:])
        thresholds = params[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)])
        position = np.bincount(owner, params[buckets] * values, len(rows))
        below = 1 / (1 + np.exp(np.clip(position[:, None] - thresholds, -30, 30)))  # P(grade <= k)
        edges = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        high, low = np.take_along_axis(edges, grades[:, None] + 1, 1), np.take_along_axis(edges, grades[:, None], 1)
        slopes = edges * (1 - edges) / np.maximum(high - low, 1e-12)
        pull = np.zeros_like(edges)  # of the negative log-likelihood on each threshold
        np.put_along_axis(pull, grades[:, None] + 1, -np.take_along_axis(slopes, grades[:, None] + 1, 1), 1)
        np.put_along_axis(pull, grades[:, None], np.take_along_axis(slopes, grades[:, None], 1), 1)
        on_threshold = pull[:, 1:-1].mean(axis=0)
        later = np.cumsum(on_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(buckets, -pull.sum(axis=1)[owner] * values, BUCKETS) / len(rows) + penalty * params[:BUCKETS],
                                   later[:1], later[1:] * gaps])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        params = params - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return OrdinalModel(params[:BUCKETS], params[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(params[BUCKETS + 1:]))]))


def fit_quality(sample: DataFrame) -> OrdinalModel:
    """Fit on ``text`` and ``label`` (grade from 0) rows of bounded number; tasks compute their features."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array([b.astype(np.int32) for b, _ in rows], pa.list_(pa.int32())),
                                              pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32())),
                                              batch.column("label").cast(pa.int32())], names=["buckets", "values", "grade"])

    found = sample.mapInArrow(measure, "buckets array<int>, values array<float>, grade int").toArrow()
    rows = [(b.values.to_numpy(), v.values.to_numpy()) for b, v in zip(found["buckets"], found["values"])]
    return fit_ordinal(rows, found["grade"].to_numpy().astype(np.int64))


def quality_column(model: OrdinalModel, text, min_grade: int = MIN_GRADE):
    """Column of ``expected_grade`` and ``tail_probability`` (of reaching ``min_grade``) of a text column."""

    @arrow_udf("struct<expected_grade:double,tail_probability:double>")
    def grade(texts: pa.Array) -> pa.Array:
        tails = model.tails(np.array([model.position(t.as_py()) for t in texts]))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, min(min_grade, tails.shape[1]) - 1])],
                                          names=["expected_grade", "tail_probability"])

    return grade(text)


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 poor, 1 good but toxic, 2 good; unlabelled quality has no grade."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def learned_quality(docs: DataFrame, rated: DataFrame) -> OrdinalModel:
    """Model fitted on the rated documents that aren't held out."""
    return fit_quality(materialize(labelled_sample(docs, rated, "grade", TRAINING_ROWS), "quality-sample"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, probability of a good grade and the decision to keep, for every document."""
    docs = read_table(spark, sf_dir, "documents")
    model = learned_quality(docs, ratings(read_table(spark, sf_dir, "labels")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_column(model, F.col("text")).alias("quality")).select(
        "doc_id", "held_out", "quality.*", (F.col("quality.tail_probability") >= MIN_PROBABILITY).alias("keep"))


def keep_good(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` without those that the model rejects."""
    return docs.where(quality_column(model, F.col("text"))["tail_probability"] >= MIN_PROBABILITY)
