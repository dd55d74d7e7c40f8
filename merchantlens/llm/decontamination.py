"""Benchmark decontamination: find and remove training text that repeats benchmark items.

Benchmark texts become a hash set of normalised word windows that every task
holds.  A training document is scanned once: runs of words that all occur in
the benchmark are the only places a window can match, their rolling hashes are
looked up in the set, and each hit is verified word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from merchantlens.llm.common import read_table
from merchantlens.session import materialize

WINDOW_WORDS = 10

# Benchmark words one task holds at a time; a larger benchmark is scanned for in several passes.
WORDS_PER_PASS = 300_000

# Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
NORMALIZE = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

HIT_FIELDS = "struct<n_words:long,starts:array<int>,ends:array<int>,items:array<string>>"
_ROW = "__row"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def normalized_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(NORMALIZE).split()


class WindowSet:
    """Windows of ``window_words`` consecutive words of all items; a shorter item is one window of its own length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS):
        self.ids: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in normalized_words(text)]
            length = min(window_words, len(words))
            for at in range(len(words) - length + 1 if length else 0):
                self.owners[tuple(words[at:at + length])].add(item_id)
        by_length = defaultdict(list)
        for window in self.owners:
            by_length[len(window)].append(window)
        self.hashes = {n: np.unique(_rolling(np.array(w, np.uint64).ravel(), n)[::n]) for n, w in by_length.items()}

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged word ranges [start, end) covered by occurring windows, and the items they come from."""
        known = np.fromiter(map(self.ids.get, words, repeat(0)), np.uint64, len(words))
        spans, items = [], set()
        for length, hashes in self.hashes.items():
            if len(words) < length:
                continue
            unknown = np.concatenate([[0], np.cumsum(known == 0)])
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            rolled = _rolling(known, length)[starts]
            place = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for at in starts[hashes[place] == rolled].tolist():
                owners = self.owners.get(tuple(known[at:at + length].tolist()))
                if owners:
                    items |= owners
                    spans.append((at, at + length))
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every ``length`` consecutive ids (modulo 2**64)."""
    out = np.zeros(len(ids) - length + 1, np.uint64)
    for i in range(length):
        out = out * _FACTOR + ids[i:len(ids) - length + 1 + i]
    return out


def benchmark_passes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                     words_per_pass: int = WORDS_PER_PASS) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items as (id, text) lists of at most ``words_per_pass`` words each, one item at least.

    The table is streamed to the driver partition by partition and only one list is held at a time.
    """
    part, words = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        size = len(normalized_words(text))
        if part and words + size > words_per_pass:
            yield part
            part, words = [], 0
        if size:
            part.append((item_id, text))
            words += size
    yield part


def hits_column(spark: SparkSession, text, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS):
    """Column with a text's word count, its hit word ranges and the ids of the items found."""
    shared = spark.sparkContext.broadcast(WindowSet(items, window_words))

    @arrow_udf(HIT_FIELDS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = normalized_words(text.as_py())
            spans, found = shared.value.hits(words)
            rows.append({"n_words": len(words), "starts": [s for s, _ in spans], "ends": [e for _, e in spans],
                         "items": sorted(i for i in found if i is not None)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())),
                                         ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return scan(text)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "benchmark_hits",
                   window_words: int = WINDOW_WORDS, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``docs`` with the struct column ``out_col``: ``n_words``, hit ranges ``starts``/``ends`` and ``items``.

    Every row keeps its other columns.  Null and empty texts have no words and no
    hits; an empty benchmark hits nothing.  Benchmark rows without an id still
    mark words as hit but are not listed among ``items``.
    """
    passes = benchmark_passes(benchmark, words_per_pass=words_per_pass)
    spark, text = docs.sparkSession, F.col(text_col)
    found, added = docs.withColumn(out_col, hits_column(spark, text, next(passes), window_words)), []
    for items in passes:  # each one is written before the next, so a task only holds the words of one pass
        if not added:
            found = materialize(found.withColumn(_ROW, F.monotonically_increasing_id()), "benchmark-hits")
        hits = found.select(_ROW, hits_column(spark, text, items, window_words).alias("hits")).where("size(hits.starts) > 0")
        added.append(materialize(hits.select(_ROW, "hits.starts", "hits.ends", "hits.items"), "benchmark-hits"))
    if not added:
        return found
    together = lambda name: F.flatten(F.collect_list(name)).alias(f"__{name}")
    more = reduce(DataFrame.unionByName, added).groupBy(_ROW).agg(*map(together, ("starts", "ends", "items")))
    both = lambda name: F.concat(F.col(out_col)[name], F.coalesce(f"__{name}", F.array().cast("array<string>" if name == "items" else "array<int>")))
    merged = F.struct(F.col(out_col)["n_words"].alias("n_words"), both("starts").alias("starts"), both("ends").alias("ends"),
                      F.array_sort(F.array_distinct(both("items"))).alias("items"))
    return found.join(more, _ROW, "left").withColumn(out_col, merged).select(*docs.columns, out_col)


@arrow_udf(LongType())
def covered_words(starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Number of words inside any of the ranges."""
    counts = []
    for low, high in zip(starts.to_pylist(), ends.to_pylist()):
        total, reach = 0, 0
        for start, end in sorted(zip(low, high)):
            total += max(0, end - max(start, reach))
            reach = max(reach, end)
        counts.append(total)
    return pa.array(counts, pa.int64())


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words, hit words and benchmark items found per document."""
    found = benchmark_hits(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                           read_table(spark, sf_dir, "benchmark"))
    hits = found.select("doc_id", "benchmark_hits.*")
    return hits.select("doc_id", "n_words", covered_words("starts", "ends").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("starts") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; the rest stays as it is."""
    found = benchmark_hits(docs, benchmark, out_col="__hits", window_words=window_words)
    return found.where(F.size("__hits.starts") == 0).select(*docs.columns)


def remove_spans(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    """``text`` without the words in the given ranges; what surrounds them stays."""
    if text is None or not starts:
        return text
    raw = text.encode()
    flat = raw.translate(NORMALIZE)
    hit = {i for s, e in zip(starts, ends) for i in range(s, e)}
    kept, at, last = [], 0, 0
    for n, word in enumerate(flat.split()):
        begin = flat.index(word, at)
        at = begin + len(word)
        if n in hit:
            kept.append(raw[last:begin])
            last = at
    return b"".join(kept + [raw[last:]]).decode()
