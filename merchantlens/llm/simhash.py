"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's 64-bit fingerprint is the bitwise majority of its word-shingle
hashes.  Two fingerprints link when they differ in at most ``max_distance``
bits, and documents connected by links form one group.

Finding the links: fingerprints that differ in few bits agree on at least one
of a few bit blocks, so each distinct fingerprint is dealt to one group per
block choice.  Inside a group the fingerprints are sorted by Gray rank and a
hierarchy is built over the sorted run: every node keeps the bits on which all
its members agree.  Two nodes whose agreed bits already differ in too many
places are dropped with everything below them, and nodes that already belong
to one component need no further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from merchantlens.llm.common import read_table
from merchantlens.operators.components import connected_components
from merchantlens.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Members below one node of the index; a group of at most this size is compared directly.
LEAF = 16
# Members of a block group that one task handles; larger groups are compared chunk pair by chunk pair.
GROUP_ROWS = 50_000
# Shingle hashes counted at a time, so that a very long text needs little memory.
COUNT_ROWS = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit integer; 0 for null and for texts without words.

    Words are split at ASCII white space after lower-casing A-Z.  Repeated shingles
    count as often as they occur; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    if len(words) <= shingle_words:
        hashes = [digest(join(words), HASH_SEED)]
    else:
        hashes = [digest(join(gram), HASH_SEED) for gram in zip(*(words[i:] for i in range(shingle_words)))]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNT_ROWS):
        raw = np.frombuffer(b"".join(hashes[at:at + COUNT_ROWS]), dtype=np.uint8)
        ones += np.unpackbits(raw).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints (as signed longs with the same bits) of a text column."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(bits.view(np.int64))

    return fingerprints(text)


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` bits agree on all bits of at least one mask."""
    blocks = max_distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id of its group) per row.

    One output row per input row, repeated rows and rows with an empty or null text
    included: texts without words share fingerprint zero and are one group.  Rows
    whose id is null are grouped too but never name a group.  Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Per row ``id``, ``text_key`` (hash of the text), ``print``, ``component_id``, and ``component``, the fingerprint that names its group."""
    prints = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                     fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("rep")), "distinct-fingerprints")
    links = similar_fingerprints(distinct.select("print"), max_distance)
    groups = connected_components(links)
    lowest = (groups.join(distinct, F.col("node") == F.col("print")).groupBy("component").agg(F.min("rep").alias("lowest")))
    linked = groups.join(lowest, "component").select(F.col("node").alias("print"), "lowest", "component")
    named = distinct.join(linked, "print", "left").select("print", F.coalesce("lowest", "rep").alias("component_id"),
                                                          F.coalesce("component", "print").alias("component"))
    return prints.join(named, "print")


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints of column ``print`` within ``max_distance`` bits.

    The links span the same components as all pairs within the distance, without
    listing every pair of a large group.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in block_masks(max_distance)])
    dealt = (prints.select("print", F.posexplode(masks).alias("block", "mask"))
             .select("print", "block", F.col("print").bitwiseAND(F.col("mask")).alias("shared")))
    sizes = dealt.groupBy("block", "shared").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    # A group above the limit is cut into chunks by hash, and each pair of chunks is compared in a task of its own.
    chunks = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    grouped = (dealt.join(sizes.select("block", "shared", chunks.alias("chunks")), ["block", "shared"])
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
               .select("print", F.xxhash64("block", "shared", F.least("own", "other"), F.greatest("own", "other")).alias("key")))
    ordered = grouped.repartition("key").sortWithinPartitions("key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members in _whole_groups(batches):
            a, b = link_groups(keys, members, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return ordered.mapInArrow(search, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of sorted batches, cut so that no key is split between two pieces."""
    keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
        members = np.concatenate([members, batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield keys[:cut], members[:cut]
            keys, members = keys[cut:], members[cut:]
    if len(keys):
        yield keys, members


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_groups(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the fingerprints within ``max_distance`` bits inside each run of equal keys."""
    order = np.lexsort((gray_rank(prints), keys))
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    lengths = np.diff(np.append(starts, len(keys)))
    small = np.repeat(lengths <= LEAF, lengths)
    found = []
    for step in range(1, LEAF):  # single-leaf groups, all at once
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        found.append((prints[near], prints[near + step]))
    for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF]):
        found.append(GrayIndex(prints[start:start + length]).spanning_links(max_distance))
    return (np.concatenate([a for a, _ in found] or [prints]), np.concatenate([b for _, b in found] or [prints]))


class GrayIndex:
    """Hierarchy over fingerprints in Gray order; each node holds the bits on which all its members agree."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints), kind="stable")]
        ones, zeros = self._merge(self.prints, ~self.prints, LEAF)
        self.levels = [(ones, zeros)]  # from the leaves up to a single root
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self._merge(*self.levels[-1], 2))

    @staticmethod
    def _merge(ones: np.ndarray, zeros: np.ndarray, fan: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(ones), fan)
        return np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """One link from each member to the first member of its component (none for first members)."""
        label = np.arange(len(self.prints))
        for step in range(1, LEAF):  # neighbours in Gray order connect most of a dense group
            near = np.flatnonzero(np.bitwise_count(self.prints[step:] ^ self.prints[:-step]) <= max_distance)
            label = _joined(label, near, near + step)
        for left, right in self._close_leaves(max_distance, label):
            label = self._compare(left, right, label, max_distance)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return self.prints[moved], self.prints[label[moved]]

    def _close_leaves(self, max_distance: int, label: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that can hold a link, in pieces of bounded size."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        uniform = self._uniform(label)
        while stack:
            level, left, right = stack.pop()
            ones, zeros = self.levels[level]
            apart = np.bitwise_count((ones[left] & zeros[right]) | (zeros[left] & ones[right]))
            same = (uniform[level][left] >= 0) & (uniform[level][left] == uniform[level][right])
            keep = (apart <= max_distance) & ~same
            left, right = left[keep], right[keep]
            if not len(left):
                continue
            if level == 0:
                yield left, right
                continue
            below = len(self.levels[level - 1][0])
            pairs = [(2 * left + i, 2 * right + j) for i in (0, 1) for j in (0, 1)]
            left, right = np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
            fits = (left <= right) & (right < below)
            left, right = left[fits], right[fits]
            for at in range(0, len(left), limit):
                stack.append((level - 1, left[at:at + limit], right[at:at + limit]))

    def _uniform(self, label: np.ndarray) -> list[np.ndarray]:
        """Per level and node: the component shared by all its members, or -1."""
        starts = np.arange(0, len(label), LEAF)
        low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
        out = [np.where(low == high, low, -1)]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(low), 2)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            out.append(np.where(low == high, low, -1))
        return out

    def _compare(self, left: np.ndarray, right: np.ndarray, label: np.ndarray, max_distance: int,
                 rows: int = 1 << 14) -> np.ndarray:
        inside = np.arange(LEAF)
        last = len(self.prints) - 1
        for at in range(0, len(left), rows):
            a = np.minimum(left[at:at + rows, None] * LEAF + inside, last)[:, :, None]
            b = np.minimum(right[at:at + rows, None] * LEAF + inside, last)[:, None, :]
            near = (np.bitwise_count(self.prints[a] ^ self.prints[b]) <= max_distance) & (label[a] != label[b])
            pair, i, j = np.nonzero(near)
            if len(pair):
                label = _joined(label, a[pair, i, 0], b[pair, 0, j])
        return label


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest position of each component) after linking the positions ``a`` and ``b``."""
    low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
    parent = np.arange(len(label))
    links = np.unique(np.stack([high, low])[:, low != high], axis=1)
    while links.shape[1]:
        np.minimum.at(parent, links[0], links[1])
        while (parent != parent[parent]).any():
            parent = parent[parent]
        low, high = np.minimum(*parent[links]), np.maximum(*parent[links])
        links = np.stack([high, low])[:, low != high]
    return parent[label]


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Texts that aren't near copies all stay, even under one ``doc_id``; of near copies under one id the
    text with the smallest hash stays, once.  Rows without a ``doc_id`` can't be named as the copy of
    another and all stay.
    """
    groups = _grouped(docs, "doc_id", "text", shingle_words, max_distance).where("id is not null")
    first = groups.groupBy("component").agg(F.min(F.struct("id", "text_key")).alias("first")).select(
        F.col("first.id").alias("doc_id"), F.col("first.text_key").alias("__text_key")).distinct()
    kept = (docs.withColumn("__text_key", F.xxhash64("text")).join(first, ["doc_id", "__text_key"], "left_semi")
            .dropDuplicates(["doc_id", "__text_key"]).select(*docs.columns))
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
