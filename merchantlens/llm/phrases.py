"""Collocations: phrases whose words stand together more often than chance explains.

Texts are cut into blocks of words.  Each block counts its phrases in a
counting quotient filter: a phrase of k+1 words is the packed pair of the
numbers of its first and last k words, an invertible permutation spreads the
pairs evenly, and what the filter keeps (quotient, full remainder, count) gives
every pair back, so counts are exact.  Sorted filters of all blocks are merged
range by range.  Phrases that are frequent enough get numbers for the next
length; a phrase can't be frequent unless both its parts are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.session import materialize

MIN_COUNT, MAX_WORDS, BEST = 100, 5, 2000
# Words of one block of text, and of one range of merged filters, about.
BLOCK_WORDS, RANGE_WORDS = 1 << 20, 1 << 21
# Ranges into which words and phrases are split for numbering and ranking, so no task sees a whole language.
SLICES = 1024
UNKNOWN_LANG = "und"

# Lower-cases A-Z, turns the characters that end a piece into line feeds and tabs into spaces.
PIECES = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))

# Score, place and side counts of the cut with the lowest score; products pass 64 bits, so they are decimals.
LOWEST_CUT = """
array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
    'score', (1000 * cast(a AS decimal(19,0)) * n) div (cast(heads[k - 1] AS decimal(19,0)) * tails[size(words) - k - 1]),
    'k', k, 'l', heads[k - 1], 'r', tails[size(words) - k - 1])))
"""

_FACTOR = 0x9E3779B97F4A7C15
_BLOCKS = "lang string, block long, codes binary, n_words long, filters array<struct<part:int,words:binary,keys:binary,counts:binary>>"
_NUMBERED = "lang string, block long, codes binary, filters array<struct<part:int,filter:binary>>"
_MERGED = "lang string, block long, words array<binary>, keys array<long>, numbers array<long>, counts array<long>"
_MERGED_ARROW = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("words", pa.list_(pa.binary())),
                           *((name, pa.list_(pa.int64())) for name in ("keys", "numbers", "counts"))])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _unpacked(raw: pa.BinaryScalar) -> np.ndarray:
    buffer = raw.as_buffer()
    size = int.from_bytes(buffer[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(buffer.slice(8), 4 * size, codec="zstd"), "<u4")


class _WordNumbers(dict):
    """Numbers of words from 1 in order of appearance; 0 ends a piece and -1 is no word."""

    def __init__(self):
        super().__init__({b"": -1, b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def text_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Texts by language as blocks: ``codes``, the word number at each place, and ``filters``, words and counts by hash range."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks, held, number = defaultdict(lambda: (_WordNumbers(), [])), 0, TaskContext.get().partitionId() << 32

        def rows() -> pa.RecordBatch:
            nonlocal number
            found = []
            for lang, (numbers, texts) in open_blocks.items():
                codes, words = np.concatenate(texts), list(numbers)[2:]
                counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                part = np.fromiter(map(crc32, words), np.uint32, len(words)) % parts
                order = np.argsort(part, kind="stable")
                split = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
                found.append({"lang": lang, "block": number, "codes": _packed(codes), "n_words": int(counts.sum()), "filters": [
                    {"part": part[own[0]], "words": b"\n".join([words[i] for i in own.tolist()]), "keys": _packed(own + 1), "counts": _packed(counts[own])}
                    for own in split]})
                number += 1
            return pa.RecordBatch.from_pylist(found, schema=out)

        for batch in batches:
            for lang, text in zip(*batch.columns):
                numbers, texts = open_blocks[lang.as_py()]
                words = (text.as_py() or "").encode().translate(PIECES).replace(b"\n", b" \n ").split(b" ")
                codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                texts += (codes[codes >= 0], np.zeros(1, np.int32))
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield rows()
                    open_blocks.clear()
                    held = 0
        if open_blocks:
            yield rows()

    out = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("codes", pa.binary()), ("n_words", pa.int64()),
                     ("filters", pa.list_(pa.struct([("part", pa.int32()), *((name, pa.binary()) for name in ("words", "keys", "counts"))])))])
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text").mapInArrow(blocks, _BLOCKS)


def _frequent(lang: str, numbering: tuple[int, int], place: np.ndarray, counts: np.ndarray, min_count: int, sources: list[tuple[int, np.ndarray]]
              ) -> tuple[np.ndarray, list[dict]]:
    """Which merged entries are frequent, and rows with their new numbers: for all blocks first, then for each block.

    ``place`` is the merged entry of each entry of the blocks, one block after the other; ``sources`` are the
    blocks with the keys by which they know their entries; ``numbering`` is the range merged and how many there are.
    """
    totals = np.zeros(place.max() + 1, np.int64)
    np.add.at(totals, place, counts)
    frequent = totals >= min_count
    numbers = np.where(frequent, (np.cumsum(frequent) - 1) * numbering[1] + numbering[0] + 1, 0)
    rows = [{"lang": lang, "numbers": numbers[frequent], "counts": totals[frequent]}]
    for (block, keys), own in zip(sources, np.split(place, np.cumsum([len(k) for _, k in sources])[:-1])):
        kept = frequent[own]
        if kept.any():
            rows.append({"lang": lang, "block": block, "keys": keys[kept].astype(np.int64), "numbers": numbers[own[kept]]})
    return frequent, rows


def merge_words(blocks: DataFrame, parts: int, min_count: int) -> DataFrame:
    """Frequent ``words`` of all blocks with new ``numbers`` and ``counts`` (rows without ``block``), and the numbers for each block."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang.as_py(), part.as_py(), *rest) for batch in batches for lang, part, *rest in zip(*batch.columns))
        for (lang, part), entries in groupby(rows, itemgetter(0, 1)):
            sources, words, counts = [], [], []
            for _, _, block, joined, keys, own in entries:
                sources.append((block.as_py(), _unpacked(keys)))
                words.append(pa.array(joined.as_py().split(b"\n"), pa.binary()))
                counts.append(_unpacked(own))
            merged = pa.concat_arrays(words).dictionary_encode()
            frequent, found = _frequent(lang, (part, parts), merged.indices.to_numpy(), np.concatenate(counts), min_count, sources)
            found[0]["words"] = merged.dictionary.filter(pa.array(frequent)).to_pylist()
            yield pa.RecordBatch.from_pylist(found, schema=_MERGED_ARROW)

    entries = blocks.select("lang", "block", F.inline("filters")).select("lang", "part", "block", "words", "keys", "counts")
    return entries.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(merge, _MERGED)


class Permutation:
    """Invertible map of the numbers below ``2**bits`` that spreads neighbouring ones evenly."""

    def __init__(self, bits: int):
        self.mask, self.shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
        self.factor, self.inverse = np.uint64(_FACTOR), np.uint64(pow(_FACTOR, -1, 1 << 64))

    def mix(self, keys: np.ndarray) -> np.ndarray:
        keys = keys * self.factor & self.mask
        return (keys ^ keys >> self.shift) * self.factor & self.mask

    def restore(self, mixed: np.ndarray) -> np.ndarray:
        mixed = mixed * self.inverse & self.mask
        return (mixed ^ mixed >> self.shift) * self.inverse & self.mask


class CountingQuotientFilter:
    """Counts of distinct numbers below ``2**bits``, kept in ascending order without loss.

    The high bits (quotient) are implied by how many entries each quotient has; only the remainders are
    stored, in whole bytes, and counts take one byte unless they are large.
    """

    @staticmethod
    def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
        width = max(0, -(-(bits - len(keys).bit_length()) // 8))  # bytes of a remainder: about one entry a quotient
        quotients = (keys >> np.uint64(8 * width)).astype(np.int64)
        runs = np.bincount(quotients, minlength=1 << max(0, bits - 8 * width))
        runs = runs.astype("<u1" if runs.max() < 256 else "<u4")
        remainders = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        small = np.minimum(counts, 255).astype(np.uint8)
        return b"".join([np.array([len(keys), width, len(runs), runs.itemsize], "<u4").tobytes(), runs.tobytes(), remainders.tobytes(), small.tobytes(),
                         counts[counts >= 255].astype("<u8").tobytes()])

    @staticmethod
    def unpack(raw: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys and their counts."""
        n, width, quotients, size = np.frombuffer(raw, "<u4", 4).tolist()
        at = 16 + size * quotients
        keys = np.zeros((n, 8), np.uint8)
        keys[:, :width] = np.frombuffer(raw, np.uint8, n * width, at).reshape(n, width)
        high = np.repeat(np.arange(quotients, dtype=np.uint64), np.frombuffer(raw, f"<u{size}", quotients, 16))
        counts = np.frombuffer(raw, np.uint8, n, at + n * width).astype(np.int64)
        counts[counts == 255] = np.frombuffer(raw, "<u8", -1, at + n * width + n)
        return keys.view("<u8").ravel() | high << np.uint64(8 * width), counts


def _pairs(codes: np.ndarray, width: int) -> np.ndarray:
    """Packed numbers of the phrases at each place and at the next; 0 where either isn't frequent."""
    return np.where((codes[:-1] > 0) & (codes[1:] > 0), codes[:-1] << np.uint64(width) | codes[1:], np.uint64(0))


def _paired(codes: np.ndarray) -> np.ndarray:
    """``codes`` without those that have no neighbour to form a pair with; one 0 stands for all that is left out between two."""
    filled = np.pad(codes > 0, 1)
    codes = np.where(filled[:-2] | filled[2:], codes, np.uint64(0))
    return codes[(codes > 0) | np.pad(codes > 0, (1, 0))[:-1]]


def _filters(codes: np.ndarray, width: int, part_bits: int) -> list[dict]:
    """The block's counts of packed pairs, one filter for each range of permuted pairs."""
    pairs = _pairs(codes, width)
    keys, counts = np.unique(Permutation(2 * width).mix(pairs[pairs > 0]), return_counts=True)
    low = np.uint64(2 * width - part_bits)
    ends = np.searchsorted(keys, np.arange(1, 1 << part_bits, dtype=np.uint64) << low)
    inside = keys & np.uint64((1 << int(low)) - 1)
    return [{"part": part, "filter": CountingQuotientFilter.pack(k, c, int(low))}
            for part, (k, c) in enumerate(zip(np.split(inside, ends), np.split(counts, ends))) if len(k)]


def number_phrases(blocks: DataFrame, known: DataFrame, known_width: int, width: int, part_bits: int) -> DataFrame:
    """Blocks whose ``codes`` number the frequent phrases, from ``known`` (``block``, ``keys``, ``numbers``), and their filters.

    Keys are the codes themselves for single words (``known_width`` 0), else packed pairs of codes.
    """
    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for batch in batches:
            for lang, block, codes, new_keys, new_numbers in zip(*batch.columns):
                if not codes.is_valid:  # the numbers of a block come before its codes
                    keys.append(new_keys.values.to_numpy())
                    numbers.append(new_numbers.values.to_numpy())
                    continue
                old = _unpacked(codes).astype(np.uint64)
                wanted = (_pairs(old, known_width) if known_width else old).astype(np.int64)
                sorted_keys, first = np.unique(np.concatenate(keys), return_index=True)
                place = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
                new = _paired(np.where(sorted_keys[place] == wanted, np.concatenate(numbers)[first[place]], 0).astype(np.uint64))
                yield pa.RecordBatch.from_pylist([{"lang": lang.as_py(), "block": block.as_py(), "codes": _packed(new),
                                                   "filters": _filters(new, width, part_bits)}], schema=out)
                keys, numbers = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]

    out = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("codes", pa.binary()),
                     ("filters", pa.list_(pa.struct([("part", pa.int32()), ("filter", pa.binary())])))])
    none = F.lit(None)
    rows = known.select(none.cast("string").alias("lang"), "block", none.cast("binary").alias("codes"), "keys", "numbers").unionByName(
        blocks.select("lang", "block", "codes", none.cast("array<long>").alias("keys"), none.cast("array<long>").alias("numbers")))
    ordered = rows.repartition("block").sortWithinPartitions("block", F.col("codes").isNotNull())
    return ordered.mapInArrow(renumber, _NUMBERED)


def merge_filters(blocks: DataFrame, width: int, part_bits: int, min_count: int) -> DataFrame:
    """Frequent pairs of all blocks: ``keys``, new ``numbers`` and ``counts`` (rows without ``block``), and those of each block."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang.as_py(), part.as_py(), block.as_py(), raw) for batch in batches for lang, part, block, raw in zip(*batch.columns))
        for (lang, part), filters in groupby(rows, itemgetter(0, 1)):
            sources, unpacked = zip(*((block, CountingQuotientFilter.unpack(raw.as_buffer())) for _, _, block, raw in filters))
            order, high = Permutation(2 * width), np.uint64(part) << np.uint64(2 * width - part_bits)
            mixed, place = np.unique(np.concatenate([keys for keys, _ in unpacked]), return_inverse=True)
            own_keys = [(block, order.restore(keys | high)) for block, (keys, _) in zip(sources, unpacked)]
            frequent, found = _frequent(lang, (part, 1 << part_bits), place, np.concatenate([counts for _, counts in unpacked]), min_count, own_keys)
            found[0]["keys"] = order.restore(mixed[frequent] | high).astype(np.int64)
            yield pa.RecordBatch.from_pylist(found, schema=_MERGED_ARROW)

    filters = blocks.select("lang", "block", F.inline("filters")).select("lang", "part", "block", "filter")
    return filters.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(merge, _MERGED)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language (``lang``, ``n``), and the frequent phrases of one, two, ... words.

    A phrase has its ``number``, ``words``, count ``a``, and the counts of its beginnings (``heads``) and
    endings (``tails``) of one, two, ... words; longer ones also the numbers of the phrases without their last
    word (``first``) and without their first (``rest``).
    """
    parts = docs.rdd.getNumPartitions() or 1
    blocks = materialize(text_blocks(docs, parts), "text-blocks")
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    part_bits = ((sizes.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS).bit_length()
    merged = materialize(merge_words(blocks, parts, min_count), "merged-words")
    words = merged.where("block is null").select("lang", F.inline(F.arrays_zip("words", "numbers", "counts"))).select(
        "lang", F.col("numbers").alias("number"), F.col("words").cast("string").alias("word"), F.col("counts").alias("a"))
    known, known_width = merged.where("block is not null"), 0
    lengths = [words.select("lang", "number", F.array("word").alias("words"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))]
    for _ in range(1, max_words):
        width = max(((lengths[-1].agg(F.max("number")).first()[0] or 0)).bit_length(), -(-part_bits // 2), 1)
        if width > 31:
            raise ValueError("more frequent phrases of one length in a language than a packed pair can number")
        blocks = materialize(number_phrases(blocks, known, known_width, width, part_bits), "numbered-blocks")
        merged = materialize(merge_filters(blocks, width, part_bits, min_count), "merged-filters")
        known, known_width = merged.where("block is not null"), width
        pairs = merged.where("block is null").select("lang", F.inline(F.arrays_zip("keys", "numbers", "counts"))).select(
            "lang", F.col("numbers").alias("number"), F.shiftright("keys", width).alias("first"),
            F.col("keys").bitwiseAND((1 << width) - 1).alias("rest"), F.col("counts").alias("a"))
        first = lengths[-1].select("lang", F.col("number").alias("first"), F.col("words").alias("begin"), "heads")
        rest = lengths[-1].select("lang", F.col("number").alias("rest"), F.element_at("words", -1).alias("word"), "tails")
        lengths.append(materialize(pairs.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).select(
            "lang", "number", "first", "rest", F.concat("begin", F.array("word")).alias("words"), "a",
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")), "phrases"))
    return sizes, lengths


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Of a phrase with count ``a``, the cut with the lowest ``1000 * a * n / (l * r)`` counts, where ``l`` and ``r``
    are the counts of its two sides and ``n`` all words of the language.  Phrases that only occur inside one
    longer phrase are left out.  Words are lower-cased (A-Z) and phrases don't cross punctuation or line ends.
    Null languages are ``und``; null and empty texts hold no words; repeated documents count again; other columns
    are ignored.
    """
    sizes, lengths = frequent_phrases(docs, min_count, max_words)
    found = []
    for phrases, longer in zip(lengths[1:], [*lengths[2:], None]):
        if longer is not None:  # counts never grow with length, so looking one word further is enough
            around = longer.select("lang", F.explode(F.array("first", "rest")).alias("number"), F.col("a").alias("around"))
            phrases = phrases.join(around.groupBy("lang", "number").agg(F.max("around").alias("around")), ["lang", "number"], "left").where(
                "around is null or around < a")
        found.append(phrases.select("lang", "words", "a", "heads", "tails"))
    scored = reduce(DataFrame.unionByName, found).join(sizes, "lang").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "n", F.expr(LOWEST_CUT).alias("cut"))
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # the best of each slice first, so that no task ranks a whole language
    in_slice = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order))
    ranked = scored.withColumn("rank", in_slice).where(F.col("rank") <= best).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
