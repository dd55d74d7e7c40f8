"""Token ids of a corpus in ascending document order, stored as one wavelet matrix per block.

A shard is one compressed file that covers a range of document ids.  Its rows
are blocks of whole documents.  Each block keeps its token ids as a wavelet
matrix: one bit-plane per bit of the largest id, with rank samples, so single
tokens, counts and occurrences are answered from the planes without decoding
the block.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.session import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# A block is closed with the document that takes it to this many tokens.
BLOCK_TOKENS = 1 << 20
# Words whose ids a Python worker remembers, about 200 bytes each, and the length of the longest one it does.
REMEMBERED_WORDS = 800_000
REMEMBERED_LENGTH = 64
# Texts that are tokenised together.
TEXTS_AT_ONCE = 512
# Bits between two stored rank counts of a plane.
RANK_BITS = 512

# Unicode white space, as the tokenizer's split pattern sees it.
_SPACES = "\t\n\v\f\r \x85\xa0                　"
_RARE_SPACES = _SPACES.replace("\n", "").replace(" ", "")
_PIECES = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
# How byte-level vocabularies write bytes: printable Latin-1 characters stand for themselves, the others follow from 256 on.
_BYTE_SIGNS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
_SPACE_SIGN = chr(_BYTE_SIGNS[ord(" ")])
# Letters up to here are letters for every version of the split pattern.
_LAST_LATIN = "\u024f"
_ENCODERS: dict[str, WordEncoder] = {}

BLOCK_SCHEMA = "shard int, block int, doc_ids array<long>, lengths array<long>, n_tokens long, matrix binary"


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer; as a dictionary, the ids of the words seen lately.

    The tokenizer never joins a character with white space that follows it, so a
    text cut before each white-space run gives the same ids piece by piece.  A word
    stands for itself after one space, unless it starts with white space of its own.
    Texts that name a special token are encoded as a whole, as the tokenizer finds those first.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.earlier: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}

    @staticmethod
    def of(path: str) -> WordEncoder:
        """The worker's encoder for a tokenizer file."""
        if path not in _ENCODERS:
            _ENCODERS[path] = WordEncoder(path)
        return _ENCODERS[path]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_WORDS // 2:  # words that still occur come back from the earlier half
            self.earlier = dict(self)
            self.clear()
            self.endings.clear()
        return [self._ids(text) if text and any(name in text for name in self.special) else self._joined(*self._pieces(text)) for text in texts]

    def _joined(self, head: str, words: list[str]) -> bytes:
        return b"".join([self._ids(head), *map(self.__getitem__, words)])

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if letters != word and letters.isalpha() and max(letters) <= _LAST_LATIN:
            ending = word[len(letters):]  # punctuation after letters is a piece of its own
            if ending not in self.endings:
                self.endings[ending] = self._ids(ending)
            return self[letters] + self.endings[ending]
        ids = self.earlier.pop(word, None) or self._word_ids(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        if not word.isalpha() or max(word) > _LAST_LATIN:
            return self._ids(word if word[0] in _SPACES else " " + word)
        # one piece for the split pattern, so only the merges are left to do
        signs = _SPACE_SIGN + (word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS))
        ids = [token.id for token in self.merges.tokenize(signs)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @staticmethod
    def _pieces(text: str | None) -> tuple[str, list[str]]:
        """First piece of a text as it is, and the words that follow."""
        if not text:
            return "", []
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words or any(space in text for space in _RARE_SPACES):
            found = _PIECES.findall(text)
            words = [found[0], *(p[1:] if p[0] == " " and p[1:2] not in _SPACES else p for p in found[1:])]
        return words[0], words[1:]


class WaveletMatrix:
    """Succinct sequence of ids: bit-planes from the highest bit down, each stably sorted by the bits above.

    The serialised form is a header (length, planes), the zero count of each plane,
    the planes, and one rank count per ``RANK_BITS`` bits.
    """

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        row = -(-len(ids) // RANK_BITS) * RANK_BITS // 8
        planes, zeros = np.zeros((width, row), np.uint8), np.zeros(width, np.uint32)
        for level in range(width):
            one = (ids & (1 << (width - 1 - level))) != 0
            packed = np.packbits(one, bitorder="little")
            planes[level, :len(packed)] = packed
            below, above = np.compress(~one, ids), np.compress(one, ids)
            zeros[level] = len(below)
            ids = np.concatenate([below, above])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(width, -1, RANK_BITS // 64).sum(axis=2, dtype=np.uint32)
        ranks = np.cumsum(counts, axis=1, dtype=np.uint32) - counts
        return cls(len(ids), zeros, planes, ranks)

    def to_bytes(self) -> bytes:
        return b"".join([struct.pack("<QI", self.length, len(self.zeros)), self.zeros.astype("<u4").tobytes(),
                         self.planes.tobytes(), self.ranks.astype("<u4").tobytes()])

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        length, width = struct.unpack_from("<QI", raw)
        row = -(-length // RANK_BITS) * RANK_BITS // 8
        at = 12 + 4 * width
        zeros = np.frombuffer(raw, "<u4", width, 12)
        planes = np.frombuffer(raw, np.uint8, width * row, at).reshape(width, row)
        ranks = np.frombuffer(raw, "<u4", width * (row * 8 // RANK_BITS), at + width * row).reshape(width, -1)
        return cls(length, zeros, planes, ranks)

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        if not position:
            return 0
        block = min(position // RANK_BITS, self.ranks.shape[1] - 1)
        rest = np.unpackbits(self.planes[level, block * RANK_BITS // 8:-(-position // 8)], bitorder="little")
        return int(self.ranks[level, block]) + int(rest[:position - block * RANK_BITS].sum())

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level, zeros in enumerate(self.zeros.tolist()):
            bit = self.planes[level, position // 8] >> (position % 8) & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie in the order below the last plane."""
        start = 0
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros.tolist()):
            low, high = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``end`` ids (all by default)."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def occurrences(self, value: int) -> np.ndarray:
        """Ascending positions of ``value``."""
        places = np.arange(*self._range(value, self.length))
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.length, bitorder="little")
            one = value >> (len(self.zeros) - 1 - level) & 1
            places = np.flatnonzero(bits == one)[places - (int(self.zeros[level]) if one else 0)]
        return places

    def decode(self) -> np.ndarray:
        """All ids in order."""
        width = len(self.zeros)
        ids = np.zeros(self.length, np.uint16 if width <= 16 else np.uint32)
        for level in reversed(range(width)):
            one = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            ids[self.zeros[level]:] |= 1 << (width - 1 - level)
            above = np.empty_like(ids)
            above[np.concatenate([np.flatnonzero(~one), np.flatnonzero(one)])] = ids
            ids = above
        return ids


def write_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Write the token ids of all documents in ascending id order and return the table of blocks.

    Every document is followed by ``end_id``; null and empty texts are that id alone.
    Documents that repeat an id each keep their own ids, next to each other; null ids
    come first.  An empty input writes an empty table.  ``shard`` and ``block`` order
    the blocks; ``doc_ids`` and ``lengths`` list their documents.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids, lengths, parts, total = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, raw in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    ids.append(doc_id)
                    parts += (raw, end)
                    lengths.append(len(raw) // 4 + 1)
                    total += lengths[-1]
                    if total >= BLOCK_TOKENS:
                        yield _block_row(shard, number, ids, lengths, parts)
                        ids, lengths, parts, total, number = [], [], [], 0, number + 1
        if ids:
            yield _block_row(shard, number, ids, lengths, parts)

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")))
    return materialize(ordered.mapInArrow(blocks, BLOCK_SCHEMA), "tokens")


def _block_row(shard: int, number: int, ids: list, lengths: list, parts: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4")).to_bytes()
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
         pa.array([lengths], pa.list_(pa.int64())), pa.array([sum(lengths)], pa.int64()), pa.array([matrix], pa.binary())],
        names=["shard", "block", "doc_ids", "lengths", "n_tokens", "matrix"])


def read_documents(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document, decoded from the blocks.

    ``start`` is the number of ids stored before the document, over all shards.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block, ids, lengths, raw in zip(*(batch.column(i) for i in range(5))):
                codes = WaveletMatrix.from_bytes(raw.as_py()).decode().astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(codes[e - n:e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard.as_py(), np.int32)), pa.array(np.full(len(sizes), block.as_py(), np.int32)),
                     ids.values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["shard", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = (tokens.select("shard", "block", "doc_ids", "lengths", "matrix")
             .mapInArrow(documents, "shard int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long"))
    return found.join(_block_starts(tokens), ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def count_tokens(tokens: DataFrame, ids: list[int]) -> DataFrame:
    """``token_id`` and ``n``: how often each of ``ids`` occurs in the whole table, counted on the bit-planes.

    Ids that never occur have ``n`` 0, unless the table is empty; repeated ids count once.
    """
    wanted = sorted(set(ids))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0):
                matrix = WaveletMatrix.from_bytes(raw.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array([matrix.count(i) for i in wanted], pa.int64())],
                                                 names=["token_id", "n"])

    return tokens.select("matrix").mapInArrow(counts, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def find_token(tokens: DataFrame, token_id: int) -> DataFrame:
    """``doc_id`` and ``position`` (from 0, inside the document) of every occurrence of a token in the whole table."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, lengths, raw in zip(*(batch.column(i) for i in range(3))):
                found = WaveletMatrix.from_bytes(raw.as_py()).occurrences(token_id)
                ends = np.cumsum(lengths.values.to_numpy())
                rows = np.searchsorted(ends, found, side="right")
                starts = ends - lengths.values.to_numpy()
                yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(rows)), pa.array(found - starts[rows], pa.int64())],
                                                 names=["doc_id", "position"])

    return tokens.select("doc_ids", "lengths", "matrix").mapInArrow(places, "doc_id long, position long")


def _block_starts(tokens: DataFrame) -> DataFrame:
    """Ids stored before each block: sums over the shards before it and over its shard's earlier blocks."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = tokens.select("shard", "block", "n_tokens")
    inside = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("shard").orderBy("block")), F.lit(0))
    # one row per file, so this window stays small
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("shards_before"))
    return sizes.withColumn("inside_shard", inside).join(shards, "shard").select(
        "shard", "block", (F.col("shards_before") + F.col("inside_shard")).alias("before"))


def token_ids(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and store ``docs``, then describe every document from the stored files."""
    return read_documents(write_tokens(docs, tokenizer or default_tokenizer()))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the stored files."""
    return token_ids(read_table(spark, sf_dir, "documents"))
