"""Ranked lexical search: the best documents of a whole corpus for each query text.

Documents and queries each form a tree whose nodes hold, per term, the largest
value below them.  The product of two nodes bounds the score of every pair
below them, so a pair of nodes is left out as soon as it can't beat the weakest
document that its queries already have.  The result equals scoring every pair.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.llm.decontamination import normalized_words
from merchantlens.session import materialize

BEST = 10
# Words of the queries that are searched together; more queries take further passes over the documents.
WORDS_PER_PASS = 30_000
# Values of a dense table of document vectors: as many documents as fit are put in one tree.
TREE_CELLS = 1 << 21
# Parts of the score formula: how much the document's length counts (percent), and the growth with repeated terms.
LENGTH_PERCENT, SATURATION, SCALE = 75, 8, 1000


class MaximaTree:
    """Balanced binary tree over row vectors; each node holds the largest value per column of the rows below it.

    Rows are halved at the column that varies most, so that rows with the same terms share nodes.
    ``levels[0]`` is the root and ``levels[-1]`` the rows in the order ``rows`` (-1 fills up the last level).
    """

    def __init__(self, vectors: np.ndarray, scale: np.ndarray):
        self.depth = max(0, len(vectors) - 1).bit_length()
        self.rows = np.full(1 << self.depth, -1)
        groups = [(np.arange(len(vectors)), 0, 1 << self.depth)]
        while groups:
            rows, at, room = groups.pop()
            if room <= 4 or len(rows) < 2:
                self.rows[at:at + len(rows)] = rows
                continue
            spread = vectors[rows].var(axis=0) * scale
            half = min(room // 2, -(-len(rows) // 2))
            rows = rows[np.argsort(-vectors[rows, spread.argmax()], kind="stable")]
            groups += [(rows[:half], at, room // 2), (rows[half:], at + room // 2, room // 2)]
        last = np.zeros((1 << self.depth, vectors.shape[1]), vectors.dtype)
        last[self.rows >= 0] = vectors[self.rows[self.rows >= 0]]
        self.levels = [last]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, np.maximum(self.levels[0][::2], self.levels[0][1::2]))


class QueryTree:
    """Tree over the term weights of queries; nodes keep only the terms that occur below them."""

    def __init__(self, weights: np.ndarray):
        tree = MaximaTree(weights, np.ones(weights.shape[1]))
        self.depth, self.rows = tree.depth, tree.rows
        self.nodes = [[(np.flatnonzero(node), node[np.flatnonzero(node)]) for node in level] for level in tree.levels]


class BestDocuments:
    """The ``best`` documents found so far for each query, searched tree by tree."""

    def __init__(self, queries: QueryTree, best: int):
        self.queries, self.best = queries, best
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.rows]
        # score a document needs for a query: places without a query can't be reached
        self.weakest = np.where(queries.rows >= 0, 1, np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, documents: MaximaTree) -> None:
        self._visit(0, 0, ids, documents, 0, np.zeros(1, np.int64))

    def _visit(self, level: int, node: int, ids: np.ndarray, documents: MaximaTree, below: int, places: np.ndarray) -> None:
        """Compare one node of the queries with nodes of one level of the documents."""
        terms, weights = self.queries.nodes[level][node]
        under = self.queries.depth - level
        bounds = documents.levels[below][np.ix_(places, terms)].astype(np.int64) @ weights
        places = places[bounds >= self.weakest[node << under:(node + 1) << under].min()]
        if not len(places):
            return
        if not under and below == documents.depth:
            self._add(node, ids[documents.rows[places]], bounds[bounds >= self.weakest[node]])
            return
        if below < documents.depth:
            places, below = np.concatenate([2 * places, 2 * places + 1]), below + 1
        for child in (2 * node, 2 * node + 1) if under else (node,):
            self._visit(level + bool(under), child, ids, documents, below, places)

    def _add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[query][0], ids]), np.concatenate([self.found[query][1], scores])
        first = np.lexsort((ids, -scores))[:self.best]
        self.found[query] = ids[first], scores[first]
        if len(first) == self.best:
            self.weakest[query] = scores[first[-1]]


def query_passes(queries: DataFrame, words_per_pass: int = WORDS_PER_PASS) -> Iterator[list[tuple[object, Counter]]]:
    """Queries (``item_id``, ``text``) as lists of ids and term counts, each of about ``words_per_pass`` words.

    Equal rows count once.  The table is streamed and only one list is held at a time.
    """
    part, words = [], 0
    for item_id, text in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(normalized_words(text))
        if part and words + terms.total() > words_per_pass:
            yield part
            part, words = [], 0
        if terms:
            part.append((item_id, terms))
            words += terms.total()
    if part:
        yield part


def document_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` and, for the terms in ``numbers``, their numbers ``terms`` and occurrences ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = normalized_words(text.as_py())
                found = np.fromiter(filter(None, map(shared.value.get, words)), np.int32)
                own, n = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                counts.append(n)
                ends.append(ends[-1] + len(own))
            flat = [pa.array(np.concatenate(parts or [np.zeros(0)]).astype(np.int32)) for parts in (terms, counts)]
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(offsets, f) for f in flat)],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search_pass(docs: DataFrame, queries: list[tuple[object, Counter]], best: int) -> DataFrame:
    """Best documents of one list of queries: ``query`` (place in the list), ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in queries))), 1)}
    vectors = materialize(document_terms(docs, numbers), "document-terms").where("n_terms > 0")
    corpus = vectors.agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * corpus["n"] + 2) / (2 * holders.get(n, 0) + 1))) for n in numbers.values()], np.int64)
    weights = np.zeros((len(queries), len(numbers)), np.int32)
    for row, (_, terms) in enumerate(queries):
        for term, n in terms.items():
            weights[row, numbers[term] - 1] = n * weight[numbers[term] - 1]
    shared = spark.sparkContext.broadcast(QueryTree(weights))
    at_once, n_docs, all_terms = max(16, TREE_CELLS // len(numbers)), corpus["n"], corpus["terms"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestDocuments(shared.value, best)
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_pylist()
                lengths = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // all_terms for n in sizes]
                terms, counts = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                values = np.zeros((len(ids), len(weight)), np.int32)
                values[row, terms - 1] = SCALE ** 3 * counts // (SCALE * counts + SATURATION * np.array(lengths, np.int64)[row])
                found.search(ids, MaximaTree(values, weight))
        rows = [(query, ids, scores) for query, (ids, scores) in zip(found.queries.rows.tolist(), found.found) if len(ids)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in rows], [len(i) for _, i, _ in rows]), pa.int32()),
                 pa.array(np.concatenate([i for _, i, _ in rows])), pa.array(np.concatenate([s for _, _, s in rows]))],
                names=["query", "doc_id", "score"])

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each query text.

    Scores count the terms that document and query share, rare ones more, repeated ones less and less, and
    those of long documents less; they are whole numbers.  Only documents with a score above 0 are returned,
    equal scores in ascending ``doc_id``.  Null and empty texts hold no terms.  Equal query rows count once;
    different texts under one ``item_id`` are ranked one by one.  Repeated documents each take part; documents without
    ``doc_id`` count in the statistics but aren't returned.
    """
    spark, item = docs.sparkSession, queries.schema["item_id"].dataType
    ordered = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    results = [spark.createDataFrame([], f"item_id {item.simpleString()}, rank int, doc_id long, score long")]
    for part in query_passes(queries):
        # each task returns at most ``best`` documents a query
        ranked = _search_pass(docs, part, best).withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(part)], f"query int, item_id {item.simpleString()}")
        results.append(materialize(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.unionByName, results[1:] or results)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
