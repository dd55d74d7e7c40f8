"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves and each half is quantised with its own
small codebook; a pair of centroids is a cell of the index.  A query visits
cells in order of the summed distance of its halves to the two centroids, taken
from a heap, until it has seen enough entries, and the entries are ranked by
their exact cosine.  The best found so far then bounds the rest: only cells
that could still hold something nearer are read in a second pass, so the result
equals a full search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlens.llm.common import read_table
from merchantlens.session import materialize

NEIGHBOURS = 5
# Centroids per half; cells are pairs of them.
CENTROIDS = 32
# Vectors from which the codebooks are fitted.
CODEBOOK_ROWS = 20_000
# Entries that a query ranks before the bound is set.
FIRST_ENTRIES = 400
# Queries searched together; each task holds one such block.
QUERY_BLOCK = 10_000
# Pairs that are scored at a time.
PAIRS_AT_ONCE = 50_000
# Slack for comparing cosines and distances that were summed in different orders.
SLACK = 1e-9


@dataclass
class Codebooks:
    """Centroids of the two halves, and per occupied cell its size and the range of distances to its centroids."""

    centers: list[np.ndarray]
    cells: np.ndarray | None = None
    counts: np.ndarray | None = None
    ranges: np.ndarray | None = None  # cell x half x (nearest, farthest)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column in double precision, scaled to length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def halves(units: np.ndarray) -> list[np.ndarray]:
    return np.array_split(units, 2, axis=1)


def distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every center."""
    squares = (rows ** 2).sum(axis=1)[:, None] + (centers ** 2).sum(axis=1) - 2 * rows @ centers.T
    return np.sqrt(np.maximum(squares, 0))


def fit_centers(rows: np.ndarray, centroids: int, rounds: int = 10) -> np.ndarray:
    """k-means centers; fewer if there are fewer distinct rows."""
    distinct = np.unique(rows, axis=0)
    centers = distinct[np.random.default_rng(0).permutation(len(distinct))[:centroids]]
    for _ in range(rounds):
        nearest = distances(rows, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centers))[:, None]
        centers = np.where(counts > 0, sums / np.maximum(counts, 1), centers)
    return centers


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Centroid pairs in ascending order of summed squared distance, from a heap over the two sorted lists."""
    rank = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rank[0]] ** 2, second[rank[1]] ** 2
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(rank[0][i]), int(rank[1][j])
        if i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        if i == 0 and j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has only finite components, is not zero and has the usual length."""
    size = table.groupBy(F.size(vector_col).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.size(vector_col) == (size["n"] if size else 0))
            .where(fine & F.exists(vector_col, lambda x: x != 0)).where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))


def build_index(vectors: DataFrame, centroids: int = CENTROIDS) -> tuple[DataFrame, Codebooks]:
    """Index table (``id``, ``vector``, ``cell``) laid out by cell, and its codebooks.

    The codebooks are fitted on about ``CODEBOOK_ROWS`` vectors chosen by hash; every
    vector is indexed.  A cell with very many entries spans several tasks.
    """
    share = max(1, vectors.count() // CODEBOOK_ROWS)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.withColumn("cell", F.lit(0)), Codebooks([], np.empty(0, int), np.empty(0, int), np.empty((0, 2, 2)))
    books = Codebooks([fit_centers(half, centroids) for half in halves(unit_vectors(sample))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = [distances(h, c) for h, c in zip(halves(unit_vectors(batch.column("vector"))), books.centers)]
                near = [d.argmin(axis=1) for d in away]
                cell = near[0] * len(books.centers[1]) + near[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), *(pa.array(d.min(axis=1)) for d in away)],
                    names=["id", "vector", "cell", "away0", "away1"])

    rows = vectors.mapInArrow(assign, "id long, vector array<double>, cell int, away0 double, away1 double")
    index = materialize(rows.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"), "vector-index")
    # at most centroids squared rows
    stats = index.groupBy("cell").agg(F.count("*").alias("n"), F.min("away0"), F.max("away0"), F.min("away1"), F.max("away1")).toPandas()
    books.cells, books.counts = stats["cell"].to_numpy(), stats["n"].to_numpy()
    books.ranges = stats.iloc[:, 2:].to_numpy().reshape(-1, 2, 2)
    return index.select("id", "vector", "cell"), books


def first_cells(books: Codebooks, away: list[np.ndarray], wanted: int) -> np.ndarray:
    """Per query and occupied cell: whether the heap order reaches it before ``wanted`` entries are seen."""
    place = {int(cell): i for i, cell in enumerate(books.cells)}
    visited = np.zeros((len(away[0]), len(books.cells)), bool)
    for query in range(len(visited)):
        seen = 0
        for i, j in cells_by_distance(away[0][query], away[1][query]):
            at = place.get(i * len(books.centers[1]) + j)
            if at is not None:
                visited[query, at] = True
                seen += books.counts[at]
                if seen >= wanted:
                    break
    return visited


def cell_bounds(books: Codebooks, away: list[np.ndarray]) -> np.ndarray:
    """Per query and occupied cell: the smallest squared distance that an entry of the cell can have."""
    total = 0
    for half, book in enumerate((books.cells // len(books.centers[1]), books.cells % len(books.centers[1]))):
        center = away[half][:, book]
        near, far = books.ranges[:, half, 0], books.ranges[:, half, 1]
        total = total + np.maximum(0, np.maximum(center - far, near - center) - SLACK) ** 2
    return total


class Best:
    """The nearest entries seen so far for a block of queries, ties in favour of smaller ids."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, floor: np.ndarray, keep: int):
        self.ids, self.units, self.floor, self.keep = ids, units, floor.copy(), keep
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(self, queries: np.ndarray, ids: np.ndarray, units: np.ndarray) -> None:
        """Compare entries with the queries at the given positions."""
        near = self.units[queries] @ units.T >= self.floor[queries, None] - SLACK
        near &= self.ids[queries, None] != ids
        row, column = np.nonzero(near)
        for at in range(0, len(row), PAIRS_AT_ONCE):
            query, entry = queries[row[at:at + PAIRS_AT_ONCE]], column[at:at + PAIRS_AT_ONCE]
            score = np.einsum("ij,ij->i", self.units[query], units[entry])
            self.found = tuple(np.concatenate(p) for p in zip(self.found, (query, ids[entry], score)))
            self._trim()

    def _trim(self) -> None:
        query, entry, score = self.found
        order = np.lexsort((entry, -score, query))
        query = query[order]
        first = np.searchsorted(query, query)
        kept = order[np.arange(len(query)) - first < self.keep]
        self.found = query, entry, score = tuple(p[kept] for p in self.found)
        full, counts = np.unique(query, return_counts=True)
        lows = np.minimum.reduceat(score, np.searchsorted(query, full)) if len(full) else score
        full, lows = full[counts == self.keep], lows[counts == self.keep]
        self.floor[full] = np.maximum(self.floor[full], lows)


def search(index: DataFrame, books: Codebooks, ids: np.ndarray, units: np.ndarray, visit: np.ndarray,
           floor: np.ndarray, keep: int) -> DataFrame:
    """Nearest entries (``query_id``, ``vec_id``, ``score``) per query and task among the cells each query visits."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast((ids, units, np.packbits(visit, axis=0), floor, np.argsort(books.cells), np.sort(books.cells)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units, packed, floor, order, cells = shared.value
        best = Best(ids, units, floor, keep)
        for batch in batches:
            cell = batch.column("cell").to_numpy(zero_copy_only=False)
            entries, rows = batch.column("id").to_numpy(), unit_vectors(batch.column("vector")) if len(cell) else None
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    at = order[np.searchsorted(cells, cell[start])]
                    queries = np.flatnonzero(np.unpackbits(packed[:, at], count=len(ids)))
                    for low in range(start, end, 512):
                        best.offer(queries, entries[low:min(end, low + 512)], rows[low:min(end, low + 512)])
        query, entry, score = best.found
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(entry), pa.array(score)], names=["query_id", "vec_id", "score"])

    wanted = [int(c) for c in books.cells[visit.any(axis=0)]]
    rows = index if len(wanted) == len(books.cells) else index.where(F.col("cell").isin(wanted))
    return rows.mapInArrow(scan, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def nearest(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            keep: int = NEIGHBOURS, centroids: int = CENTROIDS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``keep`` nearest other rows per query.

    ``queries`` has the columns of ``table``.  Rows without an id and vectors that are
    null, zero, of another length or hold null or non-finite components take no part.
    Equal scores go to the smaller id; with fewer candidates there are fewer ranks.
    """
    index, books = build_index(usable_vectors(table, id_col, vector_col), centroids)
    asked = usable_vectors(queries, id_col, vector_col)
    blocks = -(-asked.count() // QUERY_BLOCK) if len(books.cells) else 0
    results = table.sparkSession.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        if not rows.num_rows:
            continue
        ids, units = rows["id"].to_numpy(), unit_vectors(rows["vector"].combine_chunks())
        away = [distances(half, centers) for half, centers in zip(halves(units), books.centers)]
        first = first_cells(books, away, FIRST_ENTRIES)
        near = materialize(_ranked(search(index, books, ids, units, first, np.full(len(ids), -2.0), keep), keep), "neighbours")
        floors = near.where(F.col("rank") == keep).select("query_id", "score").toPandas().set_index("query_id")["score"]
        floor = floors.reindex(ids).fillna(-2.0).to_numpy()
        # for unit vectors the squared distance is 2 - 2 cosine
        rest = ~first & (cell_bounds(books, away) <= (2 - 2 * floor + SLACK)[:, None])
        both = near.select("query_id", "vec_id", "score").unionAll(search(index, books, ids, units, rest, floor, keep))
        results = results.unionByName(_ranked(both, keep))
    return results.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    table = read_table(spark, sf_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % 50 == 0))
