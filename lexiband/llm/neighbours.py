"""Nearest vectors by an inverted multi-index.

Each half of the vectors has its own small set of centroids. A pair of them, one for each half, is
a cell, so a few dozen centroids cut the space into thousands of cells. A query visits cells in the
order of the summed distances to their two centroids, which a heap yields one by one, until they
hold enough entries. All entries of these cells are then ranked by their exact distance.

How many entries are enough depends on the data: clustered vectors need few, evenly spread ones
many. So the share is measured on the vectors that the centroids are fitted on, where the true
neighbours are found by brute force. More vectors need a smaller share, so it is a safe one.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.storage import stored

#: Centroids of each half, and vectors that they are fitted on at most.
CENTROIDS, FITTED_ON = 32, 20_000
#: Share of the true neighbours that the visited cells should hold, and queries to measure it with.
RECALL, MEASURED = 0.97, 200
#: Entries of one cell that a task ranks together.
CHUNK = 4_000


class Cells(NamedTuple):
    """Centroids of the first and the second half."""

    halves: tuple[np.ndarray, np.ndarray]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their centroids."""
        return [distances(part, half) for part, half in zip(split(vectors), self.halves)]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (found.argmin(axis=1) for found in self.distances(vectors))
        return first * len(self.halves[1]) + second

    def visit(self, vector: np.ndarray, entries: np.ndarray, least: int) -> list[int]:
        """Cells with entries, nearest pairs of centroids first, until they hold ``least``."""
        one, two = (found[0] for found in self.distances(vector[None]))
        first, second = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        heap, cells, held = [(one[first[0]] + two[second[0]], 0, 0)], [], 0
        while heap and held < least:
            _, i, j = heapq.heappop(heap)
            cell = int(first[i] * len(two) + second[j])
            if entries[cell]:
                cells.append(cell)
                held += int(entries[cell])
            # Each pair is reached from one side only, so none comes twice.
            if j + 1 < len(two):
                heapq.heappush(heap, (one[first[i]] + two[second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[first[i + 1]] + two[second[0]], i + 1, 0))
        return cells


def split(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the vectors; of an odd number of components the second half has one more."""
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, from a fixed random start."""
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[np.random.default_rng(1).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = distances(vectors, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def share_to_visit(vectors: np.ndarray, cells: Cells, k: int, recall: float) -> float:
    """Share of all entries to visit so that ``recall`` of the true neighbours are among them."""
    own, number = cells.of(vectors), len(cells.halves[0]) * len(cells.halves[1])
    entries, needed = np.bincount(own, minlength=number), []
    for query in vectors[:MEASURED]:
        one, two = (found[0] for found in cells.distances(query[None]))
        order = np.argsort((one[:, None] + two).ravel(), kind="stable")
        before = np.empty(number)
        before[order] = np.cumsum(entries[order])
        near = np.argsort(((vectors - query) ** 2).sum(axis=1), kind="stable")[: k + 1]
        needed.append(before[own[near]])
    return float(np.quantile(np.concatenate(needed), recall)) / len(vectors)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors without those that are null, zero or hold null or non-finite components."""
    value = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col(id_column).cast("long").alias("vec_id"), value.alias("vector"))
    return found.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision.
    Ties go to the smaller id. Vectors that are null, zero, or hold null or non-finite components
    take no part; all others must have one length. With fewer than ``k`` candidates all are found.
    The centroids are fitted on up to FITTED_ON vectors, drawn by a hash of their ids.
    """
    valid = usable(vectors, id_column, vector_column)
    drawn = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ON).select("vector").toArrow()
    kinds = "query_id long, rank int, vec_id long, score double"
    if not drawn.num_rows:
        return vectors.sparkSession.createDataFrame([], kinds)
    sample = matrix(drawn.column(0))
    cells = Cells(tuple(fit_centroids(half, CENTROIDS) for half in split(sample)))
    share = share_to_visit(sample, cells, k, recall)
    number = len(cells.halves[0]) * len(cells.halves[1])

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.of(matrix(batch.column(1))))], ["vec_id", "vector", "cell"])

    index = stored(valid.mapInArrow(assign, "vec_id long, vector array<double>, cell long"), "cells")
    entries = np.zeros(number, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        entries[row.cell] = row["count"]

    least = k + 1 + int(share * entries.sum())

    def visit(batches):
        for batch in batches:
            visits = [(row, cell, chunk) for row, vector in enumerate(matrix(batch.column(1)) if batch.num_rows else ()) for cell in cells.visit(vector, entries, least) for chunk in range(-(-int(entries[cell]) // CHUNK))]
            row, cell, chunk = np.array(visits, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cell), pa.array(chunk)], ["vec_id", "vector", "cell", "chunk"])

    def rank(key, queries: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and held.num_rows:
            ids, rows = held.column("vec_id").to_numpy(), matrix(held.column("vector"))
            for query, vector in zip(queries.column("vec_id").to_pylist(), matrix(queries.column("vector"))):
                score = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    others = others[score[others] <= np.partition(score[others], k - 1)[k - 1]]
                found += [(query, int(ids[i]), float(score[i])) for i in others[np.lexsort((ids[others], score[others]))][:k]]
        query, vec_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    chunks = F.array(*[F.lit(max(1, -(-int(n) // CHUNK))) for n in entries])
    spread = index.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.get(chunks, F.col("cell").cast("int"))))
    asked = index.filter(is_query).select("vec_id", "vector").mapInArrow(visit, "vec_id long, vector array<double>, cell long, chunk long")
    pairs = asked.groupBy("cell", "chunk").cogroup(spread.groupBy("cell", "chunk")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
