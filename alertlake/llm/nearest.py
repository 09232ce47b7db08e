"""Approximate nearest neighbours through an inverted multi-index.

Each vector is cut into two halves, and each half is described by the nearest of its own centroids. Every pair of
centroids is a cell with a list of the vectors described by it. A search goes through the cells by their summed squared distance
from the query, which a heap yields in order, until they hold a given share of all vectors, and ranks what they hold by exact distance.

How large a share finds the wanted part of the true neighbours depends on the data, so it is measured on the same bounded
sample that the centroids are fitted on: little for vectors in clear groups, about a third for directions drawn at
random. Every vector is indexed, and cells are always searched whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.operators.saved import saved
from alertlake.llm.vectors import is_sound, matrix, sound_vectors

CENTROIDS = 128  # for each half, at most
SAMPLE = 16384  # vectors that the centroids are fitted on, at most
TRIALS = 256  # of them, searched for to measure the share of vectors to rank
RECALL = 0.95  # wanted part of the true neighbours, in the sample
BLOCK = 4096  # vectors or queries that one side of a comparison holds
WORK = 1 << 22  # numbers compared at once


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1), 0)


def fit_centroids(x: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means from evenly spaced rows; a centroid that loses all its vectors stays where it was."""
    found = x[np.linspace(0, len(x) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        near = _squares(x, found).argmin(1)
        n = np.bincount(near, minlength=count)
        sums = np.array([np.bincount(near, column, count) for column in x.T]).reshape(-1, count).T
        found[n > 0] = sums[n > 0] / n[n > 0, None]
    return found


class MultiIndex:
    """The two sets of centroids. Cell i * count + j is that of centroids i and j."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.cut = sample.shape[1] // 2
        self.count = max(1, min(centroids, len(sample) // 8))
        self.halves = [fit_centroids(half, self.count) for half in self.split(sample)]

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.cut], x[:, self.cut:]

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [_squares(half, known) for half, known in zip(self.split(x), self.halves)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = self.distances(x)
        return first.argmin(1) * self.count + second.argmin(1)


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All cells by the sum of a query's distances from their two centroids, smallest first."""
    one, two = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b, count = first[one].tolist(), second[two].tolist(), len(second)
    heap = [(a[0] + b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield one[i] * count + two[j]
        if j + 1 < count:
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def share_to_rank(index: MultiIndex, sample: np.ndarray, neighbours: int, recall: float) -> float:
    """The share of the sample that must be ranked to find that part of the true neighbours of some of it."""
    tried = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
    exact = _squares(sample[tried], sample)
    exact[np.arange(len(tried)), tried] = np.inf
    true = np.argsort(exact, 1)[:, :min(neighbours, len(sample) - 1)]
    if not true.size:
        return 1.0
    cells = index.cells(sample)
    first, second = index.distances(sample[tried])
    summed = first[:, cells // index.count] + second[:, cells % index.count]
    needed = np.take_along_axis(summed, true, 1)
    ranked = [(row <= limit).sum() for row, limits in zip(summed, needed) for limit in limits]
    return float(np.quantile(ranked, recall)) / len(sample)


def find_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, centroids: int = CENTROIDS,
                    recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Find the nearest vectors to each query by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and
    ``score``, the exact distance in double precision. A query is not its own neighbour. A vector that is null, empty, all zero
    or holds a null, NaN or infinite number takes no part, nor does one of another length than most have.

    Equal vectors are indexed once, with the smallest of their ids: no others can be among the nearest.
    """
    spark = vectors.sparkSession
    some = F.exists("embedding", lambda x: x != 0)
    known = sound_vectors(vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & some), "embedding")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = saved(known.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= neighbours + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64(F.get("ids", F.lit(0)))).select("embedding").limit(SAMPLE).toArrow()
    shape = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], shape)
    sample = matrix(sample.column(0).combine_chunks()).astype(np.float64)
    index = spark.sparkContext.broadcast(MultiIndex(sample, centroids))
    share, size, cells = share_to_rank(index.value, sample, neighbours, recall), sample.shape[1], index.value.count


    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = index.value.cells(matrix(batch.column(0)).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found // cells), pa.array(found % cells)],
                                                 ["embedding", "ids", "first", "second"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    entries = saved(distinct.mapInArrow(describe, f"embedding {kind}, ids array<long>, first long, second long"), "vector-cells")
    held = np.zeros((cells, cells), np.int64)
    for first, second, n in entries.groupBy("first", "second").count().collect():  # at most one row for each cell
        held[first, second] = n
    least = max(share * held.sum(), neighbours + 1)
    sizes = spark.sparkContext.broadcast(held.ravel())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query, a row for each first centroid in whose cells it looks, with their second ones."""
        size_of = sizes.value.tolist()
        for batch in batches:
            asked, firsts, seconds = [], [], []
            for k, distances in enumerate(zip(*index.value.distances(matrix(batch.column(1)).astype(np.float64))) if len(batch) else ()):
                cells_in, seen = {}, 0
                for cell in nearest_cells(*distances):
                    if size_of[cell]:
                        cells_in.setdefault(cell // cells, []).append(cell % cells)
                        seen += size_of[cell]
                        if seen >= least:
                            break
                asked += [k] * len(cells_in)
                firsts += cells_in
                seconds += cells_in.values()
            rows = [column.take(pa.array(asked, pa.int64())) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([*rows, pa.array(firsts, pa.int64()), pa.array(seconds, pa.list_(pa.int64()))],
                                             ["query_id", "embedding", "first", "seconds"])

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The nearest vectors to each query among those in its cells, of one block."""
        held = held.assign(least=held["ids"].str[0]).sort_values(["second", "least"]).reset_index(drop=True)
        found = [np.zeros((3, 0))]
        if len(asked) and len(held):
            x, y = (np.stack(rows["embedding"].to_numpy()).astype(np.float64) for rows in (asked, held))
            owner = np.repeat(np.arange(len(asked)), asked["seconds"].str.len())
            askers = pd.Series(owner).groupby(np.concatenate(asked["seconds"].to_numpy())).indices
            for second, rows in held.groupby("second").indices.items():
                some = owner[askers.get(second, [])]
                for part in np.array_split(some, 1 + len(some) * len(rows) * size // WORK):
                    apart = y[rows] - x[part, None]
                    apart = np.sqrt((apart * apart).sum(2))
                    best = np.argsort(apart, 1, kind="stable")[:, :neighbours + 1]
                    found.append(np.stack([np.repeat(part, best.shape[1]), rows[best].ravel(), np.take_along_axis(apart, best, 1).ravel()]))
        of, at, score = np.hstack(found)
        best = pd.DataFrame({"of": of.astype(int), "at": at.astype(int), "score": score})
        best = best.assign(least=held["least"].to_numpy()[best["at"]]).sort_values(["of", "score", "least"]).groupby("of").head(neighbours + 1)
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[best["of"]], "ids": held["ids"].to_numpy()[best["at"]], "score": best["score"]})

    # Long lists and many queries are dealt into blocks; each block of the one meets each of the other.
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").where(
        F.col("vec_id").isNotNull() & is_sound("embedding") & some & (F.size("embedding") == size))
    query_blocks = asked.count() // block + 1
    list_blocks = F.get(F.lit((held.sum(1) // block + 1).tolist()), F.col("first").cast("int")).cast("long")
    visits = (asked.mapInArrow(visit, f"query_id long, embedding {queries.schema['embedding'].dataType.simpleString()}, first long, seconds array<long>")
              .withColumn("one", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
              .withColumn("two", F.explode(F.sequence(F.lit(0).cast("long"), list_blocks - 1))))
    lists = (entries.withColumn("two", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), list_blocks))
             .withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))
    keys = ["first", "one", "two"]
    near = visits.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInPandas(rank, "query_id long, ids array<long>, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.select("query_id", F.explode("ids").alias("vec_id"), "score").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))
