"""Link near-duplicate vectors through a pivot-permutation index.

Well-spread vectors serve as pivots, more of them for a larger table. Each vector is described by its
nearest pivots and stands in the inverted list of each of them. Only vectors that share a nearest pivot
are compared, by cosine in double precision, and each pair counts in the list of its lowest shared
pivot alone. Long lists are dealt into blocks, and every two blocks of a list meet in one
task, so no list has to fit into one.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.components import connected_components
from alertlake.session import ensure_checkpoint_dir

PIVOTS = 4096  # at most
PIVOTS_PER_ROOT = 4  # pivots for each vector of one side of a square of all vectors, so that lists grow no faster than it
NEAREST = 8  # pivots that describe a vector; of vectors at a cosine of 0.93, fewer than one pair in a thousand shares none
BLOCK = 1024  # vectors of a list that one side of a comparison holds


def choose_pivots(vectors: np.ndarray, pivots: int = PIVOTS, apart: float = 0.6) -> np.ndarray:
    """Take vectors of length 1 in order, but none whose cosine with an earlier one is above ``apart``: near
    copies among the pivots would share out a group of near copies at random."""
    kept = np.zeros((0, vectors.shape[1]))
    for v in vectors:
        if len(kept) < pivots and (not len(kept) or (kept @ v).max() <= apart):
            kept = np.vstack([kept, v])
    return kept


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(left: np.ndarray, right: np.ndarray, near: tuple[np.ndarray, np.ndarray], pivot: int,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of left, row of right) of vectors of length 1 with at least that cosine that share no pivot
    before ``pivot``."""
    i, j = np.nonzero(left @ right.T >= least)
    first = np.ones(len(i), bool)
    for column in near[0].T:
        a = column[i]
        first &= (a >= pivot) | (near[1][j] != a[:, None]).all(1)
    return i[first], j[first]


def link_vectors(vectors: DataFrame, least: float = 0.93, pivots: int = PIVOTS, nearest: int = NEAREST,
                 block: int = BLOCK) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` (numbers) and ``label``. Returns one row per row of it: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id reachable by links,
    itself included) and ``kept`` (whether that is its own). A null label, and a vector that is null,
    empty, all zero or holds a null, NaN or infinite number, links with nothing, nor do vectors of
    different length. The pivots come from a bounded sample; every vector is indexed.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    every = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    distinct = (every.where(sound).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint())

    pivots = min(pivots, max(nearest, int(PIVOTS_PER_ROOT * distinct.count() ** 0.5)))
    sample = distinct.orderBy(F.xxhash64("vec_id", "label")).select("embedding").limit(8 * pivots).collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row[0]), []).append(row[0])
    chosen = spark.sparkContext.broadcast({n: choose_pivots(np.array(v) / np.linalg.norm(v, axis=1, keepdims=True), pivots)
                                           for n, v in by_size.items()})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(3)).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                known = chosen.value.get(int(size), np.zeros((1, size)))
                few = min(nearest, len(known))
                near = np.argsort(-(_unit(rows.column(3), size) @ known.T), axis=1, kind="stable")[:, :few].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(near), pa.list_(pa.int32()))],
                                                 ["vec_id", "label", "copies", "embedding", "near"])

    described = distinct.select("vec_id", "label", "copies", "embedding").mapInArrow(
        describe, "vec_id long, label string, copies long, embedding array<double>, near array<int>"
        .replace("label string", f"label {distinct.schema['label'].dataType.simpleString()}"))
    lists = described.withColumn("size", F.size("embedding")).withColumn("pivot", F.explode("near"))
    keys = ["label", "size", "pivot"]
    blocks = lists.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    met = (lists.join(blocks, keys).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        one, two, pivot = rows["one"].iat[0], rows["two"].iat[0], int(rows["pivot"].iat[0])
        x, near = np.stack(rows["embedding"].to_numpy()), np.stack(rows["near"].to_numpy())
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        ids, copies, at = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["own"].to_numpy()
        a, b = np.flatnonzero(at == one), np.flatnonzero(at == two)
        i, j = compare(x[a], x[b], (near[a], near[b]), pivot, least)
        i, j = a[i], b[j]
        i, j = (i[i < j], j[i < j]) if one == two else (i, j)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = ids.copy()
        while len(i) and (root[i] != root[j]).any():  # the smallest id reached within this group
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
        some = links > 0
        return pd.DataFrame({"vec_id": ids[some], "links": links[some].astype(np.int64), "root": root[some]})

    found = met.groupBy(*keys, "one", "two").applyInPandas(link, "vec_id long, links long, root long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "linked")
    groups = connected_components(found.select("vec_id", "root"))
    judged = (distinct.join(links, F.col("vec_id") == F.col("linked"), "left")
              .join(groups, F.col("vec_id") == F.col("node"), "left")
              .select(F.col("label").alias("of"), F.col("embedding").alias("same"), F.coalesce("component", "vec_id").alias("component"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    joined = every.withColumn("of_label", F.when(sound, F.col("label"))).join(
        judged, (F.col("of_label") == F.col("of")) & (F.col("embedding") == F.col("same")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
