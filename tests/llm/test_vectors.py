"""Whitening and neighbour search against plain numpy, on small vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlake.llm import nearest, queries, whitening

ODD = [(-1, None), (-2, []), (-3, [1.0, None, 2.0]), (-4, [1.0, float("nan"), 2.0]), (-5, [float("inf"), 1.0, 2.0]), (-6, [1.0, 2.0])]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "other", 3.0) for row in rows], "vec_id long, embedding array<double>, score string, whitened double")


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0.1], [4, 4, 4, 4, 4, 4], [7, 3, 1e-9, 0, 0, 0], [0] * 6, [2], [3, 1]])
def test_eigenpairs(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, axes = whitening.leading_eigenpairs(a, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-14)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-14)
    assert np.allclose(a @ axes, axes * found, atol=1e-13)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 1e5
    x[:, 4] = x[:, 0] - x[:, 1]  # one direction without variance
    rows = frame(spark, [(k, row.tolist()) for k, row in enumerate(x)]).repartition(7)
    model = whitening.fit(rows, "embedding", 8)
    found = whitening.whiten(rows, "embedding", model)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(model.values) == 4
    want = (x - x.mean(0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = np.array([r["whitened"] for r in found.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert whitening.identity_error(found) < 1e-6
    assert found.columns == ["vec_id", "embedding", "score", "whitened"]


def test_whitened_query(spark, scratch_dir):
    rows = [(k, [k / 1024, k * k / 1024, float(k % 2)]) for k in range(20)]
    frame(spark, rows + ODD).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = queries.whitened_vectors(spark, scratch_dir).collect()
    x = np.array([[k, k * k, k % 2 * 1024] for k in range(20)]) + 100_000
    assert {(r["vec_id"], r["component"]) for r in found} == {(k, c) for k in range(20) for c in (1, 2, 3)}
    assert {r["vec_id"]: r["deviation"] for r in found} == dict(enumerate(((20 * x - x.sum(0)) ** 2).sum(1).tolist()))
    assert abs(sum({r["component"]: r["explained"] for r in found}.values()) - 1) < 1e-12
    assert {r["identity_error"] < 1e-9 for r in found} == {True}
    frame(spark, ODD[:5]).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert queries.whitened_vectors(spark, f"{scratch_dir}/none").collect() == []


def by_brute_force(rows, asked, count):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for query in asked:
        apart = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
        order = [k for k in np.lexsort((ids, apart)) if ids[k] != query][:count]
        out[query] = [(int(ids[k]), float(apart[k])) for k in order]
    return out


def found_by(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(out[r["query_id"]]) == r["rank"]
    return out


def test_finds_copies_and_ties_in_order(spark):
    grid = [(k, [float(k % 4), float(k // 4 % 4), 1.0]) for k in range(160)]  # ten copies of each of 16 points
    rows = frame(spark, grid + ODD + [(-7, [0.0, 0.0, 0.0])])
    asked = rows.where((F.col("vec_id") % 20 == 0) | (F.col("vec_id") < 0))
    found = nearest.find_neighbours(rows, asked, neighbours=12, recall=1.0, block=5)
    assert found_by(found) == by_brute_force(grid, range(0, 160, 20), 12)


def test_few_or_no_vectors(spark):
    three = frame(spark, [(100, [1.0, 2.0]), (200, [1.0, 2.0]), (7, [3.0, 2.0])])
    assert found_by(nearest.find_neighbours(three, three)) == by_brute_force([(100, [1.0, 2.0]), (200, [1.0, 2.0]), (7, [3.0, 2.0])], [7, 100, 200], 10)
    one = frame(spark, [(100, [1.0])])
    assert nearest.find_neighbours(one, one).collect() == []
    assert nearest.find_neighbours(frame(spark, []), one).collect() == []


def test_recall_among_random_directions(spark):
    """The hardest case: no groups to tell apart."""
    x = np.random.default_rng(3).standard_normal((3000, 32))
    rows = [(k, row.tolist()) for k, row in enumerate(x)]
    every = frame(spark, rows)
    found = found_by(nearest.find_neighbours(every, every.where("vec_id % 50 = 0")))
    true = by_brute_force(rows, range(0, 3000, 50), 10)
    assert sum(len(set(found[q]) & set(true[q])) for q in true) >= 0.9 * 10 * len(true)


def test_cells_come_by_their_distance():
    first, second = np.random.default_rng(4).random((2, 6))
    order = list(nearest.nearest_cells(first, second))
    sums = [first[c // 6] + second[c % 6] for c in order]
    assert sorted(order) == list(range(36)) and sums == sorted(sums)
