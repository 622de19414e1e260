"""Nearest neighbours against the cosines of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import neighbours


def plain_nearest(ids, vectors, query, k=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units @ units[query]
    return [(int(ids[n]), scores[n]) for n in np.lexsort((ids, -scores.round(12))) if n != query][:k]


def hits_of(found):
    hits = defaultdict(list)
    for row in sorted(found.collect(), key=lambda row: row["rank"]):
        hits[row["query_id"]].append((row["vec_id"], row["score"]))
    return hits


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 6))
    vectors[20:45] = vectors[20]  # many equal vectors, queries among them
    ids = rng.permutation(60)
    odd = [(100, None), (101, []), (102, [0.0] * 6), (103, [None] * 6), (104, [float("nan")] * 6), (105, [float("inf")] * 6), (None, [1.0] * 6), (106, [1.0, 2.0])]
    table = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())) + odd, "vec_id long, embedding array<double>")
    table = table.withColumns({name: F.lit(1) for name in ("number", "leaf", "score", "rank", "vector", "id")})
    hits = hits_of(neighbours.nearest(table, F.col("vec_id") % 3 == 0, leaf_rows=1000))
    assert set(hits) == set(range(0, 60, 3))
    for query, found in hits.items():
        plain = plain_nearest(ids, vectors, int(np.flatnonzero(ids == query)[0]))
        assert [id for id, _ in found] == [id for id, _ in plain]
        assert [score for _, score in found] == pytest.approx([score for _, score in plain])


def test_most_neighbours_are_found_in_few_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 4000)] + rng.normal(size=(4000, 16)) * 0.3
    table = spark.createDataFrame([(n, v) for n, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    hits = hits_of(neighbours.nearest(table, F.col("vec_id") % 20 == 0, leaf_rows=50, sample_rows=2000, calibration_queries=60))
    met = [id in dict(hits[query]) for query in range(0, 4000, 20) for id, _ in plain_nearest(np.arange(4000), vectors, query)]
    assert np.mean(met) >= 0.9 and all(len(found) == 5 for found in hits.values())


def test_leaves_are_opened_nearest_first():
    points = neighbours.unit(np.random.default_rng(3).normal(size=(500, 4)))
    tree = neighbours.MeansTree.fit(points, leaf_points=20)
    turns = [next(tree.leaves_in_turn(tree.distances(point[None], slice(None))[0])) for point in points]
    assert np.array_equal(turns, tree.leaf_of(points))
    every = list(tree.leaves_in_turn(tree.distances(points[:1], slice(None))[0]))
    assert sorted(every) == [node for node, below in enumerate(tree.children) if not below]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest(two, F.col("vec_id") == 1).count() == 1
