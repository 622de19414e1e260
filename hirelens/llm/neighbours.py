"""Approximate nearest neighbours by cosine, in a tree of k-means centres.

The tree is fitted on a bounded sample and holds centres only, so every task can have it.
All vectors are filed in its leaves. A query opens the tree's nodes in order of their distance,
nearest first whatever their level, and so meets the leaves that are likely to hold its
neighbours. How many leaves it visits is calibrated: some queries are answered exactly, and
visits widen until they would have found the wanted share of those answers.

Equal vectors have equal scores, so they are searched as one, which keeps the smallest ids.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import numbered, stored

BLOCK = 8192  # rows and queries of a leaf that meet in one task at most


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """The number of each point's cluster; some clusters may be empty."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        cluster = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sizes = np.bincount(cluster, minlength=k)
        sums = np.stack([np.bincount(cluster, column, k) for column in points.T], 1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return cluster


class MeansTree:
    """``centres`` of the nodes and the numbers of each node's ``children``; node 0 is the root."""

    def __init__(self, centres: np.ndarray, children: list[list[int]]):
        self.centres, self.children = centres, children

    @classmethod
    def fit(cls, points: np.ndarray, leaf_points: int, branches: int = 8) -> MeansTree:
        """Split the points until a node holds ``leaf_points`` or fewer, or none that differ."""
        rng = np.random.default_rng(0)
        centres, children, open_nodes = [points.mean(0)], [[]], [(0, points)]
        while open_nodes:
            node, inside = open_nodes.pop()
            if len(inside) <= max(leaf_points, branches):
                continue
            cluster = k_means(inside, branches, rng)
            parts = [inside[cluster == n] for n in np.unique(cluster)]
            if len(parts) > 1:
                children[node] = list(range(len(centres), len(centres) + len(parts)))
                open_nodes += zip(children[node], parts)
                centres += [part.mean(0) for part in parts]
                children += [[] for _ in parts]
        return cls(np.stack(centres), children)

    def distances(self, points: np.ndarray, nodes: list[int] | slice) -> np.ndarray:
        """Squared distances to the nodes' centres, less what all centres share."""
        return (self.centres[nodes] ** 2).sum(1) - 2 * points @ self.centres[nodes].T

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point reaches by going to the nearest child."""
        leaf, open_nodes = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while open_nodes:
            node, inside = open_nodes.pop()
            leaf[inside] = node
            if self.children[node] and inside.size:
                nearest = self.distances(points[inside], self.children[node]).argmin(1)
                open_nodes += [(child, inside[nearest == n]) for n, child in enumerate(self.children[node])]
        return leaf

    def leaves_in_turn(self, distances: np.ndarray) -> Iterator[int]:
        """Leaves by best-bin-first search, given a point's distance to each node."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))


class Forest:
    """A tree for each length of vectors that the sample holds; one leaf for any other length."""

    def __init__(self, vectors: list[list[float]], leaf_points: int):
        by_length: dict[int, list] = {}
        for vector in vectors:
            by_length.setdefault(len(vector), []).append(vector)
        self.trees = {size: MeansTree.fit(unit(np.array(group, float)), leaf_points) for size, group in by_length.items()}

    def groups(self, vectors: pa.Array) -> Iterator[tuple[int, MeansTree, np.ndarray, np.ndarray]]:
        """Vectors of equal length: the number to add to leaves, their tree, positions and unit vectors."""
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            points = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
            yield size << 32, self.trees.get(size) or MeansTree(np.zeros((1, size)), [[]]), rows, unit(points)

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's leaf."""
        for batch in batches:
            leaf = np.zeros(batch.num_rows, np.int64)
            for first, tree, rows, points in self.groups(batch.column("vector")):
                leaf[rows] = first + tree.leaf_of(points)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    def visits(self, sizes: dict[int, int], visits: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each leaf that a query visits: ``visits`` leaves, or more until they hold ``k`` rows."""
        for batch in batches:
            asking, leaves = [], []
            for first, tree, rows, points in self.groups(batch.column("vector")):
                for row, point in zip(rows.tolist(), points):
                    seen = 0
                    distances = tree.distances(point[None], slice(None))[0]
                    for nth, leaf in enumerate(tree.leaves_in_turn(distances)):
                        if nth >= visits and seen >= k:
                            break
                        seen += sizes.get(first + leaf, 0)
                        asking.append(row)
                        leaves.append(first + leaf)
            taken = batch.take(pa.array(asking, pa.int64())).columns
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), *taken], ["leaf", *batch.schema.names])


def best_matches(queries: np.ndarray, rows: np.ndarray, first_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, row, cosine) of each query's ``k`` nearest rows, ties to smaller ids.

    A matrix product finds the candidates; their scores are then worked out one by one, so
    that equal vectors have equal scores in every block.
    """
    query_norms, row_norms = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    for start in range(0, len(queries), 256):
        rough = unit(queries[start : start + 256]) @ unit(rows).T
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -2.0)
        for query, (scores, bound) in enumerate(zip(rough, least), start):
            near = np.flatnonzero(scores >= bound - 1e-9)
            exact = np.einsum("rd,d->r", rows[near], queries[query]) / (row_norms[near] * query_norms[query])
            for n in np.lexsort((first_ids[near], -exact))[:k]:
                yield query, int(near[n]), float(exact[n])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def search_block(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            first_ids = np.array([ids[0] for ids in rows.column("ids").to_pylist()])
            found = list(best_matches(matrix(queries.column("vector")), matrix(rows.column("vector")), first_ids, k))
        query, row, score = zip(*found) if found else ((), (), ())
        asking, ids = queries.column("number").take(pa.array(query, pa.int64())), rows.column("ids").take(pa.array(row, pa.int64()))
        return pa.table({"number": asking, "score": pa.array(score, pa.float64()), "ids": ids})

    return search


def exact_leaves(asking: list[tuple[int, list[float]]], k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of each batch for every calibration query, with their leaves."""
    for batch in batches:
        sizes, numbers, leaves = (column.to_numpy() for column in (batch.column("vector").value_lengths(), batch.column("number"), batch.column("leaf")))
        found = []
        for size in {len(vector) for _, vector in asking} & set(sizes.tolist()):
            rows = np.flatnonzero(sizes == size)
            points = matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))]))
            some = [(number, vector) for number, vector in asking if len(vector) == size]
            for query, row, score in best_matches(np.array([vector for _, vector in some]), points, numbers[rows], k + 1):
                if some[query][0] != numbers[rows[row]]:
                    found.append((some[query][0], score, int(leaves[rows[row]])))
        columns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))], ["number", "score", "leaf"])


def calibrate(forest: Forest, index: DataFrame, asking: DataFrame, k: int, recall: float, queries: int) -> int:
    """How many leaves to visit so that ``recall`` of the exact answers of some queries are met."""
    some = [(row["number"], row["vector"]) for row in asking.orderBy(F.xxhash64("number"), "number").limit(queries).collect()]
    best = Window.partitionBy("number").orderBy(F.desc("score"), "leaf")
    found = index.mapInArrow(partial(exact_leaves, some, k), "number long, score double, leaf long")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).collect()
    vectors = dict(some)
    places = []
    for number in {row["number"] for row in found}:
        ((first, tree, _, points),) = forest.groups(pa.array([vectors[number]], pa.list_(pa.float64())))
        turn = {first + leaf: n for n, leaf in enumerate(tree.leaves_in_turn(tree.distances(points, slice(None))[0]))}
        places += [turn[row["leaf"]] for row in found if row["number"] == number]
    visits = 1
    while places and np.mean(np.array(places) < visits) < recall:
        visits += 1
    return visits


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
    leaf_rows: int | None = None,
    sample_rows: int = 50_000,
    calibration_queries: int = 256,
) -> DataFrame:
    """For each query row, ``k`` other rows whose vectors have the largest cosines.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the exact cosine; ties go to
    smaller ids; with fewer than ``k`` others, all are returned. ``recall`` is the share of
    exact answers that ``calibration_queries`` of the queries must meet. The tree is fitted on
    about ``sample_rows`` vectors; leaves have about ``leaf_rows`` (by default the square root of
    the number of vectors, so that neither leaves nor their rows outgrow the other), more in
    tables too large for the sample to tell so many leaves apart.

    Rows whose id or vector is null, whose vector is empty, zero or holds a null or a
    component that is not finite take no part. Vectors are compared with those of their own
    length. A query is never its own answer, nor is a row that repeats its id. Other columns
    play no part; an empty table gives an empty result.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.col(vector).cast("array<double>")
    usable = F.col(id).isNotNull() & (F.size(vector) > 0) & F.forall(whole, finite) & F.exists(whole, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.groupBy("vector", "id").agg(F.max("asks").alias("asks"))
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.select("vector", "id", smallest.alias("nth")).where(F.col("nth") <= k + 1).groupBy("vector")
    distinct = numbered(distinct.agg(F.sort_array(F.collect_list("id")).alias("ids")), "number", "vectors")
    queries = stored(rows.where("asks").join(distinct, "vector").select(F.col("id").alias("query_id"), "number"), "queries")
    asking = distinct.join(queries, "number", "left_semi").select("number", "vector")

    total = distinct.count()
    share = min(1.0, sample_rows / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("number"), F.lit(1 << 20)) < share * (1 << 20)).select("vector")
    forest = Forest([row["vector"] for row in sample.collect()], max(8, round((leaf_rows or math.isqrt(total)) * share)))
    index = stored(distinct.mapInArrow(forest.file, "leaf long, vector array<double>, ids array<long>, number long"), "leaves")
    visits = calibrate(forest, index, asking, k, recall, calibration_queries)

    filled = index.groupBy("leaf").agg(F.count("*").alias("rows"), F.sum(F.size("ids")).alias("found"))
    sizes = {row["leaf"]: row["found"] for row in filled.collect()}  # one number for each leaf of the trees
    asked = stored(asking.mapInArrow(partial(forest.visits, sizes, visits, k + 1), "leaf long, number long, vector array<double>"), "visits")
    parts = filled.join(asked.groupBy("leaf").agg(F.count("*").alias("queries")), "leaf")
    parts = parts.select("leaf", *[F.ceil(F.col(side) / BLOCK).alias(f"{side}_parts") for side in ("rows", "queries")])
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    part_of = lambda name: F.pmod(F.xxhash64("number"), F.col(name))
    blocks = index.join(F.broadcast(parts), "leaf").withColumn("row_part", part_of("rows_parts")).withColumn("query_part", each("queries_parts"))
    asked = asked.join(F.broadcast(parts), "leaf").withColumn("query_part", part_of("queries_parts")).withColumn("row_part", each("rows_parts"))
    key = ["leaf", "row_part", "query_part"]
    blocks, asked = blocks.select(*key, "vector", "ids").groupBy(*key), asked.select(*key, "vector", "number").groupBy(*key)
    hits = blocks.cogroup(asked).applyInArrow(search_block(k + 1), "number long, score double, ids array<long>")

    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    hits = hits.select("number", "score", F.explode("ids").alias("id")).withColumn("nth", F.row_number().over(best))
    hits = stored(hits.where(F.col("nth") <= k + 1), "hits")
    own = Window.partitionBy("query_id").orderBy("nth")
    found = queries.join(hits, "number").where("id != query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id), "score")
