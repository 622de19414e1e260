"""Exact top-k search by inner product in a bit-sliced index.

Vectors are whole numbers. The index keeps, for blocks of rows, one bitmap for each bit
of each component. A query's products are sums of such bitmaps, added for all rows of a
block at once; the sum is itself bit-sliced, and the best rows are found by walking its
slices from the most significant one down. Rows that tie at the boundary go by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import stored


def to_bits(flags: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words along the last axis."""
    short = -flags.shape[-1] % 64
    wide = np.ascontiguousarray(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, short)]))
    return np.packbits(wide, axis=-1, bitorder="little").view(np.uint64)


def to_rows(bits: np.ndarray) -> np.ndarray:
    """The positions of a bitmap's ones."""
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


class SlicedBlock:
    """The bitmaps of one block: ``slices[component, bit]``, above each component's minimum."""

    def __init__(self, ids: np.ndarray, least: np.ndarray, slices: np.ndarray):
        self.ids, self.least, self.slices = ids, least, slices

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> SlicedBlock:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        least = vectors.min(0)
        above = (vectors - least).T
        bits = max(1, int(above.max(initial=0)).bit_length())
        return cls(ids, least, np.stack([to_bits((above >> bit & 1).astype(np.uint8)) for bit in range(bits)], 1))

    def products(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of each row's inner product with ``query``, and a constant to add."""
        bits = self.slices.shape[1]
        constant = int(np.dot(query.astype(object), self.least.astype(object)))
        terms: dict[int, list[np.ndarray]] = {}
        for component, factor in enumerate(query.tolist()):
            slices = self.slices[component]
            if factor < 0:  # -f * x = f * (m - x) - f * m, and m - x has the flipped bits of x
                slices, factor = ~slices, -factor
                constant -= factor * ((1 << bits) - 1)
            for shift in range(factor.bit_length()):
                if factor >> shift & 1:
                    for bit in range(bits):
                        terms.setdefault(shift + bit, []).append(slices[bit])
        return add_bitmaps({weight: np.stack(maps) for weight, maps in terms.items()}, self.slices.shape[2]), constant

    def top(self, query: np.ndarray, k: int, own: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, product), ties to smaller ids, without the id ``own``."""
        total, constant = self.products(query)
        open_rows = to_bits((self.ids != own).astype(np.uint8))
        chosen = np.zeros_like(open_rows)
        for slice in reversed(total):
            ahead = chosen | (open_rows & slice)
            count = int(np.bitwise_count(ahead).sum())
            if count > k:
                open_rows = open_rows & slice
            else:
                chosen, open_rows = ahead, open_rows & ~slice
        rows = to_rows(chosen)
        rows = np.concatenate([rows, to_rows(open_rows)[: max(0, k - rows.size)]])  # block rows are in order of id
        words, at = rows // 64, (rows % 64).astype(np.uint64)
        return [
            (int(self.ids[row]), constant + sum(int(slice[word] >> bit & np.uint64(1)) << n for n, slice in enumerate(total)))
            for row, word, bit in zip(rows, words, at)
        ]


def add_bitmaps(terms: dict[int, np.ndarray], words: int) -> list[np.ndarray]:
    """Add bitmaps of given weights; three of one weight become one of it and one of the next."""
    total, weight = [], 0
    while terms:
        maps = terms.pop(weight, np.zeros((0, words), np.uint64))
        carried = []
        while len(maps) > 1:
            third = max(1, len(maps) // 3)
            a, b = maps[:third], maps[third : 2 * third]
            c, rest = (maps[2 * third : 3 * third], maps[3 * third :]) if len(maps) > 2 else (np.zeros_like(a), maps[2:])
            either = a ^ b
            carried.append((a & b) | (either & c))
            maps = np.concatenate([either ^ c, rest])
        if carried:
            terms[weight + 1] = np.concatenate([*carried, *([terms[weight + 1]] if weight + 1 in terms else [])])
        total.append(maps[0] if len(maps) else np.zeros(words, np.uint64))
        weight += 1
    return total


def build_block(table: pa.Table) -> pa.Table:
    dims = table.column("dims")[0].as_py()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
    block = SlicedBlock.build(table.column("id").to_numpy(), vectors)
    parts = (block.ids, block.least, block.slices)
    return pa.table({"dims": [dims], "block": table.column("block")[:1], **{n: [p.tobytes()] for n, p in zip(("ids", "least", "slices"), parts)}})


def search_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, least = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["least"], np.int64)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], -1, -(-ids.size // 64))
                block = SlicedBlock(ids, least, slices)
                found = [(q["id"], *hit) for q in row["queries"] for hit in block.top(np.array(q["vector"]), k, q["id"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)], ["query_id", "id", "score"])

    return search


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 8192,
    query_rows: int = 128,
) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner products.

    Components become floor(``scale`` * x). Returns ``query_id``, ``rank`` from 1, the id
    and ``score``; ties go to smaller ids; with fewer than ``k`` others, all are returned.
    Rows whose id or vector is null, whose vector is empty or holds a null or a component
    that is not finite take no part. Vectors are compared with those of their own length.
    A query is never its own answer, nor is a row that repeats its id. Each block of
    queries meets each block of rows once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(id).isNotNull() & (F.size(vector) > 0) & F.forall(F.col(vector).cast("array<double>"), finite)
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    rows = vectors.where(usable).select(
        F.col(id).cast("long").alias("id"), whole.alias("vector"), F.size(vector).cast("long").alias("dims"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    blocks = max(1, -(-rows.count() // block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    index = rows.select("dims", "block", "id", "vector").groupBy("dims", "block")
    index = stored(index.applyInArrow(build_block, "dims long, block long, ids binary, least binary, slices binary"), "slices")
    asks = rows.where("asks")
    groups = max(1, -(-asks.count() // query_rows))
    asks = asks.groupBy("dims", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).alias("group"))
    asks = asks.agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    asks = asks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    # Spark estimates the queries' size before they are repeated for each block, and would broadcast them all.
    pairs = asks.join(index.hint("merge"), ["dims", "block"])
    found = pairs.drop("group", "block").mapInArrow(search_blocks(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
