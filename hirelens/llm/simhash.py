"""Near-duplicate documents by SimHash fingerprints.

Fingerprints have 64 bits in eight byte positions. Two that differ in at most three
bits agree in at least five positions, and any five positions contain one of the
fourteen groups of four in ``POSITION_GROUPS``. An inverted index on these groups
therefore brings all linked pairs together; in each posting list, pairs with fewer
than five shared bytes are passed over and the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import join_words, slices
from hirelens.llm.components import connected_components
from hirelens.llm.tables import numbered, stored, unused_name

#: The 4-subsets of 0..7 whose exclusive or is 0. Any three positions lie in one of
#: them, and the rest of the positions form another, so whichever three positions
#: differ, one group is free of them.
POSITION_GROUPS = [g for g in combinations(range(8), 4) if reduce(int.__xor__, g) == 0]
MAX_BITS = 3
SEED = 42


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, repeats included; 0 without words."""
    words = join_words(texts)
    counts = words.word_counts()
    data = words.data.tobytes()
    ends = words.word_ends()
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = np.maximum(counts, 1)
    last = np.cumsum(width) - 1
    # A shingle starts at each word that has enough words after it; shorter texts have one.
    first_words = np.arange(ends.size)
    final = np.repeat(last, width)
    begins = (first_words + shingle - 1 <= final) | (first_words == np.repeat(last - width + 1, width))
    at = first_words[begins]
    until = ends[np.minimum(at + shingle - 1, final[begins])]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[at].tolist(), until.tolist())
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in pairs), np.uint64, at.size)
    shingles = np.maximum(counts - shingle + 1, 1)
    edges = np.cumsum(shingles) - shingles
    result = np.zeros(counts.size, np.uint64)
    for bit in range(32):  # two counters of 32 bits at a time
        both = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0000000100000001), edges)
        low, high = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
        result |= (2 * low > shingles).astype(np.uint64) << np.uint64(bit)
        result |= (2 * high > shingles).astype(np.uint64) << np.uint64(bit + 32)
    result[counts == 0] = 0
    return result


def with_fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of each row; the fingerprint's 64 bits as a signed long."""
    kind = dict(docs.dtypes)[id]

    def compute(batches):
        for part in slices(batches, "text"):
            found = fingerprints(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "fingerprint"])

    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"id {kind}, fingerprint long")


def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints share at least five positional bytes and differ in few bits."""
    differ = np.atleast_1d(a ^ b)
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    linked = shared >= 8 - MAX_BITS
    linked[linked] = np.bitwise_count(differ[linked]) <= MAX_BITS
    return linked


def spanning_links(members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one posting list, fewer than members."""
    rest = members
    while rest.size > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            near = close(rest, queue[-1])
            found = rest[near]
            yield np.full(found.size, queue.pop()), found
            queue.extend(found)
            rest = rest[~near]


def list_links(keys: np.ndarray, values: np.ndarray, small: int = 6) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the posting lists of sorted ``keys``.

    Lists of up to ``small`` members are compared together, pair by pair; longer ones
    are searched one by one, so their output grows with their length, not its square.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff([*starts, keys.size])
    short = np.repeat(lengths <= small, lengths)
    for step in range(1, small):
        pair = np.flatnonzero(short[:-step] & (keys[:-step] == keys[step:]))
        if not pair.size:
            break
        pair = pair[close(values[pair], values[pair + step])]
        yield values[pair], values[pair + step]
    for start, length in zip(starts[lengths > small], lengths[lengths > small]):
        yield from spanning_links(values[start : start + length])


def search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from index rows sorted by key; a list that goes on in the next batch waits."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(keys, values):
        for a, b in list_links(keys, values) if keys.size else ():
            if a.size:
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        if keys.size:
            open_from = np.searchsorted(keys, keys[-1])
            yield from links(keys[:open_from], values[:open_from])
            keys, values = keys[open_from:], values[open_from:]
    yield from links(keys, values)


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints linked directly or over others."""
    value = F.col("fingerprint")
    keys = []
    for number, group in enumerate(POSITION_GROUPS):
        parts = [F.shiftleft(F.shiftrightunsigned(value, 8 * p).bitwiseAND(F.lit(255)), 8 * i) for i, p in enumerate(group)]
        keys.append(reduce(Column.bitwiseOR, parts, F.lit(number << 32)))
    index = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    lists = index.repartition("key").sortWithinPartitions("key")
    return lists.mapInArrow(search_lists, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over other documents.

    Returns one row for each row of ``docs``: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group. Null and empty texts have fingerprint
    0 and are grouped like others. Rows with equal ids are separate documents with one
    id; a null id is never a group's smallest unless all are null. Other columns play no part.
    """
    marked = stored(with_fingerprints(docs, id, text, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint")))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = stored(placed.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return marked.join(known, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Keep the first row of each near-duplicate group.

    Repeated ids and null ids are no obstacle: rows are told apart by their own numbers.
    """
    row, first = unused_name(docs, "row"), unused_name(docs, "first_row")
    rows = numbered(docs, row, "numbered")
    groups = near_duplicates(rows, row, text, shingle)
    kept = groups.select(F.col("component_id").alias(first)).distinct()
    return rows.join(kept, F.col(row) == F.col(first), "left_semi").drop(row)
