"""Compact summaries: Bloom filters, DGIM sliding-window counts, HLL distinct counts.

Bloom filters are tables of set bit positions: building one is an ``explode``
plus a distinct, merging two is a union, and probing is an equi-join on the bit,
so no filter object ever passes through the driver.

DGIM (Datar, Gionis, Indyk and Motwani, 2002) keeps buckets whose sizes are
powers of two, at most ``r`` of each size. With expiry applied when the sketch
is read, the bucket sizes after ``n`` arrivals depend on ``n`` alone: the lower
sizes hold ``r - 1`` or ``r`` buckets each and the largest size 1 to ``r``
(for ``r = 2`` this is the bijective base-2 numeral of ``n``). A bucket's
newest event sits at a known arrival position, so whether it has expired
depends only on how many arrivals are older than the window. The batch jobs
therefore obtain the exact sketch a time-ordered feed would hold from two
distributed counts per key, with no task replaying the stream; the streaming
job keeps a live :class:`DgimSketch` in state instead.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.hashing import bloom_positions

# --------------------------------------------------------------------------- Bloom


def bloom_bits(values: DataFrame, column: str, num_bits: int, num_hashes: int) -> DataFrame:
    """The set bit positions of a Bloom filter over the non-NULL values of ``column``."""
    return (
        values.select(F.explode(bloom_positions(column, num_bits, num_hashes)).alias("bit"))
        .distinct()
    )


def bloom_probe(probes: DataFrame, column: str, bits: DataFrame,
                num_bits: int, num_hashes: int) -> DataFrame:
    """``might_contain`` per probe: true when all of its bit positions are set.

    The bit table holds at most ``num_bits`` rows, a bound fixed by the filter
    size, so it is broadcast. NULL probes have no positions and give false.
    """
    positions = probes.select(
        F.col(column).alias("probe"),
        F.explode_outer(bloom_positions(column, num_bits, num_hashes)).alias("pos"),
    )
    bit_set = F.broadcast(bits.select(F.col("bit").alias("pos"), F.lit(True).alias("set")))
    return (
        positions.join(bit_set, "pos", "left")
        .groupBy("probe")
        .agg(
            (F.count_if(F.col("set").isNotNull()) == F.count(F.col("pos")))
            .alias("_all"),
            F.count(F.col("pos")).alias("_n"),
        )
        .select("probe", (F.col("_all") & (F.col("_n") > 0)).alias("might_contain"))
    )


# --------------------------------------------------------------------------- DGIM


def dgim_bucket_sizes(n: int, r: int = 2) -> list[int]:
    """Bucket sizes, newest first, of a DGIM sketch after ``n`` arrivals.

    Lower sizes ``2^i`` (``i < k``) hold ``r - 1`` or ``r`` buckets and the
    largest size ``2^k`` holds 1 to ``r``; ``n`` fixes which.
    """
    if r < 2:
        raise ValueError("r must be at least 2")
    if n <= 0:
        return []
    k = 0
    while r * (2 ** (k + 1)) <= n + r - 1:
        k += 1
    rest = n - (r - 1) * (2**k - 1)
    top = rest // (2**k)
    bits = rest - top * (2**k)
    sizes: list[int] = []
    for i in range(k):
        sizes += [2**i] * (r - 1 + ((bits >> i) & 1))
    sizes += [2**k] * top
    return sizes


def dgim_window_estimate(n: int, expired: int, r: int = 2) -> tuple[int, int]:
    """Estimate and bucket count of a DGIM sketch read at the end of a window.

    ``n`` events arrived in time order; the oldest ``expired`` of them are at
    least a window old. A bucket is held while its newest event is not expired;
    the estimate is the held total less half the oldest held bucket.
    """
    newest_position = n
    held: list[int] = []
    for size in dgim_bucket_sizes(n, r):
        if newest_position <= expired:
            break
        held.append(size)
        newest_position -= size
    if not held:
        return 0, 0
    return sum(held) - held[-1] // 2, len(held)


def dgim_estimate(n: Column, expired: Column, r: int) -> Column:
    """Column form of :func:`dgim_window_estimate`: struct of estimate and buckets.

    Built from native expressions, evaluated once per key over two counts: the
    top size ``2^k`` comes from the bit length of ``(n + r - 1) / r``, the
    bucket counts from the bits of the remainder, and an ``aggregate`` walks
    the at most ``r * (k + 1)`` sizes from newest to oldest, holding each bucket
    whose newer buckets sum to less than the unexpired count.
    """
    scaled = F.floor((n + F.lit(r - 1)) / F.lit(r)).cast("bigint")
    k = (F.length(F.conv(scaled.cast("string"), 10, 2)) - 1).cast("int")
    pow_k = F.pow(F.lit(2), k).cast("bigint")
    rest = n - F.lit(r - 1) * (pow_k - 1)
    top = F.floor(rest / pow_k).cast("int")
    bits = rest - top * pow_k
    lower = F.flatten(F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.array_repeat(
            F.pow(F.lit(2), i).cast("bigint"),
            F.lit(r - 1) + F.pmod(F.floor(bits / F.pow(F.lit(2), i)), F.lit(2)).cast("int"),
        ),
    ))
    sizes = F.when(k > 0, F.concat(lower, F.array_repeat(pow_k, top))).otherwise(
        F.array_repeat(pow_k, top)
    )
    live = n - expired
    start = F.struct(
        F.lit(0).cast("bigint").alias("before"), F.lit(0).cast("bigint").alias("held"),
        F.lit(0).alias("count"), F.lit(0).cast("bigint").alias("last"),
    )

    def step(acc, size):
        keep = acc["before"] < live
        return F.struct(
            (acc["before"] + size).alias("before"),
            F.when(keep, acc["held"] + size).otherwise(acc["held"]).alias("held"),
            F.when(keep, acc["count"] + 1).otherwise(acc["count"]).alias("count"),
            F.when(keep, size).otherwise(acc["last"]).alias("last"),
        )

    walked = F.aggregate(sizes, start, step)
    empty = (n <= 0) | (live <= 0)
    return F.struct(
        F.when(empty, F.lit(0).cast("bigint"))
        .otherwise(walked["held"] - F.floor(walked["last"] / 2).cast("bigint")).alias("estimate"),
        F.when(empty, F.lit(0)).otherwise(walked["count"]).alias("buckets"),
    )


def dgim_counts(timeline: DataFrame, keys: list[str], as_of: int, window: int, r: int) -> DataFrame:
    """Per key: exact count in ``(as_of - window, as_of]`` and the DGIM estimate.

    Events after ``as_of`` have not arrived yet; an event expires at age >=
    window. Two conditional counts per key are aggregated map-side, so a hot
    key costs no more than any other.
    """
    fed = timeline.filter(F.col("ts") <= F.lit(as_of))
    counts = fed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("ts") <= F.lit(as_of - window)).alias("_expired"),
    )
    return counts.select(
        *keys,
        (F.col("_n") - F.col("_expired")).alias("exact_count"),
        dgim_estimate(F.col("_n"), F.col("_expired"), r).alias("_e"),
    ).select(*keys, "exact_count", F.col("_e.estimate").alias("estimate"),
             F.col("_e.buckets").alias("buckets"))


class DgimSketch:
    """A live DGIM sketch of 1-bits over a sliding time window.

    ``add`` takes event times in non-decreasing order. Buckets are (size,
    newest time), newest first; a bucket expires once its newest event is at
    least ``window`` old. At most ``r`` buckets of each size are held: when a
    size would hold ``r + 1``, its two oldest merge.
    """

    def __init__(self, window: int, r: int = 2, buckets=None):
        self.window = window
        self.r = r
        self.buckets: deque[tuple[int, int]] = deque(buckets or [])

    def expire(self, now: int) -> None:
        while self.buckets and now - self.buckets[-1][1] >= self.window:
            self.buckets.pop()

    def add(self, ts: int) -> None:
        self.expire(ts)
        self.buckets.appendleft((1, ts))
        size = 1
        while True:
            same = [i for i, b in enumerate(self.buckets) if b[0] == size]
            if len(same) <= self.r:
                break
            older, oldest = same[-2], same[-1]
            merged = (2 * size, self.buckets[older][1])
            del self.buckets[oldest]
            self.buckets[older] = merged
            size *= 2

    def estimate(self, now: int) -> int:
        self.expire(now)
        if not self.buckets:
            return 0
        return sum(b[0] for b in self.buckets) - self.buckets[-1][0] // 2


# --------------------------------------------------------------------------- HLL


def distinct_sketch(column: str | Column, lg_config_k: int = 12) -> Column:
    """A mergeable HyperLogLog sketch (binary) of the distinct values of a column."""
    return F.hll_sketch_agg(column, lg_config_k)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketches: Column) -> Column:
    """Aggregate: the distinct count of the union of several sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
