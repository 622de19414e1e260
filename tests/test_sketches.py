"""Bloom filters, DGIM sliding-window counts and HyperLogLog distinct counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hirelens.operators import sketches
from hirelens.plans import trends


def replay(events: list[int], r: int) -> list[int]:
    """Bucket sizes (newest first) of a sketch fed one event at a time, no expiry."""
    sketch = sketches.DgimSketch(window=10**12, r=r)
    for t in events:
        sketch.add(t)
    return [size for size, _ in sketch.buckets]


@pytest.mark.parametrize("r", [2, 3, 4])
def test_closed_form_layout_equals_replayed_sketch(r):
    for n in range(0, 300):
        assert sketches.dgim_bucket_sizes(n, r) == replay(list(range(n)), r), n


def test_fixture_buckets_and_estimates():
    sketch = sketches.DgimSketch(window=100, r=2)
    for t in range(1, 7):
        sketch.add(t)
    assert [s for s, _ in reversed(sketch.buckets)] == [2, 2, 1, 1]
    assert sketch.estimate(6) == 5
    assert sketch.estimate(106) == 0
    assert sketches.dgim_window_estimate(6, 0, 2) == (5, 4)


def brute_force(times: list[int], as_of: int, window: int, r: int) -> tuple[int, int, int]:
    """Exact count, and the estimate and buckets of a sketch fed in time order
    whose expiry is applied when it is read."""
    fed = sorted(t for t in times if t <= as_of)
    sketch = sketches.DgimSketch(window=10**12, r=r)
    for t in fed:
        sketch.add(t)
    held = [(s, t) for s, t in sketch.buckets if as_of - t < window]
    exact = sum(1 for t in fed if as_of - window < t <= as_of)
    if not held:
        return exact, 0, 0
    return exact, sum(s for s, _ in held) - held[-1][0] // 2, len(held)


@pytest.mark.parametrize("r", [2, 3])
def test_window_estimate_matches_replay_and_bounds(r):
    rng = random.Random(7)
    for _ in range(200):
        times = [rng.randrange(0, 1000) for _ in range(rng.randrange(0, 400))]
        as_of = rng.randrange(0, 1100)
        window = rng.randrange(1, 500)
        exact, estimate, held = brute_force(times, as_of, window, r)
        fed = sorted(t for t in times if t <= as_of)
        expired = sum(1 for t in fed if t <= as_of - window)
        assert sketches.dgim_window_estimate(len(fed), expired, r) == (estimate, held)
        if exact == 0:
            assert estimate == 0
        else:
            assert 0.5 * exact <= estimate <= 1.5 * exact


def test_dgim_queries_respect_bounds(spark, mid_dir):
    one = trends.dgim_skill_count(spark, mid_dir).first()
    assert 0.5 * one.exact_count <= one.estimate <= 1.5 * one.exact_count
    import math

    assert one.buckets <= 2 * (math.log2(max(one.exact_count, 1)) + 2)
    per = trends.dgim_per_skill_counts(spark, mid_dir).collect()
    assert per
    for row in per:
        if row.exact_count == 0:
            assert row.estimate == 0
        else:
            assert 0.5 * row.exact_count <= row.estimate <= 1.5 * row.exact_count


def test_bloom_has_no_false_negatives_and_merges(spark, mid_dir):
    skills = spark.read.parquet(f"{mid_dir}/skills.parquet")
    bits = {r.bit for r in sketches.bloom_bits(skills, "skill_abr", 10_000, 5).collect()}
    halves = skills.randomSplit([0.5, 0.5], seed=3)
    merged = set()
    for part in halves:
        merged |= {r.bit for r in sketches.bloom_bits(part, "skill_abr", 10_000, 5).collect()}
    assert merged == bits
    probes = {r.probe: r.might_contain for r in trends.bloom_skill_probe(spark, mid_dir).collect()}
    known = {r.skill_abr for r in skills.collect() if r.skill_abr is not None}
    assert all(probes[c] for c in known if c in probes)
    assert probes[None] is False


def test_hll_estimates_within_bounds(spark, mid_dir):
    from hirelens.plans.cleaning import strict_postings
    from hirelens.functions.parsing import utc_month

    est = {r.month: r for r in trends.approx_distinct_companies(spark, mid_dir).collect()}
    jobs = strict_postings(spark, mid_dir).filter(F.col("listed_time").isNotNull())
    exact = jobs.groupBy(utc_month("listed_time").alias("month")).agg(
        F.count_distinct("company_id").alias("n"), F.count(F.lit(1)).alias("p")
    ).collect()
    for r in exact:
        got = est[r.month]
        assert got.postings == r.p
        assert abs(got.companies_estimate - r.n) <= max(2, 0.05 * r.n)
        assert got.companies_estimate <= got.postings


def test_native_estimate_matches_closed_form(spark):
    rng = random.Random(3)
    cases = [(0, 0, 2), (1, 0, 2), (6, 0, 2), (6, 6, 2), (2**20, 5, 2)]
    cases += [(n, rng.randrange(0, n + 1), r)
              for r in (2, 3, 4) for n in [rng.randrange(1, 5000) for _ in range(60)]]
    df = spark.createDataFrame(cases, "n long, expired long, r int")
    for r in (2, 3, 4):
        part = df.filter(F.col("r") == r)
        got = part.select("n", "expired",
                          sketches.dgim_estimate(F.col("n"), F.col("expired"), r).alias("e")).collect()
        for row in got:
            want = sketches.dgim_window_estimate(row.n, row.expired, r)
            assert (row.e.estimate, row.e.buckets) == want, (row.n, row.expired, r)
