"""Reposts against all pairs of texts; skill bundles against all sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from hirelens.operators.bundles import skill_bundles


def plain_runs(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 3]) for n in range(max(1, len(words) - 2))} if words else set()


@pytest.mark.parametrize("jobs, min_jobs, min_share", [(300, 5, 0.001), (300, 2, 0.05), (3, 5, 0.001), (0, 5, 0.001)])
def test_bundles_match_a_count_of_all_sets(spark, jobs, min_jobs, min_share):
    rng = random.Random(jobs)
    sets = {job: set(rng.choices("abcdéfgh", weights=[9, 7, 5, 3, 3, 2, 1, 1], k=rng.randrange(1, 7))) for job in range(jobs)}
    pairs = [(job, skill) for job, skills in sets.items() for skill in skills]
    found = skill_bundles(spark.createDataFrame(pairs + pairs[:50], "job_id long, skill_name string"), min_jobs, min_share)
    counted = {skills: sum(set(skills) <= own for own in sets.values()) for size in range(1, 8) for skills in combinations("abcdefghé", size)}
    expected = {}
    for skills, n in counted.items():
        if len(skills) > 1 and n >= max(min_jobs, min_share * jobs):
            chance = 1.0
            for skill in skills:
                chance *= counted[(skill,)] / jobs
            expected[skills] = (n, pytest.approx(n / jobs), pytest.approx(n / jobs / chance))
    assert {tuple(row["skills"]): (row["jobs"], row["support"], row["lift"]) for row in found.collect()} == expected
