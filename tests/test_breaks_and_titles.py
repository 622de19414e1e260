"""Breaks in daily demand; frequent titles from a summary of bounded size."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hirelens.operators.breaks import demand_breaks, level_changes
from hirelens.sources.tables import read_table
from hirelens.streaming.frequent import frequent_titles

DAY = 86_400


def plain_changes(counts, start=0):
    """The same search written as its definition reads."""
    def level(part):
        return sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0.0

    gains = [round(2 * (level(counts[:n]) + level(counts[n:]) - level(counts)), 9) for n in range(1, len(counts))]
    if not gains or max(gains) <= 3 * math.log(len(counts)):
        return []
    cut = gains.index(max(gains)) + 1
    return [*plain_changes(counts[:cut], start), start + cut, *plain_changes(counts[cut:], start + cut)]


def test_level_changes_match_their_definition():
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts = np.concatenate([rng.poisson(rng.choice([0, 1, 4, 9]), rng.integers(1, 40)) for _ in range(4)])
        assert level_changes(counts) == plain_changes(counts.tolist())


def test_planted_breaks_are_found(spark):
    rows = [("steady", job, day * DAY + 5) for day in range(60) for job in range(day * 10, day * 10 + 3)]
    rows += [("rising", job, day * DAY) for day in range(10, 50) for job in range(day * 10, day * 10 + (2 if day < 30 else 8))]
    rows += rows[:40]
    found = demand_breaks(spark.createDataFrame(rows, "skill_abr string, job_id long, ts long")).collect()
    assert [(r["skill_abr"], r["break_day"].toordinal() - 719163, r["daily_before"], r["daily_after"]) for r in sorted(found, key=lambda r: r["break_day"])] == [
        ("rising", 10, 0.0, 2.0), ("rising", 30, 2.0, 8.0), ("rising", 50, 8.0, 0.0)
    ]
    assert demand_breaks(spark.createDataFrame([], "skill_abr string, job_id long, ts long")).count() == 0


@pytest.mark.parametrize("size", [50, 10_000])
def test_frequent_titles_stay_within_their_bounds(spark, odd_dir, tmp_path, size):
    rng, feed, share = random.Random(size), str(tmp_path / "feed"), 0.04
    some = read_table(spark, odd_dir, "postings").limit(1).collect()[0].asDict()
    titles = [rng.choice([f"Rare {rng.random()}", "Cook", " COOK ", "Chef  de\tpartie", "ÉCLAIRAGISTE", "", f"Often {rng.randrange(30)}"]) for _ in range(3000)]
    schema = read_table(spark, odd_dir, "postings").schema
    for n in range(3):
        rows = [tuple({**some, "title": title}.values()) for title in titles[n * 1000 : (n + 1) * 1000]]
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{feed}/postings-{n}.parquet")
        run = lambda: frequent_titles(spark, feed, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), share=share, size=size, files_per_trigger=1)
        found = {row["title"]: (row["row_estimate"], row["total_rows"]) for row in run().collect()}
    assert {row["title"]: (row["row_estimate"], row["total_rows"]) for row in run().collect()} == found
    true = Counter(re.sub(r"\s+", " ", title.lower()).strip() for title in titles)
    assert {title for title, n in true.items() if n >= share * 3000} <= set(found)
    for title, (estimate, total) in found.items():
        assert total == 3000 and true[title] - 3000 / size <= estimate <= true[title] and true[title] >= (share - 1 / size) * 3000
