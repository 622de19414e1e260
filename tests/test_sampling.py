"""Keyed samples and splits: repeatable, layout-independent and mergeable."""

from __future__ import annotations
from hirelens.plans import trends


def test_per_group_sample_sizes(spark, mid_dir):
    out = trends.reservoir_sample_per_group(spark, mid_dir, k=10).collect()
    by_group: dict = {}
    for r in out:
        by_group.setdefault(r.work_type, []).append(r.rank_in_group)
    for ranks in by_group.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_fraction_is_nested_and_split_is_disjoint(spark, mid_dir):
    small = {r.job_id for r in trends.sample_postings_fraction(spark, mid_dir, 0.1).collect()}
    large = {r.job_id for r in trends.sample_postings_fraction(spark, mid_dir, 0.3).collect()}
    assert small <= large
    split = trends.train_test_split_postings(spark, mid_dir).collect()
    ids = [r.job_id for r in split]
    assert len(ids) == len(set(ids))
    share = sum(r.split == "train" for r in split) / len(split)
    assert 0.7 < share < 0.9


def test_emerging_fixture_ratio_and_new_skills(spark):
    from hirelens.operators.trends import DAY, emerging

    as_of = 100 * DAY
    # Made-up events: skill A has 7 recent and 83 older events inside 90 days,
    # one event exactly 7 days old and one exactly 90 days old; skill B is new.
    rows = [("A", as_of - 1)] * 6 + [("A", as_of - 7 * DAY)]
    rows += [("A", as_of - 8 * DAY)] * 82 + [("A", as_of - 90 * DAY)]
    rows += [("B", as_of - 2)]
    tl = spark.createDataFrame(rows, "skill_abr string, ts long")
    out = {r.skill_abr: r for r in emerging(tl, 7, 90, as_of).collect()}
    assert set(out) == {"A"}
    assert out["A"].recent_count == 7 and out["A"].historical_count == 83
    assert abs(out["A"].growth_ratio - 90 / 83) < 1e-12
    both = {r.skill_abr: r for r in emerging(tl, 7, 90, as_of, include_new=True).collect()}
    assert both["B"].growth_ratio is None
