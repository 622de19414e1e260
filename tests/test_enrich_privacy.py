"""Wide-table grain, lists and fills; privacy and fairness edge cases."""

from __future__ import annotations

import random

from hirelens.operators import cleaning, enrich, privacy
from hirelens.schemas import POSTING_COLUMNS, RAW_SCHEMAS


def _table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _posting(**values):
    row = {c: None for c in POSTING_COLUMNS}
    row.update(values)
    return row


def side_tables(spark, **rows):
    names = [n for n in RAW_SCHEMAS if n != "postings"]
    raw = {n: _table(spark, n, rows.get(n, [])) for n in names}
    return {n: cleaning.clean_side_table(n, df) for n, df in raw.items()}


def test_wide_grain_and_per_job_choice(spark):
    # Made-up job: one salary line, two industries and three company snapshots.
    postings = cleaning.clean_postings_lenient(_table(spark, "postings", [
        _posting(job_id=1, company_id=7.0, title="Nurse", listed_time="1700000000000.0"),
        _posting(job_id=2, title="No company", listed_time="1700000000000.0"),
    ]))
    t = side_tables(
        spark,
        salaries=[{"salary_id": 10, "job_id": 1, "med_salary": 50.0, "pay_period": "HOURLY"}],
        job_industries=[{"job_id": 1, "industry_id": 3}, {"job_id": 1, "industry_id": 4}],
        industries=[{"industry_id": 3, "industry_name": "Health"}],
        employee_counts=[
            {"company_id": 7.0, "employee_count": e, "follower_count": 1, "time_recorded": ts}
            for e, ts in ((10, 100), (20, 300), (30, 200))
        ],
        job_skills=[{"job_id": 1, "skill_abr": "B"}, {"job_id": 1, "skill_abr": "A"},
                    {"job_id": 1, "skill_abr": "zz"}],
        skills=[{"skill_abr": "A", "skill_name": "Alpha"}, {"skill_abr": "B", "skill_name": "Beta"}],
    )
    rows = enrich.wide_postings(postings, t, enrich.companies_with_history(t)).collect()
    job1 = [r for r in rows if r.job_id == 1]
    assert len(job1) == 6
    assert {r.industry_id for r in job1} == {3, None}
    assert {r.job_industry_name for r in job1} == {"Health", "Unknown"}
    assert all(r.skills == ["Alpha", "Beta"] for r in job1)
    job2 = [r for r in rows if r.job_id == 2]
    assert len(job2) == 1
    assert job2[0].skills == [] and job2[0].company_employee_count == 0
    assert job2[0].salaries_med_salary == 0 and job2[0].pay_period == "Unknown"

    per_job = {r.job_id: r for r in enrich.wide_postings_per_job(postings, t, enrich.companies_as_of_now(t)).collect()}
    assert len(per_job) == 2
    assert per_job[1].industry_id == 3 and per_job[1].company_employee_count == 20
    assert per_job[1].time_recorded == 300


def rows_of(spark, groups):
    data = []
    for loc, ind, values in groups:
        data += [(float(v), loc, ind) for v in values]
    return spark.createDataFrame(data, "salaries_med_salary double, location string, job_industry_name string")


def test_k_anonymity_edges(spark):
    df = rows_of(spark, [("A", "x", [1] * 4), ("B", "x", [1] * 5), (None, None, [1] * 5)])
    groups = {(r.location, r.job_industry_name): r["count"]
              for r in privacy.k_anonymous_groups(df, ["location", "job_industry_name"], 5).collect()}
    assert groups == {("B", "x"): 5, (None, None): 5}
    kept = privacy.k_anonymize(df, ["location", "job_industry_name"], 5)
    assert kept.count() == 10
    assert privacy.k_anonymous_groups(df, ["location", "job_industry_name"], 6).count() == 0


def test_l_diversity_edges(spark):
    df = rows_of(spark, [("A", "x", [0, 0, 10]), ("B", "x", [0, 10, 20])])
    out = privacy.l_diverse_groups(df, ["location", "job_industry_name"], "salaries_med_salary", 3)
    assert [(r.location, r.diversity) for r in out.collect()] == [("B", 3)]


def test_dp_mean_noise_scale(spark):
    df = rows_of(spark, [("A", "x", [50.0] * 50)])
    fixed = random.Random(11)
    draw = privacy.laplace_noise(2.0, random.Random(11))
    out = privacy.dp_mean(df, "salaries_med_salary", 1.0, bounds=(0.0, 100.0), rng=fixed).first()
    assert abs(out.noisy_mean - (50.0 + draw)) < 1e-9
    errors = [
        abs(privacy.dp_mean(df, "salaries_med_salary", 1.0, rng=random.Random(s)).first().noisy_mean - 50)
        for s in range(40)
    ]
    assert all(e <= 25 for e in errors)


def test_disparate_impact(spark):
    df = rows_of(spark, [("U", "x", [80.0, 80.0]), ("P", "x", [100.0])])
    r = privacy.disparate_impact(df, "location", "salaries_med_salary", "P", "U").first()
    assert abs(r.disparate_impact - 0.8) < 1e-12
    missing = privacy.disparate_impact(df, "location", "salaries_med_salary", "P", "nowhere").first()
    assert missing.unprivileged_mean is None and missing.disparate_impact is None
