"""Hiring bursts from any arrival order; salary percentiles within their error."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from hirelens.operators.insights import SHARES
from hirelens.plans.insights import YEARLY_REFERENCE_CTE, salary_percentiles
from tests.reference import duck


def test_percentiles_stay_within_their_error(spark, mid_dir):
    salaries = defaultdict(list)
    for industry, month, salary in duck(mid_dir).execute(f"""
        WITH {YEARLY_REFERENCE_CTE},
        names AS (SELECT DISTINCT job_id, coalesce(industry_name, 'Unknown') AS name FROM job_industries LEFT JOIN industries USING (industry_id))
        SELECT coalesce(name, 'Unknown'), CAST(date_trunc('month', make_timestamp(listed_s * 1000000)) AS DATE), yearly_salary
        FROM yearly JOIN strict USING (job_id) LEFT JOIN names USING (job_id)
        WHERE yearly_salary IS NOT NULL AND listed_s IS NOT NULL
    """).fetchall():
        salaries[industry, month].append(salary)
        salaries[industry, None].append(salary)
    found = salary_percentiles(spark, mid_dir).collect()
    assert {(row["job_industry_name"], row["month"]): row["postings"] for row in found} == {key: len(of) for key, of in salaries.items()}
    for row in found:
        of = salaries[row["job_industry_name"], row["month"]]
        for name, share in SHARES.items():
            below, up_to = sum(s < row[name] - 1e-6 for s in of), sum(s <= row[name] + 1e-6 for s in of)
            assert below <= (share + 0.02) * len(of) and up_to >= (share - 0.02) * len(of) and math.isfinite(row[name])
