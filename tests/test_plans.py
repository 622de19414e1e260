"""Physical plans: co-located joins without exchanges, pruned scans, no pair blow-ups."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from hirelens.operators import demand
from hirelens.plans import cleaning


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_co_located_tables_join_without_exchange(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = cleaning.co_located_layout(spark, small_dir, num_buckets=4,
                                            database="hirelens_layout_test").collect()
        assert {r.table_name for r in report} >= {"postings", "salaries", "companies"}
        joined = spark.table("hirelens_layout_test.postings").join(
            spark.table("hirelens_layout_test.salaries"), "job_id"
        )
        plan = physical(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        by_company = spark.table("hirelens_layout_test.companies").join(
            spark.table("hirelens_layout_test.employee_counts"), "company_id"
        )
        assert "Exchange" not in physical(by_company)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_narrow_readers_skip_the_description_scrub(spark, mid_dir):
    plan = physical(cleaning.strict_postings(spark, mid_dir).select("job_id", "listed_time"))
    assert "regexp_replace" not in plan


def test_filters_reach_the_scan(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/salaries.parquet")
    plan = physical(df.filter(F.col("max_salary") > 100000).select("job_id", "max_salary"))
    assert "PushedFilters: [IsNotNull(max_salary), GreaterThan(max_salary,100000.0)]" in plan


def test_demand_is_pre_aggregated_before_the_join(spark, mid_dir):
    t = {n: spark.read.parquet(f"{mid_dir}/{n}.parquet") for n in ("job_skills", "skills")}
    plan = physical(demand.skill_demand(t["job_skills"], t["skills"]))
    assert "partial_count" in plan
