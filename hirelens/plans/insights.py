"""Dashboard insights: salaries by segment, skills that pay, company and industry trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.parsing import DECIMAL_SQL_LITERAL, epoch_millis_to_timestamp, utc_month
from hirelens.operators import insights
from hirelens.operators.cleaning import with_bigint_company_id
from hirelens.operators.keyed import KeyedTable, latest_per_key
from hirelens.plans.cleaning import current_postings, latest_snapshots, strict_postings
from hirelens.plans.trends import STRICT_LISTINGS_REFERENCE_CTE
from hirelens.session import output_path
from hirelens.sources.tables import delivery_id, read_table, read_tables, stored_once


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.annualized(strict_postings(spark, data_dir))


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly salary per salaried job from its pay period."""
    return _yearly(spark, data_dir)


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "job_skills", "skills")
    names = insights.job_skill_names(t["job_skills"], t["skills"])
    return insights.skill_salary(_yearly(spark, data_dir), names)


def skill_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.skill_salary_correlation(skill_salary(spark, data_dir))


def company_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_company_postings(strict_postings(spark, data_dir))


def company_job_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.company_job_types(strict_postings(spark, data_dir))


def company_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "companies", "employee_counts")
    latest = latest_snapshots(with_bigint_company_id(t["employee_counts"]).dropDuplicates())
    return insights.company_correlation(with_bigint_company_id(t["companies"]), latest)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = read_table(spark, data_dir, "postings")
    return current_postings(with_bigint_company_id(postings))


def remote_work_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.remote_share_by_month(_current(spark, data_dir))


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "job_industries", "industries")
    names = insights.industry_names(t["job_industries"], t["industries"], keep_unmatched=False)
    return insights.industry_growth(_current_months(spark, data_dir), names)


def _current_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current jobs with the UTC month of a parsable listing time."""
    return (
        _current(spark, data_dir)
        .select("job_id", epoch_millis_to_timestamp("listed_time").alias("_ts"))
        .filter(F.col("_ts").isNotNull())
        .select("job_id", utc_month("_ts").alias("month"))
    )


def salary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "job_industries", "industries")
    names = insights.industry_names(t["job_industries"], t["industries"], keep_unmatched=True)
    locations = strict_postings(spark, data_dir).select("job_id", "location")
    return insights.salary_by_segment(_yearly(spark, data_dir), names, locations)


def _industries_and_months(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = read_tables(spark, data_dir, "job_industries", "industries")
    names = insights.industry_names(t["job_industries"], t["industries"], keep_unmatched=True)
    listed = strict_postings(spark, data_dir).filter(F.col("listed_time").isNotNull())
    return names, listed.select("job_id", utc_month("listed_time").alias("month"))


def salary_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.salary_trend_monthly(_yearly(spark, data_dir), *_industries_and_months(spark, data_dir))


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary percentiles per industry and month, from summaries written once per delivery."""
    delivery = delivery_id(spark, data_dir, "postings", "job_industries", "industries")
    summaries = lambda: insights.salary_summaries(insights.paid_by_industry(_yearly(spark, data_dir), *_industries_and_months(spark, data_dir)))
    return insights.salary_percentiles(stored_once(spark, output_path(spark, data_dir, "salary_summaries", delivery), summaries))


def salary_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.salary_heatmap(strict_postings(spark, data_dir))


def _profile_order():
    return [F.col("company_size").desc_nulls_last(), F.col("name").desc_nulls_last()]


def company_profile_current(spark: SparkSession, data_dir: str,
                            batch_id: str | None = None, target: str | None = None) -> DataFrame:
    """Build company profiles and upsert them into the keyed company dimension."""
    t = read_tables(spark, data_dir, "companies", "company_industries", "company_specialities")
    profiles = insights.company_profiles(
        with_bigint_company_id(t["companies"]),
        with_bigint_company_id(t["company_industries"]),
        with_bigint_company_id(t["company_specialities"]),
    )
    table = KeyedTable(
        spark,
        target or output_path(spark, data_dir, "current", "company_profiles"),
        reduce=lambda df: latest_per_key(df, ["company_id"], _profile_order()),
    )
    table.merge(profiles, batch_id or delivery_id(spark, data_dir, *t))
    return table.current()


def salary_by_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly salary ranges per experience level and work type."""
    return insights.salary_by_experience(_yearly(spark, data_dir), strict_postings(spark, data_dir))


def benefit_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each benefit is among jobs, and salaries with and without it."""
    jobs = strict_postings(spark, data_dir)
    return insights.benefit_prevalence(jobs, read_table(spark, data_dir, "benefits"),
                                       _yearly(spark, data_dir))


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, applies and apply rate per company and month."""
    return insights.application_funnel(strict_postings(spark, data_dir))


# Reference SQL (DuckDB dialect) for the insight queries, used by the tests.
_MONTH_OF_SECONDS = "CAST(date_trunc('month', make_timestamp({s} * 1000000)) AS DATE)"
_PERIOD_FACTOR = (
    "CASE lower(trim(pay_period)) WHEN 'hourly' THEN 2080.0 WHEN 'weekly' THEN 52.0 "
    "WHEN 'biweekly' THEN 26.0 WHEN 'monthly' THEN 12.0 WHEN 'yearly' THEN 1.0 END"
)

YEARLY_REFERENCE_CTE = f"""{STRICT_LISTINGS_REFERENCE_CTE},
yearly AS (
  SELECT job_id, pay_period, base_salary, base_salary * {_PERIOD_FACTOR} AS yearly_salary, currency
  FROM (SELECT *, coalesce(med_salary_d, (min_salary_d + max_salary_d) / 2) AS base_salary
        FROM strict)
  WHERE base_salary IS NOT NULL
)
"""

ANNUALIZE_SALARY_REFERENCE_SQL = f"WITH {YEARLY_REFERENCE_CTE} SELECT * FROM yearly"

SALARY_HEATMAP_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
rows AS (
  SELECT CASE WHEN contains(location, ',')
              AND regexp_full_match(trim(string_split(location, ',')[-1]), '[A-Z]{{2}}')
              THEN trim(string_split(location, ',')[-1]) END AS state,
         max_salary_d * {_PERIOD_FACTOR} AS yearly_max
  FROM strict
)
SELECT state, count(*) AS postings, avg(yearly_max) AS avg_max_salary
FROM rows WHERE state IS NOT NULL AND yearly_max IS NOT NULL GROUP BY state
"""

SALARY_BY_SEGMENT_REFERENCE_SQL = f"""
WITH {YEARLY_REFERENCE_CTE},
names AS (
  SELECT DISTINCT ji.job_id, coalesce(i.industry_name, 'Unknown') AS job_industry_name
  FROM job_industries ji LEFT JOIN industries i ON ji.industry_id = i.industry_id
)
SELECT coalesce(n.job_industry_name, 'Unknown') AS job_industry_name,
       coalesce(s.location, 'Unknown') AS location,
       count(*) AS postings, min(y.yearly_salary) AS min_salary,
       avg(y.yearly_salary) AS avg_salary, max(y.yearly_salary) AS max_salary
FROM yearly y
LEFT JOIN names n ON y.job_id = n.job_id
LEFT JOIN strict s ON y.job_id = s.job_id
WHERE y.yearly_salary IS NOT NULL
GROUP BY 1, 2
"""

SKILL_SALARY_REFERENCE_SQL = f"""
WITH {YEARLY_REFERENCE_CTE},
names AS (
  SELECT DISTINCT js.job_id, s.skill_name
  FROM job_skills js JOIN skills s ON js.skill_abr = s.skill_abr
  WHERE s.skill_name IS NOT NULL
)
SELECT n.skill_name, count(*) AS jobs, avg(y.yearly_salary) AS avg_yearly_salary
FROM names n JOIN yearly y ON n.job_id = y.job_id
WHERE y.yearly_salary IS NOT NULL
GROUP BY n.skill_name
"""

COMPANY_HIRING_TREND_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT company_id, {_MONTH_OF_SECONDS.format(s="listed_s")} AS month, count(*) AS postings
FROM strict WHERE listed_s IS NOT NULL GROUP BY 1, 2
"""

COMPANY_JOB_TYPES_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT company_id, work_type, remote_flag AS remote_allowed, count(*) AS postings
FROM strict GROUP BY 1, 2, 3
"""

REMOTE_WORK_TREND_REFERENCE_SQL = f"""
WITH ranked AS (
  SELECT job_id, listed_time, remote_allowed,
         row_number() OVER (PARTITION BY job_id ORDER BY
           CASE WHEN regexp_full_match(trim(listed_time), {DECIMAL_SQL_LITERAL})
                THEN CAST(trim(listed_time) AS DOUBLE) END DESC NULLS LAST,
           CASE WHEN regexp_full_match(trim(views), {DECIMAL_SQL_LITERAL})
                THEN CAST(trim(views) AS DOUBLE) END DESC NULLS LAST) AS rn
  FROM postings WHERE job_id IS NOT NULL
),
months AS (
  SELECT {_MONTH_OF_SECONDS.format(s="CAST(floor(trunc(CAST(trim(listed_time) AS DOUBLE)) / 1000) AS BIGINT)")}
           AS month,
         coalesce(lower(trim(remote_allowed)) IN ('true', '1', '1.0'), false) AS remote
  FROM ranked
  WHERE rn = 1 AND regexp_full_match(trim(listed_time), {DECIMAL_SQL_LITERAL})
)
SELECT month, count(*) AS postings, count(*) FILTER (WHERE remote) AS remote_postings,
       count(*) FILTER (WHERE remote) / count(*) AS remote_share
FROM months GROUP BY month
"""

SALARY_BY_EXPERIENCE_LEVEL_REFERENCE_SQL = f"""
WITH {YEARLY_REFERENCE_CTE}
SELECT coalesce(s.formatted_experience_level, 'Unknown') AS experience_level, s.work_type,
       count(*) AS postings, min(y.yearly_salary) AS min_salary,
       avg(y.yearly_salary) AS avg_salary, max(y.yearly_salary) AS max_salary
FROM yearly y JOIN strict s ON y.job_id = s.job_id
WHERE y.yearly_salary IS NOT NULL
GROUP BY 1, 2
"""

APPLICATION_FUNNEL_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT company_id, {_MONTH_OF_SECONDS.format(s="listed_s")} AS month, count(*) AS postings,
       CAST(sum(views_n) AS BIGINT) AS views, CAST(sum(applies_n) AS BIGINT) AS applies,
       CASE WHEN sum(views_n) > 0 THEN sum(applies_n) / sum(views_n) END AS apply_rate
FROM strict WHERE listed_s IS NOT NULL GROUP BY 1, 2
"""

BENEFIT_PREVALENCE_REFERENCE_SQL = f"""
WITH {YEARLY_REFERENCE_CTE},
offered AS (
  SELECT DISTINCT b.job_id, b.type FROM benefits b JOIN strict s ON b.job_id = s.job_id
  WHERE b.type IS NOT NULL
),
paid AS (SELECT job_id, yearly_salary FROM yearly WHERE yearly_salary IS NOT NULL),
per_type AS (
  SELECT o.type, count(*) AS jobs, count(p.yearly_salary) AS paid_n, sum(p.yearly_salary) AS paid_sum
  FROM offered o LEFT JOIN paid p ON o.job_id = p.job_id GROUP BY o.type
)
SELECT type AS benefit_type, jobs, jobs / (SELECT count(*) FROM strict) AS share,
       paid_sum / paid_n AS avg_salary_with,
       CASE WHEN (SELECT count(*) FROM paid) - paid_n > 0
            THEN ((SELECT sum(yearly_salary) FROM paid) - coalesce(paid_sum, 0))
                 / ((SELECT count(*) FROM paid) - paid_n) END AS avg_salary_without
FROM per_type
"""

INDUSTRY_GROWTH_REFERENCE_SQL = f"""
WITH ranked AS (
  SELECT job_id, listed_time,
         row_number() OVER (PARTITION BY job_id ORDER BY
           CASE WHEN regexp_full_match(trim(listed_time), {DECIMAL_SQL_LITERAL})
                THEN CAST(trim(listed_time) AS DOUBLE) END DESC NULLS LAST,
           CASE WHEN regexp_full_match(trim(views), {DECIMAL_SQL_LITERAL})
                THEN CAST(trim(views) AS DOUBLE) END DESC NULLS LAST) AS rn
  FROM postings WHERE job_id IS NOT NULL
),
jm AS (
  SELECT job_id,
         {_MONTH_OF_SECONDS.format(s="CAST(floor(trunc(CAST(trim(listed_time) AS DOUBLE)) / 1000) AS BIGINT)")}
           AS month
  FROM ranked WHERE rn = 1 AND regexp_full_match(trim(listed_time), {DECIMAL_SQL_LITERAL})
),
names AS (
  SELECT DISTINCT ji.job_id, coalesce(i.industry_name, 'Unknown') AS name
  FROM job_industries ji JOIN industries i ON ji.industry_id = i.industry_id
),
per AS (SELECT n.name, j.month, count(*) AS postings FROM jm j JOIN names n ON j.job_id = n.job_id
        GROUP BY 1, 2),
bounds AS (SELECT CAST(min(month) AS TIMESTAMP) AS lo, CAST(max(month) AS TIMESTAMP) AS hi FROM jm),
grid AS (
  SELECT DISTINCT p.name, CAST(g.m AS DATE) AS month
  FROM (SELECT DISTINCT name FROM per) p, bounds b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
),
filled AS (
  SELECT g.name, g.month, coalesce(per.postings, 0) AS postings
  FROM grid g LEFT JOIN per ON g.name = per.name AND g.month = per.month
)
SELECT name AS job_industry_name, month, postings,
       CASE WHEN lag(postings) OVER w <> 0
            THEN (postings - lag(postings) OVER w) / lag(postings) OVER w END AS growth
FROM filled WINDOW w AS (PARTITION BY name ORDER BY month)
"""

SALARY_TREND_MONTHLY_REFERENCE_SQL = f"""
WITH {YEARLY_REFERENCE_CTE},
names AS (
  SELECT DISTINCT ji.job_id, coalesce(i.industry_name, 'Unknown') AS job_industry_name
  FROM job_industries ji LEFT JOIN industries i ON ji.industry_id = i.industry_id
)
SELECT coalesce(n.job_industry_name, 'Unknown') AS job_industry_name,
       {_MONTH_OF_SECONDS.format(s="s.listed_s")} AS month,
       count(*) AS postings, avg(y.yearly_salary) AS avg_yearly_salary
FROM yearly y JOIN strict s ON y.job_id = s.job_id
LEFT JOIN names n ON y.job_id = n.job_id
WHERE y.yearly_salary IS NOT NULL AND s.listed_s IS NOT NULL
GROUP BY 1, 2
"""

SKILL_SALARY_CORRELATION_REFERENCE_SQL = f"""
WITH per_skill AS ({SKILL_SALARY_REFERENCE_SQL})
SELECT count(*) AS skills,
       CASE WHEN count(*) >= 2 AND var_pop(jobs) > 0 AND var_pop(avg_yearly_salary) > 0
            THEN corr(jobs, avg_yearly_salary) END AS pearson_r
FROM per_skill
"""


def _pair_sql(name_a: str, col_a: str, name_b: str, col_b: str) -> str:
    return (
        f"SELECT '{name_a}' AS var_a, '{name_b}' AS var_b, count(*) AS n, "
        f"CASE WHEN count(*) >= 2 AND var_pop({col_a}) > 0 AND var_pop({col_b}) > 0 "
        f"THEN corr({col_a}, {col_b}) END AS r FROM joined"
    )


COMPANY_CORRELATION_REFERENCE_SQL = f"""
WITH sizes AS (
  SELECT CAST(company_id AS BIGINT) AS company_id,
         max(CASE WHEN regexp_full_match(trim(company_size), {DECIMAL_SQL_LITERAL})
                  THEN CAST(trim(company_size) AS DOUBLE) END) AS size
  FROM companies GROUP BY 1
),
snaps AS (
  SELECT CAST(company_id AS BIGINT) AS company_id, employee_count, follower_count,
         row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC) AS rn
  FROM employee_counts
),
joined AS (
  SELECT s.size, CAST(p.employee_count AS DOUBLE) AS employees,
         CAST(p.follower_count AS DOUBLE) AS followers
  FROM sizes s JOIN snaps p ON s.company_id = p.company_id AND p.rn = 1
  WHERE s.size IS NOT NULL AND p.employee_count IS NOT NULL AND p.follower_count IS NOT NULL
)
{_pair_sql("size", "size", "employees", "employees")}
UNION ALL {_pair_sql("size", "size", "followers", "followers")}
UNION ALL {_pair_sql("employees", "employees", "followers", "followers")}
"""


def _normalized_list_sql(table: str, column: str, name: str) -> str:
    return f"""
  SELECT CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS company_id,
         list(DISTINCT v ORDER BY v) AS {name}
  FROM (SELECT company_id, lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) AS v FROM {table})
  WHERE v IS NOT NULL AND v <> ''
  GROUP BY 1"""


COMPANY_PROFILE_CURRENT_REFERENCE_SQL = f"""
WITH comp AS (
  SELECT CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS company_id,
         name, company_size, state, country,
         row_number() OVER (PARTITION BY company_id
           ORDER BY company_size DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM companies
),
inds AS ({_normalized_list_sql("company_industries", "industry", "industries")}),
specs AS ({_normalized_list_sql("company_specialities", "speciality", "specialities")})
SELECT c.company_id, c.name, c.company_size, c.state, c.country,
       coalesce(i.industries, []::VARCHAR[]) AS industries,
       coalesce(s.specialities, []::VARCHAR[]) AS specialities
FROM comp c
LEFT JOIN inds i ON c.company_id = i.company_id
LEFT JOIN specs s ON c.company_id = s.company_id
WHERE c.rn = 1
"""
