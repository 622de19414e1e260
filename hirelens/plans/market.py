"""Market questions that set postings against companies, pay lines and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import market
from hirelens.operators.insights import industry_names, job_skill_names
from hirelens.plans.cleaning import (
    CLEAN_POSTINGS_STRICT_REFERENCE_SQL,
    POSTINGS_UPSERT_REFERENCE_SQL,
    current_postings,
    delivered_postings,
    strict_postings,
)
from hirelens.plans.insights import SALARY_TREND_MONTHLY_REFERENCE_SQL, annualize_salary, salary_trend_monthly
from hirelens.sources.tables import read_table, read_tables


def _industries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "job_industries", "industries")
    return industry_names(t["job_industries"], t["industries"], keep_unmatched=True)


def company_size_at_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and follower counts of each job's company as known when it was listed."""
    return market.sizes_at_listing(strict_postings(spark, data_dir), read_table(spark, data_dir, "employee_counts"))


def recover_missing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids of all current jobs; those delivered without one are found by name."""
    jobs = current_postings(delivered_postings(read_table(spark, data_dir, "postings")))
    return market.with_company_from_name(jobs, read_table(spark, data_dir, "companies"))


def posting_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days postings stay up, per industry and work type."""
    return market.lifetimes(strict_postings(spark, data_dir), _industries(spark, data_dir))


def salary_role_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly salary ranges by role, industry and location with all subtotals."""
    paid = annualize_salary(spark, data_dir).where("yearly_salary IS NOT NULL").select("job_id", "yearly_salary")
    jobs = strict_postings(spark, data_dir).select("job_id", "title", "location")
    return market.salary_cube(paid.join(jobs, "job_id"), _industries(spark, data_dir))


def salary_trend_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Average yearly salaries per industry in the months to come, by linear trend."""
    return market.salary_forecast(salary_trend_monthly(spark, data_dir), horizon)


def salary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly salaries stated in postings beside those of their pay lines."""
    return market.reconciled_salaries(annualize_salary(spark, data_dir), read_table(spark, data_dir, "salaries"))


def title_skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skills that set a job title apart from postings overall."""
    t = read_tables(spark, data_dir, "job_skills", "skills")
    return market.skill_gaps(strict_postings(spark, data_dir), job_skill_names(t["job_skills"], t["skills"]))


# Reference SQL (DuckDB dialect), used by the tests.
def _plain(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')))"


def _yearly(columns: str = "") -> str:
    return f"""coalesce({columns}med_salary, ({columns}min_salary + {columns}max_salary) / 2)
      * CASE lower(trim({columns}pay_period)) WHEN 'hourly' THEN 2080 WHEN 'weekly' THEN 52
             WHEN 'biweekly' THEN 26 WHEN 'monthly' THEN 12 WHEN 'yearly' THEN 1 END"""


_JOBS = f"jobs AS ({CLEAN_POSTINGS_STRICT_REFERENCE_SQL})"
_NAMES = """names AS (
  SELECT DISTINCT ji.job_id, coalesce(i.industry_name, 'Unknown') AS name
  FROM job_industries ji LEFT JOIN industries i ON ji.industry_id = i.industry_id
)"""

COMPANY_SIZE_AT_LISTING_REFERENCE_SQL = f"""
WITH {_JOBS},
sizes AS (SELECT DISTINCT CAST(company_id AS BIGINT) AS company_id, time_recorded, employee_count, follower_count
          FROM employee_counts)
SELECT j.job_id, j.company_id, s.time_recorded, s.employee_count, s.follower_count
FROM jobs j LEFT JOIN sizes s
  ON s.company_id = j.company_id AND s.time_recorded <= epoch(j.listed_time)
QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY s.time_recorded DESC NULLS LAST) = 1
"""

RECOVER_MISSING_COMPANIES_REFERENCE_SQL = f"""
WITH jobs AS ({POSTINGS_UPSERT_REFERENCE_SQL}),
owners AS (SELECT {_plain("name")} AS name, min(CAST(company_id AS BIGINT)) AS id
           FROM companies GROUP BY 1 HAVING count(DISTINCT company_id) = 1)
SELECT job_id, coalesce(company_id, id) AS company_id,
       CASE WHEN company_id IS NOT NULL THEN 'posting' WHEN id IS NOT NULL THEN 'name' ELSE 'none' END
FROM jobs LEFT JOIN owners ON {_plain("company_name")} = owners.name AND owners.name <> ''
"""

POSTING_LIFETIME_REFERENCE_SQL = f"""
WITH {_JOBS}, {_NAMES},
timed AS (
  SELECT job_id, work_type, closed_time,
         (epoch_ms(coalesce(closed_time, make_timestamp(CAST(trunc(TRY_CAST(trim(expiry) AS DOUBLE)) AS BIGINT) * 1000)))
          - epoch_ms(listed_time)) / 86400000 AS days
  FROM jobs
)
SELECT coalesce(name, 'Unknown'), work_type, count(*), count(closed_time), avg(days), median(days)
FROM timed LEFT JOIN names USING (job_id) WHERE days >= 0 GROUP BY 1, 2
"""

SALARY_ROLE_CUBE_REFERENCE_SQL = f"""
WITH {_JOBS}, {_NAMES},
paid AS (
  SELECT job_id, {_plain("title")} AS role, coalesce(name, 'Unknown') AS industry,
         coalesce(location, 'Unknown') AS location, {_yearly()} AS yearly
  FROM jobs LEFT JOIN names USING (job_id)
),
once AS (
  SELECT DISTINCT CASE WHEN r THEN role END AS role, CASE WHEN i THEN industry END AS industry,
         CASE WHEN l THEN location END AS location, job_id, yearly
  FROM paid, (VALUES (true), (false)) a(r), (VALUES (true), (false)) b(i), (VALUES (true), (false)) c(l)
  WHERE yearly IS NOT NULL
)
SELECT role, industry, location, count(*), min(yearly), avg(yearly), max(yearly) FROM once GROUP BY 1, 2, 3
"""

SALARY_TREND_FORECAST_REFERENCE_SQL = f"""
WITH monthly AS ({SALARY_TREND_MONTHLY_REFERENCE_SQL}),
placed AS (SELECT *, max(month) OVER () AS newest, datediff('month', max(month) OVER (), month) AS step FROM monthly),
lines AS (
  SELECT job_industry_name, newest, regr_slope(avg_yearly_salary, step) AS slope,
         regr_intercept(avg_yearly_salary, step) AS level
  FROM placed GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT job_industry_name, CAST(newest + to_months(CAST(ahead AS INTEGER)) AS DATE), level + slope * ahead
FROM lines, range(1, 4) r(ahead)
"""

SALARY_RECONCILIATION_REFERENCE_SQL = f"""
WITH {_JOBS},
stated AS (SELECT job_id, {_yearly()} AS yearly FROM jobs),
paid AS (SELECT DISTINCT salary_id, job_id, {_yearly()} AS yearly FROM salaries),
lines AS (SELECT job_id, count(*) AS n, min(yearly) AS low, max(yearly) AS high
          FROM paid WHERE yearly IS NOT NULL GROUP BY job_id)
SELECT job_id, s.yearly, coalesce(n, 0), low, high
FROM (SELECT * FROM stated WHERE yearly IS NOT NULL) s FULL JOIN lines USING (job_id)
"""

TITLE_SKILL_GAP_REFERENCE_SQL = f"""
WITH {_JOBS},
asked AS (
  SELECT DISTINCT j.job_id, {_plain("j.title")} AS title, s.skill_name
  FROM jobs j JOIN job_skills js ON j.job_id = js.job_id JOIN skills s ON js.skill_abr = s.skill_abr
  WHERE s.skill_name IS NOT NULL
),
titles AS (SELECT title, count(DISTINCT job_id) AS t FROM asked GROUP BY title),
anywhere AS (SELECT skill_name, count(*) AS s FROM asked GROUP BY skill_name),
pairs AS (SELECT title, skill_name, count(*) AS a FROM asked GROUP BY 1, 2),
lifts AS (
  SELECT title, skill_name, t, a, s, (SELECT count(DISTINCT job_id) FROM asked) AS n
  FROM pairs JOIN titles USING (title) JOIN anywhere USING (skill_name)
)
SELECT title, skill_name, t, a, (a * n) / (t * s),
       row_number() OVER (PARTITION BY title ORDER BY a / s DESC, skill_name)
FROM lifts WHERE a * n > t * s
"""
