"""Reports over the raw tables: skill demand, audits and the warehouse SQL queries.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; jobs that must leave files behind (CSV exports) write them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.parsing import DECIMAL_SQL_LITERAL
from hirelens.operators import audit, demand
from hirelens.schemas import DECLARED_KEYS, REFERENCES, TABLE_NAMES
from hirelens.session import output_path
from hirelens.sources.tables import read_table, read_tables

HIGH_SALARIES_SQL = """
SELECT job_id, max_salary
FROM {salaries}
WHERE max_salary IS NOT NULL AND CAST(max_salary AS DOUBLE) > :threshold
"""


def skill_demand_report(spark: SparkSession, data_dir: str,
                        export_to: str | None = None) -> DataFrame:
    """Job-skill rows per skill, most demanded first, exported as header-less CSV."""
    t = read_tables(spark, data_dir, "job_skills", "skills")
    result = demand.skill_demand(t["job_skills"], t["skills"])
    target = export_to or output_path(spark, data_dir, "exports", "skill_demand")
    demand.export_csv(result, target)
    return result


def skills_by_title_report(spark: SparkSession, data_dir: str,
                           export_to: str | None = None) -> DataFrame:
    """Job-skill pairs per raw posting title and skill name, exported as CSV."""
    t = read_tables(spark, data_dir, "job_skills", "postings", "skills")
    result = demand.skills_by_title(t["job_skills"], t["postings"], t["skills"])
    target = export_to or output_path(spark, data_dir, "exports", "skills_by_title")
    demand.export_csv(result, target)
    return result


def skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "skills", "job_skills")
    return demand.skill_summary(t["skills"], t["job_skills"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.row_counts(read_tables(spark, data_dir, *TABLE_NAMES))


def table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.key_audit(read_tables(spark, data_dir, *TABLE_NAMES), DECLARED_KEYS)


def table_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that point to a job, company, skill or industry no table holds: joins lose or blank them."""
    return audit.reference_audit(read_tables(spark, data_dir, *TABLE_NAMES), REFERENCES)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unparsable_values(read_table(spark, data_dir, "postings"))


def sql_high_salaries(spark: SparkSession, data_dir: str,
                      threshold: float = 100000.0) -> DataFrame:
    """Salary rows whose maximum exceeds ``threshold``, whatever period or currency."""
    return spark.sql(
        HIGH_SALARIES_SQL,
        args={"threshold": float(threshold)},
        salaries=read_table(spark, data_dir, "salaries"),
    )


def sql_companies_by_speciality(spark: SparkSession, data_dir: str,
                                speciality: str = "Artificial Intelligence") -> DataFrame:
    """Company names listing ``speciality`` exactly."""
    t = read_tables(spark, data_dir, "companies", "company_specialities")
    listed = t["company_specialities"].filter(F.col("speciality") == speciality)
    return t["companies"].join(listed, "company_id").select("name", "speciality")


def sql_company_salaries(spark: SparkSession, data_dir: str,
                         company_name: str = "Brightwell Talent Staffing") -> DataFrame:
    """Salary rows of the postings of one company, matched by exact name."""
    t = read_tables(spark, data_dir, "postings", "salaries")
    posted = t["postings"].filter(F.col("company_name") == company_name).select("job_id", "company_name")
    return posted.join(t["salaries"], "job_id").select("company_name", "max_salary", "med_salary", "min_salary")


# Reference SQL (DuckDB dialect) stating what the report queries return; the
# tests run it over the same tables and compare.
SKILL_DEMAND_REFERENCE_SQL = """
SELECT js.skill_abr, s.skill_name, count(*) AS count
FROM job_skills js JOIN skills s ON js.skill_abr = s.skill_abr
GROUP BY js.skill_abr, s.skill_name
ORDER BY count DESC, js.skill_abr
"""

SKILLS_BY_TITLE_REFERENCE_SQL = """
SELECT p.title, s.skill_name, count(*) AS count
FROM job_skills js
JOIN postings p ON js.job_id = p.job_id
JOIN skills s ON js.skill_abr = s.skill_abr
GROUP BY p.title, s.skill_name
ORDER BY count DESC, p.title, s.skill_name
"""

SKILL_SUMMARY_REFERENCE_SQL = """
SELECT
  (SELECT count(*) FROM skills) AS skill_rows,
  (SELECT count(*) FROM job_skills) AS job_skill_rows,
  (SELECT round(avg(n), 2) FROM (SELECT job_id, count(*) AS n FROM job_skills GROUP BY job_id))
    AS avg_skills_per_job
"""

TABLE_ROW_COUNTS_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in sorted(TABLE_NAMES)
) + "\nORDER BY table_name"


def _key_audit_sql(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    null_any = " OR ".join(f"{k} IS NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
        f"CAST(coalesce(sum(CASE WHEN {null_any} THEN n END), 0) AS BIGINT) AS null_key_rows, "
        f"CAST(count(CASE WHEN NOT ({null_any}) AND n >= 2 THEN 1 END) AS BIGINT) AS repeated_keys, "
        f"CAST(coalesce(sum(CASE WHEN NOT ({null_any}) AND n >= 2 THEN n - 1 END), 0) AS BIGINT) "
        f"AS excess_rows "
        f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols})"
    )


TABLE_KEY_AUDIT_REFERENCE_SQL = "\nUNION ALL\n".join(
    _key_audit_sql(t, k) for t, k in DECLARED_KEYS.items()
)

TABLE_REFERENCE_AUDIT_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, "
    f"count(*) FILTER ({column} IS NULL) AS null_rows, "
    f"count(*) FILTER ({column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) "
    f"AS orphan_keys FROM {table}"
    for table, column, parent in REFERENCES
)

LOAD_ERRORS_REFERENCE_SQL = """
SELECT job_id, column_name, raw_value
FROM (
  UNPIVOT (SELECT job_id, max_salary, med_salary, min_salary, views, applies, normalized_salary,
                  listed_time, original_listed_time, expiry, closed_time FROM postings)
  ON max_salary, med_salary, min_salary, views, applies, normalized_salary,
     listed_time, original_listed_time, expiry, closed_time
  INTO NAME column_name VALUE raw_value
)
WHERE NOT regexp_full_match(trim(raw_value), """ + DECIMAL_SQL_LITERAL + """)
"""

HIGH_SALARIES_REFERENCE_SQL = """
SELECT job_id, max_salary FROM salaries
WHERE max_salary IS NOT NULL AND CAST(max_salary AS DOUBLE) > 100000
"""

COMPANIES_BY_SPECIALITY_REFERENCE_SQL = """
SELECT c.name, cs.speciality
FROM companies c JOIN company_specialities cs ON c.company_id = cs.company_id
WHERE cs.speciality = 'Artificial Intelligence'
"""

COMPANY_SALARIES_REFERENCE_SQL = """
SELECT p.company_name, s.max_salary, s.med_salary, s.min_salary
FROM postings p JOIN salaries s ON p.job_id = s.job_id
WHERE p.company_name = 'Brightwell Talent Staffing'
"""
