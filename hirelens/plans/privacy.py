"""Privacy releases and checks over the salary model input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import enrich, privacy
from hirelens.operators.generalize import generalize
from hirelens.plans.wide import MODEL_ROWS_REFERENCE_CTE, model_rows
from hirelens.session import output_path

QUASI_IDS = ["location", "job_industry_name"]
SENSITIVE = "salaries_med_salary"


def k_anonymity_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return privacy.k_anonymous_groups(model_rows(spark, data_dir), QUASI_IDS, k)


def k_anonymize_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rows = model_rows(spark, data_dir).select(*enrich.MODEL_COLUMNS)
    return privacy.k_anonymize(rows, QUASI_IDS, k)


def k_anonymize_generalized(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every model-input row, with location and industry shown as ranges that ``k`` rows share."""
    rows = model_rows(spark, data_dir).select(*enrich.MODEL_COLUMNS)
    found = generalize(rows, QUASI_IDS, k, output_path(spark, data_dir, "generalized", uuid.uuid4().hex))
    return found.select(
        SENSITIVE, "location_from", "location_to",
        F.col("job_industry_name_from").alias("industry_from"), F.col("job_industry_name_to").alias("industry_to"),
        "work_type", "remote_allowed", "company_employee_count", "company_follower_count",
    )


def l_diversity_groups(spark: SparkSession, data_dir: str, l: int = 3) -> DataFrame:
    return privacy.l_diverse_groups(model_rows(spark, data_dir), QUASI_IDS, SENSITIVE, l)


def dp_mean_salary(spark: SparkSession, data_dir: str, epsilon: float = 1.0,
                   sensitivity: float = 1.0,
                   bounds: tuple[float, float] | None = None) -> DataFrame:
    return privacy.dp_mean(model_rows(spark, data_dir), SENSITIVE, epsilon, sensitivity, bounds)


def disparate_impact_salary(spark: SparkSession, data_dir: str,
                            privileged_location: str | None = None,
                            unprivileged_location: str | None = None) -> DataFrame:
    """Ratio of mean posted median salary between two locations.

    By default the most frequent location is the privileged group and the
    second most frequent the unprivileged one.
    """
    rows = model_rows(spark, data_dir)
    if privileged_location is None or unprivileged_location is None:
        top = privacy.most_frequent(rows, "location", 2) + [None, None]
        privileged_location = privileged_location or top[0]
        unprivileged_location = unprivileged_location or top[1]
    return privacy.disparate_impact(rows, "location", SENSITIVE,
                                    privileged_location, unprivileged_location)


# Reference SQL (DuckDB dialect) for the privacy queries, used by the tests.
K_ANONYMITY_REFERENCE_SQL = f"""
WITH {MODEL_ROWS_REFERENCE_CTE}
SELECT location, job_industry_name, count(*) AS count
FROM model_rows GROUP BY location, job_industry_name HAVING count(*) >= 5
"""

K_ANONYMIZE_REFERENCE_SQL = f"""
WITH {MODEL_ROWS_REFERENCE_CTE},
groups AS (
  SELECT location, job_industry_name FROM model_rows
  GROUP BY location, job_industry_name HAVING count(*) >= 5
)
SELECT m.salaries_med_salary, m.location, m.job_industry_name, m.work_type, m.remote_allowed,
       m.company_employee_count, m.company_follower_count
FROM model_rows m SEMI JOIN groups g
  ON m.location IS NOT DISTINCT FROM g.location
 AND m.job_industry_name IS NOT DISTINCT FROM g.job_industry_name
"""

L_DIVERSITY_REFERENCE_SQL = f"""
WITH {MODEL_ROWS_REFERENCE_CTE}
SELECT location, job_industry_name, count(DISTINCT salaries_med_salary) AS diversity
FROM model_rows GROUP BY location, job_industry_name
HAVING count(DISTINCT salaries_med_salary) >= 3
"""

DISPARATE_IMPACT_REFERENCE_SQL = f"""
WITH {MODEL_ROWS_REFERENCE_CTE},
top AS (
  SELECT location, row_number() OVER (ORDER BY count(*) DESC, location) AS pos
  FROM model_rows WHERE location IS NOT NULL GROUP BY location
),
chosen AS (
  SELECT max(CASE WHEN pos = 1 THEN location END) AS privileged_location,
         max(CASE WHEN pos = 2 THEN location END) AS unprivileged_location
  FROM top
),
means AS (
  SELECT c.privileged_location, c.unprivileged_location,
         (SELECT avg(salaries_med_salary) FROM model_rows m
           WHERE m.location = c.privileged_location) AS privileged_mean,
         (SELECT avg(salaries_med_salary) FROM model_rows m
           WHERE m.location = c.unprivileged_location) AS unprivileged_mean
  FROM chosen c
)
SELECT privileged_location, unprivileged_location, privileged_mean, unprivileged_mean,
       CASE WHEN privileged_mean <> 0 THEN unprivileged_mean / privileged_mean END AS disparate_impact
FROM means
"""
