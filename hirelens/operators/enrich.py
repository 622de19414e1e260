"""Joins that enrich postings into the wide posting table and the model input.

Joins are ordered so that all ``job_id`` joins run first and all ``company_id``
joins after them: the large side is then exchanged once per key and later joins
on the same key reuse its partitioning. Lists are built per job or company
before joining, which keeps the fan-out of the joins to the feed's own grain.

What is known of companies is one table, joined once. Given as a written table, it
has an exchange of its own next to the join, which lets adaptive execution split the
partitions of hot keys (a staffing firm's ``company_id``, NULL ids).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def empty_list() -> "F.Column":
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")

WIDE_COLUMNS = [
    "job_id", "company_id", "company_name", "title", "description", "max_salary",
    "med_salary", "min_salary", "pay_period", "location", "work_type",
    "formatted_work_type", "remote_allowed", "views", "applies", "listed_time", "expiry",
    "closed_time", "currency", "zip_code", "salaries_min_salary", "salaries_max_salary",
    "salaries_med_salary", "salaries_pay_period", "industry_id", "job_industry_name",
    "skills", "benefits", "company_profile_name", "company_description", "company_size",
    "company_state", "company_country", "company_city", "company_zip_code",
    "company_industries", "company_specialties", "company_employee_count",
    "company_follower_count", "time_recorded",
]

PER_JOB_COLUMNS = [
    "job_id", "company_id", "title", "location", "work_type", "remote_allowed",
    "listed_time", "max_salary", "med_salary", "min_salary", "pay_period",
    "salaries_min_salary", "salaries_max_salary", "salaries_med_salary",
    "salaries_pay_period", "industry_id", "job_industry_name", "skills", "benefits",
    "company_profile_name", "company_size", "company_state", "company_country",
    "company_industries", "company_specialties", "company_employee_count",
    "company_follower_count", "time_recorded",
]

MODEL_COLUMNS = [
    "salaries_med_salary", "location", "job_industry_name", "work_type", "remote_allowed",
    "company_employee_count", "company_follower_count",
]


def sorted_list(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One sorted list of ``value`` per ``key``; repeats kept, NULLs skipped."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


def skill_name_lists(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Sorted skill names per job; codes absent from ``skills`` add nothing."""
    named = job_skills.join(skills.select("skill_abr", "skill_name"), "skill_abr", "inner")
    return sorted_list(named, "job_id", "skill_name", "skills")


def salary_side(salaries: DataFrame) -> DataFrame:
    return salaries.select(
        "job_id",
        F.col("min_salary").alias("salaries_min_salary"),
        F.col("max_salary").alias("salaries_max_salary"),
        F.col("med_salary").alias("salaries_med_salary"),
        F.col("pay_period").alias("salaries_pay_period"),
    )


def industry_side(job_industries: DataFrame, industries: DataFrame) -> DataFrame:
    """Bridge rows with the dimension's id (NULL for orphans) and name."""
    dim = industries.select(
        F.col("industry_id").alias("_dim_id"), "industry_name"
    )
    return job_industries.join(
        dim, job_industries["industry_id"] == dim["_dim_id"], "left"
    ).select(
        "job_id",
        F.col("_dim_id").alias("industry_id"),
        F.col("industry_name").alias("job_industry_name"),
    )


def company_side(companies: DataFrame) -> DataFrame:
    return companies.select(
        "company_id",
        F.col("name").alias("company_profile_name"),
        F.col("description").alias("company_description"),
        "company_size",
        F.col("state").alias("company_state"),
        F.col("country").alias("company_country"),
        F.col("city").alias("company_city"),
        F.col("zip_code").alias("company_zip_code"),
    )


def snapshot_side(employee_counts: DataFrame) -> DataFrame:
    return employee_counts.select(
        "company_id",
        F.col("employee_count").alias("company_employee_count"),
        F.col("follower_count").alias("company_follower_count"),
        "time_recorded",
    )


def _by_company(profiles: DataFrame, snapshots: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Profiles, snapshots and lists side by side for every company that has any of them."""
    sides = [
        profiles,
        sorted_list(t["company_industries"], "company_id", "industry", "company_industries"),
        sorted_list(t["company_specialities"], "company_id", "speciality", "company_specialties"),
        snapshots,
    ]
    ids = reduce(DataFrame.union, [side.select("company_id") for side in sides])
    return reduce(lambda left, side: left.join(side, "company_id", "left"), sides,
                  ids.dropna().distinct())


def companies_with_history(t: dict[str, DataFrame]) -> DataFrame:
    """One row per company x profile row x snapshot (at least one), with lists."""
    return _by_company(company_side(t["companies"]), snapshot_side(t["employee_counts"]), t)


def wide_postings(postings: DataFrame, t: dict[str, DataFrame], companies: DataFrame) -> DataFrame:
    """The wide table at the feed's grain: one row per posting row x salary
    row x industry row x snapshot (at least one), with lists and fills.

    ``companies``: the written result of :func:`companies_with_history`."""
    joined = (
        postings.join(salary_side(t["salaries"]), "job_id", "left")
        .join(industry_side(t["job_industries"], t["industries"]), "job_id", "left")
        .join(skill_name_lists(t["job_skills"], t["skills"]), "job_id", "left")
        .join(sorted_list(t["benefits"], "job_id", "type", "benefits"), "job_id", "left")
        .join(companies, "company_id", "left")
    )
    return fill_wide(joined).select(*WIDE_COLUMNS)


def fill_wide(df: DataFrame) -> DataFrame:
    fills = {
        "salaries_min_salary": F.coalesce("salaries_min_salary", F.lit(0)),
        "salaries_max_salary": F.coalesce("salaries_max_salary", F.lit(0)),
        "salaries_med_salary": F.coalesce("salaries_med_salary", F.lit(0)),
        "pay_period": F.coalesce("pay_period", F.lit("Unknown")),
        "job_industry_name": F.coalesce("job_industry_name", F.lit("Unknown")),
        "company_employee_count": F.coalesce("company_employee_count", F.lit(0)),
        "company_follower_count": F.coalesce("company_follower_count", F.lit(0)),
    }
    for name in ("skills", "benefits", "company_industries", "company_specialties"):
        fills[name] = F.coalesce(name, empty_list())
    return df.withColumns(fills)


def _first_by(df: DataFrame, key: str, pick: str, cols: list[str], largest: bool) -> DataFrame:
    """Per ``key``, the row with the smallest (or largest) ``pick``, as one
    partial aggregate (combined map-side, so hot keys stay cheap)."""
    agg = F.max_by if largest else F.min_by
    packed = agg(F.struct(*cols), F.col(pick)).alias("_row")
    return df.groupBy(key).agg(packed).select(key, "_row.*")


def companies_as_of_now(t: dict[str, DataFrame]) -> DataFrame:
    """One row per company: the latest snapshot, the profile with the greatest
    ``company_size`` then name (NULL lowest), and lists."""
    snap = snapshot_side(
        _first_by(t["employee_counts"], "company_id", "time_recorded",
                  ["employee_count", "follower_count", "time_recorded"], largest=True)
    )
    profile_cols = ["name", "description", "company_size", "state", "country", "city", "zip_code"]
    ranked = t["companies"].withColumn("_order", F.struct("company_size", "name"))
    profile = company_side(_first_by(ranked, "company_id", "_order", profile_cols, largest=True))
    return _by_company(profile, snap, t)


def wide_postings_per_job(postings: DataFrame, t: dict[str, DataFrame],
                          companies: DataFrame) -> DataFrame:
    """The wide table at one row per posting row.

    Per job the salary row with the lowest ``salary_id`` and the bridge row with
    the lowest ``industry_id``. ``companies``: the written result of
    :func:`companies_as_of_now`.
    """
    salary = _first_by(
        t["salaries"], "job_id", "salary_id",
        ["min_salary", "max_salary", "med_salary", "pay_period"], largest=False,
    )
    bridge = t["job_industries"].groupBy("job_id").agg(F.min("industry_id").alias("industry_id"))
    joined = (
        postings.join(salary_side(salary), "job_id", "left")
        .join(industry_side(bridge, t["industries"]), "job_id", "left")
        .join(skill_name_lists(t["job_skills"], t["skills"]), "job_id", "left")
        .join(sorted_list(t["benefits"], "job_id", "type", "benefits"), "job_id", "left")
        .join(companies, "company_id", "left")
    )
    return fill_wide(joined).select(*PER_JOB_COLUMNS)


def model_input(postings: DataFrame, salaries: DataFrame, employee_counts: DataFrame,
                job_industries: DataFrame, industries: DataFrame) -> DataFrame:
    """Salary-model rows: one per posting x salary x snapshot x industry row.

    ``postings`` are lenient-cleaned (times and work type kept raw); the other
    tables come as delivered. The result keeps ``job_id`` so callers can split
    by job; :data:`MODEL_COLUMNS` are the model's label and features.
    """
    bridge = job_industries.select("job_id", "industry_id").join(
        industries.select("industry_id", "industry_name"), "industry_id", "left"
    ).select("job_id", "industry_name")
    joined = (
        postings.select("job_id", "company_id", "location", "work_type", "remote_allowed")
        .join(salaries.select("job_id", "med_salary"), "job_id", "left")
        .join(bridge, "job_id", "left")
        .join(employee_counts.select("company_id", "employee_count", "follower_count"),
              "company_id", "left")
    )
    return joined.select(
        "job_id",
        F.coalesce(F.col("med_salary").cast("double"), F.lit(0.0)).alias("salaries_med_salary"),
        "location",
        F.coalesce("industry_name", F.lit("Unknown")).alias("job_industry_name"),
        F.coalesce("work_type", F.lit("Unknown")).alias("work_type"),
        F.coalesce(F.col("remote_allowed").cast("string"), F.lit("Unknown")).alias("remote_allowed"),
        F.coalesce("employee_count", F.lit(0)).cast("int").alias("company_employee_count"),
        F.coalesce("follower_count", F.lit(0)).cast("int").alias("company_follower_count"),
    )


def job_features(postings: DataFrame, yearly: DataFrame, employee_counts: DataFrame,
                 job_industries: DataFrame, industries: DataFrame) -> DataFrame:
    """One row per strictly cleaned job: its yearly salary, NULL if it states none, and features.

    Of several industries the first by name counts, of several snapshots the latest.
    ``yearly`` holds one ``yearly_salary`` per salaried job.
    """
    named = job_industries.join(industries, "industry_id").groupBy("job_id").agg(
        F.min("industry_name").alias("industry_name")
    )
    latest = employee_counts.groupBy("company_id").agg(
        F.max(F.struct("time_recorded", "employee_count", "follower_count")).alias("_latest")
    )
    joined = (
        postings.select("job_id", "company_id", "location", "work_type", "remote_allowed")
        .join(yearly.select("job_id", "yearly_salary"), "job_id", "left")
        .join(named, "job_id", "left")
        .join(latest, "company_id", "left")
    )
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("Unknown"))
    return joined.select(
        "job_id",
        F.col("yearly_salary").alias("salaries_med_salary"),
        text("location").alias("location"),
        text("industry_name").alias("job_industry_name"),
        text("work_type").alias("work_type"),
        text("remote_allowed").alias("remote_allowed"),
        F.coalesce("_latest.employee_count", F.lit(0)).alias("company_employee_count"),
        F.coalesce("_latest.follower_count", F.lit(0)).alias("company_follower_count"),
    )
