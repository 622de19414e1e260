"""Postings set against company snapshots, pay lines, names, titles and industries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import epoch_millis_to_timestamp, whole_number_id
from hirelens.functions.salary import base_salary, periods_per_year

UNKNOWN = "Unknown"


def plain_name(c: str | Column) -> Column:
    """Lower case; runs of white space, no-break spaces included, become one space; ends trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def sizes_at_listing(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each job with its company's newest snapshot that is not later than the listing.

    A snapshot holds until the company's next one, so a job meets at most one and the
    join adds no rows.
    """
    taken = (
        snapshots.select(
            whole_number_id("company_id").alias("_company"), "time_recorded", "employee_count", "follower_count"
        )
        .dropDuplicates(["_company", "time_recorded"])
    )
    following = F.lead("time_recorded").over(Window.partitionBy("_company").orderBy("time_recorded"))
    taken = taken.withColumn("_until", following)
    listed = F.unix_seconds("listed_time")
    holds = (
        (F.col("company_id") == F.col("_company"))
        & (F.col("time_recorded") <= listed)
        & (F.col("_until").isNull() | (F.col("_until") > listed))
    )
    return jobs.select("job_id", "company_id", "listed_time").join(taken, holds, "left").select(
        "job_id", "company_id", "time_recorded", "employee_count", "follower_count"
    )


def with_company_from_name(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Jobs with their company id, found by company name where a job has none.

    A name counts only if exactly one company bears it.
    """
    ids = companies.select(whole_number_id("company_id").alias("_id"), plain_name("name").alias("_name"))
    owners = ids.where(F.col("_id").isNotNull()).groupBy("_name").agg(F.min("_id").alias("_id"), F.max("_id").alias("_last"))
    owners = owners.where(F.col("_id") == F.col("_last")).drop("_last")
    name = plain_name("company_name")
    # Jobs with nothing to look up get a key of their own that no name equals, so they
    # spread over all tasks instead of meeting under one empty key.
    nothing = F.concat(F.lit("\n"), F.col("job_id").cast("string"))
    key = F.when(F.col("company_id").isNull() & (name != ""), name).otherwise(nothing)
    return jobs.withColumn("_name", key).join(owners, "_name", "left").select(
        "job_id",
        F.coalesce("company_id", "_id").alias("company_id"),
        F.when(F.col("company_id").isNotNull(), "posting").when(F.col("_id").isNotNull(), "name").otherwise("none").alias("company_source"),
    )


def with_industries(jobs: DataFrame, names: DataFrame) -> DataFrame:
    """One row per job and industry name; jobs without an industry are under 'Unknown'."""
    return jobs.join(names, "job_id", "left").withColumn(
        "job_industry_name", F.coalesce("job_industry_name", F.lit(UNKNOWN))
    )


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of each group, as ``median``.

    Counts per whole number find where a group's middle lies; only the values there are
    sorted, so no task sorts a large group.
    """
    binned = rows.select(*keys, F.col(value).alias("_value"), F.floor(value).alias("_bin"))
    group = Window.partitionBy(*keys)
    bins = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_n"))
    bins = bins.withColumn("_upto", F.sum("_n").over(group.orderBy("_bin"))).withColumn("_all", F.sum("_n").over(group))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    bins = bins.select(*keys, "_bin", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto", low.alias("_low"), high.alias("_high"))
    middle = bins.where((F.col("_upto") >= F.col("_low")) & (F.col("_before") < F.col("_high")))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy("_value"))
    placed = binned.join(middle, [*keys, "_bin"]).withColumn("_place", place)
    return placed.where(F.col("_place").between(F.col("_low"), F.col("_high"))).groupBy(*keys).agg(F.avg("_value").alias("median"))


def lifetimes(jobs: DataFrame, names: DataFrame) -> DataFrame:
    """Days from listing to closing, or else expiry, per industry and work type."""
    end = F.coalesce("closed_time", epoch_millis_to_timestamp("expiry"))
    days = (F.unix_millis(end) - F.unix_millis("listed_time")) / 86_400_000
    timed = jobs.select("job_id", "work_type", F.col("closed_time").isNotNull().alias("closed"), days.alias("days"))
    keys = ["job_industry_name", "work_type"]
    rows = with_industries(timed.where("days >= 0"), names)
    figures = rows.groupBy(*keys).agg(
        F.count("*").alias("postings"), F.count_if("closed").alias("closed_postings"), F.avg("days").alias("avg_days")
    )
    middle = medians(rows, keys, "days").select(F.struct(*keys).alias("_of"), F.col("median").alias("median_days"))
    return figures.join(middle, F.struct(*keys).eqNullSafe(F.col("_of")), "left").drop("_of")


def salary_cube(paid: DataFrame, names: DataFrame) -> DataFrame:
    """Yearly salaries by role, industry and location with all subtotals; NULL means all.

    Totals over all industries come from the jobs themselves, so a job with several
    industries counts once in them.
    """
    figures = [
        F.count("*").alias("postings"),
        F.min("yearly_salary").alias("min_salary"),
        F.avg("yearly_salary").alias("avg_salary"),
        F.max("yearly_salary").alias("max_salary"),
    ]
    jobs = paid.select(
        "job_id", plain_name("title").alias("role"), F.coalesce("location", F.lit(UNKNOWN)).alias("location"), "yearly_salary"
    )
    role, industry, location = map(F.col, ("role", "job_industry_name", "location"))
    sets = [[role, industry, location], [role, industry], [industry, location], [industry]]
    by_industry = with_industries(jobs, names).groupingSets(sets, role, industry, location).agg(*figures)
    whole = jobs.cube("role", "location").agg(*figures).withColumn("job_industry_name", F.lit(None).cast("string"))
    columns = ["role", "job_industry_name", "location", "postings", "min_salary", "avg_salary", "max_salary"]
    return by_industry.select(*columns).unionByName(whole.select(*columns))


def salary_forecast(monthly: DataFrame, horizon: int) -> DataFrame:
    """Each industry's straight line through its monthly averages, ``horizon`` months on."""
    known = monthly.where(F.col("month").isNotNull() & F.col("avg_yearly_salary").isNotNull())
    newest = known.select(F.max("month")).scalar()
    # Months before the newest one: small numbers keep the fit precise.
    at = (F.year("month") - F.year("_newest")) * 12 + F.month("month") - F.month("_newest")
    lines = known.withColumn("_newest", newest).withColumn("_at", at).groupBy("job_industry_name", "_newest").agg(
        F.regr_slope("avg_yearly_salary", "_at").alias("_slope"),
        F.regr_intercept("avg_yearly_salary", "_at").alias("_level"),
        F.count("*").alias("_months"),
    )
    ahead = lines.where("_months >= 2").withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "job_industry_name",
        F.add_months("_newest", F.col("_ahead")).alias("month"),
        (F.col("_level") + F.col("_slope") * F.col("_ahead")).alias("forecast_salary"),
    )


def reconciled_salaries(yearly: DataFrame, salaries: DataFrame) -> DataFrame:
    """The yearly salary a posting states beside the range of its separate pay lines."""
    stated = yearly.where(F.col("yearly_salary").isNotNull()).select("job_id", F.col("yearly_salary").alias("posting_yearly"))
    base = base_salary(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    lines = salaries.dropDuplicates(["salary_id"]).select("job_id", (base * periods_per_year("pay_period")).alias("_line"))
    lines = lines.where(F.col("_line").isNotNull()).groupBy("job_id").agg(
        F.count("*").alias("pay_lines"), F.min("_line").alias("lowest_line_yearly"), F.max("_line").alias("highest_line_yearly")
    )
    return stated.join(lines, "job_id", "full").select(
        "job_id", "posting_yearly", F.coalesce("pay_lines", F.lit(0)).cast("bigint").alias("pay_lines"), "lowest_line_yearly", "highest_line_yearly"
    )


def skill_gaps(jobs: DataFrame, names: DataFrame) -> DataFrame:
    """Per title, the skills asked for more often than in all postings with skills."""
    asked = jobs.select("job_id", plain_name("title").alias("title")).join(names, "job_id")
    counted = asked.select("job_id", "title").distinct()
    titles = counted.groupBy("title").agg(F.count("*").alias("title_jobs"))
    all_jobs = counted.select(F.count("*")).scalar()
    pairs = asked.groupBy("title", "skill_name").agg(F.count("*").alias("jobs_with_skill"))
    skills = pairs.groupBy("skill_name").agg(F.sum("jobs_with_skill").alias("_skill_jobs"))
    rows = pairs.join(titles, "title").join(skills, "skill_name").withColumn("_all", all_jobs)
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    over = exact("jobs_with_skill") * exact("_all")
    under = exact("title_jobs") * exact("_skill_jobs")
    # Within a title the lift grows with the skill's jobs here over its jobs anywhere.
    share = exact("jobs_with_skill") / exact("_skill_jobs")
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("_share"), "skill_name"))
    return rows.where(over > under).withColumn("_share", share).select(
        "title", "skill_name", "title_jobs", "jobs_with_skill",
        (over.cast("double") / under.cast("double")).alias("lift"), rank.alias("gap_rank"),
    )
