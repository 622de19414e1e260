"""Salary, skill and company insights for dashboards.

Aggregations group on small keys (skill, industry, month, state, company) with
partial aggregation on the map side, so skewed keys such as a dominant staffing
firm or the most common skill combine before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import (
    epoch_millis_to_timestamp,
    loose_remote_flag,
    parse_decimal,
    utc_month,
)
from hirelens.functions.salary import base_salary, periods_per_year


def annualized(postings: DataFrame) -> DataFrame:
    """Yearly salary per strict-cleaned posting that has a base salary.

    Base is the median, else the midpoint of minimum and maximum; the pay
    period (any case, padded) scales it to a year, and an unknown period gives
    a NULL yearly salary. Currencies are not converted.
    """
    base = base_salary(F.col("med_salary"), F.col("min_salary"), F.col("max_salary"))
    return (
        postings.select(
            "job_id", "pay_period", base.alias("base_salary"), "currency",
        )
        .filter(F.col("base_salary").isNotNull())
        .withColumn("yearly_salary", F.col("base_salary") * periods_per_year("pay_period"))
        .select("job_id", "pay_period", "base_salary", "yearly_salary", "currency")
    )


def job_skill_names(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct (job_id, skill_name) pairs; unknown codes and NULL names drop."""
    return (
        job_skills.join(skills.select("skill_abr", "skill_name"), "skill_abr", "inner")
        .filter(F.col("skill_name").isNotNull())
        .select("job_id", "skill_name")
        .distinct()
    )


def skill_salary(yearly: DataFrame, names: DataFrame) -> DataFrame:
    """Jobs and mean yearly salary per skill name."""
    paid = yearly.filter(F.col("yearly_salary").isNotNull()).select("job_id", "yearly_salary")
    return names.join(paid, "job_id", "inner").groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("yearly_salary").alias("avg_yearly_salary"),
    )


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation; NULL for fewer than two rows or a zero variance."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a.cast("double"))
    y = F.when(both, b.cast("double"))
    return F.when(
        (F.count(x) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)
    )


def skill_salary_correlation(per_skill: DataFrame) -> DataFrame:
    return per_skill.agg(
        F.count(F.lit(1)).alias("skills"),
        pearson("jobs", "avg_yearly_salary").alias("pearson_r"),
    )


def monthly_company_postings(postings: DataFrame) -> DataFrame:
    return (
        postings.filter(F.col("company_id").isNotNull() & F.col("listed_time").isNotNull())
        .groupBy("company_id", utc_month("listed_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def company_job_types(postings: DataFrame) -> DataFrame:
    return postings.groupBy("company_id", "work_type", "remote_allowed").agg(
        F.count(F.lit(1)).alias("postings")
    )


def company_correlation(companies: DataFrame, latest: DataFrame) -> DataFrame:
    """Pairwise Pearson r of size band, employee count and follower count per company."""
    size = companies.groupBy("company_id").agg(
        F.max(parse_decimal("company_size")).alias("size")
    )
    joined = (
        size.join(latest.select("company_id", "employee_count", "follower_count"),
                  "company_id", "inner")
        .filter(F.col("size").isNotNull() & F.col("employee_count").isNotNull()
                & F.col("follower_count").isNotNull())
    )
    pairs = [("size", "size", "employees", "employee_count"),
             ("size", "size", "followers", "follower_count"),
             ("employees", "employee_count", "followers", "follower_count")]
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        *[pearson(ca, cb).alias(f"r{i}") for i, (_, ca, _, cb) in enumerate(pairs)],
    )
    rows = [
        F.struct(F.lit(na).alias("var_a"), F.lit(nb).alias("var_b"),
                 F.col("n").alias("n"), F.col(f"r{i}").alias("r"))
        for i, (na, _, nb, _) in enumerate(pairs)
    ]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def remote_share_by_month(current: DataFrame) -> DataFrame:
    """Postings, remote postings and remote share per UTC month of listing."""
    listed = current.select(
        epoch_millis_to_timestamp("listed_time").alias("_ts"),
        loose_remote_flag("remote_allowed").alias("_remote"),
    ).filter(F.col("_ts").isNotNull())
    return (
        listed.groupBy(utc_month("_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("postings"),
             F.count_if("_remote").alias("remote_postings"))
        .withColumn("remote_share", F.col("remote_postings") / F.col("postings"))
    )


def industry_names(job_industries: DataFrame, industries: DataFrame,
                   keep_unmatched: bool) -> DataFrame:
    """Distinct (job_id, job_industry_name) pairs; NULL names become 'Unknown'.

    Bridge rows whose id is absent from ``industries`` become 'Unknown' when
    ``keep_unmatched``, and are skipped otherwise.
    """
    how = "left" if keep_unmatched else "inner"
    return (
        job_industries.select("job_id", "industry_id")
        .join(industries.select("industry_id", "industry_name"), "industry_id", how)
        .select("job_id", F.coalesce("industry_name", F.lit("Unknown")).alias("job_industry_name"))
        .distinct()
    )


def industry_growth(jobs_by_month: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly postings per industry with month-over-month growth, gap-free.

    Months run from the first to the last month of any job in
    ``jobs_by_month`` (two scalar aggregates); every industry with a posting
    gets each month of that range, so gaps are filled by expanding the range
    per industry rather than by joining industries with months.
    """
    per = (
        jobs_by_month.join(names, "job_id", "inner")
        .groupBy("job_industry_name", "month")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    first = jobs_by_month.select(F.min("month")).scalar()
    last = jobs_by_month.select(F.max("month")).scalar()
    grid = per.select("job_industry_name").distinct().select(
        "job_industry_name",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = grid.join(per, ["job_industry_name", "month"], "left").withColumn(
        "postings", F.coalesce("postings", F.lit(0)).cast("bigint")
    )
    prev = F.lag("postings").over(Window.partitionBy("job_industry_name").orderBy("month"))
    return filled.withColumn(
        "growth",
        F.when(prev.isNotNull() & (prev != 0), (F.col("postings") - prev) / prev),
    ).select("job_industry_name", "month", "postings", "growth")


def salary_by_segment(yearly: DataFrame, names: DataFrame, locations: DataFrame) -> DataFrame:
    paid = yearly.filter(F.col("yearly_salary").isNotNull()).select("job_id", "yearly_salary")
    joined = (
        paid.join(names, "job_id", "left")
        .join(locations, "job_id", "left")
        .select(
            F.coalesce("job_industry_name", F.lit("Unknown")).alias("job_industry_name"),
            F.coalesce("location", F.lit("Unknown")).alias("location"),
            "yearly_salary",
        )
    )
    return joined.groupBy("job_industry_name", "location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("yearly_salary").alias("min_salary"),
        F.avg("yearly_salary").alias("avg_salary"),
        F.max("yearly_salary").alias("max_salary"),
    )


def paid_by_industry(yearly: DataFrame, names: DataFrame, months: DataFrame) -> DataFrame:
    """Each yearly salary under every industry name of its job and the month of its listing."""
    paid = yearly.filter(F.col("yearly_salary").isNotNull()).select("job_id", "yearly_salary")
    return (
        paid.join(months, "job_id", "inner")
        .join(names, "job_id", "left")
        .withColumn("job_industry_name", F.coalesce("job_industry_name", F.lit("Unknown")))
    )


def salary_trend_monthly(yearly: DataFrame, names: DataFrame, months: DataFrame) -> DataFrame:
    return paid_by_industry(yearly, names, months).groupBy("job_industry_name", "month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("yearly_salary").alias("avg_yearly_salary"),
    )


# Size of a salary summary. Its quantiles are off by less than half a percent of the ranks.
SKETCH_K = 800
SHARES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def salary_summaries(paid: DataFrame) -> DataFrame:
    """One quantile sketch of yearly salaries per industry and month, which can be merged."""
    return paid.groupBy("job_industry_name", "month").agg(
        F.count("*").alias("postings"), F.kll_sketch_agg_double("yearly_salary", SKETCH_K).alias("salaries")
    )


def salary_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles per industry for each month and, with a NULL month, for all months together."""
    merged = summaries.groupBy("job_industry_name").agg(
        F.lit(None).cast("date").alias("month"), F.sum("postings").alias("postings"),
        F.kll_merge_agg_double("salaries", SKETCH_K).alias("salaries"),
    )
    found = [F.kll_sketch_get_quantile_double("salaries", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return summaries.unionByName(merged).select("job_industry_name", "month", "postings", *found)


def us_state(location: str | Column) -> Column:
    """Two capital letters after the last comma of a location, else NULL."""
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.trim(F.element_at(F.split(loc, ","), -1))
    return F.when(F.instr(loc, ",") > 0, F.when(tail.rlike("^[A-Z]{2}$"), tail))


def salary_heatmap(postings: DataFrame) -> DataFrame:
    rows = postings.select(
        us_state("location").alias("state"),
        (F.col("max_salary") * periods_per_year("pay_period")).alias("yearly_max"),
    ).filter(F.col("state").isNotNull() & F.col("yearly_max").isNotNull())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("yearly_max").alias("avg_max_salary")
    )


def normalized_text(c: str | Column) -> Column:
    """Lower case with surrounding white space (any Unicode space) removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def normalized_list(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sorted distinct normalised values per key; NULL and empty values dropped."""
    v = normalized_text(value)
    return (
        df.select(key, v.alias("_v"))
        .filter(F.col("_v").isNotNull() & (F.col("_v") != ""))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("_v")).alias(name))
    )


def company_profiles(companies: DataFrame, company_industries: DataFrame,
                     specialities: DataFrame) -> DataFrame:
    """One profile per company: the greatest size band (then name) row with
    normalised industry and speciality lists."""
    best = companies.groupBy("company_id").agg(
        F.max_by(F.struct("name", "company_size", "state", "country"),
                 F.struct("company_size", "name")).alias("_p")
    ).select("company_id", "_p.*")
    empty = F.array().cast("array<string>")
    return (
        best.join(normalized_list(company_industries, "company_id", "industry", "industries"),
                  "company_id", "left")
        .join(normalized_list(specialities, "company_id", "speciality", "specialities"),
              "company_id", "left")
        .select(
            "company_id", "name", "company_size", "state", "country",
            F.coalesce("industries", empty).alias("industries"),
            F.coalesce("specialities", empty).alias("specialities"),
        )
    )


def salary_by_experience(yearly: DataFrame, postings: DataFrame) -> DataFrame:
    """Yearly salary count, min, mean and max per experience level and work type."""
    levels = postings.select(
        "job_id",
        F.coalesce("formatted_experience_level", F.lit("Unknown")).alias("experience_level"),
        "work_type",
    )
    paid = yearly.filter(F.col("yearly_salary").isNotNull()).select("job_id", "yearly_salary")
    return paid.join(levels, "job_id", "inner").groupBy("experience_level", "work_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("yearly_salary").alias("min_salary"),
        F.avg("yearly_salary").alias("avg_salary"),
        F.max("yearly_salary").alias("max_salary"),
    )


def benefit_prevalence(jobs: DataFrame, benefits: DataFrame, yearly: DataFrame) -> DataFrame:
    """Per benefit type: jobs offering it, their share of all jobs, and the mean
    yearly salary of salaried jobs with and without it.

    Totals over all jobs are scalar subqueries (one number each), so the
    per-type rows need no join with a totals table.
    """
    paid = yearly.filter(F.col("yearly_salary").isNotNull()).select("job_id", "yearly_salary")
    offered = (
        benefits.filter(F.col("type").isNotNull()).select("job_id", "type").distinct()
        .join(jobs.select("job_id"), "job_id", "inner")
    )
    per_type = offered.join(paid, "job_id", "left").groupBy("type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("yearly_salary").alias("_paid_n"),
        F.sum("yearly_salary").alias("_paid_sum"),
    )
    all_jobs = jobs.select(F.count(F.lit(1))).scalar()
    paid_totals = paid.join(jobs.select("job_id"), "job_id", "inner")
    paid_n = paid_totals.select(F.count(F.lit(1))).scalar()
    paid_sum = paid_totals.select(F.sum("yearly_salary")).scalar()
    return per_type.select(
        F.col("type").alias("benefit_type"),
        "jobs",
        (F.col("jobs") / all_jobs).alias("share"),
        (F.col("_paid_sum") / F.col("_paid_n")).alias("avg_salary_with"),
        F.when(paid_n - F.col("_paid_n") > 0,
               (paid_sum - F.coalesce("_paid_sum", F.lit(0.0))) / (paid_n - F.col("_paid_n")))
        .alias("avg_salary_without"),
    )


def application_funnel(postings: DataFrame) -> DataFrame:
    """Views, applies and apply rate per company and listing month."""
    return (
        postings.filter(F.col("company_id").isNotNull() & F.col("listed_time").isNotNull())
        .groupBy("company_id", utc_month("listed_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("applies").cast("bigint").alias("applies"),
        )
        .withColumn("apply_rate", F.when(F.col("views") > 0, F.col("applies") / F.col("views")))
    )
