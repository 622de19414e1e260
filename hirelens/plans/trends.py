"""Skill timeline, trend windows, sliding-window sketches and keyed samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.parsing import DECIMAL_SQL_LITERAL, utc_month
from hirelens.operators import breaks, sampling, sketches, trends
from hirelens.plans.cleaning import VERSION_HASH_TEXT, strict_postings
from hirelens.plans.wide import model_rows
from hirelens.session import output_path
from hirelens.sources.tables import delivery_id, read_table, read_tables, stored_once

SEED = 1234


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill events by UTC listing date: written once per delivery, then read by date."""
    delivery = delivery_id(spark, data_dir, "job_skills", "postings")

    def events() -> DataFrame:
        dated = trends.with_listing_date(
            trends.skill_timeline(read_table(spark, data_dir, "job_skills"), strict_postings(spark, data_dir))
        )
        # Range partitions over (date, job) give each task a contiguous run of
        # dates, so every date folder gets few, evenly sized files.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return dated.repartitionByRange(parts, "listing_date", "job_id")

    return stored_once(spark, output_path(spark, data_dir, "timeline", delivery), events, "listing_date")


def skill_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job-skill row as an event at its job's listing time."""
    return timeline(spark, data_dir).select("skill_abr", "job_id", "ts")


def skill_demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which demand for a skill changed its level."""
    return breaks.demand_breaks(timeline(spark, data_dir))


def trending_skills(spark: SparkSession, data_dir: str, as_of: datetime | int | None = None,
                    days: int = 30) -> DataFrame:
    when = trends.epoch_seconds(as_of or trends.DEFAULT_AS_OF)
    return trends.trending(timeline(spark, data_dir), when, days)


def skill_trend_windows(spark: SparkSession, data_dir: str, skill: str = "IT",
                        windows: tuple[int, ...] = (7, 30, 90),
                        as_of: datetime | int | None = None) -> DataFrame:
    when = trends.epoch_seconds(as_of or trends.DEFAULT_AS_OF)
    return trends.trend_windows(timeline(spark, data_dir), skill, list(windows), when)


def emerging_skills(spark: SparkSession, data_dir: str, short_window: int = 7,
                    long_window: int = 90, as_of: datetime | int | None = None,
                    include_new: bool = False) -> DataFrame:
    when = trends.epoch_seconds(as_of or trends.DEFAULT_AS_OF)
    return trends.emerging(timeline(spark, data_dir), short_window, long_window, when,
                           include_new=include_new)


def skill_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_demand(timeline(spark, data_dir))


def dgim_skill_count(spark: SparkSession, data_dir: str, window_days: int = 30,
                     as_of: datetime | int | None = None, r: int = 2) -> DataFrame:
    """Sliding-window DGIM count over all skill events, read at ``as_of``."""
    when = trends.epoch_seconds(as_of or trends.DEFAULT_AS_OF)
    events = timeline(spark, data_dir).withColumn("_all", F.lit(1))
    counts = sketches.dgim_counts(events, ["_all"], when, window_days * trends.DAY, r)
    # A feed with no event at or before as_of still reports one row of zeros.
    zero = spark.range(1).select(F.lit(1).alias("_all"))
    return zero.join(counts, "_all", "left").select(
        F.timestamp_seconds(F.lit(when)).alias("as_of"),
        F.coalesce("exact_count", F.lit(0)).cast("bigint").alias("exact_count"),
        F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate"),
        F.coalesce("buckets", F.lit(0)).cast("int").alias("buckets"),
    )


def dgim_per_skill_counts(spark: SparkSession, data_dir: str, window_days: int = 30,
                          as_of: datetime | int | None = None, r: int = 2) -> DataFrame:
    """One DGIM sketch per skill code, read at ``as_of``."""
    when = trends.epoch_seconds(as_of or trends.DEFAULT_AS_OF)
    return sketches.dgim_counts(
        timeline(spark, data_dir), ["skill_abr"], when, window_days * trends.DAY, r
    ).select("skill_abr", "exact_count", "estimate")


# ----------------------------------------------------------------- sampling


def reservoir_sample_postings(spark: SparkSession, data_dir: str, k: int = 5,
                              seed: int = SEED) -> DataFrame:
    cols = ["job_id", "title", "company_id", "location", "listed_time"]
    return sampling.bottom_k(strict_postings(spark, data_dir).select(*cols), "job_id", k, seed)


def reservoir_sample_per_group(spark: SparkSession, data_dir: str, k: int = 1000,
                               seed: int = SEED, group: str = "work_type") -> DataFrame:
    rows = strict_postings(spark, data_dir).select(group, "job_id")
    return sampling.bottom_k_per_group(rows, group, "job_id", k, seed).select(
        group, "job_id", F.col("rank_in_group").cast("int")
    )


def sample_postings_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.15,
                             seed: int = SEED) -> DataFrame:
    rows = strict_postings(spark, data_dir).select("job_id")
    return sampling.keyed_fraction(rows, "job_id", fraction, seed)


def train_test_split_postings(spark: SparkSession, data_dir: str, train_fraction: float = 0.8,
                              seed: int = SEED) -> DataFrame:
    jobs = read_table(spark, data_dir, "postings").select("job_id").filter(
        F.col("job_id").isNotNull()
    ).distinct()
    return sampling.keyed_split(jobs, "job_id", train_fraction, seed)


# ----------------------------------------------------------------- Bloom, HLL

BLOOM_BITS = 10_000
BLOOM_HASHES = 5


def bloom_skill_filter(spark: SparkSession, data_dir: str, num_bits: int = BLOOM_BITS,
                       num_hashes: int = BLOOM_HASHES) -> DataFrame:
    return sketches.bloom_bits(read_table(spark, data_dir, "skills"), "skill_abr",
                               num_bits, num_hashes)


def bloom_skill_probe(spark: SparkSession, data_dir: str, num_bits: int = BLOOM_BITS,
                      num_hashes: int = BLOOM_HASHES) -> DataFrame:
    t = read_tables(spark, data_dir, "skills", "job_skills")
    bits = sketches.bloom_bits(t["skills"], "skill_abr", num_bits, num_hashes)
    codes = t["job_skills"].select("skill_abr").filter(F.col("skill_abr").isNotNull()).distinct()
    null_probe = spark.range(1).select(F.lit(None).cast("string").alias("skill_abr"))
    return sketches.bloom_probe(codes.unionByName(null_probe), "skill_abr", bits,
                                num_bits, num_hashes)


def approx_distinct_companies(spark: SparkSession, data_dir: str,
                              lg_config_k: int = 12) -> DataFrame:
    """Jobs per month and a HyperLogLog estimate of the distinct hiring companies."""
    jobs = strict_postings(spark, data_dir).filter(F.col("listed_time").isNotNull())
    per_month = jobs.groupBy(utc_month("listed_time").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        sketches.distinct_sketch("company_id", lg_config_k).alias("_sketch"),
    )
    return per_month.select(
        "month",
        "postings",
        F.least(sketches.sketch_estimate(F.col("_sketch")), F.col("postings"))
        .cast("bigint").alias("companies_estimate"),
    )


def l_diversity_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct median salaries per (location, industry)."""
    rows = model_rows(spark, data_dir)
    per_group = rows.groupBy("location", "job_industry_name").agg(
        F.count(F.lit(1)).alias("rows"),
        sketches.distinct_sketch(F.col("salaries_med_salary").cast("string"), lg_config_k)
        .alias("_sketch"),
    )
    return per_group.select(
        "location",
        "job_industry_name",
        "rows",
        F.least(sketches.sketch_estimate(F.col("_sketch")), F.col("rows"))
        .cast("bigint").alias("diversity_estimate"),
    )


# Reference SQL (DuckDB dialect) for the trend and sampling queries, used by the
# tests. The strict-postings part keeps each job's latest listing (then most
# views, then most applies) and the jobs with all required fields.
STRICT_LISTINGS_REFERENCE_CTE = f"""
typed AS (
  SELECT job_id, title, description, work_type, location, pay_period, currency,
         formatted_experience_level,
         md5(concat_ws(chr(1), {VERSION_HASH_TEXT})) AS version_hash,
         coalesce(lower(remote_allowed) = 'true', false) AS remote_flag,
         CASE WHEN regexp_full_match(trim(max_salary), {DECIMAL_SQL_LITERAL})
              THEN CAST(trim(max_salary) AS DOUBLE) END AS max_salary_d,
         CASE WHEN regexp_full_match(trim(med_salary), {DECIMAL_SQL_LITERAL})
              THEN CAST(trim(med_salary) AS DOUBLE) END AS med_salary_d,
         CASE WHEN regexp_full_match(trim(min_salary), {DECIMAL_SQL_LITERAL})
              THEN CAST(trim(min_salary) AS DOUBLE) END AS min_salary_d,
         CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS company_id,
         CASE WHEN regexp_full_match(trim(listed_time), {DECIMAL_SQL_LITERAL})
              THEN floor(CAST(trim(listed_time) AS DOUBLE)) END AS listed_ms,
         CASE WHEN regexp_full_match(trim(views), {DECIMAL_SQL_LITERAL})
              THEN trunc(CAST(trim(views) AS DOUBLE)) END AS views_n,
         CASE WHEN regexp_full_match(trim(applies), {DECIMAL_SQL_LITERAL})
              THEN trunc(CAST(trim(applies) AS DOUBLE)) END AS applies_n
  FROM postings
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id
    ORDER BY listed_ms DESC NULLS LAST, views_n DESC NULLS LAST, applies_n DESC NULLS LAST,
             (title IS NOT NULL AND company_id IS NOT NULL AND description IS NOT NULL) DESC,
             version_hash DESC) AS rn
  FROM typed
),
strict AS (
  SELECT job_id, title, work_type, company_id, location, pay_period, currency, remote_flag,
         max_salary_d, med_salary_d, min_salary_d, views_n, applies_n, formatted_experience_level,
         listed_ms,
         CAST(floor(listed_ms / 1000) AS BIGINT) AS listed_s
  FROM ranked
  WHERE rn = 1 AND job_id IS NOT NULL AND title IS NOT NULL AND company_id IS NOT NULL
    AND description IS NOT NULL
),
timeline AS (
  SELECT js.skill_abr, js.job_id, s.listed_s AS ts
  FROM job_skills js JOIN strict s ON js.job_id = s.job_id
  WHERE s.listed_s IS NOT NULL
)
"""

AS_OF_SECONDS = 1714521600  # 2024-05-01 00:00:00 UTC, the default reference time

SKILL_TIMELINE_REFERENCE_SQL = f"WITH {STRICT_LISTINGS_REFERENCE_CTE} SELECT * FROM timeline"

TRENDING_SKILLS_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT skill_abr, count(*) AS count FROM timeline
WHERE ts >= {AS_OF_SECONDS - 30 * 86400}
GROUP BY skill_abr ORDER BY count DESC, skill_abr
"""

SKILL_TREND_WINDOWS_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT CAST(w AS INTEGER) AS window_days, 'IT' AS skill,
       (SELECT count(*) FROM timeline WHERE skill_abr = 'IT' AND ts >= {AS_OF_SECONDS} - w * 86400)
       AS count
FROM (VALUES (7), (30), (90)) AS windows(w)
"""

EMERGING_SKILLS_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
counts AS (
  SELECT skill_abr,
         count(*) FILTER (WHERE ts >= {AS_OF_SECONDS - 7 * 86400}) AS recent_count,
         count(*) FILTER (WHERE ts >= {AS_OF_SECONDS - 90 * 86400}
                           AND ts < {AS_OF_SECONDS - 7 * 86400}) AS historical_count
  FROM timeline GROUP BY skill_abr
)
SELECT skill_abr, recent_count, historical_count,
       recent_count * (90.0 / 7.0) / historical_count AS growth_ratio
FROM counts WHERE recent_count > 0 AND historical_count > 0
ORDER BY growth_ratio DESC, skill_abr
"""

SKILL_MONTHLY_DEMAND_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
per AS (
  SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, skill_abr,
         count(*) AS events
  FROM timeline GROUP BY 1, 2
)
SELECT month, skill_abr, events, events / sum(events) OVER (PARTITION BY month) AS share FROM per
"""

RESERVOIR_SAMPLE_PER_GROUP_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
ranked_jobs AS (
  SELECT work_type, job_id,
         row_number() OVER (PARTITION BY work_type ORDER BY md5('1234:' || job_id)) AS rank_in_group
  FROM strict
)
SELECT work_type, job_id, CAST(rank_in_group AS INTEGER) AS rank_in_group
FROM ranked_jobs WHERE rank_in_group <= 1000
"""

SAMPLE_FRACTION_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
hashed AS (
  SELECT job_id,
         CAST(CAST('0x' || substr(md5('1234:' || job_id), 1, 16) AS UBIGINT) AS DOUBLE)
           / 18446744073709551616.0 AS u
  FROM strict
)
SELECT job_id, u FROM hashed WHERE u < 0.15
"""

TRAIN_TEST_SPLIT_REFERENCE_SQL = """
SELECT job_id,
       CASE WHEN CAST(CAST('0x' || substr(md5('1234:' || job_id), 1, 16) AS UBIGINT) AS DOUBLE)
                 / 18446744073709551616.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT job_id FROM postings WHERE job_id IS NOT NULL)
"""

BLOOM_SKILL_FILTER_REFERENCE_SQL = """
SELECT DISTINCT CAST(CAST('0x' || md5(skill_abr || '_' || i) AS UHUGEINT) % 10000 AS INTEGER) AS bit
FROM skills, range(5) AS r(i)
WHERE skill_abr IS NOT NULL
"""

BLOOM_SKILL_PROBE_REFERENCE_SQL = """
WITH bits AS (
  SELECT DISTINCT CAST('0x' || md5(skill_abr || '_' || i) AS UHUGEINT) % 10000 AS bit
  FROM skills, range(5) AS r(i) WHERE skill_abr IS NOT NULL
),
probes AS (
  SELECT DISTINCT skill_abr AS probe FROM job_skills WHERE skill_abr IS NOT NULL
),
positions AS (
  SELECT probe, CAST('0x' || md5(probe || '_' || i) AS UHUGEINT) % 10000 AS pos
  FROM probes, range(5) AS r(i)
)
SELECT probe, bool_and(b.bit IS NOT NULL) AS might_contain
FROM positions p LEFT JOIN bits b ON p.pos = b.bit
GROUP BY probe
UNION ALL
SELECT NULL AS probe, false AS might_contain
"""

RESERVOIR_SAMPLE_POSTINGS_REFERENCE_SQL = f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE}
SELECT job_id, title, company_id, location,
       make_timestamp(CAST(listed_ms AS BIGINT) * 1000) AS listed_time
FROM strict ORDER BY md5('1234:' || job_id) LIMIT 5
"""


def _dgim_reference_sql(keys: str, window_days: int = 30, r: int = 2) -> str:
    """Per key: exact count and the DGIM estimate read at the reference time.

    The bucket layout after n arrivals: sizes 2^i (i < k) appear r - 1 or r
    times (by the bits of the remainder), and 2^k appears 1 to r times; a
    bucket is held while the buckets newer than it sum to less than the
    unexpired count.
    """
    window = window_days * 86400
    return f"""
WITH {STRICT_LISTINGS_REFERENCE_CTE},
fed AS (SELECT {keys} AS key, ts FROM timeline WHERE ts <= {AS_OF_SECONDS}),
counts AS (
  SELECT key, count(*) AS n, count(*) FILTER (WHERE ts <= {AS_OF_SECONDS - window}) AS expired
  FROM fed GROUP BY key
),
layout AS (
  SELECT key, n, expired,
         coalesce((SELECT max(i) FROM range(0, 40) t(i)
                   WHERE {r} * power(2, i) <= n + {r - 1}), 0) AS k
  FROM counts
),
parts AS (
  SELECT *, n - {r - 1} * (CAST(power(2, k) AS BIGINT) - 1) AS rest FROM layout
),
sizes AS (
  SELECT key, n, expired, i, CAST(power(2, i) AS BIGINT) AS size,
         {r - 1} + CAST(floor((rest - (rest // CAST(power(2, k) AS BIGINT)) * CAST(power(2, k) AS BIGINT))
                    / power(2, i)) AS BIGINT) % 2 AS copies
  FROM parts, range(0, 62) t(i) WHERE i < k
  UNION ALL
  SELECT key, n, expired, k AS i, CAST(power(2, k) AS BIGINT) AS size,
         rest // CAST(power(2, k) AS BIGINT) AS copies
  FROM parts
),
buckets AS (
  SELECT key, n, expired, i, size FROM sizes, range(0, 64) c(j) WHERE j < copies
),
walked AS (
  SELECT *, coalesce(sum(size) OVER (PARTITION BY key ORDER BY i
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM buckets
),
held AS (
  SELECT key, sum(size) AS held_sum, max(size) AS oldest, count(*) AS buckets
  FROM walked WHERE before < n - expired GROUP BY key
)
SELECT c.key, c.n - c.expired AS exact_count,
       coalesce(h.held_sum - h.oldest // 2, 0) AS estimate, coalesce(h.buckets, 0) AS buckets
FROM counts c LEFT JOIN held h ON c.key = h.key
"""


DGIM_PER_SKILL_COUNTS_REFERENCE_SQL = (
    "SELECT key AS skill_abr, exact_count, estimate FROM ("
    + _dgim_reference_sql("skill_abr") + ")"
)

DGIM_SKILL_COUNT_REFERENCE_SQL = (
    f"SELECT make_timestamp(CAST({AS_OF_SECONDS} AS BIGINT) * 1000000) AS as_of, "
    "CAST(coalesce(max(exact_count), 0) AS BIGINT) AS exact_count, "
    "CAST(coalesce(max(estimate), 0) AS BIGINT) AS estimate, "
    "CAST(coalesce(max(buckets), 0) AS INTEGER) AS buckets FROM ("
    + _dgim_reference_sql("'all events'") + ")"
)
