"""Cleaning of the raw job-market tables.

Two profiles exist, as the analyses that read them need:

* **lenient** keeps every distinct row and fills missing values with defaults,
  so that joins and statistics see no NULLs;
* **strict** keeps one typed row per job and drops jobs that lack a required
  field, for trend and sampling work that needs a trustworthy listing time.

Both are chains of built-in column expressions; the only shuffles are the
de-duplications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import (
    epoch_millis_to_timestamp,
    normalize_work_type,
    parse_decimal,
    recode_pay_period,
    scrub_text,
    strict_remote_flag,
    truncate_to_int,
    whole_number_id,
)
from hirelens.schemas import LAYOUT_KEYS, POSTING_COLUMNS

SALARY_TEXT_COLUMNS = ["max_salary", "med_salary", "min_salary"]

# NULL replacements of the lenient profile, per side table.
SIDE_TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "skills": {"skill_name": "Unknown"},
    "industries": {"industry_name": "Unknown"},
    "benefits": {"type": "Unknown"},
    "company_specialities": {"speciality": "Unknown"},
    "salaries": {"pay_period": "Unknown", "currency": "USD", "compensation_type": "BASE_SALARY"},
    "companies": {"name": "Unknown", "state": "Unknown", "country": "Unknown", "zip_code": "Unknown"},
    "employee_counts": {"employee_count": 0, "follower_count": 0},
    "job_skills": {},
    "job_industries": {},
    "company_industries": {},
}

# Fields a strictly cleaned job must hold.
REQUIRED_JOB_FIELDS = ["job_id", "title", "company_id", "description"]

# Tables de-duplicated again after filling, so rows made equal by the fill collapse.
REDEDUPLICATED_AFTER_FILL = {"skills", "industries"}


def distinct_rows(df: DataFrame, key: str | None) -> DataFrame:
    """Rows equal in every column collapsed to one.

    Equal rows share their key, so hash-partitioning on the key satisfies the
    de-duplication; the joins on that key that follow reuse the same
    partitioning instead of exchanging the rows again.
    """
    if key is None:
        return df.dropDuplicates()
    return df.repartition(key).dropDuplicates()


def with_bigint_company_id(df: DataFrame) -> DataFrame:
    """Turn an integral double ``company_id`` into bigint, if the column exists."""
    if "company_id" in df.columns:
        return df.withColumn("company_id", whole_number_id("company_id"))
    return df


def lenient_salary_int(c: str) -> Column:
    """Salary text truncated toward zero to int; missing or unusable gives 0."""
    return F.coalesce(truncate_to_int(parse_decimal(c)), F.lit(0))


def clean_postings_lenient(postings: DataFrame, keep_raw_times: bool = False,
                           keep_work_type: bool = False) -> DataFrame:
    """Lenient posting cleaning.

    Rows equal in every column are removed, salaries become whole numbers (0 when
    missing), ``location`` and ``currency`` get defaults, the pay period is
    recoded, epoch-millisecond times become timestamps and ``work_type`` loses
    its underscores. Removing repeats before and after these deterministic
    rewrites keeps the same rows as removing them once afterwards, so a single
    de-duplication (one shuffle) is done.
    """
    rewrites: dict[str, Column] = {c: lenient_salary_int(c) for c in SALARY_TEXT_COLUMNS}
    rewrites.update(
        location=F.coalesce(F.col("location"), F.lit("Unknown")),
        currency=F.coalesce(F.col("currency"), F.lit("USD")),
        pay_period=recode_pay_period("pay_period"),
        company_id=whole_number_id("company_id"),
    )
    if not keep_raw_times:
        for c in ("listed_time", "expiry", "closed_time"):
            rewrites[c] = epoch_millis_to_timestamp(c)
    if not keep_work_type:
        rewrites["work_type"] = normalize_work_type("work_type")
    return distinct_rows(postings.select(*POSTING_COLUMNS).withColumns(rewrites), "job_id")


def clean_side_table(name: str, df: DataFrame) -> DataFrame:
    """Lenient cleaning of one side table: de-duplicate, then fill defaults."""
    out = distinct_rows(with_bigint_company_id(df), LAYOUT_KEYS.get(name))
    if name == "salaries":
        out = out.withColumns(
            {c: truncate_to_int(F.col(c)) for c in SALARY_TEXT_COLUMNS}
        )
    defaults = SIDE_TABLE_DEFAULTS.get(name, {})
    if defaults:
        out = out.fillna(defaults)
    if name in REDEDUPLICATED_AFTER_FILL:
        out = out.dropDuplicates()
    return out


# Large free-text columns left out of the version hash (they are still compared
# through every other column of a re-delivered row).
_UNHASHED = {"description", "skills_desc"}


def with_version_keys(postings: DataFrame) -> DataFrame:
    """Raw posting columns plus the keys that order versions of a job.

    ``_listed``, ``_views`` and ``_applies`` are the typed listing time and
    counts, ``_company`` the whole-number company id, ``_complete`` whether the
    row holds every required field and ``_hash`` the MD5 of the row's text
    (fields joined by U+0001, long free text left out), which breaks remaining
    ties the same way in every run and in any engine.
    """
    return postings.select(*POSTING_COLUMNS).withColumns(
        {
            "_listed": epoch_millis_to_timestamp("listed_time"),
            "_views": truncate_to_int(parse_decimal("views")),
            "_applies": truncate_to_int(parse_decimal("applies")),
            "_company": whole_number_id("company_id"),
        }
    ).withColumn(
        "_hash",
        F.md5(F.concat_ws("\u0001", *[
            (F.col("_company") if c == "company_id" else F.col(c)).cast("string")
            for c in POSTING_COLUMNS if c not in _UNHASHED
        ])),
    ).withColumn(
        "_complete",
        F.col("title").isNotNull() & F.col("_company").isNotNull()
        & F.col("description").isNotNull(),
    )


def pick_latest_version(keyed: DataFrame) -> DataFrame:
    """One row per job: latest listing time (NULL oldest), then most views, then
    most applies. Among rows still tied, one holding every required field wins
    (so an arbitrary pick never drops a job), then the larger row hash."""
    latest = Window.partitionBy("job_id").orderBy(
        F.col("_listed").desc_nulls_last(),
        F.col("_views").desc_nulls_last(),
        F.col("_applies").desc_nulls_last(),
        F.col("_complete").desc(),
        F.col("_hash").desc(),
    )
    return (
        keyed.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def finish_strict(keyed: DataFrame) -> DataFrame:
    """Drop rows lacking a required field and type the remaining columns.

    The typing runs after the per-job pick, so a reader that never selects the
    description (say, a timeline) never pays for scrubbing it.
    """
    kept = keyed.filter(F.col("job_id").isNotNull() & F.col("_complete"))
    typed = {
        "max_salary": parse_decimal("max_salary"),
        "med_salary": parse_decimal("med_salary"),
        "min_salary": parse_decimal("min_salary"),
        "views": F.col("_views"),
        "applies": F.col("_applies"),
        "remote_allowed": strict_remote_flag("remote_allowed"),
        "listed_time": F.col("_listed"),
        "closed_time": epoch_millis_to_timestamp("closed_time"),
        "original_listed_time": epoch_millis_to_timestamp("original_listed_time"),
        "description": scrub_text("description"),
        "company_id": F.col("_company"),
    }
    return kept.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in POSTING_COLUMNS])


def clean_postings_strict(postings: DataFrame) -> DataFrame:
    """Strict posting cleaning: typed columns and one row per job.

    Salaries become doubles, counts ints, the remote flag a boolean and times
    UTC timestamps; the description is scrubbed to ASCII letters, digits and
    single spaces. Of the rows of a job the latest version is kept
    (:func:`pick_latest_version`); only then are jobs without ``job_id``,
    ``title``, ``company_id`` or ``description`` dropped.
    """
    return finish_strict(pick_latest_version(with_version_keys(postings)))
