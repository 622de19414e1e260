"""Skill demand reports over the job-skill bridge table.

Counts are pre-aggregated on the large bridge table before any join, so the
shuffle carries one partial count per key and map task rather than every row,
and a hot skill holding a large share of rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skill_demand(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Job-skill rows per known skill, most demanded first.

    A row counts when its code equals a ``skills.skill_abr`` exactly; unknown
    codes drop. Ties are ordered by code.
    """
    per_code = job_skills.groupBy("skill_abr").agg(F.count(F.lit(1)).alias("count"))
    return (
        per_code.join(skills.select("skill_abr", "skill_name"), "skill_abr", "inner")
        .select("skill_abr", "skill_name", "count")
        .orderBy(F.col("count").desc(), F.col("skill_abr").asc())
    )


def skills_by_title(job_skills: DataFrame, postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Joined (job skill, posting, skill) rows per title and skill name, highest first.

    Every job-skill row pairs with every posting row of its job, so repeated
    postings count again. Both sides are first reduced to counts per job, and
    the pair count is the product of the two.
    """
    named = job_skills.join(skills.select("skill_abr", "skill_name"), "skill_abr", "inner")
    skill_side = named.groupBy("job_id", "skill_name").agg(F.count(F.lit(1)).alias("n_skill"))
    title_side = postings.groupBy("job_id", "title").agg(F.count(F.lit(1)).alias("n_title"))
    return (
        skill_side.join(title_side, "job_id", "inner")
        .groupBy("title", "skill_name")
        .agg(F.sum(F.col("n_skill") * F.col("n_title")).alias("count"))
        .orderBy(F.col("count").desc(), F.col("title").asc(), F.col("skill_name").asc())
    )


def skill_summary(skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Rows in the skill list, job-skill rows, and mean skill rows per job that has any."""
    per_job = job_skills.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"))
    skill_rows = skills.select(F.count(F.lit(1))).scalar()
    return per_job.agg(
        skill_rows.alias("skill_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("job_skill_rows"),
        F.round(F.avg("n"), 2).alias("avg_skills_per_job"),
    )


# White space around values is part of them, and quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": r"\N",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as header-less CSV part files.

    NULL is written as ``\\N`` and the empty string as ``""``, so a read-back with the
    same schema returns the same rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_back_csv(spark, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)
