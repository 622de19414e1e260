"""Cleaning jobs, keyed merges and the co-located layout of the cleaned tables."""

from __future__ import annotations

from functools import reduce as fold

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.parsing import (
    DECIMAL_SQL_LITERAL,
    epoch_millis_number,
    parse_decimal,
    whole_number_id,
)
from hirelens.operators import cleaning
from hirelens.operators.keyed import KeyedTable, latest_per_key
from hirelens.schemas import LAYOUT_KEYS, POSTING_COLUMNS, TABLE_NAMES
from hirelens.session import output_path
from hirelens.sources.tables import delivery_id, read_table, read_tables, stored_once

SIDE_TABLES = [t for t in TABLE_NAMES if t != "postings"]

UPSERT_COLUMNS = [
    "job_id", "company_id", "company_name", "title", "description", "listed_time", "views",
    "applies", "max_salary", "med_salary", "min_salary", "pay_period", "location",
    "work_type", "remote_allowed", "expiry", "closed_time",
]


def lenient_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy lenient-profile postings (not written)."""
    return cleaning.clean_postings_lenient(read_table(spark, data_dir, "postings"))


def lenient_side_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lazy lenient-profile side tables (not written)."""
    raw = read_tables(spark, data_dir, *SIDE_TABLES)
    return {name: cleaning.clean_side_table(name, df) for name, df in raw.items()}


def strict_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-profile postings, one typed row per job: written once per delivery, then read."""
    path = output_path(spark, data_dir, "clean", "postings_strict", delivery_id(spark, data_dir, "postings"))
    clean = lambda: cleaning.clean_postings_strict(read_table(spark, data_dir, "postings"))
    return stored_once(spark, path, clean)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_postings_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lenient cleaned postings table and return it."""
    path = output_path(spark, data_dir, "clean", "postings_lenient")
    return _write_and_read(spark, lenient_postings(spark, data_dir), path)


def clean_postings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict cleaned postings table that insight, trend and sampling jobs read."""
    return strict_postings(spark, data_dir)


def clean_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten cleaned side tables; one row per table with the rows kept."""
    counts = []
    for name, df in lenient_side_tables(spark, data_dir).items():
        written = _write_and_read(spark, df, output_path(spark, data_dir, "clean", name))
        counts.append(
            written.agg(F.count(F.lit(1)).alias("rows_out")).select(
                F.lit(name).alias("table_name"), "rows_out"
            )
        )
    return fold(DataFrame.unionByName, counts)


def _posting_version_order():
    return [
        F.col("_listed").desc_nulls_last(),
        F.col("_views").desc_nulls_last(),
    ]


def current_postings(rows: DataFrame) -> DataFrame:
    """One row per job: latest listing time (unparsable oldest), then most views."""
    ranked = rows.filter(F.col("job_id").isNotNull()).withColumns(
        {"_listed": epoch_millis_number("listed_time"), "_views": parse_decimal("views")}
    )
    return latest_per_key(ranked, ["job_id"], _posting_version_order()).drop("_listed", "_views")


def delivered_postings(postings: DataFrame) -> DataFrame:
    """Posting rows as delivered, in the columns the current table keeps."""
    return postings.withColumn("company_id", whole_number_id("company_id")).select(*UPSERT_COLUMNS)


def postings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, reduce=current_postings)


def postings_upsert(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                    target: str | None = None) -> DataFrame:
    """Merge the delivered postings into the keyed current-postings table.

    Deliveries in one folder share a table; name ``target`` to merge several folders.
    """
    table = postings_table(spark, target or output_path(spark, data_dir, "current", "postings"))
    batch = batch_id or delivery_id(spark, data_dir, "postings")
    table.merge(delivered_postings(read_table(spark, data_dir, "postings")), batch)
    return table.current()


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """One row per company: counts of its latest snapshot and its number of snapshots.

    Rows equal in (company_id, time_recorded) are copies, so ``max_by`` on the
    time picks the same counts whichever copy it meets; the aggregate combines
    map-side, so a company with many snapshots does not load one task.
    """
    return rows.groupBy("company_id").agg(
        F.max_by(F.struct("employee_count", "follower_count"), F.col("time_recorded")).alias("_c"),
        F.max("time_recorded").alias("time_recorded"),
        F.count_distinct("time_recorded").alias("snapshots"),
    ).select(
        "company_id",
        F.col("_c.employee_count").alias("employee_count"),
        F.col("_c.follower_count").alias("follower_count"),
        "time_recorded",
        "snapshots",
    )


def distinct_snapshots(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("company_id", F.col("company_id").cast("bigint"))
        .select("company_id", "employee_count", "follower_count", "time_recorded")
        .dropDuplicates(["company_id", "time_recorded"])
    )


def snapshots_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, reduce=latest_snapshots, prepare=distinct_snapshots)


def company_snapshot_merge(spark: SparkSession, data_dir: str,
                           batch_id: str | None = None, target: str | None = None) -> DataFrame:
    """Merge employee-count snapshots into the keyed latest-snapshot table."""
    table = snapshots_table(spark, target or output_path(spark, data_dir, "current", "employee_counts"))
    raw = read_table(spark, data_dir, "employee_counts").withColumn(
        "company_id", whole_number_id("company_id")
    )
    table.merge(raw, batch_id or delivery_id(spark, data_dir, "employee_counts"))
    return table.current()


def co_located_layout(spark: SparkSession, data_dir: str, num_buckets: int | None = None,
                      database: str | None = None) -> DataFrame:
    """Write the cleaned tables bucketed by their join key; report rows per table.

    Tables keyed by ``job_id`` share one bucket count, as do those keyed by
    ``company_id``, so a join on the key between two of them reads matching
    buckets side by side with no exchange. ``skills`` and ``industries`` stay
    whole for broadcast.
    """
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = output_path(spark, data_dir, "layout")
    db = database or "hirelens_layout_" + root.rsplit("/", 2)[-2]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/_database'")
    tables = lenient_side_tables(spark, data_dir)
    tables["postings"] = lenient_postings(spark, data_dir)
    sort_keys = {
        "postings": ["job_id"],
        "salaries": ["job_id"],
        "employee_counts": ["company_id", "time_recorded"],
    }
    reports = []
    for name in sorted(tables):
        key = LAYOUT_KEYS[name]
        writer = tables[name].write.mode("overwrite").option("path", f"{root}/{name}")
        if key is not None:
            writer = writer.bucketBy(n, key)
            if name in sort_keys:
                writer = writer.sortBy(*sort_keys[name])
        writer.format("parquet").saveAsTable(f"{db}.{name}")
        reports.append(
            spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(key or "none").alias("layout_key"),
                "row_count",
            )
        )
    return fold(DataFrame.unionByName, reports)


# Reference SQL (DuckDB dialect) for the cleaning jobs, used by the tests.
CLEAN_SIDE_TABLES_REFERENCE_SQL = "\nUNION ALL\n".join(
    [
        "SELECT 'skills' AS table_name, count(*) AS rows_out FROM (SELECT DISTINCT skill_abr, "
        "coalesce(skill_name, 'Unknown') FROM (SELECT DISTINCT * FROM skills))",
        "SELECT 'industries' AS table_name, count(*) AS rows_out FROM (SELECT DISTINCT industry_id, "
        "coalesce(industry_name, 'Unknown') FROM (SELECT DISTINCT * FROM industries))",
    ]
    + [
        f"SELECT '{t}' AS table_name, count(*) AS rows_out FROM (SELECT DISTINCT * FROM {t})"
        for t in SIDE_TABLES
        if t not in ("skills", "industries")
    ]
)

COMPANY_SNAPSHOT_MERGE_REFERENCE_SQL = """
WITH ranked AS (
  SELECT CAST(company_id AS BIGINT) AS company_id, employee_count, follower_count, time_recorded,
         row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC) AS rn,
         count(DISTINCT time_recorded) OVER (PARTITION BY company_id) AS snapshots
  FROM employee_counts
)
SELECT company_id, employee_count, follower_count, time_recorded, snapshots
FROM ranked WHERE rn = 1
"""

# The fields of a posting version's tie-break hash, as text, in column order.
VERSION_HASH_TEXT = ", ".join(
    "CAST(CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS VARCHAR)"
    if c == "company_id" else (f"CAST({c} AS VARCHAR)" if c == "job_id" else c)
    for c in POSTING_COLUMNS if c not in ("description", "skills_desc")
)


def _decimal_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), {DECIMAL_SQL_LITERAL}) "
            f"THEN CAST(trim({c}) AS DOUBLE) END")


def _millis_sql(c: str) -> str:
    return f"make_timestamp(CAST(trunc({_decimal_sql(c)}) AS BIGINT) * 1000)"


_STRICT_SELECT = {
    "max_salary": _decimal_sql("max_salary"),
    "med_salary": _decimal_sql("med_salary"),
    "min_salary": _decimal_sql("min_salary"),
    "views": f"TRY_CAST(trunc({_decimal_sql('views')}) AS INTEGER)",
    "applies": f"TRY_CAST(trunc({_decimal_sql('applies')}) AS INTEGER)",
    "remote_allowed": "coalesce(lower(remote_allowed) = 'true', false)",
    "listed_time": _millis_sql("listed_time"),
    "closed_time": _millis_sql("closed_time"),
    "original_listed_time": _millis_sql("original_listed_time"),
    "description": "trim(regexp_replace(description, '[^a-zA-Z0-9]+', ' ', 'g'))",
    "company_id": "company_big",
}

CLEAN_POSTINGS_STRICT_REFERENCE_SQL = f"""
WITH keyed AS (
  SELECT *,
         CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS company_big,
         {_decimal_sql("listed_time")} AS listed_ms,
         TRY_CAST(trunc({_decimal_sql("views")}) AS INTEGER) AS views_n,
         TRY_CAST(trunc({_decimal_sql("applies")}) AS INTEGER) AS applies_n,
         md5(concat_ws(chr(1), {VERSION_HASH_TEXT})) AS version_hash
  FROM postings
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY
           trunc(listed_ms) DESC NULLS LAST, views_n DESC NULLS LAST, applies_n DESC NULLS LAST,
           (title IS NOT NULL AND company_big IS NOT NULL AND description IS NOT NULL) DESC,
           version_hash DESC) AS rn
  FROM keyed
)
SELECT {", ".join(f"{_STRICT_SELECT.get(c, c)} AS {c}" for c in POSTING_COLUMNS)}
FROM ranked
WHERE rn = 1 AND job_id IS NOT NULL AND title IS NOT NULL AND company_big IS NOT NULL
  AND description IS NOT NULL
"""

POSTINGS_UPSERT_REFERENCE_SQL = f"""
WITH delivered AS (
  SELECT {", ".join(
      "CASE WHEN company_id = floor(company_id) THEN CAST(company_id AS BIGINT) END AS company_id"
      if c == "company_id" else c for c in UPSERT_COLUMNS)}
  FROM postings WHERE job_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY
           {_decimal_sql("listed_time")} DESC NULLS LAST,
           {_decimal_sql("views")} DESC NULLS LAST,
           md5(concat_ws(chr(1), {", ".join(
               f"CAST({c} AS VARCHAR)" if c in ("job_id", "company_id") else c
               for c in UPSERT_COLUMNS)})) DESC) AS rn
  FROM delivered
)
SELECT {", ".join(UPSERT_COLUMNS)} FROM ranked WHERE rn = 1
"""
