"""Ingestion jobs: typed tables with quarantine, and warehouse bulk loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS, TABLE_NAMES
from hirelens.session import output_path
from hirelens.sources.tables import read_table
from hirelens.sources.warehouse import Warehouse, rejected_rows, rejection_reason, to_typed, union_all


def ingest_raw_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate the eleven raw tables and write typed tables plus a quarantine.

    Each run overwrites its own typed tables and quarantine, so a re-run never
    doubles rows. Counts are read back from what was written.
    """
    root = (target or output_path(spark, data_dir, "typed")).rstrip("/")
    rejects = []
    for table in TABLE_NAMES:
        raw = read_table(spark, data_dir, table)
        reason = rejection_reason(table, raw)
        to_typed(table, raw.filter(reason.isNull())).write.mode("overwrite").parquet(
            f"{root}/{table}"
        )
        rejects.append(rejected_rows(table, raw, reason))
    union_all(rejects).write.mode("overwrite").parquet(f"{root}/_quarantine")

    quarantine = spark.read.parquet(f"{root}/_quarantine")
    reports = []
    for table in TABLE_NAMES:
        written = spark.read.parquet(f"{root}/{table}").agg(F.count(F.lit(1)).alias("w"))
        rejected = quarantine.filter(F.col("table_name") == table).agg(
            F.count(F.lit(1)).alias("r")
        )
        reports.append(
            written.select(F.lit(table).alias("table_name"), "w").unionByName(
                rejected.select(F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("w"),
                                "r"),
                allowMissingColumns=True,
            )
        )
    per_table = union_all(reports).groupBy("table_name").agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )
    return per_table.select(
        "table_name",
        (F.col("rows_written") + F.col("rows_rejected")).alias("rows_read"),
        "rows_rejected",
        "rows_written",
    )


def warehouse_bulk_load(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                        location: str | None = None, database: str | None = None) -> DataFrame:
    """Create the typed warehouse tables if absent and append what was delivered since the last load.

    New files are appended to their own table; tables without any stay as they are. The report
    has the rows loaded and rejected so far. With a ``batch_id``, all files of all tables are
    that batch, which is appended unless it was loaded before; the report is then of the batch.
    """
    loc = location or output_path(spark, data_dir, "warehouse")
    db = database or "hirelens_wh_" + hashlib.sha1(loc.encode("utf-8")).hexdigest()[:10]
    wh = Warehouse(spark, loc, db)
    if batch_id is None:
        for table in TABLE_NAMES:
            wh.load_new_files(data_dir, table)
        return wh.totals()
    done = wh.loaded(batch_id)
    for table in TABLE_NAMES:
        if table not in done:
            wh.load(table, read_table(spark, data_dir, table), batch_id)
    return wh.ledger(batch_id)


# Reference SQL (DuckDB dialect) for the load reports, used by the tests. A row
# is rejected when company_id is present but not a whole number, or a required
# key is NULL.
def _rejected_sql(table: str) -> str:
    checks = [f"{c} IS NULL" for c in REQUIRED_COLUMNS[table]]
    if "company_id" in RAW_SCHEMAS[table].fieldNames():
        checks.insert(0, "(company_id IS NOT NULL AND (isnan(company_id) OR company_id <> floor(company_id)))")
    return " OR ".join(checks)


INGEST_RAW_TABLES_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {_rejected_sql(t)}) AS rows_rejected, "
    f"count(*) - count(*) FILTER (WHERE {_rejected_sql(t)}) AS rows_written FROM {t}"
    for t in TABLE_NAMES
)

WAREHOUSE_BULK_LOAD_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"count(*) - count(*) FILTER (WHERE {_rejected_sql(t)}) AS loaded_rows, "
    f"count(*) FILTER (WHERE {_rejected_sql(t)}) AS rejected_rows FROM {t}"
    for t in TABLE_NAMES
)
