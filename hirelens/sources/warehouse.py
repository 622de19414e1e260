"""Typed warehouse tables: validation, ingestion and idempotent bulk loads."""

from __future__ import annotations

import hashlib
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.functions.parsing import whole_number_id
from hirelens.schemas import REQUIRED_COLUMNS, typed_schema
from hirelens.sources.deliveries import Journal, new_files, read_files


def rejection_reason(table: str, df: DataFrame) -> Column:
    """Why a raw row cannot be loaded into its typed table, or NULL if it can.

    A row is rejected when ``company_id`` is present but not a whole number, or
    when a required key column is NULL.
    """
    checks: list[tuple[Column, str]] = []
    if "company_id" in df.columns:
        checks.append(
            (F.col("company_id").isNotNull() & whole_number_id("company_id").isNull(),
             "company_id is not a whole number")
        )
    for c in REQUIRED_COLUMNS[table]:
        checks.append((F.col(c).isNull(), f"{c} is NULL"))
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr if expr is not None else F.lit(None).cast("string")


def to_typed(table: str, df: DataFrame) -> DataFrame:
    """Cast a validated raw table to its typed schema."""
    schema = typed_schema(table)
    cols = []
    for f in schema.fields:
        if f.name == "company_id":
            cols.append(whole_number_id("company_id").alias("company_id"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def rejected_rows(table: str, df: DataFrame, reason: Column) -> DataFrame:
    """Rejected rows with the table name, the reason and the row as JSON text."""
    return df.withColumn("_reason", reason).filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Typed tables partitioned by load batch, with a ledger of loaded batches.

    Each batch lands in its own partition, written with a static-partition
    overwrite, so a load interrupted before it was recorded can simply run
    again. Batches recorded in the ledger are never loaded twice.
    """

    LEDGER = "load_ledger"
    REJECTS = "load_rejects"

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.db = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.location}/_database'")
        self._create(self.LEDGER,
                     "loaded_rows bigint, rejected_rows bigint, batch_id string, table_name string",
                     "batch_id, table_name")
        self._create(self.REJECTS,
                     "reason string, row_json string, batch_id string, table_name string",
                     "batch_id, table_name")

    def _create(self, name: str, columns: str, partition: str) -> None:
        """Create the table if absent, and register partitions already on disk,
        so a new session sees every batch loaded before."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.db}.{name} ({columns}) USING parquet "
            f"PARTITIONED BY ({partition}) LOCATION '{self.location}/{name}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {self.db}.{name} RECOVER PARTITIONS")
        except Py4JJavaError as err:
            # A table created just now has no folder yet, hence nothing to recover.
            if "FileNotFoundException" not in str(err):
                raise

    def create_table(self, table: str) -> None:
        """Create the typed table if it does not exist; existing rows are kept."""
        self._create(table, ddl(typed_schema(table)) + ", batch_id string", "batch_id")

    def loaded(self, batch_id: str) -> set[str]:
        """Tables whose part of ``batch_id`` is recorded as loaded."""
        rows = (
            self.spark.table(f"{self.db}.{self.LEDGER}")
            .filter(F.col("batch_id") == batch_id)
            .select("table_name")
            .distinct()
            .collect()
        )
        return {r.table_name for r in rows}

    def load(self, table: str, raw: DataFrame, batch_id: str) -> None:
        """Append one delivered batch of ``table``: typed rows and rejects."""
        self.create_table(table)
        reason = rejection_reason(table, raw)
        good = to_typed(table, raw.filter(reason.isNull()))
        good.createOrReplaceTempView("_hirelens_batch")
        cols = ", ".join(f"`{c}`" for c in good.columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.db}.{table} PARTITION (batch_id = '{batch_id}') "
            f"SELECT {cols} FROM _hirelens_batch"
        )
        rejected_rows(table, raw, reason).createOrReplaceTempView("_hirelens_rejects")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.db}.{self.REJECTS} "
            f"PARTITION (batch_id = '{batch_id}', table_name = '{table}') "
            "SELECT reason, row_json FROM _hirelens_rejects"
        )
        loaded_rows = (
            self.spark.table(f"{self.db}.{table}").filter(F.col("batch_id") == batch_id).count()
        )
        rejected = (
            self.spark.table(f"{self.db}.{self.REJECTS}")
            .filter((F.col("batch_id") == batch_id) & (F.col("table_name") == table))
            .count()
        )
        self.spark.createDataFrame(
            [(table, loaded_rows, rejected)],
            "table_name string, loaded_rows bigint, rejected_rows bigint",
        ).createOrReplaceTempView("_hirelens_counts")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.db}.{self.LEDGER} "
            f"PARTITION (batch_id = '{batch_id}', table_name = '{table}') "
            "SELECT loaded_rows, rejected_rows FROM _hirelens_counts"
        )

    def load_new_files(self, data_dir: str, table: str) -> None:
        """Append the rows of the table's files that no earlier load took.

        The files of a batch are noted before it is loaded, so a load that was interrupted is
        repeated with the same files, whatever has been delivered since.
        """
        notes = Journal(self.spark, f"{self.location}/_files/{table}", "batch_id string, files array<string>")
        batches = {note["batch_id"]: note["files"] for note in notes.entries()}
        _, files = new_files(self.spark, data_dir, table, {file for known in batches.values() for file in known})
        if files:
            batch_id = "files-" + hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]
            notes.enter(batch_id, files)
            batches[batch_id] = files
        for batch_id, files in batches.items():
            if table not in self.loaded(batch_id):
                self.load(table, read_files(self.spark, table, files), batch_id)

    def totals(self) -> DataFrame:
        """Rows loaded and rejected for each table over all batches."""
        return self.spark.table(f"{self.db}.{self.LEDGER}").groupBy("table_name").agg(
            F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejected_rows").alias("rejected_rows")
        )

    def ledger(self, batch_id: str) -> DataFrame:
        return (
            self.spark.table(f"{self.db}.{self.LEDGER}")
            .filter(F.col("batch_id") == batch_id)
            .select("table_name", "loaded_rows", "rejected_rows")
        )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
