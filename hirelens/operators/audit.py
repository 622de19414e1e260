"""Audits of the raw tables: row counts, declared-key violations, unparsable values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.parsing import is_bad_decimal

# Posting text columns that must hold plain decimal numbers (epoch
# milliseconds for the four time columns).
NUMERIC_TEXT_COLUMNS = [
    "max_salary", "med_salary", "min_salary", "views", "applies", "normalized_salary",
]
TIME_TEXT_COLUMNS = ["listed_time", "original_listed_time", "expiry", "closed_time"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, ordered by table name.

    All counts run as a single job over a union of per-table aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def key_audit(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """NULL keys, repeated keys and surplus rows per table.

    Each table is grouped once by its key (a shuffle of partial counts); the
    per-key counts are then folded into one summary row.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", any_null)
        summary = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
            F.count(F.when(~F.col("_null") & (F.col("n") >= 2), F.lit(1))).alias("repeated_keys"),
            F.coalesce(
                F.sum(F.when(~F.col("_null") & (F.col("n") >= 2), F.col("n") - 1)), F.lit(0)
            ).alias("excess_rows"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                F.col("null_key_rows").cast("bigint"),
                F.col("repeated_keys").cast("bigint"),
                F.col("excess_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unparsable_values(postings: DataFrame) -> DataFrame:
    """One row per posting value that is not a plain decimal number.

    The checked columns are unpivoted (a narrow Expand, no shuffle) and the bad
    values kept exactly as stored. NULL counts as missing, not bad.
    """
    columns = NUMERIC_TEXT_COLUMNS + TIME_TEXT_COLUMNS
    long = postings.select("job_id", *columns).unpivot(
        ["job_id"], columns, "column_name", "raw_value"
    )
    return long.filter(is_bad_decimal("raw_value")).select("job_id", "column_name", "raw_value")


def reference_audit(tables: dict[str, DataFrame], references: list[tuple[str, str, str]]) -> DataFrame:
    """Rows that point to nothing, for each (table, column, parent table) of ``references``.

    A table is first counted by the column, so a value that many rows share is looked up once.
    """
    parts = []
    for table, column, parent in references:
        values = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        held = tables[parent].select(column).distinct().withColumn("_held", F.lit(True))
        orphan = F.col(column).isNotNull() & F.col("_held").isNull()
        parts.append(
            values.join(held, column, "left").agg(
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_keys"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
