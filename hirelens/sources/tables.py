"""Readers for the job-market tables stored as Parquet.

Each table is read with its declared schema, so no schema inference or footer
merging runs, and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def delivery_id(spark: SparkSession, data_dir: str, *names: str) -> str:
    """An id for what the tables' files hold now.

    It comes from the files' names, sizes and times, so the same delivery gives the same
    id again and new files in the same folder give a new one. No file is opened.
    """
    files = reduce(DataFrame.union, [
        spark.read.format("binaryFile").load(table_path(data_dir, name)).select(
            F.lit(name).alias("table"), "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
        )
        for name in names
    ])
    total = files.select(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
    return f"delivery-{total & (1 << 64) - 1:016x}"


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame], *partition_by: str) -> DataFrame:
    """The table at ``path``, written from ``build()`` unless a finished write is there.

    Put the inputs' :func:`delivery_id` in the path, so changed input is built anew. A
    finished table tells its own columns and ``build`` is not called, except that the types
    of ``partition_by`` columns, which the files lack, come from its plan.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        built = build()
        built.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return spark.read.schema(built.schema).parquet(path)
    return spark.read.schema(build().schema).parquet(path) if partition_by else spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several raw tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}
