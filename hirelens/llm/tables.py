"""Tables that operators write between steps, and row numbers that survive retries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_dir


def work_path(spark, label: str) -> str:
    """A new path for one step's output in the folder that all executors share."""
    return f"{shared_dir(spark)}/hirelens/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage: a lost executor costs a read, not the steps before,
    and steps that use the table several times compute it once.
    """
    path = work_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, name: str, label: str) -> DataFrame:
    """``df`` with a unique number for each row, stored so that the numbers stay fixed."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label)
