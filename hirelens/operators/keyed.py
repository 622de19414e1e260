"""Keyed "latest version wins" tables.

A keyed table is kept as an append-only log of delivered batches, one folder per
batch id, and read through a reduction that keeps the winning row per key. This
makes every merge idempotent: writing a batch again overwrites its own folder,
and re-delivered rows lose (or tie) against the copy already held. Writes cost
only the size of the batch, and each batch is shrunk to the rows that can
still win before it is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (give NULL-last descending columns).

    The MD5 of the row's text (columns joined by U+0001; helper columns whose
    names start with ``_`` left out) is the final tie-break, so the choice
    among rows that tie on ``order`` is the same in every run and layout.
    """
    tiebreak = F.md5(F.concat_ws(
        "\u0001", *[F.col(c).cast("string") for c in df.columns if not c.startswith("_")]
    ))
    w = Window.partitionBy(*keys).orderBy(*order, tiebreak.desc())
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


class AppendLog:
    """Batches of rows stored under ``<path>/batch=<id>`` and read back together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: str | int) -> None:
        """Store one batch; writing the same batch id again replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, keep_batch: bool = False) -> DataFrame | None:
        """All stored batches, or None if nothing has been written.

        With ``keep_batch`` the batch id stays as column ``batch``."""
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        if keep_batch:
            return df
        return df.drop("batch") if "batch" in df.columns else df


class KeyedTable:
    """A table with one current row per key, merged from batches."""

    def __init__(self, spark: SparkSession, path: str,
                 reduce: Callable[[DataFrame], DataFrame],
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        """``reduce`` turns stored rows into the current table; ``prepare``
        (default: ``reduce``) shrinks a batch before it is stored, keeping only
        rows that can still matter."""
        self.log = AppendLog(spark, path)
        self.reduce = reduce
        self.prepare = prepare or reduce

    def merge(self, batch: DataFrame, batch_id: str | int) -> None:
        """Merge a batch; merging the same batch id again changes nothing."""
        self.log.write_batch(self.prepare(batch), batch_id)

    def current(self) -> DataFrame | None:
        stored = self.log.read()
        return None if stored is None else self.reduce(stored)


def latest_batch_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch per key, for logs of full per-key updates."""
    newest = F.max("batch").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).filter(F.col("batch") == F.col("_newest")).drop(
        "_newest", "batch"
    )
