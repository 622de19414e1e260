"""The most frequent values of a stream, from a summary of bounded size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.streaming.sources import run_available, table_stream

SUMMARY = "title string, n bigint, total bigint, batch bigint"


def normalized_title(title: str) -> Column:
    """Lower case, with any white space (no-break spaces too) as one space and none around."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))


class FrequentTitles:
    """At most ``size`` titles with counts that are too low by at most 1 / ``size`` of all rows.

    When more titles have counts, all lose that of the first one too many, and those left
    with none are forgotten; each unit lost is thus lost by more than ``size`` titles at once.
    The summary is written after each micro-batch, in turn to one of two places, so a repeated
    micro-batch starts again from the one before it.
    """

    def __init__(self, spark: SparkSession, path: str, size: int):
        self.spark, self.path, self.size = spark, path, size

    def place(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % 2}"

    def read(self) -> DataFrame:
        """The summaries in both places, told apart by ``batch``."""
        found = self.spark.createDataFrame([], SUMMARY)
        for place in (0, 1):
            try:
                found = found.union(self.spark.read.schema(SUMMARY).parquet(self.place(place)))
            except AnalysisException:  # not written yet
                continue
        return found

    def newest(self) -> DataFrame:
        batch = self.read().agg(F.max("batch")).first()[0]
        return self.read().filter(F.col("batch") == batch)

    def add(self, titles: DataFrame, batch_id: int) -> None:
        """Count a micro-batch; its row without a title carries the number of all rows."""
        before = self.read().filter(F.col("batch") == batch_id - 1)
        counted = titles.groupBy("title").agg(F.count("*").alias("n")).union(before.filter("title IS NOT NULL").select("title", "n"))
        counted = counted.filter("title IS NOT NULL").groupBy("title").agg(F.sum("n").alias("n")).persist()
        most = counted.orderBy(F.desc("n")).limit(self.size + 1).agg(F.count("*"), F.min("n")).first()
        excess = most[1] if most[0] > self.size else 0
        total = titles.count() + (before.agg(F.max("total")).first()[0] or 0)
        kept = counted.filter(F.col("n") > excess).select("title", (F.col("n") - excess).alias("n"))
        kept = kept.union(self.spark.createDataFrame([(None, 0)], "title string, n bigint"))
        kept.select("title", "n", F.lit(total).cast("bigint").alias("total"), F.lit(batch_id).cast("bigint").alias("batch")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.place(batch_id))
        counted.unpersist()


def frequent_titles(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, share: float = 0.001,
                    size: int = 10_000, files_per_trigger: int | None = None) -> DataFrame:
    """Titles in at least ``share`` of all postings streamed so far, with their estimated rows.

    Estimates are too low by at most 1 / ``size`` of all rows. The bar is lowered by as much, so no
    frequent title is missed.
    """
    summary = FrequentTitles(spark, sink_dir, size)
    titles = table_stream(spark, source_dir, "postings", files_per_trigger).select(normalized_title("title").alias("title"))
    run_available(titles.writeStream.foreachBatch(summary.add), checkpoint_dir)
    found = summary.newest().filter(F.col("title").isNotNull() & (F.col("n") >= (share - 1 / size) * F.col("total")))
    return found.select("title", F.col("n").alias("row_estimate"), F.col("total").alias("total_rows"))
